"""Grouping and ordering helpers that reduce rows map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, named_columns

# Target number of keys per task when nearly every row has a unique key.
KEYS_PER_TASK = 500_000

# Sample size per task's worth of rows, and the minimum number of sampled rows that marks a key as hot.
_DRAWS_PER_TASK, _HOT_DRAWS = 200, 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum all non-key columns by ``keys``. A sum with no non-null values is null.

    This combines measures from several tables in one aggregation, avoiding per-table aggregations and joins.
    """
    combined_df = union_by_name(dfs)
    return combined_df.groupBy(*keys).agg(
        *named_columns(
            **{name: f"sum({name})" for name in combined_df.columns if name not in keys}
        )
    )


def sum_by_high_cardinality_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Compute ``sum_by_key`` for mostly unique keys, with memory use independent of key cardinality.

    Partial aggregation does not reduce such rows and makes each task buffer its entire input. Instead, rows are
    repartitioned into a partition count proportional to the row count, and only hot keys are pre-aggregated.
    Hot keys are detected by sampling, which affects where a row is summed but never the result.
    """
    combined_df = union_by_name(dfs)
    num_partitions = ceil(combined_df.count() / KEYS_PER_TASK)
    if num_partitions <= 1:
        return sum_by_key(keys, combined_df)
    hash_expr = f"xxhash64({', '.join(keys)})"
    sample_counts_df = (
        combined_df.sample(_DRAWS_PER_TASK / KEYS_PER_TASK, seed=0)
        .groupBy(*named_columns(hashed=hash_expr))
        .count()
    )
    if hot_hashes := [
        f"{row.hashed:d}L"
        for row in sample_counts_df.filter(f"count >= {_HOT_DRAWS}").collect()
    ]:
        is_hot = f"{hash_expr} IN ({', '.join(hot_hashes)})"
        combined_df = union_by_name(
            [
                sum_by_key(keys, combined_df.filter(is_hot)),
                combined_df.filter(f"NOT {is_hot}"),
            ]
        )
    return sum_by_key(keys, combined_df.repartition(num_partitions, *keys))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[Sql], order_by: Sql, size: int, rank_col: str
) -> DataFrame:
    """Return the first ``size`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the rank limit within each task before the shuffle, so even a heavily skewed group
    shuffles at most ``size`` rows per task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {size:d}"
    )


def first_per_group(rows: DataFrame, keys: Sequence[Sql], order_by: Sql) -> DataFrame:
    return top_n_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def sort_rows(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort rows, breaking ties by source partition ID so that a skewed sort key is spread across tasks."""
    return rows.orderBy(*order_by, F.spark_partition_id())
