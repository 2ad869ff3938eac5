"""Helpers for splitting oversized groups into range-partitioned blocks for order-dependent operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, named_columns, with_columns
from payladder.sources.scratch import materialize

MAX_GROUP_ROWS = 100_000

_MAX_INLINE_GROUPS = 1_000


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, weight: Sql = "1"
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and groups exceeding ``max_rows`` (None if there are none).

    Each row counts as ``weight`` rows. Group sizes are computed by key hash to reduce shuffle size.
    If a small group's hash collides with a large group's, the entire small group is treated as large.
    """
    hashed_df = with_columns(df, _group=f"xxhash64({', '.join(keys)})")
    large_groups_df = (
        hashed_df.groupBy("_group")
        .agg(*named_columns(size=f"sum({weight})"))
        .filter(f"size > {max_rows:d}")
        .select("_group")
    )
    large_hashes = [
        str(group_hash)
        for (group_hash,) in large_groups_df.limit(_MAX_INLINE_GROUPS + 1).collect()
    ]
    if not large_hashes:
        return df, None
    if len(large_hashes) <= _MAX_INLINE_GROUPS:
        is_large = f"_group IN ({', '.join(large_hashes)})"
        return hashed_df.filter(f"NOT {is_large}").drop("_group"), hashed_df.filter(
            is_large
        ).drop("_group")
    large_groups_df = materialize(large_groups_df)
    return hashed_df.join(large_groups_df, "_group", "anti").drop(
        "_group"
    ), hashed_df.join(large_groups_df, "_group", "semi").drop("_group")


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a ``block`` column that splits each group into contiguous ranges of about one shuffle partition each.

    Range boundaries are nondeterministic, so the result is materialized to keep them stable.
    """
    partitioned_df = df.withColumn("block", F.spark_partition_id()).repartitionByRange(
        *keys, *order_by, "block"
    )
    return materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
