"""Ordered string aggregation by group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, literal, named_columns, with_columns
from payladder.relational.blocks import (
    MAX_GROUP_ROWS,
    with_range_blocks,
    split_large_groups,
)
from payladder.relational.grouping import union_by_name

_BYTES_PER_ROW = 100


def ordered_string_agg(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Mapping[str, Literal["ASC", "DESC"]],
    separator: str,
    *,
    sums: Sequence[str] = (),
    distinct: Sequence[str] = (),
    item_bytes: Sql = "0",
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Concatenate each group's non-null ``item`` values, in order, into an ``items`` column.

    The same shuffle sums the columns in ``sums`` and counts the distinct values of those in ``distinct``
    as ``distinct_<column>``.

    Oversized groups are sorted and aggregated in parallel blocks, so the final task only concatenates
    the partial results. Lists are never truncated. ``item_bytes`` is a cheap estimate of an item's size,
    used to weight long items as multiple rows.
    """

    def build_listagg(value_col: str, ordering: Sql) -> Sql:
        return f"listagg({value_col}, {literal(separator)}) WITHIN GROUP (ORDER BY {ordering})"

    items_expr = build_listagg(
        "item",
        ", ".join(f"{column} {direction}" for column, direction in order_by.items()),
    )
    sum_exprs = {column: f"sum({column})" for column in sums}
    weight_cols = named_columns(
        _weight=f"1 + nvl({item_bytes}, 0) DIV {_BYTES_PER_ROW}"
    )
    projected_df = df.select(
        *dict.fromkeys([*keys, *order_by, "item", *sums, *distinct]), *weight_cols
    )
    small_groups_df, large_groups_df = split_large_groups(
        projected_df, keys, max_group_rows, "_weight"
    )

    distinct_cols = {f"distinct_{column}": column for column in distinct}
    count_exprs = {
        name: f"CAST(array_size(collect_set({column})) AS BIGINT)"
        for name, column in distinct_cols.items()
    }
    # Repartition first because partial aggregation does not shrink lists. Spark uses sort-based aggregation
    # here, which is fastest with a numeric leading key.
    hashed_df = with_columns(
        small_groups_df, _hash=f"xxhash64({', '.join(keys)})"
    ).repartition("_hash")
    result_df = (
        hashed_df.groupBy("_hash", *keys)
        .agg(*named_columns(items=items_expr, **sum_exprs, **count_exprs))
        .drop("_hash")
    )
    if large_groups_df is not None:
        sort_cols = [
            F.desc(column) if direction == "DESC" else F.asc(column)
            for column, direction in order_by.items()
        ]
        blocks_df = with_range_blocks(large_groups_df, keys, sort_cols)
        partial_dfs = [
            blocks_df.groupBy(*keys, "block").agg(
                *named_columns(items=items_expr, **sum_exprs)
            )
        ]
        partial_dfs += [
            blocks_df.groupBy(*keys).agg(F.count_distinct(column).alias(name))
            for name, column in distinct_cols.items()
        ]
        final_aggs = named_columns(
            items=build_listagg("items", "block"),
            **sum_exprs,
            **{name: f"sum({name})" for name in distinct_cols},
        )
        result_df = result_df.unionByName(
            union_by_name(partial_dfs).groupBy(*keys).agg(*final_aggs)
        )
    # A downstream sort samples its input. The shuffle boundary keeps that from recomputing every list.
    return result_df.hint("rebalance")
