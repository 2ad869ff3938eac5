"""Build a type 2 slowly changing dimension (SCD2) from repeated observations of an entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns
from payladder.relational.blocks import (
    MAX_GROUP_ROWS,
    with_range_blocks,
    split_large_groups,
)


def build_scd2_history(
    observations_df: DataFrame,
    key_col: str,
    tracked_cols: Sequence[str],
    order_cols: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Collapse consecutive observations with equal ``tracked_cols`` into one row per version.

    Each row has ``version``, ``valid_from`` and ``valid_to``. ``order_cols`` orders the observations within a key
    and must start with their timestamp. The input is scanned more than once, so materialize it if it is expensive.
    """
    states_df = observations_df.selectExpr(
        key_col, *order_cols, f"struct({', '.join(tracked_cols)}) AS state"
    )
    regular_df, skewed_df = split_large_groups(states_df, [key_col], max_group_rows)
    history_df = _build_versions_by_key(regular_df, key_col, order_cols)
    if skewed_df is not None:
        history_df = history_df.unionByName(
            _build_versions_by_block(
                with_range_blocks(skewed_df, [key_col], order_cols), key_col, order_cols
            )
        )
    return history_df.selectExpr(
        key_col,
        "CAST(version AS BIGINT) AS version",
        "state.*",
        "valid_from",
        "valid_to",
    )


def _build_versions_by_key(
    states_df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    time_col = order_cols[0]
    key_window = f"OVER (PARTITION BY {key_col} ORDER BY {', '.join(order_cols)})"
    changes_df = with_columns(states_df, previous=f"lag(state) {key_window}").filter(
        "NOT previous <=> state"
    )
    return changes_df.select(
        key_col,
        "state",
        *named_columns(
            version=f"row_number() {key_window}",
            valid_from=time_col,
            valid_to=f"lead({time_col}) {key_window}",
        ),
    )


def _build_versions_by_block(
    states_df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Build versions for skewed keys using per-block windows. Cross-block values come from one summary row per block."""
    time_col = order_cols[0]
    order_by = ", ".join(order_cols)
    block_keys = [key_col, "block"]
    block_window = f"OVER (PARTITION BY {key_col}, block ORDER BY {order_by})"
    cross_block_window = f"OVER (PARTITION BY {key_col} ORDER BY block)"

    previous_block_state_df = (
        states_df.groupBy(*block_keys)
        .agg(*named_columns(last_state=f"max_by(state, struct({order_by}))"))
        .select(
            *block_keys,
            *named_columns(inherited=f"lag(last_state) {cross_block_window}"),
        )
    )
    lagged_df = with_columns(
        states_df.join(previous_block_state_df, block_keys),
        previous=f"coalesce(lag(state) {block_window}, inherited)",
    )
    changes_df = lagged_df.filter("NOT previous <=> state")

    block_summary_df = (
        changes_df.groupBy(*block_keys)
        .agg(*named_columns(opened="count(*)", first_time=f"min({time_col})"))
        .select(
            *block_keys,
            *named_columns(
                earlier=f"sum(opened) {cross_block_window} - opened",
                after=f"lead(first_time) {cross_block_window}",
            ),
        )
    )
    version_cols = named_columns(
        version=f"earlier + row_number() {block_window}",
        valid_from=time_col,
        valid_to=f"coalesce(lead({time_col}) {block_window}, after)",
    )
    return changes_df.join(block_summary_df, block_keys).select(
        key_col, "state", *version_cols
    )
