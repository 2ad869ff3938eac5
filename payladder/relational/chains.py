"""Traversal of linked lists in which each row references the next node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import named_columns, with_columns_no_pushdown
from payladder.relational.blocks import split_large_groups
from payladder.relational.joins import lookup_join
from payladder.sources.scratch import materialize

MAX_LINKS_PER_ROW = 1_000


def find_reachable_links(
    links_df: DataFrame, key: str, max_links_per_row: int = MAX_LINKS_PER_ROW
) -> DataFrame:
    """Return the rows reachable from the head of each ``key``'s chain, once each even if the chain has a cycle.

    ``node`` is unique within a key. The head has a null ``node`` and the tail has a null ``next_node``.
    The input is read more than once, so materialize it if it is expensive to compute.

    Keys with at most ``max_links_per_row`` links are traversed within a single row. Larger keys stay
    distributed and use pointer doubling, which takes O(log n) joins.
    """
    small_groups_df, large_groups_df = split_large_groups(
        links_df, [key], max_links_per_row
    )
    reachable_df = _traverse_in_row(small_groups_df, key)
    return (
        reachable_df
        if large_groups_df is None
        else reachable_df.unionByName(
            _traverse_by_pointer_doubling(large_groups_df, key)
        )
    )


def _traverse_in_row(links_df: DataFrame, key: str) -> DataFrame:
    grouped_df = links_df.groupBy(key).agg(
        *named_columns(links="collect_list(struct(*))")
    )
    indexed_df = with_columns_no_pushdown(grouped_df, nodes="links.node")
    # Positions are 1-based. A path ends when its last position is 0 (node not found) or null (no next node).
    head_position = "array_position(transform(nodes, node -> node IS NULL), true)"
    last_position = "CAST(element_at(path, -1) AS INT)"
    step_expr = f"IF({last_position} > 0, array_append(path, array_position(nodes, links[{last_position} - 1].next_node)), path)"
    path_expr = f"aggregate(nodes, CAST(array({head_position}) AS ARRAY<BIGINT>), (path, node) -> {step_expr})"
    visited_positions = f"filter(array_distinct({path_expr}), place -> place > 0)"
    return indexed_df.selectExpr(
        f"inline(transform({visited_positions}, place -> links[place - 1]))"
    )


def _traverse_by_pointer_doubling(links_df: DataFrame, key: str) -> DataFrame:
    """Find reachable links. After k iterations, ``jump`` points 2**k links ahead and the first 2**k are ``reached``."""
    max_link_count = links_df.groupBy(key).count().agg(F.max("count")).first()[0]
    state_df = materialize(
        links_df.selectExpr(key, "node", "next_node AS jump", "node IS NULL AS reached")
    )
    for _ in range((max_link_count - 1).bit_length()):
        jump_targets_df = (
            state_df.filter("reached")
            .selectExpr(key, "jump AS node", "true AS landed")
            .distinct()
        )
        next_jumps_df = state_df.selectExpr(key, "node AS jump", "jump AS double_jump")
        joined_df = lookup_join(
            lookup_join(state_df, jump_targets_df, [key, "node"]),
            next_jumps_df,
            [key, "jump"],
        )
        state_df = materialize(
            joined_df.select(
                key,
                "node",
                *named_columns(
                    jump="double_jump", reached="reached OR landed IS NOT NULL"
                ),
            )
        )
    return lookup_join(
        links_df,
        state_df.filter("reached").select(key, "node"),
        [key, "node"],
        "semi",
        nulls_match=True,
    )
