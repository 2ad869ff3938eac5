"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns_no_pushdown
from payladder.relational.joins import lookup_join
from payladder.sources.scratch import materialize

MAX_EDGES_PER_ROW = 1_000


def connected_components(
    edges_df: DataFrame, max_edges_per_row: int = MAX_EDGES_PER_ROW
) -> DataFrame:
    """Return the component ``leader`` of each ``node`` linked to another by an undirected edge (``a``, ``b``).

    In each iteration, every node selects the neighbour with the smallest hash as its leader, and the graph
    is contracted to the edges between different leaders. Reseeding the hash each time removes a constant
    fraction of the nodes regardless of topology, so even a long chain takes O(log n) iterations, and a
    high-degree node costs only an aggregation. Once at most ``max_edges_per_row`` edges remain, further
    iterations are not worth the overhead and the edges are merged within a single row.
    """
    edges_df = materialize(_normalize_edges(edges_df, "a", "b"))
    leader_mappings = []
    while not leader_mappings or edges_df.count() > max_edges_per_row:
        local_leaders_df = materialize(
            _select_leaders(edges_df, seed=len(leader_mappings))
        )
        leader_mappings.append(_propagate_leaders(local_leaders_df, local_leaders_df))
        edges_df = materialize(_contract_edges(edges_df, leader_mappings[-1]))

    # Later mappings are smaller, so composing them in reverse order keeps every join small.
    leaders_df = _label_components_in_row(edges_df)
    for mapping_df in reversed(leader_mappings):
        leaders_df = _propagate_leaders(mapping_df, leaders_df)
    return leaders_df


def _normalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered_df = edges_df.select(
        *named_columns(
            a=f"least({src_col}, {dst_col})", b=f"greatest({src_col}, {dst_col})"
        )
    )
    return ordered_df.filter("a <> b").distinct()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, offer)"
    )
    return candidates_df.groupBy("node").agg(
        *named_columns(leader=f"min(struct(xxhash64({seed}, offer), offer)).offer")
    )


def _propagate_leaders(leaders_df: DataFrame, next_leaders_df: DataFrame) -> DataFrame:
    """Replace each leader with its own leader from ``next_leaders_df``, if present."""
    parents_df = next_leaders_df.selectExpr("node AS leader", "leader AS above")
    return lookup_join(leaders_df, parents_df, ["leader"]).selectExpr(
        "node", "coalesce(above, leader) AS leader"
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = lookup_join(
            edges_df,
            leaders_df.selectExpr(
                f"node AS {endpoint}", f"leader AS leader_{endpoint}"
            ),
            [endpoint],
        )
    return _normalize_edges(edges_df, "leader_a", "leader_b")


def _label_components_in_row(edges_df: DataFrame) -> DataFrame:
    """Label the components of a small graph: label each node by its index, then merge each edge's endpoint labels."""
    collected_df = edges_df.selectExpr("collect_list(struct(a, b)) AS edges")
    indexed_df = with_columns_no_pushdown(
        collected_df, nodes="array_sort(array_union(edges.a, edges.b))"
    )
    endpoint_labels = ", ".join(
        f"labels[array_position(nodes, edge.{endpoint}) - 1] AS {endpoint}"
        for endpoint in ("a", "b")
    )
    relabel_expr = f"transform(array(struct({endpoint_labels})), ends -> transform(labels, own -> IF(own = ends.a, ends.b, own)))[0]"
    labels_expr = f"aggregate(edges, transform(nodes, (node, place) -> place), (labels, edge) -> {relabel_expr})"
    return indexed_df.selectExpr(
        f"inline(zip_with(nodes, {labels_expr}, (node, own) -> struct(node, nodes[own] AS leader)))"
    )
