"""Compare members within buckets without collecting a skewed bucket in one task or materialising its pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns
from payladder.llm.corpus import write_checkpoint
from payladder.relational.components import connected_components
from payladder.relational.joins import lookup_join

EDGES_SCHEMA = "a bigint, b bigint"

_ROLES = ("probing", "indexed")


def build_comparison_tiles(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Return lists of ``probing`` and ``indexed`` members that cover each such pair in a bucket exactly once.

    ``entries`` has a ``bucket``, a ``member`` and a flag for each role. Each role in a bucket is salted into chunks
    of about ``chunk_size``, and each pair of chunks forms a tile, so list sizes do not grow with the bucket.
    """
    chunk_counts = {
        f"{role}_chunks": f"ceil(count_if({role}) / {chunk_size:d})" for role in _ROLES
    }
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(*named_columns(**chunk_counts))
        .filter("greatest(probing_chunks, indexed_chunks) > 1")
    )
    with_chunk_counts = lookup_join(
        entries, write_checkpoint(skewed_buckets), ["bucket"]
    ).fillna(1, list(chunk_counts))
    salted = with_columns(
        with_chunk_counts.filter("least(probing_chunks, indexed_chunks) > 0"),
        row="IF(probing, pmod(xxhash64(member), probing_chunks), NULL)",
        column="IF(indexed, pmod(xxhash64(member), indexed_chunks), NULL)",
    )
    row_tiles = "IF(probing, sequence(row * indexed_chunks, (row + 1) * indexed_chunks - 1), array())"
    column_tiles = "IF(indexed, sequence(column, probing_chunks * indexed_chunks - 1, indexed_chunks), array())"
    member_lists = named_columns(
        probing="collect_list(IF(tile DIV indexed_chunks = row, member, NULL))",
        indexed="collect_list(IF(tile % indexed_chunks = column, member, NULL))",
    )
    exploded = salted.selectExpr(
        "*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile"
    )
    tiles = (
        exploded.repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(*member_lists, *named_columns(members="count(*)"))
    )
    return tiles.filter(
        "members > 1 AND size(probing) > 0 AND size(indexed) > 0"
    ).select(*_ROLES)


def compute_spanning_forest(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return at most one edge per node, in ``EDGES_SCHEMA``, with the same connected components as the input edges."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    left = endpoints[: len(sources)]
    right = endpoints[len(sources) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[has_parent]], "b": nodes[has_parent]})


def min_earliest_per_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``member`` with the minimum ``earliest`` in its connected component of ``edges``."""
    components = connected_components(edges).selectExpr("node AS member", "leader")
    with_component = with_columns(
        lookup_join(members.select("member", "earliest"), components, ["member"]),
        leader="nvl(leader, member)",
    )
    component_minimums = with_component.groupBy("leader").agg(
        *named_columns(earliest="min(earliest)")
    )
    return lookup_join(
        with_component.drop("earliest"), component_minimums, ["leader"], "inner"
    ).drop("leader")
