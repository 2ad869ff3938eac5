"""Hamming distance self-join of 64-bit codes using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into m partitions, and assign them thresholds of at least -1 that sum to ``distance - m + 1``. Two
codes within ``distance`` are then within the threshold in at least one partition. Each code is indexed under all
its partitions and gets its own thresholds, so it can skip a partition where its value is frequent and search a
larger radius in one where it is rare.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from payladder.llm import arrays
from payladder.llm.tiles import (
    EDGES_SCHEMA,
    compute_spanning_forest,
    build_comparison_tiles,
)
from payladder.llm.workers import Batches, map_batches, aggregate_counts

CODE_BITS = 64
CHUNK_SIZE = 512

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_HISTOGRAM_BITS = 16
_PAIRS_PER_BATCH = 1 << 20


def find_hamming_edges(
    codes: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``distance`` bits.

    ``codes`` has one row per distinct code, in the ``member`` column, and is scanned several times.
    ``num_partitions`` is the number of bit partitions and defaults to the cheapest for the number of codes.
    Neither it nor ``chunk_size`` affects the connected components.
    """
    cooccurrences = _aggregate_bit_counts(
        codes, _count_bit_pairs, CODE_BITS * CODE_BITS + 1
    )
    num_codes = int(cooccurrences[-1])
    partitions = partition_bits(
        cooccurrences[:-1].reshape(CODE_BITS, CODE_BITS),
        num_codes,
        num_partitions or choose_partition_count(num_codes, distance),
    )
    pieces = [piece for partition in partitions for piece in _pieces(partition)]
    histograms = _aggregate_bit_counts(
        codes,
        partial(_compute_piece_histograms, pieces=pieces),
        len(pieces) << _HISTOGRAM_BITS,
    )
    layout = PartitionLayout(
        partitions,
        histograms.reshape(len(pieces), -1).astype(np.float32),
        num_codes,
        distance,
    )

    broadcast_layout = codes.sparkSession.sparkContext.broadcast(layout)
    schema = "bucket bigint, member bigint, probing boolean, indexed boolean"
    entries = map_batches(
        codes.select("member"),
        partial(_generate_bucket_entries, layout=broadcast_layout),
        schema,
    )
    return map_batches(
        build_comparison_tiles(entries, chunk_size),
        partial(_verify, distance=distance),
        EDGES_SCHEMA,
    )


def choose_partition_count(num_codes: int, distance: int) -> int:
    """Return the cheapest partition count for ``num_codes`` random codes. More codes favour fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        width, (threshold, remainder) = CODE_BITS // count, divmod(
            distance - count + 1, count
        )
        num_probes = sum(
            _hamming_ball_size(width, threshold + (partition_index < remainder))
            for partition_index in range(count)
        )
        return num_probes * (_PROBE_COST + num_codes / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits(
    cooccurrences: np.ndarray, num_codes: int, count: int
) -> list[np.ndarray]:
    """Split the bits into ``count`` partitions of nearly equal width, greedily adding the most correlated bit to each.

    ``cooccurrences[i, j]`` is the number of codes with both bits i and j set. Grouping correlated bits confines
    the skew to a few partitions, which threshold allocation can then avoid.
    """
    joint_probs = cooccurrences / max(num_codes, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned = list(range(CODE_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, count)):
        partition: list[int] = []
        while len(partition) < width:
            partition.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(partition))
    return partitions


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds [partition, code], given ``costs`` [partition, threshold + 1, code].

    For each code, the values of ``threshold + 1`` must sum to a budget of ``distance + 1``. Dynamic programming
    finds the cheapest allocation of each partial budget to the first partitions, adding one partition at a time.
    """
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidate_costs = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(distance + 2)
        ]
        backpointers.append(
            np.array([candidate.argmin(axis=0) for candidate in candidate_costs])
        )
        min_costs = np.array([candidate.min(axis=0) for candidate in candidate_costs])
    code_indices = np.arange(costs.shape[2])
    remaining = np.full(len(code_indices), distance + 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, code_indices])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class PartitionLayout:
    """The bit partitions, with a histogram of all codes for each piece (a slice of at most 16 bits of a partition)."""

    parts: list[np.ndarray]
    histograms: np.ndarray
    total: int
    distance: int

    def rings(self) -> list[np.ndarray]:
        """Return, per piece, the fraction of codes at each exact Hamming distance from each value [distance, value]."""
        tables = []
        for histogram in self.histograms:
            table = np.zeros((self.distance + 1, len(histogram)), np.float32)
            table[0] = histogram / max(self.total, 1)
            for bit in range(_HISTOGRAM_BITS):
                table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << bit)]
            tables.append(table)
        return tables

    def costs(self, bits: np.ndarray, distance_tables: list[np.ndarray]) -> np.ndarray:
        """Estimate the candidate plus probe cost [partition, threshold + 1, code], assuming independent pieces."""
        num_radii = self.distance + 1
        table_iter = iter(distance_tables)
        costs = np.zeros((len(self.parts), num_radii + 1, len(bits)))
        for cost, partition in zip(costs, self.parts, strict=True):
            pmf, *other_pmfs = (
                next(table_iter)[:, _pack_selected_bits(bits, piece)]
                for piece in _pieces(partition)
            )
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [
                        (pmf[: radius + 1] * other_pmf[radius::-1]).sum(axis=0)
                        for radius in range(num_radii)
                    ]
                )
            probe_counts = np.array(
                [
                    [_hamming_ball_size(len(partition), radius)]
                    for radius in range(num_radii)
                ],
                float,
            )
            cost[1:] = self.total * pmf.cumsum(axis=0) + _PROBE_COST * probe_counts
        return costs


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def _pieces(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, ceil(len(partition) / _HISTOGRAM_BITS))


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.view(np.uint8)).reshape(-1, CODE_BITS)


def _pack_selected_bits(bits: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    return bits[:, bit_indices] @ (
        np.uint64(1) << np.arange(len(bit_indices), dtype=np.uint64)
    )


def _count_bit_pairs(bits: np.ndarray) -> np.ndarray:
    return np.append(bits.T.astype(float) @ bits, len(bits)).astype(np.int64)


def _compute_piece_histograms(bits: np.ndarray, pieces: list[np.ndarray]) -> np.ndarray:
    piece_values = [
        _pack_selected_bits(bits, piece).astype(np.int64) for piece in pieces
    ]
    return np.concatenate(
        [np.bincount(values, minlength=1 << _HISTOGRAM_BITS) for values in piece_values]
    )


def _aggregate_bit_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    return aggregate_counts(
        codes.select("member"),
        lambda batch: count_fn(_unpack_bits(batch["member"].to_numpy())),
        size,
    )


def _generate_bucket_entries(batches: Batches, layout: Broadcast) -> Batches:
    partition_layout: PartitionLayout = layout.value
    distance_tables = partition_layout.rings()
    for batch in batches:
        codes = batch["member"].to_numpy()
        bits = _unpack_bits(codes)
        thresholds = allocate_thresholds(
            partition_layout.costs(bits, distance_tables), partition_layout.distance
        )
        for partition_index, (partition, threshold) in enumerate(
            zip(partition_layout.parts, thresholds, strict=True)
        ):
            values = _pack_selected_bits(bits, partition)
            yield _build_entry_batch(
                partition_index, values, codes, threshold >= 0, indexed=True
            )
            for num_flips in range(1, threshold.max(initial=0) + 1):
                probe_mask = threshold >= num_flips
                for flipped_bits in combinations(range(len(partition)), num_flips):
                    probe_values = values[probe_mask] ^ np.uint64(
                        sum(1 << bit for bit in flipped_bits)
                    )
                    yield _build_entry_batch(
                        partition_index,
                        probe_values,
                        codes[probe_mask],
                        probe_mask[probe_mask],
                        indexed=False,
                    )


def _build_entry_batch(
    partition_index: int,
    values: np.ndarray,
    codes: np.ndarray,
    probing: np.ndarray,
    indexed: bool,
) -> pa.RecordBatch:
    buckets = arrays.mix(values).view(np.int64) + partition_index
    return pa.record_batch(
        {
            "bucket": buckets,
            "member": codes,
            "probing": probing,
            "indexed": np.full(len(codes), indexed),
        }
    )


def _verify(batches: Batches, distance: int) -> Batches:
    for batch in batches:
        (probes, probe_counts), (indexed, index_counts) = map(
            arrays.list_view, batch.columns
        )
        starts = arrays.sizes_to_offsets(index_counts)[:-1].repeat(probe_counts)
        sizes = index_counts.repeat(probe_counts)
        for probe_slice in arrays.slice_by_size(sizes, _PAIRS_PER_BATCH):
            left = probes[probe_slice].repeat(sizes[probe_slice])
            right = indexed[arrays.ranges(starts[probe_slice], sizes[probe_slice])]
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            )
            yield compute_spanning_forest(left[is_match], right[is_match])
