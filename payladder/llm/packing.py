"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired by greedy matching.
The smaller pieces are then placed by best-fit decreasing: longest first, into the smallest gap that fits.

Pieces of equal length are interchangeable. Both steps therefore run on the length histogram, whose size depends
only on the capacity, and produce the same packing as a single pass over the whole corpus. Each piece's position
is then derived from its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import named_columns, with_columns
from payladder.llm import arrays
from payladder.llm.corpus import TEXT, with_running_total, write_checkpoint
from payladder.llm.tokens import WordLevelCachingEncoder
from payladder.llm.workers import Batches, map_batches

_BATCH_BYTES = 8 << 20
_ROWS_PER_SLICE = 100_000
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Assigns equal-length pieces, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` to each."""

    piece_length: int
    first_rank: int
    per_sequence: int
    first_sequence: int
    sequences: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per ``doc_id`` and ``piece``, with ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``. Only documents longer than
    ``capacity`` are split; every piece but the first is then full length. ``ids`` holds the token IDs as
    little-endian unsigned 32-bit integers, and ``ids_crc32`` is their checksum.

    Null and empty texts encode to just ``end_id``, and texts are never truncated. Every row is a separate document,
    even if it has a null ID or is a duplicate. Ties are broken by hash, so the result is deterministic. Other
    columns are ignored. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        WordLevelCachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"CAST({TEXT} AS BINARY) AS text"
    )
    split_documents = partial(
        _split_into_pieces, encoder=encoder, capacity=capacity, end_id=end_id
    )
    pieces_df = write_checkpoint(
        with_columns(
            map_batches(texts_df, split_documents, _PIECES_SCHEMA),
            ids_crc32="crc32(ids)",
        )
    )

    histogram = dict(pieces_df.groupBy("length").count().collect())
    num_slices = max(64, max(histogram.values(), default=0) // _ROWS_PER_SLICE)
    piece_key = "doc_id, piece, start, ids_crc32"
    sliced_df = with_columns(
        pieces_df, slice=f"pmod(xxhash64({piece_key}), {num_slices})"
    )
    ranked_df = with_running_total(sliced_df, "length", "slice", piece_key, "1", "rank")

    plan = np.array(plan_sequences(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements_df = F.broadcast(
        spark.createDataFrame(pa.table(list(plan.T), names=Placement._fields))
    )
    join_condition = "length = piece_length AND rank - first_rank BETWEEN 0 AND per_sequence * sequences - 1"
    return ranked_df.join(placements_df, F.expr(join_condition)).selectExpr(
        *pieces_df.columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``doc_ids``, ``lengths`` and ``ids``."""
    parts_agg = named_columns(
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    )
    ids_expr = "aggregate(parts, X'', (whole, part) -> concat(whole, part.ids)) AS ids"
    sequences_df = pieces.groupBy("sequence_id").agg(*parts_agg)
    return sequences_df.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", ids_expr
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces in ``histogram``, which maps piece length to count.

    Each length adds only a few runs of identically packed sequences, and filling a gap at least halves it. The plan
    therefore has ``O(capacity * log(capacity))`` placements, regardless of the number of pieces.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in plan.waiting if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if plan.waiting[longest] > 1 else large_lengths[:-1]
        best_match = candidates[: bisect_right(candidates, capacity - longest)][-1:]
        plan.open_with(Counter([longest, *best_match]))
        large_lengths = [length for length in large_lengths if plan.waiting[length]]
    for length in sorted(plan.waiting, reverse=True):
        while plan.waiting[length]:
            plan.fill_tightest(length)
    return plan.placements


class _PackingPlan:
    """Tracks identically packed sequences as (gap, first sequence, count) runs, sorted by ascending gap."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.waiting = +Counter(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._runs: list[tuple[int, int, int]] = []
        self._opened = 0

    def open_with(self, length_counts: Counter[int]) -> None:
        """Open as many sequences as the unplaced pieces allow, each holding the pieces given by ``length_counts``."""
        count = min(
            self.waiting[length] // per_sequence
            for length, per_sequence in length_counts.items()
        )
        gap = self._capacity
        for length, per_sequence in length_counts.items():
            gap = self._place(length, per_sequence, gap, self._opened, count)
        insort(self._runs, (gap, self._opened, count))
        self._opened += count

    def fill_tightest(self, length: int) -> None:
        """Place as many pieces as fit in the best-fit gap, since it remains the best fit while being filled."""
        best_fit_index = bisect_left(self._runs, (length,))
        if best_fit_index == len(self._runs):
            self.open_with(
                Counter({length: min(self._capacity // length, self.waiting[length])})
            )
            return
        gap, first_sequence, count = self._runs.pop(best_fit_index)
        per_sequence = min(gap // length, self.waiting[length])
        num_filled = min(count, self.waiting[length] // per_sequence)
        insort(
            self._runs,
            (
                self._place(length, per_sequence, gap, first_sequence, num_filled),
                first_sequence,
                num_filled,
            ),
        )
        if num_filled < count:
            insort(self._runs, (gap, first_sequence + num_filled, count - num_filled))

    def _place(
        self, length: int, per_sequence: int, gap: int, first_sequence: int, count: int
    ) -> int:
        num_placed = self._histogram[length] - self.waiting[length]
        self.placements.append(
            Placement(
                length,
                num_placed,
                per_sequence,
                first_sequence,
                count,
                self._capacity - gap,
            )
        )
        self.waiting[length] -= per_sequence * count
        return gap - per_sequence * length


def _split_into_pieces(
    batches: Batches, encoder: Broadcast, capacity: int, end_id: int
) -> Batches:
    # Each task has one core, so extra tokenizer threads would only allocate more memory arenas.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        token_ids, offsets = encoder.value.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = arrays.ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (doc_lengths - (piece_counts - 1) * capacity).repeat(
            piece_counts
        ) + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        token_bytes = (
            np.insert(token_ids, offsets[1:], end_id)
            .astype("<u4", copy=False)
            .view(np.uint8)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.arange(len(batch)).repeat(piece_counts)
                ),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": arrays.binary_array(
                    token_bytes, 4 * arrays.sizes_to_offsets(ends - starts)
                ),
            }
        )
