"""Pack instruction data into sequences under three simultaneous limits: tokens, segments and loss tokens.

Each example is a demand vector, and each open sequence has a vector of remaining capacity. Following the dot-product
heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011), a sequence always takes, of the examples that
fit, the one whose demand has the largest dot product with its remaining capacity. A sequence low on loss-token
capacity therefore favours long prompts, and one low on segment capacity favours long examples.

Each task tokenises its rows and streams them through a bounded packing pool. Only the last, unfinished sequence of
each task is shuffled, to be repacked with those of other tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import with_columns
from payladder.llm import arrays
from payladder.llm.corpus import TEXT, write_checkpoint
from payladder.llm.tokens import WordLevelCachingEncoder
from payladder.llm.workers import Batches, map_batches

_TASKS_PER_SWEEP = 1024
# A sequence id stores its partition id above this many low bits, and is odd if the sequence was repacked.
_LOCAL_ID_BITS = 36
# Small Parquet pages let the filter for unfinished sequences skip all but the end of each file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 256}
_SEGMENT_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "loss_tokens", "ids")
_PACKED_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, loss_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint, unfinished boolean"
)


@dataclass(frozen=True)
class VectorPacker:
    """Packs examples into sequences limited by ``max_tokens``, ``max_segments`` and ``max_loss_tokens``.

    An example is split only if it exceeds a limit by itself, unless ``max_gap`` is set: a sequence with more free
    tokens than that, into which no whole segment fits, then takes a prefix of a pending segment. Each sequence is
    filled from a pool of about ``pool_size`` segments.
    """

    max_tokens: int = 2048
    max_segments: int = 64
    max_loss_tokens: int = 2048
    max_gap: int | None = None
    pool_size: int = 2048

    def __post_init__(self) -> None:
        if (
            min(
                self.max_tokens,
                self.max_segments,
                self.max_loss_tokens,
                self.pool_size,
                (self.max_gap or 0) + 1,
            )
            < 1
        ):
            raise ValueError(
                "The limits and the pool size must be positive, and the gap cannot be negative"
            )

    def pack(
        self,
        examples: DataFrame,
        tokenizer_path: str,
        end_id: int,
        prompt: str | None = None,
    ) -> DataFrame:
        """Return one row per segment: ``doc_id``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

        An example consists of the token ids of the column named by ``prompt``, if any, then those of ``text``, then
        ``end_id``; ``doc_tokens`` is its total length. The prompt is masked from the loss, so ``loss_tokens`` counts
        the trailing ids of a segment. ``ids`` holds little-endian uint32 values, and ``ids_crc32`` is their checksum.

        Null prompts and texts are treated as empty, and neither is ever truncated. Every row is a separate example,
        even if its id is null or it is a duplicate. Ties go to the earlier row. Other columns are ignored. Empty
        input gives an empty result. The result is checkpointed, so losing an executor cannot change part of it.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = examples.sparkSession.sparkContext.broadcast(
            WordLevelCachingEncoder(tokenizer_json)
        )
        prompts = (
            F.coalesce(examples[prompt].cast("string"), F.lit(""))
            if prompt
            else F.lit("")
        )
        texts = examples.select(
            F.col("doc_id").cast("long"),
            prompts.cast("binary"),
            F.expr(TEXT).cast("binary"),
        )
        to_segments = partial(self._pieces, encoder=encoder, end_id=end_id)
        packed = map_batches(
            texts.toDF("doc_id", "prompt", "text"),
            lambda batches: self._pack(to_segments(batches)),
            _PACKED_SCHEMA,
        )
        packed = write_checkpoint(
            with_columns(packed, ids_crc32="crc32(ids)"), **_SMALL_PAGE_OPTIONS
        )

        repack_key = F.expr(
            f"shiftright(sequence_id, {_LOCAL_ID_BITS}) DIV {_TASKS_PER_SWEEP}"
        )
        unfinished = (
            packed.filter("unfinished")
            .repartition(repack_key)
            .sortWithinPartitions("sequence_id", "offset")
        )
        repacked = map_batches(
            unfinished.select(*_SEGMENT_COLUMNS),
            partial(self._pack, first_id=1),
            _PACKED_SCHEMA,
        )
        repacked = write_checkpoint(with_columns(repacked, ids_crc32="crc32(ids)"))
        return packed.filter("NOT unfinished").unionByName(repacked).drop("unfinished")

    def place(self, lengths: np.ndarray, loss_lengths: np.ndarray) -> np.ndarray:
        """Assign segments to sequences. Each segment must fit in an empty sequence.

        Returns five rows with one column per placement: the segment index, the number of its tokens placed earlier,
        the number placed now, the sequence index and the offset.
        """
        limits = np.array([self.max_tokens, self.max_segments, self.max_loss_tokens])
        demands = np.stack([lengths, np.ones_like(lengths), loss_lengths]).astype(float)
        # Normalise demand and capacity by each limit, and weight each limit by the pool's mean relative demand.
        weights = demands.mean(axis=1) / limits.astype(float) ** 3
        tokens, _, loss_tokens = demands
        is_pending = np.ones(len(lengths), bool)
        placements = []
        sequence, capacity = 0, limits.astype(float)
        while is_pending.any():
            scores = (weights * capacity) @ demands * is_pending
            feasible_scores = scores * (
                (tokens <= capacity[0]) & (loss_tokens <= capacity[2])
            )
            segment = feasible_scores.argmax()
            size = tokens[segment] if feasible_scores[segment] else 0
            if not size and self.max_gap is not None:
                prefix_sizes = (
                    np.minimum(capacity[0], tokens - loss_tokens + capacity[2])
                    * is_pending
                )
                segment = (scores * (prefix_sizes > self.max_gap)).argmax()
                size = (
                    prefix_sizes[segment] if prefix_sizes[segment] > self.max_gap else 0
                )
            if size:
                placements.append(
                    (
                        segment,
                        lengths[segment] - tokens[segment],
                        size,
                        sequence,
                        self.max_tokens - capacity[0],
                    )
                )
                placed_loss_tokens = max(
                    size - tokens[segment] + loss_tokens[segment], 0
                )
                capacity -= (size, 1, placed_loss_tokens)
                tokens[segment] -= size
                loss_tokens[segment] -= placed_loss_tokens
                is_pending[segment] = tokens[segment] > 0
            if not (size and capacity[0] and capacity[1]):
                sequence = sequence + 1
                capacity = limits.astype(float)
        return np.array(placements, np.int64).T

    def _pieces(self, batches: Batches, encoder: Broadcast, end_id: int) -> Batches:
        """Tokenise the examples, splitting oversized ones into segments that each fit in a sequence."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in filter(len, batches):
            interleaved_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
            ids, offsets = encoder.value.encode(
                pa.concat_arrays([batch["prompt"], batch["text"]]).take(
                    interleaved_indices
                )
            )
            sizes, prompt_sizes = np.diff(offsets[::2]) + 1, np.diff(offsets)[::2]
            split_points = [
                self._cuts(size, prompt_size)
                for size, prompt_size in zip(
                    sizes.tolist(), prompt_sizes.tolist(), strict=True
                )
            ]
            example_indices = np.arange(len(batch)).repeat(
                [len(points) - 1 for points in split_points]
            )
            starts = np.array(
                [start for points in split_points for start in points[:-1]]
            )
            ends = np.array([end for points in split_points for end in points[1:]])
            id_bytes = (
                np.insert(ids, offsets[2::2], end_id)
                .astype("<u4", copy=False)
                .view(np.uint8)
            )
            loss_lengths = np.clip(
                ends - prompt_sizes[example_indices], 0, ends - starts
            )
            segment_ids = arrays.binary_array(
                id_bytes, 4 * arrays.sizes_to_offsets(ends - starts)
            )
            columns = [
                batch["doc_id"].take(example_indices),
                sizes[example_indices],
                starts,
                ends - starts,
                loss_lengths,
                segment_ids,
            ]
            yield pa.record_batch(columns, names=_SEGMENT_COLUMNS)

    def _cuts(self, size: int, prompt: int) -> list[int]:
        split_points = [0]
        while split_points[-1] < size:
            split_points.append(
                min(
                    size,
                    split_points[-1] + self.max_tokens,
                    max(split_points[-1], prompt) + self.max_loss_tokens,
                )
            )
        return split_points

    def _pack(self, batches: Batches, first_id: int = 0) -> Batches:
        """Pack each pool in turn, carrying its last sequence into the next. The final sequence is ``unfinished``."""
        next_id, carryover = (
            TaskContext.get().partitionId() << _LOCAL_ID_BITS
        ) + first_id, []
        for pool in _rebatch(batches, self.pool_size):
            packed = self._placed(
                pa.concat_tables(
                    [*(table.select(_SEGMENT_COLUMNS) for table in carryover), pool]
                ),
                next_id,
            )
            next_id = packed["sequence_id"][-1].as_py()
            num_finished_rows = int(
                packed["sequence_id"].to_numpy().searchsorted(next_id)
            )
            carryover = [packed[num_finished_rows:]]
            yield from packed[:num_finished_rows].to_batches()
        for table in carryover:
            yield from table.to_batches()

    def _placed(self, pool: pa.Table, first_id: int) -> pa.Table:
        starts, lengths, loss_lengths = (
            pool[name].to_numpy() for name in ("start", "length", "loss_tokens")
        )
        segment, skipped, size, sequence, offset = self.place(lengths, loss_lengths)
        id_bytes, byte_offsets = arrays.byte_view(pool["ids"])
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(segment),
                "doc_tokens": pool["doc_tokens"].take(segment),
                "start": starts[segment] + skipped,
                "length": size,
                "loss_tokens": np.clip(
                    skipped + size - (lengths - loss_lengths)[segment], 0, size
                ),
                "ids": arrays.extract_spans(
                    id_bytes,
                    byte_offsets[segment] + 4 * skipped,
                    byte_offsets[segment] + 4 * (skipped + size),
                ),
                "sequence_id": first_id + 2 * sequence,
                "offset": offset,
                "unfinished": sequence == sequence[-1],
            }
        )


def _rebatch(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Regroup rows into tables of ``size`` rows. The last also includes the remainder, to avoid a small final table."""
    buffered = []
    for batch in batches:
        table = pa.concat_tables([*buffered, pa.table(batch)])
        while len(table) >= 2 * size:
            yield table[:size]
            table = table[size:]
        buffered = [table]
    yield from filter(len, buffered)
