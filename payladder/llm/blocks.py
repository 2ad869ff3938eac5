"""Partition documents into blocks of a few megabytes, for operators that scan every position of every text.

These operators emit several keys per line of text. Shuffling one row per key would move many times the size of
the corpus, so each block pre-aggregates its keys and packs them into a few rows of arrays. Even a hot key is sent
at most once per block. Rows within a block are sorted deterministically, so (block, byte offset) is an address
that stays valid across task retries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from payladder.functions.expressions import named_columns
from payladder.llm import arrays
from payladder.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_ORDER,
    TEXT,
    TEXT_HASH,
    write_checkpoint,
    compute_task_count,
)
from payladder.llm.routing import ENVELOPE_SCHEMA, BlockRouter, get_addresses, opened
from payladder.llm.workers import map_tasks
from payladder.relational.grouping import first_per_group, union_by_name
from payladder.relational.joins import lookup_join

BLOCK_BYTES = 8 << 20
KEY_OCCURRENCES_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, keys array<bigint>, marks array<bigint>, shared array<boolean>"
)
SPANS_SCHEMA = "block int, start bigint, end bigint"

Runs = tuple[np.ndarray, np.ndarray]
DocumentMetric = Callable[["Block", pa.Table], np.ndarray]

_REPLIES_SCHEMA = f"{ENVELOPE_SCHEMA}, keys array<bigint>, marks array<bigint>"
_SPAN_REMOVAL_SCHEMA = (
    "n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
)
_KEY_FILTER_BITS = 22


class Block:
    """The documents of one block, sorted by ``DOCUMENT_KEY``, with their texts concatenated in ``data``."""

    def __init__(self, rows: pa.Table, count: int, routes: BlockRouter) -> None:
        self.rows = rows.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        self.data, self.offsets = arrays.byte_view(self.rows["text"])
        self.seniority = self.rows["seniority"].to_numpy()
        self._count, self._routes = count, routes

    def table(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Build a result table from ``columns``, with this block's id as the first column."""
        result = pa.table(columns)
        return result.add_column(
            0, "block", pa.repeat(self.rows["block"][0], len(result))
        )

    def mention(
        self, keys: np.ndarray, owner_ids: np.ndarray, marks: np.ndarray | None = None
    ) -> pa.Table:
        """Pre-aggregate ``keys``, which must be uniformly distributed hashes, into ``KEY_OCCURRENCES_SCHEMA`` rows.

        ``owner_ids`` identifies the owner of each occurrence, such as its document.
        """
        order = keys.argsort()
        keys, marks = keys[order], (
            np.zeros(len(keys), np.int64) if marks is None else marks[order]
        )
        key_offsets = arrays.run_offsets(keys)
        is_shared = (
            np.diff(
                arrays.run_offsets(keys, owner_ids[order]).searchsorted(key_offsets)
            )
            > 1
        )
        keys = keys[key_offsets[:-1]]
        marks = np.minimum.reduceat(marks, key_offsets[:-1])
        reducer_ids = (((keys >> 32) * np.uint64(self._count)) >> 32).astype(np.int32)
        sender_id = self.rows["block"][0].as_py()
        return self._routes.post(
            sender_id,
            reducer_ids,
            keys=keys.view(np.int64),
            marks=marks,
            shared=is_shared,
        )

    def runs(self, spans: pa.Table) -> Runs:
        """Merge overlapping or adjacent ``SPANS_SCHEMA`` spans into runs that never cross a document boundary."""
        starts = np.sort(spans["start"].to_numpy())
        ends = np.sort(spans["end"].to_numpy())
        doc_indices = arrays.find_segment_indices(self.offsets, starts)
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return starts[is_run_start], ends[np.roll(is_run_start, -1)]


class SharedKeys:
    """An index of the keys in one block that have two or more owners across the corpus."""

    def __init__(self, replies: pa.Table) -> None:
        keys = opened(replies, "keys")
        marks = opened(replies, "marks")
        order = keys.argsort()
        self._keys = keys[order]
        self._marks = marks[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the shared ``keys``, and the minimum mark of each across all its owners."""
        # Most keys are not shared, and a filter on the leading bits rules them out faster than a binary search.
        prefix_filter = np.zeros(1 << _KEY_FILTER_BITS, bool)
        prefix_filter[self._keys >> (64 - _KEY_FILTER_BITS)] = True
        candidate_indices = np.flatnonzero(
            prefix_filter[keys.view(np.int64) >> (64 - _KEY_FILTER_BITS)]
        )
        candidate_keys = keys[candidate_indices].view(np.int64)
        positions = np.minimum(
            self._keys.searchsorted(candidate_keys), len(self._keys) - 1
        )
        is_match = self._keys[positions] == candidate_keys
        return candidate_indices[is_match], self._marks[positions[is_match]]


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus partitioned into ``count`` blocks. All passes within one Spark action reuse one shuffle of the texts.

    When duplicate rows (same id and text) would skew a block, only one representative is processed. ``floods``
    holds these hot document keys, and ``copies`` holds their rows, which bypass the blocks and are joined to the
    result afterwards.
    """

    rows: DataFrame
    count: int
    floods: DataFrame | None = None
    copies: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        df = docs.selectExpr(
            f"{DOCUMENT_ORDER} AS seniority",
            f"{TEXT_HASH} AS text_hash",
            f"CAST({TEXT} AS BINARY) AS text",
            "struct(* EXCEPT (text)) AS document",
        )
        sizes_df = df.groupBy(*DOCUMENT_KEY).agg(
            *named_columns(size="max(octet_length(text)) + 64L", copies="count(*)")
        )
        is_hot_key = f"(copies - 1) * size > {block_bytes // 4:d}"
        total_bytes, has_hot_keys = sizes_df.selectExpr(
            f"sum(IF({is_hot_key}, 1, copies) * size)", f"bool_or({is_hot_key})"
        ).first()
        num_blocks = compute_task_count(docs.sparkSession, total_bytes, block_bytes)
        df = df.selectExpr(
            f"CAST(pmod(xxhash64(seniority, text_hash), {num_blocks}) AS INT) AS block",
            "*",
        )
        if not has_hot_keys:
            return cls(df, num_blocks)
        hot_keys_df = write_checkpoint(
            sizes_df.filter(is_hot_key).select(*DOCUMENT_KEY)
        )
        regular_df, duplicates_df = (
            lookup_join(df, hot_keys_df, DOCUMENT_KEY, how) for how in ("anti", "semi")
        )
        return cls(
            union_by_name(
                [
                    regular_df,
                    write_checkpoint(
                        first_per_group(duplicates_df, DOCUMENT_KEY, "block")
                    ),
                ]
            ),
            num_blocks,
            hot_keys_df,
            duplicates_df,
        )

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        make_block = self._opener
        return map_tasks(
            [self.rows],
            "block",
            self.count,
            lambda rows: func(make_block(rows)),
            schema,
        )

    def apply_with(
        self,
        notes: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the corpus with ``notes`` on the ``block`` column and call ``func`` with each block and its notes."""
        make_block = self._opener
        return map_tasks(
            [self.rows, notes],
            "block",
            self.count,
            lambda rows, block_notes: func(make_block(rows), block_notes),
            schema,
        )

    def shared(self, mentions: DataFrame) -> DataFrame:
        """Return each block's shared keys with their minimum marks, as input for ``SharedKeys``."""
        router = BlockRouter.between(self.count)
        replies = map_tasks(
            [router.deliver(mentions)],
            "block",
            self.count,
            partial(_build_shared_key_replies, router),
            _REPLIES_SCHEMA,
        )
        return router.deliver(replies).select("block", "keys", "marks")

    def cut(
        self,
        notes: DataFrame,
        runs: Callable[[Block, pa.Table], Runs] = Block.runs,
        **figures: DocumentMetric,
    ) -> DataFrame:
        """Remove the byte ranges that ``runs`` computes from each block's ``notes``.

        By default, ``notes`` follows ``SPANS_SCHEMA`` and its spans may overlap.

        Returns one row per document, with its non-text columns in ``document``, its original size in ``n_bytes``,
        the remaining bytes in ``kept``, and the merged ranges in ``removed``, as offsets into its own text. Each
        metric in ``figures`` adds one integer column.
        """
        result_fields = StructType.fromDDL(
            ", ".join([_SPAN_REMOVAL_SCHEMA, *(f"{name} bigint" for name in figures)])
        )
        schema = StructType(
            [*self.rows.select(*DOCUMENT_KEY, "document").schema, *result_fields]
        )
        result_df = self.apply_with(
            notes, partial(_cut, runs=runs, figures=figures), schema
        )
        if self.floods is not None:
            result_df = write_checkpoint(result_df)
            regular_df, representatives_df = (
                lookup_join(result_df, self.floods, DOCUMENT_KEY, how)
                for how in ("anti", "semi")
            )
            duplicates_df = self.copies.select(*DOCUMENT_KEY, "document")
            result_df = union_by_name(
                [
                    regular_df,
                    lookup_join(
                        duplicates_df,
                        write_checkpoint(representatives_df.drop("document")),
                        DOCUMENT_KEY,
                    ),
                ]
            )
        return result_df.drop(*DOCUMENT_KEY)

    @property
    def _opener(self) -> Callable[[pa.Table], Block]:
        return partial(Block, count=self.count, routes=BlockRouter.between(self.count))


def _build_shared_key_replies(routes: BlockRouter, mentions: pa.Table) -> pa.Table:
    keys, marks, is_shared = (
        opened(mentions, column) for column in ("keys", "marks", "shared")
    )
    order = keys.argsort()
    key_offsets = arrays.run_offsets(keys[order])
    min_marks = np.empty_like(marks)
    key_counts = np.diff(key_offsets)
    min_marks[order] = np.minimum.reduceat(marks[order], key_offsets[:-1]).repeat(
        key_counts
    )
    is_shared[order] |= (key_counts > 1).repeat(key_counts)
    reducer_id = mentions["block"][0].as_py()
    sender_ids = get_addresses(mentions, "senders")
    return routes.post(
        reducer_id,
        sender_ids[is_shared],
        keys=keys[is_shared],
        marks=min_marks[is_shared],
    )


def _cut(
    block: Block,
    notes: pa.Table,
    runs: Callable[..., Runs],
    figures: dict[str, DocumentMetric],
) -> pa.Table:
    starts, ends = runs(block, notes)
    doc_indices = arrays.find_segment_indices(block.offsets, starts)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    kept_bytes = block.data[
        (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    ]
    first_run_indices = doc_indices.searchsorted(np.arange(len(block.offsets)))
    doc_starts = block.offsets[doc_indices]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            **{name: block.rows[name] for name in (*DOCUMENT_KEY, "document")},
            "n_bytes": np.diff(block.offsets),
            "kept": arrays.binary_array(
                kept_bytes,
                block.offsets
                - arrays.sizes_to_offsets(ends - starts)[first_run_indices],
            ),
            "removed": arrays.list_array(removed_spans, first_run_indices),
            **{name: metric(block, notes) for name, metric in figures.items()},
        }
    )
