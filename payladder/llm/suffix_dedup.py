"""Exact substring deduplication with suffix arrays: remove byte strings that occur in an earlier document.

A suffix array over the whole corpus would not fit in memory, so the corpus is partitioned into many short texts
(lanes) such that equal strings always end up in the same lane:

1. Every window of ``length`` bytes is anchored by its minimizer (the substring with the smallest hash), so equal
   windows have equal anchors. A window whose anchor occurs in no other document cannot be a duplicate and is skipped.
2. Of all text chunks that contain an anchor, the one with the smallest hash determines the lane of its windows. The
   windows of a long duplicate are thus shuffled together as one passage, and identical passages are sorted only once.
3. Equal windows are adjacent in a lane's suffix array, and the earliest document among them owns the window.
4. Boilerplate skews a lane with passages that differ only at their edges. These are treated as documents and go
   through a second pass, with whole windows as anchors. A lane can then only contain parts of one short chunk.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns
from payladder.llm import arrays
from payladder.llm.blocks import (
    BLOCK_BYTES,
    KEY_OCCURRENCES_SCHEMA,
    Block,
    BlockedCorpus,
    SharedKeys,
)
from payladder.llm.corpus import write_checkpoint, compute_task_count
from payladder.llm.suffix_array import build_suffix_arrays
from payladder.llm.workers import map_tasks
from payladder.relational.joins import lookup_join

LANE_BYTES = 16 << 10

_HASH_BATCH_SIZE = 1 << 15
_PASSAGES_SCHEMA = (
    "block int, start bigint, seniority bigint, lane bigint, content binary"
)
_OWNED_RUNS_SCHEMA = "passage binary, low bigint, high bigint, owner bigint"
_PASSAGE_ID = "unhex(sha1(content))"


class _WindowConfig(NamedTuple):
    """Window, anchor and block sizes in bytes, and the number of windows per chunk (``stretch``)."""

    length: int
    anchor: int
    stretch: int
    block: int


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    lane_bytes: int = LANE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never span documents and are all found in the original input. Each
    input row produces one row, with ``text`` replaced by ``n_bytes``, ``kept`` (the remaining bytes, which can end
    mid-character) and ``removed`` (the maximal removed spans). These overwrite any columns of the same names.

    Null texts are treated as empty, and long texts are never truncated. Null ids sort last. Rows with equal ids,
    including duplicate rows, are not deduplicated against each other. Empty input produces an empty result.

    Lanes larger than ``lane_bytes`` are treated as skewed, and each task processes ``block_bytes`` of text. Neither
    setting affects the result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    grain = _WindowConfig(
        length, anchor=max(8, length // 16 * 8), stretch=512, block=block_bytes
    )
    result_df = _remove_duplicate_spans(docs, grain, lane_bytes)
    output_cols = ("n_bytes", "kept", "removed")
    return result_df.withColumn(
        "document", result_df["document"].dropFields(*output_cols)
    ).select("document.*", *output_cols)


def _remove_duplicate_spans(
    docs: DataFrame, grain: _WindowConfig, lane_bytes: int | None
) -> DataFrame:
    corpus = BlockedCorpus.of(docs, grain.block)
    shared_anchors = corpus.shared(
        corpus.apply(partial(_emit_anchor_keys, grain=grain), KEY_OCCURRENCES_SCHEMA)
    )
    passages = write_checkpoint(
        corpus.apply_with(
            shared_anchors,
            partial(_extract_shared_passages, grain=grain),
            _PASSAGES_SCHEMA,
        )
    )
    distinct_passages = passages.groupBy("lane", "content").agg(
        *named_columns(earliest="min(seniority)")
    )
    if lane_bytes is None:
        runs_df = write_checkpoint(
            _find_runs_by_suffix_sort(write_checkpoint(distinct_passages), grain)
        )
    else:
        runs_df = _find_owned_runs(
            write_checkpoint(distinct_passages), grain, lane_bytes
        )

    occurrences_df = passages.selectExpr(
        "block", "start", "seniority", f"{_PASSAGE_ID} AS passage"
    )
    duplicates_df = lookup_join(occurrences_df, runs_df, ["passage"], "inner").filter(
        "owner < seniority"
    )
    return corpus.cut(
        duplicates_df.selectExpr("block", "start + low AS start", "start + high AS end")
    )


def _find_anchors(
    block: Block, grain: _WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run of windows that share an anchor, as a half-open range of window starts and the anchor's key."""
    length, anchor_bytes = grain.length, grain.anchor
    change_points = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for start in range(0, len(block.data) - length + 1, _HASH_BATCH_SIZE):
        word_hashes = (
            arrays.uint64_windows(
                block.data[start : start + _HASH_BATCH_SIZE + length - 1]
            )
            * arrays.HASH_MULTIPLIER
        )
        word_hashes ^= word_hashes >> 29
        hashes = np.zeros(len(word_hashes) - anchor_bytes + 1, np.uint64)
        for offset in _covering_offsets(anchor_bytes):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= arrays.HASH_MULTIPLIER
        minimizers = arrays.sliding_min(hashes, length - anchor_bytes + 1)[
            : len(word_hashes) - length + 1
        ]
        run_starts = arrays.run_offsets(minimizers)[:-1]
        change_points.append(run_starts + start)
        keys.append(minimizers[run_starts])
    change_points = np.concatenate(change_points)
    starts, ends = arrays.find_window_runs(change_points, block.offsets, length)
    return (
        starts,
        ends,
        arrays.mix(
            np.concatenate(keys)[arrays.find_segment_indices(change_points, starts)]
        ),
    )


def _covering_offsets(width: int) -> tuple[int, ...]:
    """Return the offsets of the 8-byte reads needed to cover ``width`` bytes."""
    return (*range(0, width - 8, 8), width - 8)


def _emit_anchor_keys(block: Block, grain: _WindowConfig) -> pa.Table:
    starts, _, keys = _find_anchors(block, grain)
    doc_indices = arrays.find_segment_indices(block.offsets, starts)
    chunk_ids = (
        block.rows["text_hash"].to_numpy()[doc_indices]
        + (starts - block.offsets[doc_indices]) // grain.stretch
    )
    return block.mention(keys, doc_indices, chunk_ids)


def _extract_shared_passages(
    block: Block, replies: pa.Table, grain: _WindowConfig
) -> pa.Table:
    starts, ends, keys = _find_anchors(block, grain)
    matched, lanes = SharedKeys(replies).find(keys)
    starts, ends = starts[matched], ends[matched]
    cumulative_gaps = starts - arrays.sizes_to_offsets(ends - starts)[:-1]
    run_bounds = arrays.run_offsets(lanes, cumulative_gaps)
    starts = starts[run_bounds[:-1]]
    lanes = lanes[run_bounds[:-1]]
    return block.table(
        start=starts,
        seniority=block.seniority[arrays.find_segment_indices(block.offsets, starts)],
        lane=lanes,
        content=arrays.extract_spans(
            block.data, starts, ends[run_bounds[1:] - 1] + grain.length - 1
        ),
    )


def _find_owned_runs(
    passages: DataFrame, grain: _WindowConfig, lane_bytes: int
) -> DataFrame:
    """Return each passage's byte ranges to remove from every document that sorts after the range's ``owner``."""
    lane_sizes = passages.groupBy("lane").agg(
        *named_columns(size="sum(octet_length(content))")
    )
    skewed_lanes = write_checkpoint(
        lane_sizes.filter(f"size > {lane_bytes:d}").select("lane")
    )
    runs_df = write_checkpoint(
        _find_runs_by_suffix_sort(
            lookup_join(passages, skewed_lanes, ["lane"], "anti"), grain
        )
    )
    if skewed_lanes.isEmpty():
        return runs_df

    skewed_passages = lookup_join(passages, skewed_lanes, ["lane"], "semi")
    docs = skewed_passages.selectExpr(
        "earliest AS doc_id", f"{_PASSAGE_ID} AS passage", "content AS text"
    )
    full_span = "struct(0L AS low, n_bytes AS high, document.doc_id AS owner)"
    removed_spans = "transform(removed, run -> struct(run.start AS low, run.end AS high, document.doc_id - 1 AS owner))"
    # Use smaller blocks in the second pass, because every byte starts an anchor.
    deduplicated_df = _remove_duplicate_spans(
        docs,
        grain._replace(anchor=grain.length, stretch=32, block=grain.block // 5),
        None,
    )
    return runs_df.unionByName(
        write_checkpoint(
            deduplicated_df.selectExpr(
                "document.passage",
                f"inline(array_append({removed_spans}, {full_span}))",
            )
        )
    )


def _find_runs_by_suffix_sort(passages: DataFrame, grain: _WindowConfig) -> DataFrame:
    total_bytes = passages.selectExpr("sum(octet_length(content))").first()[0]
    num_tasks = compute_task_count(passages.sparkSession, total_bytes, grain.block // 4)
    assigned_df = with_columns(
        passages,
        passage=_PASSAGE_ID,
        task=f"CAST(pmod(xxhash64(lane), {num_tasks}) AS INT)",
    )
    return map_tasks(
        [assigned_df],
        "task",
        num_tasks,
        partial(_suffix_sort_lanes, length=grain.length),
        _OWNED_RUNS_SCHEMA,
    )


def _suffix_sort_lanes(passages: pa.Table, length: int) -> pa.Table:
    passages = passages.sort_by("lane")
    data, offsets = arrays.byte_view(passages["content"])
    window_counts = np.diff(offsets) - length + 1
    window_starts = arrays.ranges(offsets[:-1], window_counts)
    passage_indices = np.full(len(data), -1)
    passage_indices[window_starts] = np.arange(len(window_counts)).repeat(window_counts)

    suffix_array = build_suffix_arrays(
        data, offsets[arrays.run_offsets(passages["lane"].to_numpy())]
    )
    suffix_array = suffix_array[passage_indices[suffix_array] >= 0]
    uint64_view = arrays.uint64_windows(data)
    differs_from_prev = np.zeros(len(suffix_array), bool)
    for offset in _covering_offsets(length):
        words = uint64_view[suffix_array + offset]
        differs_from_prev[1:] |= words[1:] != words[:-1]
    group_bounds = arrays.run_offsets(differs_from_prev.cumsum())
    earliest = passages["earliest"].to_numpy()[passage_indices[suffix_array]]
    owners = np.empty(len(data), np.int64)
    owners[suffix_array] = np.minimum.reduceat(earliest, group_bounds[:-1]).repeat(
        np.diff(group_bounds)
    )

    run_bounds = arrays.run_offsets(
        passage_indices[window_starts], owners[window_starts]
    )
    first_windows = window_starts[run_bounds[:-1]]
    last_windows = window_starts[run_bounds[1:] - 1]
    passage_starts = offsets[passage_indices[first_windows]]
    return pa.table(
        {
            "passage": passages["passage"].take(passage_indices[first_windows]),
            "low": first_windows - passage_starts,
            "high": last_windows + length - passage_starts,
            "owner": owners[first_windows],
        }
    )
