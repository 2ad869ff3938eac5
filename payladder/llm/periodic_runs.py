"""Detect and collapse periodic runs in text: spans in which a sequence of words repeats consecutively.

A run with period q and at least 2q words contains q consecutive words that each equal the word q positions later.
Sampling every q-th word for each q therefore finds every run, using n/1 + n/2 + ... comparisons for n words. Each
match is then extended in both directions with exact longest common extension queries on the ``recompression`` grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payladder.functions.expressions import with_columns
from payladder.llm import arrays
from payladder.llm.corpus import TEXT
from payladder.llm.recompression import Grammar
from payladder.llm.workers import Batches, map_batches

_BATCH_BYTES = 1 << 20
_COMPARISONS_PER_BATCH = 1 << 20
_RUN_TYPE = "struct<start bigint, length bigint, period bigint>"
_COLLAPSED_SCHEMA = (
    f"doc_id bigint, n_words bigint, runs array<{_RUN_TYPE}>, text binary"
)


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``text`` with each run collapsed to one period, per input row.

    A run has a ``start`` (zero-based word index), a minimal ``period``, and a maximal ``length`` of at least two
    periods and at least ``min_words``. Runs may overlap or nest, and are sorted by start and then period. A word is
    dropped if it falls after the first period of any run; the remaining words are joined by single spaces.

    Null, empty and blank texts have no runs and produce empty text. Texts are never truncated, and there is no limit
    on the period. Rows are processed independently, so null ids and duplicate rows are allowed. Other columns are
    ignored. Empty input produces an empty result. No shuffle is required.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"CAST({TEXT} AS BINARY) AS text"
    )
    collapsed = map_batches(
        texts, partial(_collapse_batches, min_words=min_words), _COLLAPSED_SCHEMA
    )
    return with_columns(collapsed, text="CAST(text AS STRING)")


def find_runs(words: np.ndarray, offsets: np.ndarray, min_words: int) -> np.ndarray:
    """Return the starts, ends and periods of all runs in the concatenated texts, sorted by start and then period."""
    forward_grammar = Grammar.of(words)
    reverse_grammar = forward_grammar.mirrored()
    run_batches = [np.zeros((3, 0), np.int64)]
    for position, period in _grid_matches(words, offsets, min_words):
        text_index, step = arrays.find_segment_indices(offsets, position), _grid_step(
            period, min_words
        )
        left_extension = reverse_grammar.extensions(
            len(words) - position, len(words) - position - period
        )
        start = np.maximum(position - left_extension, offsets[text_index])
        # Keep only the first grid point of each run to avoid duplicates.
        position, period, text_index, start = (
            column[position - start < step]
            for column in (position, period, text_index, start)
        )
        end = np.minimum(
            position + period + forward_grammar.extensions(position, position + period),
            offsets[text_index + 1],
        )
        run_batches.append(
            np.stack([start, end, period])[
                :, end - start >= np.maximum(2 * period, min_words)
            ]
        )
    # Multiples of a run's period yield the same start and end, so deduplicate, keeping the smallest period.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, arrays.run_offsets(runs[0], runs[1])[:-1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _grid_step(period: np.ndarray, min_words: int) -> np.ndarray:
    """Return the minimum number of consecutive words in a run that equal the word one ``period`` later."""
    return np.maximum(period, min_words - period)


def _grid_matches(
    words: np.ndarray, offsets: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (positions, periods) for grid points whose word recurs a period later in the same text."""
    word_counts = np.diff(offsets)
    periods = arrays.ranges(np.ones_like(word_counts), word_counts // 2)
    steps = _grid_step(periods, min_words)
    origins = offsets[:-1].repeat(word_counts // 2) - 1
    point_counts = (word_counts.repeat(word_counts // 2) - periods) // steps
    for batch_slice in arrays.slice_by_size(point_counts, _COMPARISONS_PER_BATCH):
        batch_counts = point_counts[batch_slice]
        period = periods[batch_slice].repeat(batch_counts)
        position = origins[batch_slice].repeat(batch_counts) + steps[
            batch_slice
        ].repeat(batch_counts) * arrays.ranges(np.ones_like(batch_counts), batch_counts)
        matches = np.flatnonzero(words[position] == words[position + period])
        yield position[matches], period[matches]


def _collapse_batches(batches: Batches, min_words: int) -> Batches:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        words, offsets = _words(batch["text"])
        starts, ends, periods = find_runs(
            words.dictionary_encode().indices.to_numpy(), offsets, min_words
        )
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(words) + 1)
            for bounds in (starts + periods, ends)
        )
        keep_mask = (start_counts - end_counts).cumsum()[:-1] == 0
        relative_starts = starts - offsets[arrays.find_segment_indices(offsets, starts)]
        runs = pa.StructArray.from_arrays(
            [relative_starts, ends - starts, periods], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": arrays.list_array(runs, starts.searchsorted(offsets)),
                "text": pc.binary_join(
                    arrays.list_array(
                        words.filter(keep_mask),
                        arrays.sizes_to_offsets(keep_mask)[offsets],
                    ),
                    b" ",
                ),
            }
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on whitespace, returning a flat array of words and each text's offset into it."""
    data, offsets = arrays.byte_view(texts)
    non_whitespace = ~arrays.is_whitespace(data)
    starts, ends = arrays.token_bounds(non_whitespace, offsets)
    return arrays.binary_array(
        data[non_whitespace], arrays.sizes_to_offsets(ends - starts)
    ), starts.searchsorted(offsets)
