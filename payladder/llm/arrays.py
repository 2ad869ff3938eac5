"""Vectorised helpers that operate on a task's texts, concatenated into a single byte array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return offsets.searchsorted(positions, "right") - 1


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size, excluding the last item, is at most ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the bytes of each span. Spans may overlap."""
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([content[start:end] for start, end in spans], pa.binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_view(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of ``lists``, which must not contain null lists."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    windows = uint64_windows(data)
    sizes = ends - starts
    hashes = (windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    ) * HASH_MULTIPLIER
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    tail_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tails = windows[starts[long_spans].repeat(tail_counts) + tail_offsets]
    tails &= _LOW_BYTE_MASKS[
        np.minimum(sizes[long_spans].repeat(tail_counts) - tail_offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        mix(tails + tail_offsets.astype(np.uint64) * HASH_MULTIPLIER),
        sizes_to_offsets(tail_counts)[:-1],
    )
    return mix(hashes)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a rolling hash of the ``length`` values starting at each position, zero-padded past the end."""
    prefix_sums = np.zeros(len(hashes) + length, np.uint64)
    prefix_sums[1 : len(hashes) + 1] = (
        hashes * np.full(len(hashes), HASH_MULTIPLIER).cumprod()
    )
    prefix_sums = prefix_sums.cumsum()
    return mix(
        (prefix_sums[length:] - prefix_sums[:-length])
        * np.full(len(hashes), _HASH_MULTIPLIER_INVERSE).cumprod()
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each position. Windows are truncated at the end."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def find_window_runs(
    breakpoints: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (start, end) runs of positions where a window of ``width`` fits in one segment, split at ``breakpoints``."""
    limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = sorted_unique(breakpoints, offsets, limits)
    window_fits = (
        boundaries[:-1] < limits[find_segment_indices(offsets, boundaries[:-1])]
    )
    return boundaries[:-1][window_fits], boundaries[1:][window_fits]


def sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[run_offsets(values)[:-1]]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def token_bounds(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of same-class bytes within a text. Bytes of class zero are skipped."""
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    token_indices = byte_classes[boundaries[:-1]].nonzero()[0]
    return boundaries[token_indices], boundaries[token_indices + 1]
