"""Non-recursive suffix array construction by Lyndon grouping (Baier, CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix. It starts with one group per first byte and processes
groups in descending order: each member's previous smaller suffix has its prefix extended by the group's prefix, and
moves to a new group directly above its old one. The second phase emits the groups in ascending order, each sorted by
the suffixes that follow the shared prefix, whose ranks are final by then. Every suffix is processed once per phase,
and moves at most once per suffix that points to it.

The groups of a single text are too small to vectorise with numpy, so many independent texts (lanes) are processed in
lockstep: each step handles the highest remaining group of every lane. A group's id is the lowest rank that it covers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from payladder.llm.arrays import ranges, run_offsets


class _GroupingStep(NamedTuple):
    """The groups processed in one step, one per lane. Members whose prefixes are adjacent in the text form a chain."""

    members: np.ndarray
    groups: np.ndarray
    chain_offsets: np.ndarray
    chain_followers: np.ndarray


def build_suffix_arrays(data: np.ndarray, lane_offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as positions in ``data``. Suffixes stop at their lane's end.

    ``lane_offsets`` must delimit non-empty texts of at most one megabyte each.
    """
    size = len(data)
    radix = int(np.diff(lane_offsets).max(initial=0)) + 1
    rank = np.full(size + 1, -radix)
    for members, groups, chain_offsets, chain_followers in reversed(
        _build_lyndon_groups(data, lane_offsets)
    ):
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        index = np.arange(len(members))
        # The suffix after a chain is smaller than the group's prefix, so members with fewer prefix repeats sort first.
        repeat_counts = chain_offsets[1:].repeat(chain_lengths) - index
        follower_ranks = np.maximum(
            rank[chain_followers].repeat(chain_lengths) - groups, -radix
        )
        order = ((groups * radix + repeat_counts) * radix + follower_ranks).argsort(
            kind="stable"
        )
        bounds = run_offsets(groups)
        rank[members[order]] = (
            groups + index - bounds[:-1].repeat(bounds[1:] - bounds[:-1])
        )
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:size]] = np.arange(size)
    return suffix_array


def _build_lyndon_groups(
    data: np.ndarray, lane_offsets: np.ndarray
) -> list[_GroupingStep]:
    sentinel = len(data)
    # In this doubly linked list of unprocessed positions, a chain's neighbours are its previous and next smaller suffixes.
    prev_links = np.arange(-1, sentinel)
    next_links = np.arange(1, sentinel + 2)
    prev_links[lane_offsets[:-1]] = next_links[lane_offsets[1:] - 1] = sentinel
    grouping = _Grouping(data, lane_offsets)
    steps = []
    lower_bounds = lane_offsets[:-1]
    upper_bounds = lane_offsets[1:]
    while len(upper_bounds):
        top_groups = grouping.ending_at[upper_bounds]
        members, groups = grouping.members(top_groups)
        predecessors = prev_links[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        chain_offsets = is_boundary.nonzero()[0]
        prev_smaller = predecessors[chain_offsets[:-1]]
        next_smaller = next_links[members[chain_offsets[1:] - 1]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        steps.append(_GroupingStep(members, groups, chain_offsets, next_smaller))

        has_prev_smaller = prev_smaller != sentinel
        grouping.promote(
            prev_smaller[has_prev_smaller],
            (chain_offsets[1:] - chain_offsets[:-1])[has_prev_smaller],
        )
        is_active = top_groups > lower_bounds
        lower_bounds = lower_bounds[is_active]
        upper_bounds = top_groups[is_active]
    return steps


class _Grouping:
    """Suffix groups as rank ranges. Deletion is lazy: a moved position stays in its old group's list and is skipped."""

    def __init__(self, data: np.ndarray, lane_offsets: np.ndarray) -> None:
        size = len(data)
        self.ending_at, self._end, self._group, self._list_start, self._list_size = (
            np.empty((5, size + 1), np.int64)
        )
        self._lists = np.empty(2 * size, np.int64)
        self._used = 0

        bucket_keys = (
            np.arange(0, 256 * (len(lane_offsets) - 1), 256).repeat(
                np.diff(lane_offsets)
            )
            + data
        )
        sorted_keys = np.sort(bucket_keys << 32 | np.arange(size))
        bounds = run_offsets(sorted_keys >> 32)
        self._open(bounds[:-1], sorted_keys & 0xFFFFFFFF, bounds)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``groups`` in text order, and the group of each."""
        sizes = self._list_size[groups]
        positions = self._lists[ranges(self._list_start[groups], sizes)]
        groups = groups.repeat(sizes)
        is_member = self._group[positions] == groups
        return positions[is_member], groups[is_member]

    def promote(self, positions: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move positions with an extended prefix to the top of their groups. Longer ``chain_lengths`` rank higher."""
        keys = self._group[positions] << 32 | chain_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        bounds = run_offsets(keys)
        old_groups = keys[bounds[:-1]] >> 32
        splits = run_offsets(old_groups)
        old_groups = old_groups[splits[:-1]]
        moved_offsets = bounds[splits]
        new_ends = self._end[old_groups] - (moved_offsets[1:] - moved_offsets[:-1])
        self._end[old_groups] = new_ends
        is_nonempty = new_ends > old_groups
        self.ending_at[new_ends[is_nonempty]] = old_groups[is_nonempty]
        self._open(
            (new_ends - moved_offsets[:-1]).repeat(splits[1:] - splits[:-1])
            + bounds[:-1],
            positions[order],
            bounds,
        )

    def _open(
        self, groups: np.ndarray, positions: np.ndarray, bounds: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        self._end[groups] = ends = groups + sizes
        self.ending_at[ends] = groups
        self._group[positions] = groups.repeat(sizes)
        self._list_start[groups], self._list_size[groups] = (
            self._used + bounds[:-1],
            sizes,
        )
        self._lists[self._used : self._used + len(positions)] = positions
        self._used += len(positions)
