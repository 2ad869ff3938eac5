"""Run-length grammars built by recompression (Jeż, JACM 2016), with longest common extension queries (I, CPM 2017).

Two steps alternate until one symbol remains. Block compression replaces every maximal run ``a a ... a`` with a symbol
for ``a^k``. Pair compression partitions the alphabet into a left and a right class, and replaces every adjacent
left-right pair with a new symbol. Both steps depend only on adjacent symbols, so equal substrings are parsed identically
except for one rule at either end of each level. An extension query of any length therefore takes two steps per level.

Rule symbols are assigned by sorting, not by hashing. The partition is random, which only affects the number of levels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from payladder.llm import arrays


class Level(NamedTuple):
    """One level of the derivation: symbol ``k`` of the next level expands to ``symbols[bounds[k]:bounds[k + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    of_blocks: bool

    def mirrored(self) -> Level:
        return Level(
            self.symbols[::-1], len(self.symbols) - self.bounds[::-1], self.of_blocks
        )

    def agree(self, cursors: np.ndarray) -> np.ndarray:
        return self.symbols[cursors[0]] == self.symbols[cursors[1]]

    def parents(self, cursors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next-level positions of both rows of ``cursors``, and a mask of pairs with both at a rule start."""
        parent_cursors = arrays.find_segment_indices(self.bounds, cursors).astype(
            self.bounds.dtype
        )
        return parent_cursors, (self.bounds[parent_cursors] == cursors).all(axis=0)

    def stride(self, cursors: np.ndarray) -> np.ndarray | int:
        """Return the guaranteed match length for cursors on equal symbols: up to the nearer block end, or 1 for pairs."""
        return (
            (
                self.bounds[arrays.find_segment_indices(self.bounds, cursors) + 1]
                - cursors
            ).min(axis=0)
            if self.of_blocks
            else 1
        )


@dataclass(frozen=True)
class Grammar:
    """The level-by-level derivation of a sequence of ``size`` symbols enclosed by two unique sentinels."""

    levels: list[Level]
    size: int

    @classmethod
    def of(cls, sequence: np.ndarray, seed: int = 0) -> Grammar:
        """Build the grammar for a ``sequence`` of small non-negative integers, such as dictionary codes."""
        rng = np.random.default_rng(seed)
        symbols = np.concatenate([[0], sequence + 2, [1]]).astype(np.int32)
        levels = []
        next_symbol = int(symbols.max()) + 1
        is_block_step = True
        while len(symbols) > 1:
            bounds = (
                arrays.run_offsets(symbols)
                if is_block_step
                else _find_pair_bounds(symbols, rng)
            ).astype(np.int32)
            if len(bounds) <= len(symbols):
                levels.append(Level(symbols, bounds, is_block_step))
                symbols, next_symbol = _assign_rule_symbols(levels[-1], next_symbol)
            is_block_step = not is_block_step
        return cls(levels, len(sequence))

    def mirrored(self) -> Grammar:
        """Return the grammar of the reversed sequence, for backward extension queries."""
        return Grammar([level.mirrored() for level in self.levels], self.size)

    def extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions from 0 to ``size``."""
        cursors = np.stack([first, second]).astype(np.int32) + 1
        stack = []
        # Bottom-up: advance matching cursors to the end of their rules, and move up while both reach a rule boundary.
        for level in self.levels:
            matching = np.flatnonzero(level.agree(cursors))
            if not len(matching):
                break
            unaligned = matching[~level.parents(cursors[:, matching])[1]]
            cursors[:, unaligned] += level.stride(cursors[:, unaligned])
            parent_cursors, is_aligned = level.parents(cursors[:, matching])
            stack.append((level, cursors, matching[is_aligned]))
            cursors = parent_cursors[:, is_aligned]
        # Top-down: the cursors are on different symbols, whose expansions can share only their first symbol or block.
        for level, level_cursors, promoted in reversed(stack):
            child_cursors = level.bounds[cursors]
            matching = level.agree(child_cursors)
            child_cursors[:, matching] += level.stride(child_cursors[:, matching])
            level_cursors[:, promoted] = child_cursors
            cursors = level_cursors
        return cursors[0] - 1 - first


def _find_pair_bounds(symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    multiplier, increment = rng.integers(-(2**63), 2**63, 2)
    is_left = symbols * multiplier + increment < 0
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = is_left[1:] | ~is_left[:-1]
    return np.flatnonzero(is_boundary)


def _assign_rule_symbols(level: Level, next_symbol: int) -> tuple[np.ndarray, int]:
    """Return the next level's symbols, with one new symbol per distinct rule, and the next unused symbol."""
    symbols = level.symbols[level.bounds[:-1]]
    sizes = np.diff(level.bounds)
    compressed = np.flatnonzero(sizes > 1)
    secondary_keys = (
        sizes[compressed]
        if level.of_blocks
        else level.symbols[level.bounds[compressed] + 1]
    )
    rules, rule_ids = np.unique(
        symbols[compressed].astype(np.int64) << 32 | secondary_keys, return_inverse=True
    )
    symbols[compressed] = next_symbol + rule_ids
    return symbols, next_symbol + len(rules)
