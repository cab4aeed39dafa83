"""Run-length grammars built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Block compression replaces each maximal run of one symbol with a rule X -> a^k. Pair compression partitions the symbols
into left and right sets, and replaces each adjacent left-right pair with a rule X -> ab. Identical rules get the same
symbol, and both steps depend only on adjacent symbols. Equal substrings are therefore parsed identically except at
their boundaries, and comparing two of them takes constant work on each of the O(log n) levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class GrammarLevel:
    """One compression step: the i-th symbol of the next level expands to ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    has_blocks: bool

    def agree(self, cursors: np.ndarray) -> np.ndarray:
        """Return whether the symbols match at each pair of positions in the (2, n) array `cursors`."""
        return self.symbols[cursors[0]] == self.symbols[cursors[1]]


@dataclass(frozen=True)
class Grammar:
    """The derivation of a sequence, stored level by level from its terminals up to the start symbol."""

    levels: Sequence[GrammarLevel]

    @classmethod
    def of(cls, terminals: np.ndarray) -> "Grammar":
        """Compress non-negative terminals. The random left/right partition affects the height but not query results."""
        symbols = terminals.astype(np.int64)
        levels = []
        rng = np.random.default_rng(0)
        next_symbol = symbols.max(initial=0) + 1
        has_blocks = True
        while len(symbols) > 1:
            if has_blocks:
                is_merged = symbols[:-1] == symbols[1:]
            else:
                multiplier, offset = rng.integers(-(2**63), 2**63, 2)
                is_left = symbols * multiplier + offset < 0
                is_merged = is_left[:-1] & ~is_left[1:]
            if is_merged.any():
                levels.append(
                    GrammarLevel(
                        symbols,
                        np.flatnonzero(np.concatenate([[True], ~is_merged, [True]])),
                        has_blocks,
                    )
                )
                symbols, next_symbol = _assign_rule_symbols(levels[-1], next_symbol)
            has_blocks = not has_blocks
        return cls(levels)

    def mirrored(self) -> "Grammar":
        """Return the grammar of the reversed sequence, for backward extension queries."""
        return Grammar(
            [
                GrammarLevel(
                    x.symbols[::-1], len(x.symbols) - x.bounds[::-1], x.has_blocks
                )
                for x in self.levels
            ]
        )

    def common_extension(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common extension of each pair of distinct positions. The last terminal must be unique."""
        return (
            _find_first_mismatch(self.levels, np.stack([positions, other_positions]))[0]
            - positions
        )


def _assign_rule_symbols(
    level: GrammarLevel, next_symbol: int
) -> tuple[np.ndarray, int]:
    """Return the symbols of the next level and the next unused symbol id. Unmerged symbols keep their ids."""
    starts = level.bounds[:-1]
    sizes = np.diff(level.bounds)
    parent_symbols = level.symbols[starts]
    rule_indices = np.flatnonzero(sizes > 1)
    second_operands = (
        sizes[rule_indices]
        if level.has_blocks
        else level.symbols[starts[rule_indices] + 1]
    )
    encoded_rules = pa.array(
        second_operands * next_symbol + parent_symbols[rule_indices]
    ).dictionary_encode()
    parent_symbols[rule_indices] = encoded_rules.indices.to_numpy() + next_symbol
    return parent_symbols, next_symbol + len(encoded_rules.dictionary)


def _find_first_mismatch(
    levels: Sequence[GrammarLevel], cursors: np.ndarray
) -> np.ndarray:
    """Advance each pair of cursors on the lowest level in lockstep until their symbols differ."""
    if not cursors.size:
        return cursors
    level = levels[0]
    active = np.flatnonzero(level.agree(cursors))
    positions = cursors[:, active]

    # Advance past partially consumed rules. If the symbols still match, both cursors are at the start of a rule.
    rule_indices = level.bounds.searchsorted(positions, "right") - 1
    is_mid_rule = (level.bounds[rule_indices] < positions).any(axis=0)
    positions += is_mid_rule * (level.bounds[rule_indices + 1] - positions).min(axis=0)
    still_matching = level.agree(positions)

    # Recurse one level up to skip equal rules. Two different rules share at most their first symbol or the shorter block.
    rule_indices = _find_first_mismatch(
        levels[1:], (rule_indices + is_mid_rule)[:, still_matching]
    )
    rule_starts = level.bounds[rule_indices]
    prefix_length = (
        (level.bounds[rule_indices + 1] - rule_starts).min(axis=0)
        if level.has_blocks
        else 1
    )
    positions[:, still_matching] = (
        rule_starts + level.agree(rule_starts) * prefix_length
    )
    cursors[:, active] = positions
    return cursors
