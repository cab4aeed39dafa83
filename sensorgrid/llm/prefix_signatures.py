"""Prefix filter signatures for set similarity joins: token combinations from extended prefixes (Wang et al., 2016).

Tokens are sorted by ascending frequency. A rare token is a signature by itself. Frequent tokens are hash-partitioned
into groups, and form signatures only in pairs (triples for the most frequent) within their group. A token *counts* if
it completes at least one signature, so removing one token from a prefix lowers the count by at most one.

For a set of n tokens, at most n - ceil(t n) are missing from any match with similarity t. Its prefix is extended until
that many tokens count, plus a *quorum* (the minimum signature overlap). Given two matching sets, take the one whose
prefix ends first in the token order: the tokens of that prefix that the other set contains are also in the other's
prefix, and their count still reaches the quorum. The two sets therefore share at least a quorum of signatures.

The group count and quorum grow with the *level* of a set, the base-2 logarithm of its size. A set emits signatures at
its own level and at those of its smallest possible matches. Frequencies only affect performance: any token order gives
the same matches.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit, log2

from sensorgrid.llm.words import mix64

# A token's rank is 4 * log2(frequency), so these correspond to frequencies of 4 and 256.
_PAIR_RANK = 8
_TRIPLE_RANK = 32

# The low bits of a signature encode its level and whether it is made of frequent tokens.
_NUM_LEVELS = 32
_FREQUENT_FLAG = 32
_FLAG_BITS = 6


def frequency_rank(frequency: Column) -> Column:
    """Quantize a positive frequency to a one-byte rank on a log scale."""
    return least(floor(4 * log2(frequency) + 1e-9), lit(127)).cast("byte")


def is_frequent(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are too frequent to be signatures by themselves."""
    return ranks >= _PAIR_RANK


def signature_level(signature: Column) -> Column:
    """Extract the level at which a signature was generated."""
    return signature.bitwiseAND(_NUM_LEVELS - 1).cast("int")


def has_frequent_tokens(signature: Column) -> Column:
    """Check whether a signature is made of frequent tokens, and so may be a hot key."""
    return signature.bitwiseAND(_FREQUENT_FLAG) != 0


@dataclass(frozen=True)
class PrefixScheme:
    """The signature scheme for one similarity threshold, with the quorum and group count at each level."""

    threshold: Fraction
    quorums: list[int]
    groups: list[int]

    @classmethod
    def of(cls, threshold: Fraction) -> "PrefixScheme":
        """Build a scheme with two or three prefix tokens per group, which keeps the number of combinations small."""
        quorums, group_counts = [], []
        for level in range(_NUM_LEVELS):
            min_overlap = math.ceil(threshold * 2**level)
            max_missing = 2**level - min_overlap
            quorums.append(1 + min(max_missing, min_overlap - 1) // 2)
            # In each group, one pair token and two triple tokens do not count. Small sets have too few tokens for that.
            max_groups = (min_overlap - quorums[-1]) // 3
            group_counts.append(
                min(max_groups, 1 + 3 * max_missing // 2)
                if 2 * max_groups >= max_missing
                else 0
            )
        return cls(threshold, quorums, group_counts)

    def quorum(self, level: Column) -> Column:
        """Return the minimum number of signatures that two matching sets share at the smaller set's `level`."""
        return lit(self.quorums)[level]

    def sign(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Compute the signatures of a set, given its tokens in ascending order and their frequency ranks."""
        size = len(tokens)
        if not size:
            return tokens
        order = ranks.argsort(kind="stable")
        tokens, ranks = tokens[order], ranks[order]
        n_rare = int(ranks.searchsorted(_PAIR_RANK))
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        signatures = []
        for level in range(min_overlap.bit_length() - 1, size.bit_length()):
            n_required = size - min_overlap + self.quorums[level]
            signatures.append(tokens[: min(n_required, n_rare)] << _FLAG_BITS | level)
            if n_required > n_rare:
                combined = self._combine(
                    tokens[n_rare:],
                    ranks[n_rare:],
                    self.groups[level],
                    n_required - n_rare,
                )
                signatures.append(
                    mix64(combined) << _FLAG_BITS | _FREQUENT_FLAG | level
                )
        return np.concatenate(signatures)

    @staticmethod
    def _combine(
        tokens: np.ndarray, ranks: np.ndarray, n_groups: int, n_required: int
    ) -> np.ndarray:
        """Extend the prefix over frequent tokens until `n_required` of them count, and return each combination's sum.

        If `n_groups` is 0, each token is a signature by itself.
        """
        groups, sums = defaultdict(list), []
        for token, rank in zip(tokens.tolist(), ranks.tolist()):
            n_others = 0 if not n_groups else 1 if rank < _TRIPLE_RANK else 2
            group_tokens = groups[n_others, token % max(n_groups, 1)]
            sums += [
                (token + sum(others)) % 2**64
                for others in combinations(group_tokens, n_others)
            ]
            n_required -= len(group_tokens) >= n_others
            if not n_required:
                break
            if n_others:
                group_tokens.append(token)
        return np.array(sums, np.uint64)
