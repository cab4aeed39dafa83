"""Parity bitmaps for pruning dissimilar pairs of shingle sets without reading their texts.

Every shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
symmetric difference.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, expm1, get, transform

from sensorgrid.llm.words import to_list_array

_BITMAP_WORDS = 16
PARITY_BITS = 64 * _BITMAP_WORDS


def build_parity_bitmaps(sizes: np.ndarray, shingles: np.ndarray) -> pa.ListArray:
    """Build each set's bitmap as a list of longs, given the set sizes and their concatenated shingles."""
    words = np.zeros(len(sizes) * _BITMAP_WORDS, np.uint64)
    word_idx = np.repeat(np.arange(0, len(words), _BITMAP_WORDS), sizes) + (
        shingles % _BITMAP_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << (shingles >> 58))
    return to_list_array(np.full(len(sizes), _BITMAP_WORDS), words.view(np.int64))


def unpack_bitmap_words(bitmap_col: str) -> list[Column]:
    """Split a bitmap column into one column per 64-bit word."""
    return [get(bitmap_col, word_idx) for word_idx in range(_BITMAP_WORDS)]


def hamming_distance(
    left_words: Iterable[Column], right_words: Iterable[Column]
) -> Column:
    """Count the bits in which two bitmaps differ."""
    return sum(
        bit_count(left.bitwiseXOR(right))
        for left, right in zip(left_words, right_words, strict=True)
    )


def bitwise_majority(bitmaps: Sequence[Column]) -> Column:
    """Return a bitmap of the bits that are set in more than half of the input bitmaps."""

    def majority_word(_: Column, word_idx: Column) -> Column:
        majorities = combinations(
            [get(bitmap, word_idx) for bitmap in bitmaps], len(bitmaps) // 2 + 1
        )
        return reduce(
            Column.bitwiseOR, (reduce(Column.bitwiseAND, words) for words in majorities)
        )

    return transform(bitmaps[0], majority_word)


def expected_hamming_distance(n_different: Column) -> Column:
    """Return the expected `hamming_distance` for sets that differ in `n_different` shingles, allowing for collisions."""
    return -PARITY_BITS / 2 * expm1(-2 * n_different / PARITY_BITS)
