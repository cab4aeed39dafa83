"""b-bit MinHash signatures (Li and König, 2010), laid out for multi-index hashing (Norouzi, Punjani and Fleet, 2012).

The Hamming distance between two signatures is the number of symbols in which they differ. By the pigeonhole principle,
if signatures are split into m chunks, any pair at distance less than m * (e + 1) has a chunk with at most e mismatches.
Each signature is indexed under every chunk with every combination of e symbols masked, so all such pairs share a bucket.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, posexplode, shiftright, xxhash64

from sensorgrid.llm.words import mix64, counts_to_offsets

_CHUNK_BITS = 63


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of `n_chunks` chunks, each with `chunk_symbols` MinHash symbols of `bits` bits.

    Each chunk is packed into one long, with a zero carry bit above every symbol.
    """

    n_chunks: int
    chunk_symbols: int
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.n_chunks, self.bits) < 1
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "An index needs chunks, bits, and more symbols per chunk than errors"
            )
        if self.chunk_symbols * (self.bits + 1) > _CHUNK_BITS:
            raise ValueError(
                f"{self.chunk_symbols} symbols of {self.bits} bits do not fit in a chunk"
            )

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float = 1e-6, n_symbols: int = 128
    ) -> "HammingIndex":
        """Return the index with the widest (most selective) chunks that stays within `miss_rate` at `threshold`."""
        for chunk_symbols in range(_CHUNK_BITS // (cls.bits + 1), cls.chunk_errors, -1):
            index = cls(n_symbols // chunk_symbols, chunk_symbols)
            if index.miss_rate(threshold) <= miss_rate:
                return index
        raise ValueError(
            f"A similarity of {threshold} needs more than {n_symbols} symbols, or a higher miss rate"
        )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures beyond the radius."""
        n = self.n_chunks * self.chunk_symbols
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def sign(self, set_sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Compute one signature row per set from the sets' concatenated 64-bit hashes. Empty sets get all zeros."""
        starts = counts_to_offsets(set_sizes)[:-1][set_sizes > 0]
        hashes32 = hashes.astype(np.uint32)
        factors = (
            mix64(
                np.arange(1, self.n_chunks * self.chunk_symbols + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(hashes32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(np.multiply(hashes32, factor, permuted), starts)
                for factor in factors
            ],
            axis=1,
        )
        symbols = (mix64(minhashes.astype(np.uint64)) >> (64 - self.bits)).view(
            np.int64
        )
        chunks = np.zeros((len(set_sizes), self.n_chunks), np.int64)
        chunks[set_sizes > 0] = symbols.reshape(
            -1, self.n_chunks, self.chunk_symbols
        ) @ np.array(self._units())
        return chunks

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Return one row per ``node`` and ``bucket`` of its ``signature``.

        The bucket id modulo the number of hash tables identifies the chunk and mask.
        """
        masks = self._masks()
        n_tables = self.n_chunks * len(masks)
        table_index = col("place") * len(masks) + col("choice")
        chunk_hash = shiftright(xxhash64(col("chunk").bitwiseAND(col("mask"))), 1)
        return (
            signatures.select("node", posexplode("signature").alias("place", "chunk"))
            .select(
                "*", posexplode(lit(masks).cast("array<long>")).alias("choice", "mask")
            )
            .select(
                "node",
                (chunk_hash - pmod(chunk_hash, lit(n_tables)) + table_index).alias(
                    "bucket"
                ),
            )
        )

    def first_meet_in(
        self, buckets: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each bucket is the first its signature pair shares, to deduplicate pairs across buckets."""
        masks = np.array(self._masks())
        matches = ((left ^ right)[..., None] & masks == 0).reshape(
            -1, self.n_chunks * len(masks)
        )
        return matches.argmax(axis=1) == buckets % matches.shape[1]

    def distance(self, left_col: str, right_col: str) -> Column:
        """Return the Hamming distance between two signature columns."""
        symbol_mask, carry_mask = self._carry_masks()
        chunk_distance_sql = f"bit_count((({left_col}[{{0}}] ^ {right_col}[{{0}}]) + {symbol_mask}L) & {carry_mask}L)"
        return expr(" + ".join(map(chunk_distance_sql.format, range(self.n_chunks))))

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise Hamming distances between two signature matrices."""
        symbol_mask, carry_mask = self._carry_masks()
        return np.bitwise_count(((left ^ right) + symbol_mask) & carry_mask).sum(axis=1)

    def _masks(self) -> list[int]:
        """Return a bitmask of the retained chunk bits for each combination of masked symbols."""
        symbol_subsets = combinations(
            self._units(), self.chunk_symbols - self.chunk_errors
        )
        return [(2**self.bits - 1) * sum(subset) for subset in symbol_subsets]

    def _carry_masks(self) -> tuple[int, int]:
        """Return the masks of all symbol bits and all carry bits in a chunk.

        Adding all ones to the XOR of two symbols sets the carry bit if and only if the symbols differ.
        """
        return (2**self.bits - 1) * sum(self._units()), 2**self.bits * sum(
            self._units()
        )

    def _units(self) -> list[int]:
        """Return the least significant bit of each symbol in a chunk."""
        return [1 << index * (self.bits + 1) for index in range(self.chunk_symbols)]
