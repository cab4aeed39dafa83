"""Vectorized word splitting and hashing for Arrow batches, without creating a Python object per word."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches `pattern` and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def compute_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return row slices of about `slice_bytes` bytes each. Processing one at a time bounds task memory."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [0, *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1), len(texts)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices whose ``text`` column holds about `slice_bytes` bytes."""
    for batch in batches:
        for rows in compute_slice_bounds(batch["text"], slice_bytes):
            yield batch[rows]
        release_memory()


def map_slices(
    texts: pa.Array,
    func: Callable[[pa.Array], pa.Array],
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply `func` to slices of about `slice_bytes` bytes and concatenate the results, one value per text."""
    values = pa.concat_arrays(
        [func(texts[rows]) for rows in compute_slice_bounds(texts, slice_bytes)]
    )
    release_memory()
    return values


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists whose lengths are given by `counts`."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


class TokenizedTexts:
    """The flattened words of a batch of texts. A word is a maximal run of `word_bytes`; a null text has no words."""

    def __init__(self, texts: pa.Array, word_bytes: bytes) -> None:
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self._text_bounds = counts_to_offsets(pc.binary_length(delimited).to_numpy())
        # Pad the buffer so that the last word can be read eight bytes at a time.
        self._data = (
            delimited.buffers()[2][: self._text_bounds[-1]].to_pybytes() + b" " * 8
        )
        self._in_word = self._marked(word_bytes)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = boundaries[::2]
        self._sizes = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self._starts, self._text_bounds))
        self.text, self.position = expand_group_indices(self.counts)
        self.remaining = self.counts[self.text] - self.position
        self._hashes: np.ndarray | None = None

    def _marked(self, byte_table: bytes) -> np.ndarray:
        return np.frombuffer(self._data.translate(byte_table), np.bool_)

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a byte class. The class must not include the space character."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self._marked(byte_table)), self._text_bounds)
        )

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. `selection` is a boolean mask or an index array."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

    def strings(self) -> pa.StringArray:
        """Return the words as a string array."""
        word_data = np.frombuffer(self._data, np.uint8)[self._in_word]
        offsets = counts_to_offsets(self._sizes).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self._sizes), pa.py_buffer(offsets), pa.py_buffer(word_data)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        if self._hashes is None:
            uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

            def read_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
                return uint64_view[starts] << (64 - 8 * np.minimum(sizes, 8)).view(
                    np.uint64
                )

            self._hashes = mix64(
                read_chunks(self._starts, self._sizes)
                + self._sizes.view(np.uint64) * _HASH_MULTIPLIER
            )
            long_words = np.flatnonzero(self._sizes > 8)
            group_idx, chunk_idx = expand_group_indices(
                (self._sizes[long_words] - 1) // 8
            )
            word_idx = long_words[group_idx]
            offsets = 8 * chunk_idx + 8
            tail_chunks = read_chunks(
                self._starts[word_idx] + offsets, self._sizes[word_idx] - offsets
            )
            np.add.at(
                self._hashes,
                word_idx,
                mix64(tail_chunks - offsets.view(np.uint64) * _HASH_MULTIPLIER),
            )
        return self._hashes

    def grams(self, width: int) -> np.ndarray:
        """Return the hash of the n-gram of `width` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        ngram_hashes = hashes.copy()
        for offset in range(1, width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-offset] += hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return mix64(ngram_hashes)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and the flattened shingle hashes, sorted within each set."""
    words = TokenizedTexts(pc.ascii_lower(texts), NON_SPACE)
    is_shingle_start = (words.remaining >= width) | (words.position == 0)
    shingles = words.grams(width)[is_shingle_start]
    text_idx = words.text[is_shingle_start]
    offsets = text_idx.searchsorted(np.arange(len(texts) + 1)).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), np.bool_)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return np.bincount(text_idx[is_first], minlength=len(texts)), shingles[is_first]
