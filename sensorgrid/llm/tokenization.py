"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from sensorgrid.llm.corpus import to_valid_utf8
from sensorgrid.llm.shipping import broadcast_with_code
from sensorgrid.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    counts_to_offsets,
    iter_text_slices,
    expand_group_indices,
)

ID_TYPE = np.dtype("<u4")

_MAX_VOCABULARY_BYTES = 64 * 2**20
_MAX_CACHE_BYTES = 48 * 2**20
_SLICE_BYTES = 2 * 2**20
_ENCODE_BATCH_SIZE = 2048
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:;?]*$"
_PROBE_TEXT = "Two  WORDS,\n it's 12 . 5\tÉtés!! (or\r\nso). "


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per chunk: ``doc_id``, ``piece`` index, ``start`` offset, ``length`` and ``ids``.

    `tokenizer_path` is a ``tokenizers`` library file on the driver. `end_id` is appended to every document, so a null
    or empty text yields only that id. Documents longer than `max_length` ids are split into chunks of that length plus
    a remainder. ``ids`` is packed as little-endian uint32. Duplicate rows are tokenized independently, and other
    columns are ignored.
    """
    if Path(tokenizer_path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to send to every task")
    encoder = broadcast_with_code(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            counts, ids = _unpack_ids(encoder.value.encode(batch["text"]))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            doc_idx, piece_idx = expand_group_indices(counts // max_length + 1)
            lengths = np.minimum(
                counts[doc_idx] + 1 - piece_idx * max_length, max_length
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": lengths,
                "ids": _pack_ids(lengths, ids),
            }
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """A tokenizer that is loaded lazily on each worker.

    If the tokenizer ignores case and whitespace and encodes words independently, each worker caches the ids per word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        # Cached words and their token ids, with an index sorted by word hash. The first entry is an empty sentinel.
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        probe = pa.array([_PROBE_TEXT])
        return (
            self._word_by_word(texts)
            if self._word_by_word(probe) == self._whole(probe)
            else self._whole(texts)
        )

    def _word_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        return _encode_by_distinct_words(
            texts,
            lambda words: _encode_by_distinct_words(
                _normalize_words(words), self._remembered
            ),
        )

    def _remembered(self, words: pa.Array) -> pa.BinaryArray:
        hashes = TokenizedTexts(words, NON_SPACE).hashes()
        order = hashes.argsort()
        words, hashes = words.take(order), hashes[order]
        slots = self._hashes.searchsorted(hashes)
        cache_idx = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_idx), words).to_numpy(
                zero_copy_only=False
            )
        )
        cache_idx[misses] = len(self._ids) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self._ids, self._whole(words.take(misses))])
            if len(misses)
            else self._ids
        )
        if len(misses) and self._words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], cache_idx[misses])
            # Arrow's allocator would otherwise retain the memory of every previous copy of the cache.
            pa.default_memory_pool().release_unused()
        cache_idx[order] = cache_idx.copy()
        return ids.take(cache_idx)

    def _whole(self, texts: pa.Array) -> pa.BinaryArray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        parts = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].tolist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            parts.append(
                _pack_ids(
                    np.fromiter(map(len, id_lists), np.int64),
                    np.fromiter(chain(*id_lists), ID_TYPE),
                )
            )
        return pa.concat_arrays(parts)


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.BinaryArray]
) -> pa.BinaryArray:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = TokenizedTexts(texts, NON_SPACE)
    encoded = words.strings().dictionary_encode()
    counts, ids = _unpack_ids(
        encode(encoded.dictionary).take(encoded.indices)
        if len(encoded)
        else pa.array([b""])
    )
    return _pack_ids(
        np.diff(counts_to_offsets(counts)[counts_to_offsets(words.counts)]), ids
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation, which greatly reduces the number of distinct words."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[!-/:;?]+$", r" \0")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


def _unpack_ids(ids: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each value and the flattened ids. The array must be newly built, not a slice."""
    counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    return counts, np.frombuffer(ids.buffers()[2], ID_TYPE, counts.sum())


def _pack_ids(counts: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    offsets = (counts_to_offsets(counts) * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
