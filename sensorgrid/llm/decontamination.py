"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of `window` words, the k-gram with the minimum hash is selected as a fingerprint. The selection depends
only on the window's content, so a window shared by a document and a benchmark item yields the same fingerprint at the
same offset in both. Each fingerprint stores the hashes of its surrounding words. Spark joins on fingerprints and
expands each match over that context, which recovers every shared window exactly without shuffling any text.

The context hash is part of the join key, so a phrase common to many documents and items produces no pairs unless they
share a full window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sensorgrid.llm.corpus import KEY_TYPE, document_key, exclude_documents
from sensorgrid.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    iter_text_slices,
    expand_group_indices,
)
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import materialize

_FINGERPRINTS_TYPE = """array<struct<
    fingerprint: long, window: long, first: long, reach: int, before: array<long>, after: array<long>>>"""

# A Bloom filter drops document fingerprints that cannot be in the benchmark before the join. It has this many 64-bit
# words regardless of benchmark size; a larger benchmark only raises the false positive rate.
_BLOOM_FILTER_WORDS = 2**19


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, sorted positions ``hit_words`` and sorted matching ``item_ids``.

    Words are runs of letters and digits, compared ignoring ASCII case. A word matches if it is part of a sequence equal
    to `window` consecutive words of a benchmark item (``item_id``, ``text``), or to the whole of a shorter item. Null
    and empty texts have no words and never match. Duplicate items count once; items with a null id match but are not
    listed. Duplicate documents each get a row, other columns are ignored, and an empty benchmark matches nothing.
    """
    word_counts, spans = _find_overlapping_spans(docs, benchmark, window)
    matches = spans.groupBy("key").agg(
        collect_set(struct("first", "last")).alias("spans"),
        collect_set("item_id").alias("item_ids"),
    )
    positions = flatten(
        transform("spans", lambda span: sequence(span["first"], span["last"]))
    )
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce(sort_array(array_distinct(positions)), array()).alias("hit_words"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents in which `find_contamination` matches any word. Other rows, even without text, are unchanged."""
    # Use a constant item id so that a window shared by many items is deduplicated before the join.
    merged_benchmark = benchmark.select(lit(0).alias("item_id"), "text")
    return exclude_documents(
        docs, _find_overlapping_spans(docs, merged_benchmark, window)[1]
    )


def _find_overlapping_spans(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and the (possibly overlapping) spans shared with benchmark items."""
    if window < 1:
        raise ValueError("A window has at least one word")
    items = Lookup.of(
        _expand_fingerprint_windows(
            _fingerprint_benchmark_items(benchmark, window), "item_id"
        )
        .drop("first")
        .distinct()
    )
    fingerprinted = materialize(_fingerprint_documents(docs, items.rows))
    item_fingerprints = items.narrowed(lambda df: df.select("fingerprint").distinct())
    candidates = item_fingerprints.attach(
        fingerprinted.select("key", inline("fingerprints")),
        ["fingerprint"],
        "left_semi",
    )
    matches = items.attach(
        _expand_fingerprint_windows(candidates, "key"),
        ["fingerprint", "window", "context"],
    )
    last = (col("first") + col("window") - 1).alias("last")
    return fingerprinted.select("key", "n_words"), matches.select(
        "key", "item_id", "first", last
    )


def _expand_fingerprint_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into the full windows containing it, with their ``first`` word and ``context`` hash."""
    n_before = col("back")
    n_after = col("reach") - col("back")
    context = xxhash64(
        n_before, F.slice("before", 1, n_before), F.slice("after", 1, n_after)
    ).alias("context")
    return (
        fingerprints.withColumn("back", explode(sequence(lit(0), F.size("before"))))
        .filter(n_after <= F.size("after"))
        .select(
            id_col,
            "fingerprint",
            "window",
            context,
            (col("first") - n_before).alias("first"),
        )
    )


def _fingerprint_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
            window_sizes = np.minimum(words.counts, window)[words.text]
            for size in np.unique(window_sizes).tolist():
                indices, hashes = winnow(words, size)
                mask = window_sizes[indices] == size
                by_text = to_list_array(
                    words.per_text(indices[mask]),
                    _with_context(words, size, indices[mask], hashes[mask]),
                )
                yield pa.record_batch(
                    {"item_id": batch["item_id"], "fingerprints": by_text}
                )

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, fingerprints {_FINGERPRINTS_TYPE}"
    fingerprinted = benchmark.select("item_id", "text").mapInArrow(
        fingerprint_batches, schema
    )
    return fingerprinted.select("item_id", inline("fingerprints"))


def _fingerprint_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Fingerprint the documents once for each distinct window size among the benchmark items."""
    window_sizes = items.select(collect_set("window")).first()[0] or [1]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
            index_arrays, fingerprint_arrays = [], []
            for size in window_sizes:
                indices, hashes = winnow(words, size)
                candidates = np.flatnonzero(
                    (
                        bloom_filter.value[hashes & (_BLOOM_FILTER_WORDS - 1)]
                        >> (hashes >> 58)
                    )
                    & 1
                )
                index_arrays.append(indices[candidates])
                fingerprint_arrays.append(
                    _with_context(words, size, indices[candidates], hashes[candidates])
                )
            indices = np.concatenate(index_arrays)
            by_text = to_list_array(
                words.per_text(indices),
                pa.concat_arrays(fingerprint_arrays).take(np.argsort(indices)),
            )
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts, "fingerprints": by_text}
            )

    schema = f"key {KEY_TYPE}, n_words long, fingerprints {_FINGERPRINTS_TYPE}"
    return docs.select(document_key(), "text").mapInArrow(fingerprint_batches, schema)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter in which a fingerprint's low bits select a 64-bit word and its top six bits select a bit."""
    word_index = col("fingerprint").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("cell")
    bits = expr(
        "bit_or(shiftleft(1L, int(shiftrightunsigned(fingerprint, 58))))"
    ).alias("bits")
    nonzero_words = items.groupBy(word_index).agg(bits).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _reach(window: int) -> int:
    """Return the window size minus the k-gram size. K-grams are kept long so that chance matches are rare."""
    return window // 3


def winnow(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and hash of every k-gram that is the minimum of some window. Ties go to the rightmost."""
    gram_hashes = words.grams(window - _reach(window))
    min_hashes = gram_hashes.copy()
    min_offsets = np.zeros(len(gram_hashes), np.int16)
    for step in range(1, _reach(window) + 1):
        np.maximum(
            min_offsets[:-step],
            (gram_hashes[step:] <= min_hashes[:-step]) * np.int16(step),
            out=min_offsets[:-step],
        )
        np.minimum(min_hashes[:-step], gram_hashes[step:], out=min_hashes[:-step])
    window_starts = np.flatnonzero(words.remaining >= window)
    is_selected = np.zeros(len(gram_hashes), np.bool_)
    is_selected[window_starts + min_offsets[window_starts]] = True
    indices = np.flatnonzero(is_selected)
    return indices, gram_hashes[indices]


def _with_context(
    words: TokenizedTexts, window: int, indices: np.ndarray, hashes: np.ndarray
) -> pa.StructArray:
    """Build fingerprint structs with the word hashes on each side, nearest first, as far as a window can extend."""
    context_size = _reach(window)
    gram_size = window - context_size

    def get_context_hashes(
        starts: np.ndarray, n_available: np.ndarray, direction: int
    ) -> pa.ListArray:
        counts = np.minimum(n_available, context_size)
        groups, offsets = expand_group_indices(counts)
        return to_list_array(
            counts, words.hashes()[starts[groups] + direction * offsets].view(np.int64)
        )

    fields = {
        "fingerprint": hashes.view(np.int64),
        "window": np.full(len(indices), window),
        "first": words.position[indices],
        "reach": np.full(len(indices), context_size, np.int32),
        "before": get_context_hashes(indices - 1, words.position[indices], -1),
        "after": get_context_hashes(
            indices + gram_size, words.remaining[indices] - gram_size, 1
        ),
    }
    return pa.record_batch(fields).to_struct_array()
