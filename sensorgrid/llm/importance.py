"""Select raw documents that resemble a target by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
the ratio of its likelihoods under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sensorgrid.llm.corpus import KEY_TYPE, document_key
from sensorgrid.llm.words import NON_SPACE, TokenizedTexts, iter_text_slices
from sensorgrid.runtime import run_concurrently, materialize

_RANK_ERROR = 1e-4


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**16, prior_count: float = 10.0
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    A bucket's ratio is its target count divided by the count expected under the raw distribution. Both are smoothed by
    adding `prior_count`, so features that happen to be missing from a small target are not over-penalized. All ratios
    are 1 if either corpus has no words. The model size depends only on `n_buckets`.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in iter_text_slices(batches):
            counts += np.bincount(
                _extract_hashed_features(batch["text"], n_buckets)[1],
                minlength=n_buckets,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    def collect_counts(docs: DataFrame) -> np.ndarray:
        partition_counts = docs.select("text").mapInArrow(
            count_features, "bucket long, n long"
        )
        totals = partition_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(
            totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets
        )

    target_counts, raw_counts = run_concurrently(
        raw.sparkSession, [lambda: collect_counts(target), lambda: collect_counts(raw)]
    )
    if not raw_counts.any():
        return np.zeros(n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    ratios = (target_counts + prior_count) / (
        target_counts.sum() * raw_probs + prior_count
    )
    return np.log(ratios / (ratios @ raw_probs))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_features``, ``log_weight``, noisy ``sampling_key`` and ``kept`` flag.

    Keeps `fraction` of the documents that have words, rounded to a whole number of documents. Null and empty texts have
    weight 1 and a null sampling key, and are never kept. The noise is derived from the id, the text and `seed`, so the
    sample is deterministic and duplicate rows tie; all rows tied at the cutoff are kept. Other columns are ignored.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share to keep must lie between 0 and 1")
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            text_indices, buckets = _extract_hashed_features(
                batch["text"], len(model.value)
            )
            log_weights = np.bincount(
                text_indices, model.value[buckets], batch.num_rows
            ).astype(np.float64)
            counts = np.bincount(text_indices, minlength=batch.num_rows)
            yield pa.record_batch(
                {"key": batch["key"], "n_features": counts, "log_weight": log_weights}
            )

    schema = f"key {KEY_TYPE}, n_features long, log_weight double"
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2**52
    sampling_key = when(col("n_features") > 0, col("log_weight") - log(-log(uniform)))
    weighted = materialize(
        docs.select(document_key(), "text")
        .mapInArrow(compute_log_weights, schema)
        .select(
            "key.doc_id", "n_features", "log_weight", sampling_key.alias("sampling_key")
        )
    )
    keys = weighted.select(col("sampling_key").alias("value")).dropna()
    n_keys = keys.count()
    sample_size = round(fraction * n_keys)
    cutoff = kth_largest(keys, sample_size, n_keys) if sample_size else float("inf")
    return weighted.withColumn(
        "kept", coalesce(col("sampling_key") >= cutoff, lit(False))
    )


def kth_largest(df: DataFrame, k: int, n_rows: int, small: int = 10_000) -> float:
    """Return the exact k-th largest of the `n_rows` numbers in the ``value`` column, without a full sort.

    Each iteration brackets the result with approximate quantiles and counts rows to find its rank within the bracket,
    until k is at most `small`.
    """
    value = col("value")
    while k > small:
        quantile = 1 - (k - 1) / n_rows
        margin = 2 * _RANK_ERROR + 2 / n_rows
        low, high = df.approxQuantile(
            "value",
            [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
            _RANK_ERROR,
        )
        in_range = (value > low) & (value < high)
        n_at_least_high, n_rows = df.select(
            count_if(value >= high), count_if(in_range)
        ).first()
        if not n_at_least_high < k <= n_at_least_high + n_rows:
            return high if k <= n_at_least_high else low
        df, k = df.filter(in_range), k - n_at_least_high
    return df.orderBy(value.desc()).limit(k).select(F.min(value)).first()[0]


def _extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram, lowercased and with punctuation retained."""
    words = TokenizedTexts(pc.ascii_lower(texts), NON_SPACE)
    starts_bigram = words.remaining > 1
    hashes = np.concatenate([words.hashes(), words.grams(2)[starts_bigram]])
    return np.concatenate([words.text, words.text[starts_bigram]]), (
        (hashes >> 32) * np.uint64(n_buckets) >> 32
    ).view(np.int64)
