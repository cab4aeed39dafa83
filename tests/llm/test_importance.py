"""Test that importance weights are likelihood ratios and that sampling is proportional to them."""

import math
from collections import Counter

import numpy as np
import pytest

from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.importance import fit_log_ratios, kth_largest, resample
from tests.llm.support import documents
from tests.support.compare import create_df, rows


def test_weights_match_ngram_count_ratios(spark):
    def extract_ngrams(text):
        words = text.lower().split()
        return [*words, *zip(words, words[1:])]

    target = ["a b a", "A c"]
    raw = ["a b a", "A c", "d d d b", "c", "b a " * 200_000]
    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (target, raw)
    )
    ratios = {
        ngram: (target_counts[ngram] + 10)
        / (target_counts.total() * n / raw_counts.total() + 10)
        for ngram, n in raw_counts.items()
    }
    normalizer = sum(
        ratios[ngram] * n / raw_counts.total() for ngram, n in raw_counts.items()
    )
    ratios = {ngram: math.log(value / normalizer) for ngram, value in ratios.items()}
    docs = documents(spark, raw)
    actual = rows(
        resample(docs, fit_log_ratios(documents(spark, target), docs), 0.5),
        "doc_id",
        "log_weight",
    )
    assert [weight for _, weight in actual] == pytest.approx(
        [sum(map(ratios.get, extract_ngrams(text))) for text in raw]
    )


def test_small_sample_matches_target_distribution_and_is_deterministic_per_seed(spark):
    docs = documents(spark, ["a", "b"] * 10_000)
    ratios = fit_log_ratios(documents(spark, ["a", "a", "a", "b"] * 1000), docs)
    sample_ids, same_seed_ids, other_seed_ids = (
        [
            doc_id
            for (doc_id,) in rows(
                resample(df, ratios, 0.05, seed).where("kept"), "doc_id"
            )
        ]
        for df, seed in ((docs, 0), (docs.coalesce(1), 0), (docs, 1))
    )
    assert (
        len(sample_ids) == len(other_seed_ids) == 1000
        and sample_ids == same_seed_ids != other_seed_ids
    )
    assert 0.7 < np.mean(np.array(sample_ids) % 2 == 0) < 0.8


def test_excludes_empty_texts_and_samples_duplicate_rows_consistently(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None), (2, " ")])
    ratios = fit_log_ratios(docs.limit(0), docs)
    assert np.allclose(ratios, 0)
    assert rows(resample(docs, ratios, 0.5), "doc_id", "kept") == [
        (1, True),
        (1, True),
        (2, False),
        (None, False),
    ]
    assert resample(docs, ratios, 0).where("kept").count() == 0


@pytest.mark.parametrize("k", [1, 3, 777, 30_000, 59_999, 60_000])
def test_kth_largest_is_exact_with_ties(spark, k):
    values = np.concatenate(
        [np.random.default_rng(0).normal(size=40_000), np.zeros(20_000)]
    )
    df = create_df(spark, "value double", [(value,) for value in values])
    assert kth_largest(df, k, len(values), small=2) == np.sort(values)[-k]


def test_sample_agrees_with_held_out_quality_labels(spark, realistic_corpus):
    docs, labels = (
        read_table(spark, realistic_corpus, name) for name in ("documents", "labels")
    )
    ratios = fit_log_ratios(
        docs.join(labels.where("quality = 1 AND doc_id % 3 > 0"), "doc_id"), docs
    )
    held_out = (
        resample(docs, ratios, 0.85)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    retention_rates = held_out.groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.3
