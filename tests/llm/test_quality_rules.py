"""Tests for quantile sketch accuracy and merging, and for per-group quality thresholds."""

import numpy as np
import pytest

from sensorgrid.llm import quantile_sketch
from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.quality_rules import (
    QUALITY_RULES,
    evaluate_quality,
    filter_by_quality,
)
from sensorgrid.llm.reports import quality_verdicts
from tests.llm.support import random_text, add_clashing_columns
from tests.support.compare import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def make_tabular_text(seed):
    return random_text(seed, 60).replace(" ", " | ")


def test_merged_sketches_match_single_sketch_and_stay_within_error_bound(spark):
    values = np.concatenate(
        [np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000)]
    )
    df = create_df(
        spark,
        "all int, part int, value double",
        [(0, n % 7, x) for n, x in enumerate([*values, None])],
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["all", "part"], "value"), ["all"]
    )
    assert rows(merged) == rows(quantile_sketch.build_sketch(df, ["all"], "value"))
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    ((_, count, *estimates),) = rows(
        quantile_sketch.estimate_quantiles(merged, ["all"], quantiles)
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == 5000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_uses_group_thresholds_with_fallback_to_coarser_group(spark):
    baseline = [(random_text(n, 60), "en", "news") for n in range(200)] + [
        (make_tabular_text(n), "de", None) for n in range(40)
    ]
    candidates = [
        (make_tabular_text(99), *group)
        for group in [("de", None), ("de", "small"), ("en", "news"), ("fr", "small")]
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(baseline + candidates)],
    )
    rejected = rows(
        evaluate_quality(docs).where("NOT kept"),
        "doc_id",
        "base_failed",
        "failed_rules",
    )
    symbol_rules = ["symbols", "punctuation"]
    assert rejected == [
        (242, False, ["word_length", *symbol_rules]),
        (243, False, symbol_rules),
    ]
    filtered_df = filter_by_quality(add_clashing_columns(docs))
    assert rows(filtered_df) == rows(add_clashing_columns(docs.where("doc_id < 242")))


def test_sparse_signal_threshold_uses_nonzero_values_in_group(spark):
    def make_text(seed, n_duplicates):
        lines = [random_text(1000 * seed + i, 10) for i in range(100 - n_duplicates)]
        return "\n".join(lines + lines[:n_duplicates])

    duplicate_counts = {"tidy": 1, "loose": 10}
    baseline = [
        (make_text(n, count * (n < 30)), "en", source)
        for source, count in duplicate_counts.items()
        for n in range(150)
    ]
    candidates = [(make_text(999, 10), "en", source) for source in duplicate_counts]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(baseline + candidates)],
    )
    rejected = rows(
        evaluate_quality(docs).where("NOT kept"),
        "doc_id",
        "base_failed",
        "failed_rules",
    )
    assert rejected == [(300, False, ["duplicate_lines", "repeated_words"])]


def test_fixed_thresholds_are_inclusive_and_long_texts_are_not_truncated(spark):
    def make_words(start, count):
        return " ".join(f"w{i:06d}" for i in range(start, start + count))

    repeated = [
        f"{make_words(0, 15)} {make_words(100, n_unique)} {make_words(0, 15)}"
        for n_unique in (70, 69, 300_000)
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        list(enumerate([make_words(0, 20), make_words(0, 19), *repeated])),
    )
    assert rows(
        evaluate_quality(docs), "doc_id", "n_words", "n_repeat_words", "base_failed"
    ) == [
        (0, 20, 0, False),
        (1, 19, 0, True),
        (2, 100, 30, False),
        (3, 99, 30, True),
        (4, 300_030, 30, False),
    ]


def test_symbol_threshold_adapts_to_each_group(spark):
    def make_text(seed, n_symbols):
        return random_text(seed, 400).replace(" ", "% ", n_symbols)

    symbol_counts = {"novels": 0, "finance": 8}
    baseline = [
        (make_text(n, count * (n % 3)), "en", source)
        for source, count in symbol_counts.items()
        for n in range(60)
    ]
    candidates = [(make_text(99, 20), "en", source) for source in symbol_counts]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(baseline + candidates)],
    )
    assert rows(
        evaluate_quality(docs).where("array_contains(failed_rules, 'symbols')"),
        "doc_id",
    ) == [(120,)]


def test_verdicts_match_exact_quantiles_within_sketch_error(spark, realistic_corpus):
    evaluated_df = evaluate_quality(
        read_table(spark, realistic_corpus, "documents"), groups=()
    ).where("NOT base_failed")
    actual, excess = evaluated_df.toPandas(), []
    for rule in QUALITY_RULES:
        sizes = actual[rule.per]
        values = actual[rule.count] / actual[rule.per]
        lower, upper = np.quantile(values, [0.2, 0.8], method="inverted_cdf")
        margin = (
            3
            * max(upper - lower, rule.least_count / sizes.median())
            * np.sqrt((sizes.median() / sizes).clip(1))
        )
        excess.append(
            np.maximum(values - upper, (lower - values) * rule.two_sided) / margin
        )
    max_excess = np.max(excess, axis=0)
    is_unambiguous = np.abs(max_excess - 1) > 0.1
    assert (
        is_unambiguous.mean() > 0.98
        and (actual["kept"] == (max_excess <= 1))[is_unambiguous].all()
        and (max_excess > 1).sum() > 20
    )


def test_verdicts_agree_with_quality_labels(spark, realistic_corpus):
    labelled_df = quality_verdicts(spark, realistic_corpus).join(
        read_table(spark, realistic_corpus, "labels"), "doc_id"
    )
    pass_rate = (
        labelled_df.where("NOT base_failed")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
