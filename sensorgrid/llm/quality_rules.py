"""Quality rules with adaptive thresholds per language and source.

A fixed cutoff on word length or punctuation suits one kind of text and discards another. Instead, each signal gets a
quantile sketch per language and source, and a document fails if it lies far outside its group's p20-p80 range.
Unlike a fixed percentile cutoff, such an outlier fence removes nothing from a group that has no outliers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from sensorgrid.llm import quantile_sketch
from sensorgrid.llm.corpus import KEY_TYPE, document_key, exclude_documents
from sensorgrid.llm.words import NON_SPACE, TokenizedTexts, byte_class, iter_text_slices
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import checkpoint, materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_REPEAT_WINDOW = 8
# A trait shared by 20% of a group is considered normal. Rarer ones may be junk, so they must not affect the thresholds.
_QUANTILES = {"lower": 0.2, "median": 0.5, "upper": 0.8}
# Code points are counted by their UTF-8 leading bytes.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
    "n_capitals": byte_class(rb"[A-Z]"),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two `COUNT_COLUMNS`. High values fail, as do low values if `two_sided` is set.

    `least_count` is the smallest possible non-zero value of the count.
    """

    name: str
    count: str
    per: str
    least_count: int = 1
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.count, self.per)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("punctuation", "n_punctuation", "word_chars"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", least_count=2 * _REPEAT_WINDOW
    ),
)


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence_multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return each document's ``doc_id``, `COUNT_COLUMNS`, ``base_failed``, ``failed_rules`` (by name) and ``kept``.

    Texts with fewer than 20 words (including null and empty ones), or with over 30% of their words in repeated 8-grams,
    fail outright and are excluded from threshold estimation. Other texts fail a rule if they lie outside their group's
    p20-p80 range by more than `fence_multiplier` times its width; a value equal to the threshold passes. The width is
    at least the ratio of one occurrence in a median-sized text of the group, and scales up for shorter, noisier texts.

    A group with fewer than `min_group_size` texts falls back to the merged sketches of its parent group, found by
    dropping the last column of `groups`, and ultimately to those of the whole corpus. Null is a regular group value.
    Duplicate rows are all counted and other columns are ignored.
    """
    evaluated_df = _apply_quality_rules(
        docs, groups, rules, fence_multiplier, min_group_size
    )
    return evaluated_df.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "failed_rules", "kept"
    )


def filter_by_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence_multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`. Rows sharing an id and text are all dropped if any fails."""
    return exclude_documents(
        docs,
        _apply_quality_rules(
            docs, groups, rules, fence_multiplier, min_group_size
        ).where(~F.col("kept")),
    )


def _apply_quality_rules(
    docs: DataFrame,
    groups: Sequence[str],
    rules: Sequence[QualityRule],
    fence_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    group_key = (
        array(*(F.col(name).cast("string") for name in groups))
        .cast("array<string>")
        .alias("group")
    )
    schema = ", ".join(
        [
            f"key {KEY_TYPE}",
            "group array<string>",
            *(f"{name} long" for name in COUNT_COLUMNS),
        ]
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    stats_df = materialize(
        docs.select(document_key(), group_key, "text").mapInArrow(
            _compute_text_stats, schema
        )
    )
    stats_df = stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )

    quantile_lookup = Lookup.of(
        _compute_scope_quantiles(
            stats_df.where(~F.col("base_failed")), len(groups), rules, min_group_size
        )
    )
    depths = range(len(groups), -1, -1)
    for depth in depths:
        scoped_df = stats_df.withColumn("scope", F.slice("group", 1, depth))
        stats_df = quantile_lookup.attach(
            scoped_df, ["scope"], "left"
        ).withColumnRenamed("limits", f"limits_{depth}")
    group_quantiles = coalesce(*(f"limits_{depth}" for depth in depths))

    def violates_rule(rule: QualityRule) -> Column:
        quantiles = group_quantiles[rule.name]
        median_size = group_quantiles[rule.per]["median"]
        width = greatest(
            quantiles["upper"] - quantiles["lower"],
            try_divide(lit(rule.least_count), median_size),
        )
        margin = (
            fence_multiplier
            * width
            * sqrt(greatest(try_divide(median_size, rule.per), lit(1.0)))
        )
        is_high = rule.value() > quantiles["upper"] + margin
        is_low = rule.value() < quantiles["lower"] - margin
        return is_high | is_low if rule.two_sided else is_high

    violations = [when(violates_rule(rule), rule.name) for rule in rules]
    evaluated_df = stats_df.withColumn(
        "failed_rules", array_compact(array(*violations))
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (size("failed_rules") == 0)
    )


def _compute_scope_quantiles(
    stats_df: DataFrame,
    max_depth: int,
    rules: Sequence[QualityRule],
    min_group_size: int,
) -> DataFrame:
    """Estimate quantiles of the ratios and their denominators for each ``scope`` (group key prefix) with enough texts."""
    signals = {rule.name: rule.value() for rule in rules} | {
        rule.per: F.col(rule.per) for rule in rules
    }
    signal_map = create_map(
        *(col for name, value in signals.items() for col in (lit(name), value))
    )
    values_df = stats_df.select("group", explode(signal_map).alias("signal", "value"))
    group_sketches = checkpoint(
        quantile_sketch.build_sketch(values_df, ["group", "signal"], "value")
    )
    scoped_sketches = reduce(
        DataFrame.union,
        (
            group_sketches.withColumn("scope", F.slice("group", 1, n))
            for n in range(max_depth + 1)
        ),
    )
    keys = ["scope", "signal"]
    return (
        quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(scoped_sketches, keys), keys, _QUANTILES
        )
        .where((F.col("n") >= min_group_size) | (size("scope") == 0))
        .groupBy("scope")
        .agg(
            map_from_entries(collect_list(struct("signal", struct(*_QUANTILES)))).alias(
                "limits"
            )
        )
    )


def _compute_text_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = TokenizedTexts(batch["text"], NON_SPACE)
        texts = batch["text"].fill_null("").cast(pa.binary()).tolist()
        lines_per_text = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        counts = {
            "n_words": words.counts,
            **{
                name: words.count_bytes(char_class)
                for name, char_class in _CHARACTER_CLASSES.items()
            },
            "n_lines": pa.array(map(len, lines_per_text), pa.int64()),
            "n_dup_lines": pa.array(
                (len(lines) - len(set(lines)) for lines in lines_per_text), pa.int64()
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        yield pa.record_batch({"key": batch["key"], "group": batch["group"], **counts})


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count, per text, the words covered by n-grams that occur more than once in that text."""
    ngram_starts = np.flatnonzero(words.remaining >= _REPEAT_WINDOW)
    ngram_keys = (words.grams(_REPEAT_WINDOW) + words.text.view(np.uint64))[
        ngram_starts
    ]
    repeat_starts = ngram_starts[
        pd.Series(ngram_keys).duplicated(keep=False).to_numpy()
    ]
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    )
    return np.bincount(
        words.text[repeat_starts], newly_covered, len(words.counts)
    ).astype(np.int64)
