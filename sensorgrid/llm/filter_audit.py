"""Audit overlap between document filters: removal counts at each step of every filter order, plus Shapley values.

All filters are evaluated in a single pass that counts rows per group and failure bitmask. These counts give the rows
removed by every *coalition* (subset) of filters. Per-step counts are differences between two coalitions, and a filter's
Shapley value is a least-squares fit over all coalitions, so no filter order is ever run against the documents.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from sensorgrid.llm.shapley import shapley_weights
from sensorgrid.operators.lookup import Lookup, disable_broadcast
from sensorgrid.runtime import materialize

Conditions = Mapping[str, Column]

# The report has one row per step of every permutation, which is 35,280 rows per group for seven filters.
MAX_FILTERS = 7
# The boolean columns from `screen_documents` that flag which filters a document fails.
SCREENING_FILTERS = (
    "is_short",
    "is_repetitive",
    "is_shouting",
    "has_symbols",
    "is_copy",
)


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capitals_percent: int = 2,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, five `SCREENING_FILTERS` flags, ``is_good`` and ``is_toxic``.

    Words are whitespace-separated and case-sensitive. Null text is treated as empty. ``is_copy`` flags a duplicate of a
    document with a smaller id in any source, so rows with the same id are not duplicates of each other, and rows with a
    null id are excluded from duplicate detection. A document is good or toxic if any of its `labels` marks it as such.
    Other columns are ignored.
    """
    text, words = col("text"), col("words")
    tokenized = docs.select(
        "doc_id", "source", coalesce(text, lit("")).alias("text")
    ).withColumn("words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0))
    n_words, n_distinct = (
        size(tokens).cast("long") for tokens in (words, array_distinct(words))
    )
    n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    n_characters = length(text).cast("long")
    screened = materialize(
        tokenized.select(
            "doc_id",
            "source",
            unhex(sha2(text, 256)).alias("digest"),
            (n_words < min_words).alias("is_short"),
            (100 * n_distinct < min_distinct_percent * n_words).alias("is_repetitive"),
            (100 * n_capitals > max_capitals_percent * n_characters).alias(
                "is_shouting"
            ),
            text.rlike(symbols).alias("has_symbols"),
        )
    )
    id_ranges = screened.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = Lookup.of(
        id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")
    )
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    return (
        duplicates.attach(screened, ["digest"], "left")
        .withColumn("is_copy", col("doc_id") > col("first_id"))
        .join(disable_broadcast(label_flags), "doc_id", "left")
        .fillna(False, ["is_copy", "is_good", "is_toxic"])
        .select("doc_id", "source", *SCREENING_FILTERS, "is_good", "is_toxic")
    )


def count_coalition_removals(
    df: DataFrame, filters: Conditions, group_key: Column, metrics: Conditions
) -> DataFrame:
    """Count the rows ``removed`` by each ``coalition`` of filters, per group (``part``) of size ``n_rows``.

    A coalition is a bitmask in which bit i represents the i-th filter. Each entry in `metrics` counts the removed rows
    that meet its condition. Null conditions are treated as false.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"Audit from 1 to {MAX_FILTERS} filters at a time")
    failure_mask = sum(
        when(fails, 1 << index).otherwise(0)
        for index, fails in enumerate(filters.values())
    )
    all_metrics = {"removed": lit(True), **metrics}
    mask_counts = df.groupBy(group_key.alias("part"), failure_mask.alias("failed")).agg(
        *(count_if(condition).alias(name) for name, condition in all_metrics.items())
    )
    is_removed = col("failed").bitwiseAND(col("coalition")) != 0
    removal_counts = (
        F.sum(when(is_removed, col(name)).otherwise(0)).alias(name)
        for name in all_metrics
    )
    return (
        mask_counts.withColumn(
            "coalition", explode(sequence(lit(0), lit(2 ** len(filters) - 1)))
        )
        .groupBy("part", "coalition")
        .agg(F.sum("removed").alias("n_rows"), *removal_counts)
    )


def audit_filters(
    df: DataFrame, filters: Conditions, group_key: Column, metrics: Conditions
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` (name array) and 1-based ``step``, with its ``filter``.

    `filters` maps names to the condition under which a row fails. The output counts rows ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier), and ``unique_fails`` (failing only that
    filter). Each entry in `metrics` counts the rows removed at this step that meet its condition. ``shapley`` is the
    filter's total removals across all orders, i.e. its Shapley value times the number of orders.

    Null conditions are treated as false, a null group key forms its own group, duplicate rows are all counted, and
    empty input gives empty output.
    """
    metric_names = ["removed", *metrics]
    sorted_coalitions = array_sort(
        collect_list(struct("coalition", *metric_names))
    ).alias("games")
    groups = (
        count_coalition_removals(df, filters, group_key, metrics)
        .groupBy("part", "n_rows")
        .agg(sorted_coalitions)
    )

    def get_count(coalition: Column | int, metric: str = "removed") -> Column:
        return col("games")[coalition][metric]

    prior_mask = col("before")
    filter_bit = col("own")
    full_mask = 2 ** len(filters) - 1
    marginals = {
        name: get_count(prior_mask + filter_bit, name) - get_count(prior_mask, name)
        for name in metric_names
    }
    return (
        groups.withColumn("shapley", _shapley_totals(len(filters)))
        .select("*", inline(_build_permutation_steps(list(filters))))
        .select(
            "part",
            "filter_order",
            "step",
            "filter",
            (col("n_rows") - get_count(prior_mask + filter_bit)).alias("kept"),
            marginals["removed"].alias("removed"),
            (get_count(filter_bit) - marginals["removed"]).alias("redundant"),
            (get_count(full_mask) - get_count(full_mask - filter_bit)).alias(
                "unique_fails"
            ),
            *(marginals[name].alias(name) for name in metrics),
            col("shapley")[col("place")].alias("shapley"),
        )
    )


def _shapley_totals(n_filters: int) -> Column:
    """Compute each filter's least-squares Shapley value from ``games``, scaled to an integer by the number of orders."""
    weighted_sums = (
        " + ".join(
            f"{weight * factorial(n_filters)}L * games[{mask}].removed"
            for mask, weight in enumerate(weights)
        )
        for weights in shapley_weights(n_filters)
    )
    return array(*map(expr, weighted_sums))


def _build_permutation_steps(filter_names: Sequence[str]) -> Column:
    """List each step of every order with its filter index (``place``), bit (``own``) and prior mask (``before``)."""
    steps = [
        {
            "filter_order": [filter_names[i] for i in order],
            "step": step_index + 1,
            "filter": filter_names[filter_index],
            "place": filter_index,
            "own": 1 << filter_index,
            "before": sum(1 << prior_index for prior_index in order[:step_index]),
        }
        for order in permutations(range(len(filter_names)))
        for step_index, filter_index in enumerate(order)
    ]
    fields = "filter_order: array<string>, step: int, filter: string, place: int, own: int, before: int"
    return from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>")
