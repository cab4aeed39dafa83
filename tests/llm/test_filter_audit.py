"""Test the audit against every filter order, and its least-squares fit against Shapley values. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from sensorgrid.llm.filter_audit import (
    SCREENING_FILTERS,
    audit_filters,
    count_coalition_removals,
    screen_documents,
)
from sensorgrid.llm.shapley import shapley_weights
from tests.llm.support import documents, add_clashing_columns
from tests.support.compare import create_df, rows


@pytest.mark.parametrize("n_players", range(1, 7))
def test_constrained_fit_equals_mean_marginal_contribution(n_players):
    rng = random.Random(n_players)
    coalition_values = [0, *(rng.randrange(10**30) for _ in range(2**n_players - 1))]
    contributions = [0] * n_players
    for order in permutations(range(n_players)):
        for step, player in enumerate(order):
            coalition = sum(1 << predecessor for predecessor in order[:step])
            contributions[player] += (
                coalition_values[coalition | 1 << player] - coalition_values[coalition]
            )
    shapley_values = [
        sum(weight * value for weight, value in zip(row, coalition_values))
        for row in shapley_weights(n_players)
    ]
    assert shapley_values == [
        Fraction(contribution, factorial(n_players)) for contribution in contributions
    ]


def test_audit_matches_running_custom_filters_in_every_order(spark):
    rng = random.Random(1)
    filter_names = ["own", "step", "failed"]
    flags = [True, False, False, None]
    input_rows = [
        (rng.choice(["x", "x", None]), *rng.choices(flags, k=4)) for _ in range(300)
    ] + [("y", *[False] * 4)]
    df = create_df(
        spark,
        "part string, own boolean, step boolean, failed boolean, removed boolean",
        input_rows,
    )
    audit = audit_filters(
        df,
        {name: col(name) for name in filter_names},
        col("part"),
        {"lost": col("removed")},
    )

    actual = {
        (row.part, tuple(row.filter_order), row.step): row for row in audit.collect()
    }
    assert len(actual) == audit.count() == 3 * 6 * 3
    for (part, order, step), row in actual.items():
        docs = [
            ({name for name, fails in zip(filter_names, doc[1:]) if fails}, doc[4])
            for doc in input_rows
            if doc[0] == part
        ]
        name, previous_filters = order[step - 1], order[: step - 1]
        removed_labels = [
            label
            for failed, label in docs
            if name in failed and failed.isdisjoint(previous_filters)
        ]
        assert (row["filter"], row.removed, row.lost) == (
            name,
            len(removed_labels),
            removed_labels.count(True),
        )
        assert row.kept == sum(failed.isdisjoint(order[:step]) for failed, _ in docs)
        assert row.redundant == sum(
            name in failed and not failed.isdisjoint(previous_filters)
            for failed, _ in docs
        )
        assert row.unique_fails == sum(failed == {name} for failed, _ in docs)
        same_filter_rows = [
            other
            for other in actual.values()
            if (other.part, other["filter"]) == (part, name)
        ]
        assert row.shapley == sum(other.removed for other in same_filter_rows)


def test_counts_removals_for_every_coalition(spark):
    filters = {"even": col("id") % 2 == 0, "small": col("id") < 3}
    actual = count_coalition_removals(spark.range(10), filters, lit("all"), {})
    assert rows(actual, "coalition", "n_rows", "removed") == [
        (0, 10, 0),
        (1, 10, 5),
        (2, 10, 3),
        (3, 10, 6),
    ]
    with pytest.raises(ValueError, match="from 1 to"):
        count_coalition_removals(spark.range(1), {}, lit(""), {})


def test_filter_thresholds_and_duplicate_detection_with_repeated_or_null_ids(spark):
    def make_text(n_words, n_distinct):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    cases = [
        (1, make_text(200, 100), ""),
        (2, make_text(199, 100), "is_short"),
        (3, make_text(201, 100), "is_repetitive"),
        (4, "AB" + "😀" * 98, "is_short"),
        (5, "AB" + "😀" * 97, "is_short is_shouting"),
        (6, make_text(300_000, 200_000) + "|", "has_symbols"),
        (7, None, "is_short"),
        (7, None, "is_short"),
        (8, "", "is_short is_copy"),
        (9, make_text(200, 100), "is_copy"),
        (10, make_text(200, 100) + " ", ""),
        (None, "", "is_short"),
    ]
    docs = add_clashing_columns(
        documents(spark, [case[:2] for case in cases])
    ).withColumn("source", expr("STRING(doc_id)"))
    labels = create_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1)],
    )
    actual = (
        screen_documents(docs, add_clashing_columns(labels))
        .orderBy(asc_nulls_last("doc_id"))
        .collect()
    )
    assert [
        " ".join(name for name in SCREENING_FILTERS if row[name]) for row in actual
    ] == [case[2] for case in cases]
    assert [(row.is_good, row.is_toxic) for row in actual] == [(True, True)] + [
        (False, False)
    ] * 11
