"""Tests for longest common extension queries and periodic runs against naive references. All texts are synthetic."""

import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.periodic_runs import find_periodic_runs
from sensorgrid.llm.recompression import Grammar
from sensorgrid.llm.reports import periodic_run_summary
from tests.llm import plain_runs
from tests.llm.support import documents, random_text, add_clashing_columns
from tests.support.compare import rows

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 5)), max_size=6
).map(lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats])


def reports(spark, texts, **options):
    result_rows = (
        find_periodic_runs(add_clashing_columns(documents(spark, texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.n_words, list(map(tuple, row.runs)), row.collapsed) for row in result_rows
    ]


def make_fibonacci_text(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@given(REPETITIVE_TEXT_STRATEGY)
@settings(deadline=None, max_examples=150)
def test_common_extension_matches_naive_comparison_in_both_directions(inner_symbols):
    symbols = [3, *inner_symbols, 4]
    left_positions, right_positions = np.triu_indices(len(symbols), 1)
    grammar = Grammar.of(np.array(symbols))
    for sequence, sequence_grammar in (
        (symbols, grammar),
        (symbols[::-1], grammar.mirrored()),
    ):
        expected = [
            len(commonprefix([sequence[i:], sequence[j:]]))
            for i, j in zip(left_positions, right_positions)
        ]
        assert (
            sequence_grammar.common_extension(left_positions, right_positions).tolist()
            == expected
        )


def test_grammar_is_shallow_and_compact_for_repetitive_sequence():
    symbols = np.array([ord(letter) for letter in make_fibonacci_text(100_000).split()])
    levels = Grammar.of(symbols).levels
    assert (
        len(levels) < 150
        and len(np.unique(np.concatenate([level.symbols for level in levels]))) < 300
    )
    assert {level.has_blocks for level in levels} == {True, False}
    assert all(level.has_blocks or np.diff(level.bounds).max() == 2 for level in levels)


def test_runs_match_hand_computed_examples(spark):
    texts = [
        "x " * 11,
        "x " * 12,
        "go " + "a b c " * 4 + "a b end",
        "A a " * 6,
        ("n " * 12 + "m ") * 2,
    ]
    assert reports(spark, texts) == [
        (11, [], ("x " * 11).strip()),
        (12, [(0, 12, 1)], "x"),
        (16, [(1, 14, 3)], "go a b c end"),
        (12, [(0, 12, 2)], "A a"),
        (26, [(0, 12, 1), (0, 26, 13), (13, 12, 1)], "n m"),
    ]


def test_nested_and_overlapping_runs_match_reference(spark):
    rng = random.Random(0)

    def make_nested_repeats(depth):
        if not depth:
            return rng.choice(["a", "b", "é", "a\x00"]) + rng.choice([" ", "\n", " \t"])
        return "".join(
            make_nested_repeats(depth - 1) for _ in range(rng.randint(1, 3))
        ) * rng.choice([1, 1, 2, 3, 7])

    texts = [make_nested_repeats(rng.randint(1, 4)) for _ in range(300)] + [
        make_fibonacci_text(size) for size in (12, 13, 100, 3000)
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(80)] + [
        "x x x x x x x"
    ] * 4
    for min_words in (2, 12):
        assert reports(spark, texts, min_words=min_words) == [
            plain_runs.report(text, min_words) for text in texts
        ]


def test_handles_very_long_texts_and_periods(spark):
    long_text = " ".join(f"w{number}" for number in range(150_000))
    texts = [
        f"start {long_text} {long_text} w0",
        "again " * 300_000,
        f"{long_text} {long_text[:-1]}!",
        f"{long_text} " + "to and fro " * 4,
    ]
    assert [
        (runs, len(collapsed.split())) for _, runs, collapsed in reports(spark, texts)
    ] == [
        ([(1, 300_001, 150_000)], 150_001),
        ([(0, 300_000, 1)], 1),
        ([], 300_000),
        ([(150_000, 12, 3)], 150_003),
    ]


def test_summary_matches_reference_for_edge_cases_and_ties(spark, odd_corpus):
    tied_df = documents(
        spark,
        [
            (200, "a b " * 7 + f"{random_text(1, 9)} " + "c " * 14),
            (201, "c " * 14 + "a b " * 7),
        ],
    )
    docs = read_table(spark, odd_corpus, "documents").unionByName(
        tied_df, allowMissingColumns=True
    )
    expected = [
        (doc_id, *plain_runs.summarize_text(text))
        for doc_id, text in rows(docs, "doc_id", "text")
    ]
    assert sorted(rows(periodic_run_summary(docs)), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(
    spark, empty_corpus, capsys
):
    summary_df = periodic_run_summary(read_table(spark, empty_corpus, "documents"))
    summary_df.explain()
    assert (
        summary_df.collect() == []
        and len(summary_df.columns) == 8
        and "Exchange" not in capsys.readouterr().out
    )
