"""Tests that diagonal voting matches exact phrases and edited license notices, but not texts that only share words."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.license_templates import KEY_PHRASES, NOTICES
from sensorgrid.llm.licenses import Template, find_closest_passage, scan_licenses
from tests.llm.support import documents, apply_random_edits, random_text
from tests.support.compare import rows

PASSAGE_STRATEGY = st.lists(st.integers(0, 2), max_size=9).map(tuple)
NOTICE_TEMPLATE = Template("made-up", " ".join(f"term{number}" for number in range(31)))


def matches(spark, texts, templates):
    scanned_rows = rows(scan_licenses(documents(spark, texts), templates))
    return [
        [
            (match["label"], match["start"], match["end"], match["score"])
            for match in row[2]
        ]
        for row in scanned_rows
    ]


@cache
def distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@settings(deadline=None)
@given(PASSAGE_STRATEGY.filter(len), PASSAGE_STRATEGY)
def test_closest_passage_has_minimum_edit_distance(pattern, words):
    edits, start, end = find_closest_passage(np.array(pattern), np.array(words))
    positions = range(len(words) + 1)
    assert edits == distance(pattern, words[start:end])
    assert edits == min(
        distance(pattern, words[i:j]) for i in positions for j in positions
    )


def test_finds_every_notice_within_edit_tolerance(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(n, 20)} {apply_random_edits(NOTICE_TEMPLATE.text, n % 7, rng)} {random_text(n + 1, 20)}"
        for n in range(140)
    ]
    for doc_id, doc_matches in enumerate(matches(spark, texts, [NOTICE_TEMPLATE])):
        assert (
            len(doc_matches) == 1
            and doc_matches[0][3] >= 1 - doc_id % 7 / 31 - 1e-9
            and abs(doc_matches[0][1] - 20) <= doc_id % 7
        )


def test_rejects_partial_and_reordered_notices(spark):
    words = NOTICE_TEMPLATE.text.split()
    texts = [
        words[:20],
        words[16:] + words[:16],
        words[:3] * 40,
        words + ["and"] * 50 + words,
    ]
    actual = matches(spark, list(map(" ".join, texts)), [NOTICE_TEMPLATE])
    assert actual == [[], [], [], [("made-up", 0, 31, 1), ("made-up", 81, 112, 1)]]


def test_finds_adjacent_and_overlapping_exact_phrases(spark):
    templates = [
        Template("twice", "la la", exact=True),
        Template("once", "LA", exact=True),
    ]
    assert [
        [match[:2] for match in doc_matches]
        for doc_matches in matches(spark, ["La-la, la!", "lala", None], templates)
    ] == [
        [("twice", 0), ("once", 0), ("twice", 1), ("once", 1), ("once", 2)],
        [],
        [],
    ]


def test_labels_standard_notices_even_at_end_of_very_long_text(spark):
    texts = [
        f"{random_text(1, 300_000)} Licensed under the Apache Licence, version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.",
    ]
    labels = [
        [match[0] for match in doc_matches]
        for doc_matches in matches(spark, texts, KEY_PHRASES + NOTICES)
    ]
    assert labels == [["apache-2.0"], ["gpl-3.0", "gpl"], ["cc-by", "cc-by-nc"]]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(documents(spark, ["text"]), [Template("empty", "...")])
