"""Tests for entity resolution from raw names to rooms."""

import random
from difflib import SequenceMatcher

import pytest
from pyspark.errors import PySparkException

from sensorgrid.operators import entities
from sensorgrid.operators.fuzzy import match_fuzzy
from sensorgrid.operators.lookup import Lookup
from tests.support.compare import at, create_df, rows

ROOM_LIST = [("g205", "s", 0), ("g106", "s", 1), ("g107", "s", 2), ("g207", "s", 3)]


@pytest.fixture
def rooms(spark):
    return create_df(spark, "room string, site string, room_order int", ROOM_LIST)


def texts(spark, values, column="name"):
    return create_df(spark, f"{column} string", [(value,) for value in values])


def random_texts(seed, count, max_length):
    rng = random.Random(seed)
    return {
        "".join(rng.choices("abB1_.\n\N{DOOR}", k=rng.randrange(max_length + 1)))
        for _ in range(count)
    }


def test_substring_filter_is_literal_and_case_insensitive(spark, rooms):
    names_df = texts(spark, ["D_G106", "g106", "a.1", "ab1", "hall", None, "hall"])
    assert rows(
        entities.filter_by_room_substring(names_df, "name", ["g106", "A.1"])
    ) == [("D_G106",), ("a.1",), ("g106",)]
    assert rows(entities.filter_by_room_substring(names_df, "name", [])) == []
    assert rows(entities.filter_rooms_exact(names_df, "name", rooms)) == [("g106",)]
    unique_names = [
        row.name for row in entities.distinct_names(names_df, "name").collect()
    ]
    assert unique_names == ["D_G106", "a.1", "ab1", "g106", "hall"]


@pytest.mark.parametrize("ignore_case", [True, False])
def test_containment_match_equals_brute_force(spark, ignore_case):
    names = random_texts(1, 300, 12)
    room_names = random_texts(2, 40, 4)
    normalize = str.lower if ignore_case else str
    matches_df = entities.match_by_containment(
        texts(spark, names), "name", texts(spark, room_names, "room"), ignore_case
    )
    assert rows(matches_df) == sorted(
        (name, room)
        for name in names
        for room in room_names
        if normalize(room) in normalize(name)
    )


def test_matches_room_at_end_of_very_long_string(spark, rooms):
    matches_df = entities.match_by_containment(
        texts(spark, ["é, " * 100_000 + "G207"]), "name", rooms
    )
    assert rows(matches_df, "room") == [("g207",)]


def test_longest_match_breaks_ties_by_greatest_room_name(spark):
    rooms_df = texts(spark, ["a1", "a12", "b12"], "room")
    matches_df = entities.match_longest_room(
        texts(spark, ["d_A12", "a12b12", "zz"]), "name", rooms_df
    )
    assert rows(matches_df) == [("a12b12", "b12", 6 / 9), ("d_A12", "a12", 6 / 8)]


def test_rank_match_rejects_unequal_counts(spark, rooms):
    def create_names_df(*values):
        return create_df(
            spark, "name string, site string", [(value, "s") for value in values]
        )

    matches_df = entities.match_by_rank(
        create_names_df("d_g207", "d_g106", "d_g205", "d_g107", "d_g106"), "name", rooms
    )
    assert all(name.endswith(room) for name, room in rows(matches_df, "name", "room"))

    partial_df = create_names_df("d_g106", "d_g207")
    assert rows(
        entities.match_by_rank(partial_df, "name", rooms, strict=False), "room"
    ) == [(None,), (None,)]
    with pytest.raises(PySparkException, match="differ in number"):
        entities.match_by_rank(partial_df, "name", rooms).collect()


def test_fuzzy_match_breaks_ties_by_greatest_room_name_and_leaves_long_ids_unmatched(
    spark, rooms
):
    ids_df = texts(
        spark, ["G106", "d_g106_1", "d_g205_12", "d_g106_7", "raam_g207_links", None]
    )
    assert rows(match_fuzzy(ids_df, "name", rooms)) == [
        ("G106", "g106", 1.0),
        ("d_g106_1", "g106", 8 / 12),
        ("d_g106_7", "g107", 8 / 12),
        ("d_g205_12", "g205", 8 / 13),
    ]


@pytest.mark.parametrize("cutoff", [0.3, 0.6, 0.8, 1.0])
def test_fuzzy_pruning_preserves_all_matches(spark, cutoff):
    names = random_texts(3, 300, 12)
    room_names = random_texts(4, 25, 6)
    best_matches = [
        (
            name,
            *max(
                (SequenceMatcher(None, r.lower(), name.lower()).ratio(), r)
                for r in room_names
            ),
        )
        for name in names
    ]
    matches_df = match_fuzzy(
        texts(spark, names), "name", texts(spark, room_names, "room"), cutoff
    )
    assert rows(matches_df) == sorted(
        (name, room, score) for name, score, room in best_matches if score >= cutoff
    )


def test_name_mapping_replaces_exact_matches_only(spark):
    mapping_df = create_df(spark, "name string, room string", [("d_g106_1", "g106")])
    mapped_df = entities.apply_name_mapping(
        texts(spark, ["d_g106_1", "d_g106_10", None]), "name", mapping_df
    )
    assert rows(mapped_df) == [("d_g106_10",), ("g106",), (None,)]


def test_expands_site_rows_to_all_rooms_in_site(spark, rooms):
    weather_df = create_df(
        spark, "site string, degrees int", [("s", 4), ("elsewhere", 9)]
    )
    expanded_df = entities.expand_site_rows_to_rooms(weather_df, Lookup.of(rooms))
    assert rows(expanded_df, "room", "degrees") == sorted(
        (room, 4) for room, _, _ in ROOM_LIST
    )


def test_orders_by_room_list_and_flags_covered_rooms(spark, rooms):
    readings = [("g106", at("00:10")), ("g205", at("00:30")), ("g106", at("00:00"))]
    readings_df = create_df(spark, "room string, ts timestamp_ntz", readings)
    assert [
        tuple(row) for row in entities.order_by_room_list(readings_df, rooms).collect()
    ] == [*readings[1:], readings[0]]
    coverage = dict(
        rows(entities.mark_covered_rooms(rooms, readings_df), "room", "has_source")
    )
    assert coverage == {"g106": True, "g107": False, "g205": True, "g207": False}
