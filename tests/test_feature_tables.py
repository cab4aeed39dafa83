"""Tests for the main job's options, reports and output tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensorgrid import Period, StoredTable
from sensorgrid.plans.cleaning import (
    clean_climate,
    clean_ventilation,
    clean_window_contacts_fuzzy,
)
from sensorgrid.plans.model_inputs import model_input_table
from sensorgrid.sources.sinks import publish_splits
from tests.support.awkward import write_tables
from tests.support.compare import after, at, create_df, rows

NEW_YEARS_EVE = Period("before", date(2023, 12, 31), date(2023, 12, 31))
NEW_YEARS_DAY = Period("after", date(2024, 1, 1), date(2024, 1, 1))


def make_small_site_tables(
    counts_by_minute: dict[int, float | None],
) -> dict[str, list[tuple]]:
    """Build tables for three rooms with readings around midnight. Only r1 has ventilation, and r3 has no radiator."""

    def make_readings(devices, *values):
        keys = [
            (device, after(minute)) for device in devices for minute in counts_by_minute
        ]
        return [(row_id, *key, None, *values) for row_id, key in enumerate(keys)]

    bridge_rows = [
        ("r1 r2 r3", "klimaat", "k"),
        ("r1 r2 r3", "personentellers", "p"),
        ("r1", "ventilatie", "v"),
    ]
    return {
        "lokalen": [("r3", "s", 0), ("r2", "s", 1), ("r1", "s", 2)],
        "lokalen_sensoren": bridge_rows,
        "lokalen_radiatoren": [("r1 r2", 1)],
        "klimaat": make_readings("k", 20, 50, 600),
        "radiatoren": make_readings([1], 0, 40, 35, 5),
        "ventilatie": make_readings("v", 30, 31),
        "ramen": make_readings(["r1", "r2", "r3"], "dicht", 0),
        "weather": make_readings("s", 3),
        "personentellers": [
            (n, "p", after(minute), None, count)
            for n, (minute, count) in enumerate(counts_by_minute.items())
        ],
    }


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("site"),
        make_small_site_tables({-20: 2, -10: 4, 0: None, 10: 90}),
    )


def test_cleaning_job_reports_coverage_and_uncovered_rooms(spark, site, tmp_path):
    cleaned_df = clean_ventilation(
        spark, site, measures=["afvoersnelheid"], output=str(tmp_path)
    )
    assert rows(cleaned_df, "room", "ventilatie_afvoersnelheid") == [("r1", 31)] * 4
    assert rows(StoredTable(spark, tmp_path / "coverage").read()) == [
        ("s", after(-20), after(10))
    ]
    assert [
        row.room
        for row in StoredTable(spark, tmp_path / "uncovered_rooms").read().collect()
    ] == ["r3", "r2"]


def test_unselected_rooms_do_not_narrow_time_window(spark, awkward):
    assert "e500" not in set(awkward.clean_climate()["room"])
    assert rows(
        clean_climate(spark, awkward.folder, rooms=["e500"]).select("room").distinct()
    ) == [("e500",)]


def test_republish_removes_stale_rows_and_never_overwrites_unrelated_data(
    spark, tmp_path
):
    def fail_validation(written_df):
        raise ValueError("refused")

    first_df, second_df = (
        create_df(spark, "split string, room string, n int", [("train", room, 1)])
        for room in ("007", "b")
    )
    path = str(tmp_path / "splits")
    assert rows(publish_splits(first_df, path)) == rows(first_df)
    publish_splits(second_df, path)
    with pytest.raises(ValueError, match="refused"):
        publish_splits(first_df, path, fail_validation)
    assert rows(spark.read.parquet(path), "split", "room", "n") == rows(second_df)
    with pytest.raises(FileExistsError, match="holds other data"):
        publish_splits(first_df, str(tmp_path))


def test_fuzzy_matched_contact_adds_readings_without_dropping_rows(spark, tmp_path):
    contacts = [
        (name, after(minute), None, None, 0)
        for name in ("bk312", "bk313")
        for minute in range(0, 1440, 10)
    ]
    contacts += [
        (name, after(minute), None, None, 1)
        for name in ("BK319", "bk-450")
        for minute in (600, 610)
    ]
    contacts += [
        ("bk-312", after(700), None, None, 1),
        ("bk459", after(800), None, None, 1),
    ]
    tables = {
        "lokalen": [("bk312", "s", 0), ("bk313", "s", 1), ("bk450", "s", 2)],
        "ramen": [(row_id, *row) for row_id, row in enumerate(contacts)],
    }
    cleaned_df = clean_window_contacts_fuzzy(
        spark, write_tables(tmp_path, tables), output=str(tmp_path / "output")
    )
    assert rows(cleaned_df.groupBy("room").count()) == [
        ("bk312", 144),
        ("bk313", 144),
        ("bk450", 2),
    ]
    expected_open = [
        ("bk312", after(700)),
        ("bk450", after(600)),
        ("bk450", after(610)),
    ]
    assert rows(cleaned_df.filter("ramen_raamopen = 1"), "room", "ts") == expected_open
    assert rows(
        StoredTable(spark, tmp_path / "output" / "guesses").read(),
        "device_id",
        "is_tied",
        "is_used",
    ) == [
        ("BK319", True, False),
        ("bk-312", False, True),
        ("bk-450", False, True),
        ("bk459", False, False),
    ]


@pytest.mark.parametrize(
    "job, datasets",
    [
        (model_input_table, {"split=valid1/room=r1", "split=valid1/room=r2"}),
    ],
)
def test_output_tables_are_partitioned_by_room(spark, site, tmp_path, job, datasets):
    result_df = job(spark, site, output=str(tmp_path))
    (data_dir,) = tmp_path.glob("*/data/*")
    assert {
        str(file.parent.relative_to(data_dir)) for file in data_dir.rglob("*.parquet")
    } == datasets
    assert rows(StoredTable(spark, data_dir.parents[1]).read()) == rows(result_df)
