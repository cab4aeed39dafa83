"""Tests for cropping, resampling and densifying time series, using hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import count

from sensorgrid import SEASONS, Period
from sensorgrid.operators.entities import attach_room
from sensorgrid.operators.impute import impute_mean, impute_mode
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.resample import (
    max_by_timestamp,
    mean_by_timestamp,
    densify,
    summarise_grid_gaps,
    resample,
    resample_max,
    resample_mean,
)
from sensorgrid.operators.series import (
    compute_common_window,
    crop_to_window,
    clip_spans_to_periods,
    prefix_columns,
    select_features,
    set_event_time,
    split_by_period,
    trim_to_aligned_start,
)
from sensorgrid.periods import validate_periods
from tests.support.compare import at, create_df, rows

SERIES_SCHEMA = "room string, ts timestamp_ntz, value double"
SPANS_SCHEMA = "room string, first_ts timestamp_ntz, last_ts timestamp_ntz"


def test_operators_compose_into_cleaning_pipeline(spark):
    readings_by_device = {
        1: {"00:03": 5.0, "00:10": 10.0, "00:15": 30.0, "00:41": 40.0, "00:55": 99.0},
        2: {"00:10": 20.0},
        3: {"00:07": 1.0, "00:12": 2.0, "00:20:30": 3.0, "00:45": 5.0},
        9: {"00:30": 7.0},
    }
    readings = create_df(
        spark,
        "device_id int, ts timestamp_ntz, value double",
        [
            (device, at(time), value)
            for device, series in readings_by_device.items()
            for time, value in series.items()
        ],
    )
    device_rooms = create_df(
        spark,
        "device_id int, site string, room string",
        [(1, "s", "a"), (2, "s", "a"), (3, "s", "b")],
    )

    room_readings = attach_room(readings, Lookup.of(device_rooms))
    window = compute_common_window(room_readings)
    averaged = mean_by_timestamp(
        crop_to_window(room_readings, Lookup.of(window)), ["value"]
    )
    cleaned = impute_mean(
        densify(resample_mean(trim_to_aligned_start(averaged), ["value"])), ["value"]
    )

    assert rows(window) == [("s", at("00:07"), at("00:45"))]
    assert rows(cleaned) == [
        ("a", at("00:10"), 22.5),
        ("a", at("00:20"), 31.25),
        ("a", at("00:30"), 31.25),
        ("a", at("00:40"), 40.0),
        ("b", at("00:20"), 3.0),
        ("b", at("00:30"), 4.0),
        ("b", at("00:40"), 5.0),
    ]


def test_flags_aggregate_by_max_and_mode_ties_use_smallest_value(spark):
    samples = [
        ("00:00", 0.0),
        ("00:00", 1.0),
        ("00:10", 0.0),
        ("00:30", 1.0),
        ("00:40", 0.0),
    ]
    readings = create_df(
        spark, SERIES_SCHEMA, [("a", at(time), value) for time, value in samples]
    )
    grid = densify(resample_max(max_by_timestamp(readings, ["value"]), ["value"]))
    assert [row[2] for row in rows(grid)] == [1, 0, None, 1, 0]
    assert [row[2] for row in rows(impute_mode(grid, ["value"]))] == [1, 0, 0, 1, 0]


def test_series_without_aligned_reading_is_dropped(spark):
    readings = create_df(
        spark,
        SERIES_SCHEMA,
        [
            ("a", at("00:01"), 1.0),
            ("a", at("00:19:59"), 2.0),
            ("b", at("00:10:59"), None),
        ],
    )
    assert rows(trim_to_aligned_start(readings)) == [("b", at("00:10:59"), None)]


def test_features_are_cast_to_finite_doubles_in_requested_order(spark):
    raw = create_df(
        spark,
        "room string, tijdstip timestamp_ntz, msg_timestamp long, level float, rain boolean",
        [
            ("a", at("00:00"), 1, float("nan"), True),
            ("b", at("00:00"), 2, float("-inf"), False),
        ]
        + [("c", at("00:00"), None, 0.5, None)],
    )
    features = prefix_columns(
        select_features(set_event_time(raw), ["rain", "level"]),
        "roof",
        ["rain", "level"],
    )
    assert features.dtypes[2:] == [("roof_rain", "double"), ("roof_level", "double")]
    assert [row[2:] for row in rows(features)] == [
        (1.0, None),
        (0.0, None),
        (None, 0.5),
    ]
    with pytest.raises(ValueError, match="snow"):
        select_features(set_event_time(raw), ["snow"])


def test_buckets_can_start_at_an_offset_and_span_midnight(spark):
    times = [at("23:30"), at("00:29:59", "2024-01-02"), at("00:30", "2024-01-02")]
    hourly = resample(
        create_df(spark, SERIES_SCHEMA, [("a", time, 1.0) for time in times]),
        {"n": count("*")},
        [],
        60,
        30,
    )
    assert rows(hourly) == [(times[0], 2), (times[2], 1)]


def test_rejects_bucket_width_that_does_not_divide_24_hours(spark):
    with pytest.raises(ValueError, match="divide 24 hours"):
        resample_mean(create_df(spark, SERIES_SCHEMA, []), ["value"], every=7)


@pytest.mark.parametrize("day", ["2023-03-26", "2023-10-29", "1969-12-31"])
def test_every_date_has_144_buckets(spark, day):
    grid = densify(
        create_df(
            spark,
            SERIES_SCHEMA,
            [("a", at("00:00", day), 1.0), ("a", at("23:50", day), 2.0)],
        )
    )
    assert rows(summarise_grid_gaps(grid), "n_rows", "n_present", "n_missing") == [
        (144, 144, 0)
    ]


def test_daily_grid_ignores_dst_transition(spark):
    days = [datetime(2023, 3, day) for day in range(24, 29)]
    grid = densify(
        create_df(spark, "ts timestamp_ntz", [(days[0],), (days[-1],)]),
        keys=[],
        every=1440,
    )
    assert rows(grid) == [(day,) for day in days]


def test_densify_supports_multiple_spans_per_day(spark):
    buckets = create_df(
        spark,
        SERIES_SCHEMA,
        [
            ("a", at(time), 1.0)
            for time in ("00:00", "00:20", "00:40", "01:00", "02:00")
        ],
    )
    spans = [("a", "00:10", "00:20"), ("a", "01:00", "01:10"), ("b", "00:20", "00:10")]
    grid = densify(
        buckets,
        spans=create_df(
            spark,
            SPANS_SCHEMA,
            [(room, at(first), at(last)) for room, first, last in spans],
        ),
    )
    assert rows(grid, "ts", "value") == [
        (at("00:10"), None),
        (at("00:20"), 1),
        (at("01:00"), 1),
        (at("01:10"), None),
    ]


def test_gap_summary_counts_short_and_multi_day_gaps(spark):
    times = [
        at("00:00"),
        at("00:10"),
        at("00:15"),
        at("00:40"),
        at("00:40", "2024-01-11"),
    ]
    report = summarise_grid_gaps(
        create_df(spark, SERIES_SCHEMA, [("a", time, None) for time in times])
    )
    assert rows(report) == [("a", 5, times[0], times[-1], 4, 1441, 2, 1439, False)]


def test_split_date_bounds_are_inclusive(spark):
    expected = {
        "2022-09-30 23:50": None,
        "2022-10-01 00:00": "train",
        "2023-03-31 23:59:59.5": "train",
        "2023-04-01 00:00": None,
        "2023-12-31 23:50": "valid1",
        "2024-01-15 12:00": None,
        "2024-02-29 12:00": "valid2",
    }
    labelled = [
        (datetime.fromisoformat(time), split) for time, split in expected.items()
    ]
    times = create_df(spark, "ts timestamp_ntz", labelled)
    assert rows(split_by_period(times, SEASONS)) == [row for row in labelled if row[1]]


def test_spans_are_clipped_to_overlapping_periods(spark):
    spans = create_df(
        spark,
        SPANS_SCHEMA,
        [("a", at("12:00", "2023-03-31"), at("00:00", "2023-10-01"))],
    )
    assert rows(clip_spans_to_periods(spans, SEASONS)) == [
        ("a", at("12:00", "2023-03-31"), at("23:50", "2023-03-31")),
        ("a", at("00:00", "2023-10-01"), at("00:00", "2023-10-01")),
    ]


def test_rejects_invalid_periods():
    january = Period("january", date(2024, 1, 1), date(2024, 1, 31))
    validate_periods([Period("february", date(2024, 2, 1), date(2024, 2, 1)), january])
    with pytest.raises(ValueError, match="overlap"):
        validate_periods([Period("late", date(2024, 1, 31), date(2024, 2, 5)), january])
    with pytest.raises(ValueError, match="distinct names"):
        validate_periods(
            [january, Period("january", date(2025, 1, 1), date(2025, 1, 31))]
        )
    with pytest.raises(ValueError, match="ends before"):
        Period("backwards", date(2024, 1, 2), date(2024, 1, 1))
