"""Tests for weather forecast validation, resampling and time zone handling."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from sensorgrid import StoredTable
from sensorgrid.functions.time import epoch_to_local, local_to_epoch
from sensorgrid.operators.resample import resample_mean
from sensorgrid.operators.steps import resample_time_weighted, upsample_ffill
from sensorgrid.plans.forecasts import land_forecast_steps, prepare_forecast
from sensorgrid.sources.catalog import FORECAST_BLOCKS, TABLE_SCHEMAS, to_ddl
from tests.support.compare import after, assert_same_rows, at, create_df, rows

QUARTER_PAST_FOUR_EPOCH = 1709392500


def block(forecast_id, values, **overrides):
    """Build a forecast block row with 15-minute steps, starting at 16:15 Brussels time on 2 March 2024."""
    defaults = (
        forecast_id,
        "s",
        50.0,
        5.0,
        datetime(2024, 3, 2, 15, 15, tzinfo=UTC),
        "Europe/Brussels",
        QUARTER_PAST_FOUR_EPOCH,
    )
    fields = (
        *defaults,
        QUARTER_PAST_FOUR_EPOCH + 900 * len(values),
        900,
        values,
        values,
    )
    return tuple(
        (dict(zip(TABLE_SCHEMAS[FORECAST_BLOCKS], fields)) | overrides).values()
    )


def tables(spark, *blocks):
    return {
        FORECAST_BLOCKS: create_df(
            spark, to_ddl(TABLE_SCHEMAS[FORECAST_BLOCKS]), list(blocks)
        )
    }


def collect_temperatures(df):
    return [
        (ts.strftime("%H:%M"), value)
        for ts, value in rows(df, "ts", "apparent_temperature")
    ]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([10, 20, 40, 80], [10, 10, 20, 30, 40, 80]),
        ([10, None, 40, 80], [10, 10, None, 40, 40, 80]),
    ],
)
def test_resamples_15_minute_steps_to_time_weighted_buckets(spark, values, expected):
    actual = collect_temperatures(
        prepare_forecast(spark, tables(spark, block(1, values), block(1, values)))
    )
    assert actual == list(
        zip(["16:10", "16:20", "16:30", "16:40", "16:50", "17:00"], expected)
    )


@pytest.mark.parametrize(
    "start", [datetime(2024, 3, 2, 16, 35), datetime(2024, 3, 2, 15, 35, tzinfo=UTC)]
)
def test_respects_start_horizon_interval_and_location(spark, start):
    input_tables = tables(
        spark, block(1, [10, 20, 40, 80, 160]), block(2, [1, 1, 1, 1, 1], latitude=51.0)
    )
    forecast_df = prepare_forecast(
        spark,
        input_tables,
        start=start,
        horizon_minutes=30,
        every=30,
        location=(50.0, 5.0),
    )
    assert collect_temperatures(forecast_df) == [("16:30", 30), ("17:00", 80)]


def test_hourly_buckets_align_to_local_time(spark):
    forecast_df = prepare_forecast(
        spark, tables(spark, block(1, [10, 20], timezone="Asia/Kolkata")), every=60
    )
    assert collect_temperatures(forecast_df) == [("20:00", 10), ("21:00", 20)]


def test_quarantines_malformed_blocks_and_rerun_is_idempotent(spark, tmp_path):
    malformed_blocks = {
        "unknown_timezone": block(2, [1], timezone="+01:00"),
        "bad_start": block(3, [1], start_epoch=QUARTER_PAST_FOUR_EPOCH + 1),
        "bad_step": block(4, [1], step_seconds=None),
        "empty_axis": block(5, []),
        "length_mismatch": block(6, [1, 2], precipitation=[1]),
    }
    input_tables = tables(
        spark, block(1, [1, 2]), *malformed_blocks.values(), *malformed_blocks.values()
    )
    for _ in range(2):
        assert rows(
            land_forecast_steps(spark, input_tables, output=str(tmp_path)), "step_no"
        ) == [(0,), (1,)]
    quarantined_df = StoredTable(spark, tmp_path / "malformed_blocks").read()
    assert rows(quarantined_df, "forecast_id", "reason") == list(
        enumerate(malformed_blocks, 2)
    )


def test_time_weighted_resample_equals_mean_of_per_minute_forward_fill(spark):
    points = {3: 10.0, 18: None, 19: 40.0, 55: 7.0, 3000: 80.0}
    series_df = create_df(
        spark,
        "site string, ts timestamp_ntz, x double",
        [("s", after(minute), x) for minute, x in points.items()],
    )
    upsampled_df = upsample_ffill(series_df, ["site"])
    assert upsampled_df.count() == 2998
    assert rows(upsampled_df.filter(col("x").isNull()), "ts") == [(after(18),)]
    assert_same_rows(
        resample_time_weighted(series_df, ["x"], ["site"]),
        resample_mean(upsampled_df, ["x"], ["site"]).toArrow(),
    )


@pytest.mark.parametrize(
    "day, utc, back",
    [
        ("2023-03-26", "01:30", "03:30"),
        ("2023-10-29", "00:30", "02:30"),
        ("2024-01-01", "01:30", "02:30"),
    ],
)
def test_dst_gap_or_overlap_uses_offset_before_transition(spark, day, utc, back):
    epoch = local_to_epoch("ts", "Europe/Brussels")
    df = create_df(spark, "ts timestamp_ntz", [(at("02:30", day),)])
    result_df = df.select(epoch, epoch_to_local(epoch, "Europe/Brussels"))
    assert rows(result_df) == [
        (at(utc, day).replace(tzinfo=UTC).timestamp(), at(back, day))
    ]
