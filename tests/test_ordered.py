"""Operators that process a series in time chunks match a single window over the whole series."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, floor, lag, last, lead

from sensorgrid.operators.intervals import (
    explode_interval_buckets,
    explode_range,
    aggregate_segment_totals,
    summarise_intervals,
)
from sensorgrid.operators.ordered import (
    CHUNK_KEYS,
    CHUNK_ROWS_SETTING,
    Frame,
    carry,
    with_running_totals,
    with_chunk_keys,
    with_neighbours,
    with_next_row,
    with_previous_row,
)
from sensorgrid.operators.runs import find_constant_runs, merge_runs
from tests.support.compare import after, assert_same_rows, create_df, rows

READINGS_SCHEMA = "id long, room string, ts timestamp_ntz, value double"


def random_series(
    seed: int, gap_minutes: list[int], values: list[float | None], length: int = 1500
) -> list[tuple]:
    rng, readings = random.Random(seed), []
    for room in ("a", "b"):
        minute = 0
        for _ in range(length):
            minute += rng.choice(gap_minutes)
            readings.append((len(readings), room, after(minute), rng.choice(values)))
    return readings


@pytest.fixture(scope="module")
def buckets() -> list[tuple]:
    return random_series(1, [10] * 30 + [20, 130, 4000], [None] * 6 + [1.0, 2.0, 3.0])


@pytest.fixture(params=[4, 100_000], ids=["most hours are bursts", "no bursts"])
def chunking(request, spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, str(request.param))
    return session


def test_rows_with_identical_timestamps_are_split_into_multiple_chunks(spark):
    duplicates_df = spark.range(500_000).selectExpr(
        "id * 7 AS id", "'a' AS room", "TIMESTAMP_NTZ '2024-01-01' AS ts"
    )
    chunk_sizes = [
        size
        for (size,) in rows(
            with_chunk_keys(duplicates_df, ["room"]).groupBy(*CHUNK_KEYS).count(),
            "count",
        )
    ]
    assert sum(chunk_sizes) == 500_000 and max(chunk_sizes) <= 10_000


def test_uniform_high_rate_series_is_split_into_one_minute_chunks(spark):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '0.004' SECOND * id AS ts"
    readings_df = spark.range(900_000).selectExpr("id", "'a' AS room", ts_expr)
    assert (
        rows(
            with_chunk_keys(readings_df, ["room"]).groupBy(*CHUNK_KEYS).count(), "count"
        )
        == [(15_000,)] * 60
    )


@pytest.mark.parametrize(
    "microsecond",
    ["id * 199", "if(id = 7, 59000000, if(id % 3 = 0, 5, id DIV 300))"],
    ids=["even", "very uneven"],
)
def test_burst_of_distinct_timestamps_has_few_chunk_boundaries_and_one_sort(
    spark, microsecond, capsys
):
    ts_expr = f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL '0.000001' SECOND * ({microsecond}) AS ts"
    burst_df = spark.range(300_000).selectExpr(
        "xxhash64(id) AS id", "'a' AS room", ts_expr
    )
    chunk_sizes = [
        size
        for (size,) in rows(
            with_chunk_keys(burst_df, ["room"]).groupBy(*CHUNK_KEYS).count(), "count"
        )
    ]
    assert (
        sum(chunk_sizes) == 300_000
        and max(chunk_sizes) <= 10_000
        and 2 * len(chunk_sizes) < 3000
    )

    result_df = with_previous_row(burst_df, ["id"], ["room"]).select(
        "id", "previous.id"
    )
    result_df.explain()
    assert len(re.findall(r"Sort \[.* ts#", capsys.readouterr().out)) == 1
    window = Window.partitionBy("room").orderBy("ts", "id")
    assert_same_rows(
        result_df.toDF("id", "before"),
        burst_df.select("id", lag("id").over(window).alias("before")).toArrow(),
    )


def test_previous_and_next_row_match_lag_and_lead_across_chunks_and_gaps(
    spark, chunking, buckets
):
    ties_df = create_df(
        chunking,
        READINGS_SCHEMA,
        random_series(2, [0] * 8 + [1, 7, 60, 5000], [1.0, None]),
    )
    window = Window.partitionBy("room").orderBy("ts", "id")
    result_df = with_previous_row(ties_df, ["id", "value"], ["room"])
    assert rows(result_df, "id", "previous.id") == rows(
        ties_df.select("id", lag("id").over(window))
    )

    buckets_df = create_df(spark, READINGS_SCHEMA, buckets)
    result_df = with_next_row(buckets_df, ["id"], ["room"])
    assert rows(result_df, "ts", "next.id") == rows(
        buckets_df.select("ts", lead("id").over(window))
    )


def test_forward_and_backward_fill_across_any_gap(spark, buckets):
    df = create_df(spark, READINGS_SCHEMA, buckets).withColumn("later", col("value"))
    forward_window, backward_window = (
        Window.partitionBy("room").orderBy(order("ts")) for order in (asc, desc)
    )
    expected_df = df.select(
        "id",
        last("value", True).over(forward_window),
        last("later", True).over(backward_window),
    )
    assert rows(
        carry(df, ["room"], ["value"], ["later"]), "id", "value", "later"
    ) == rows(expected_df)


def test_neighbours_are_selected_by_time_offset(spark, buckets):
    frames = {
        "far": Frame.at("value", 600),
        "before": Frame.at("value", -1),
        "near": Frame(count("value"), -3, 12),
    }
    values = {
        (room, (ts - after(0)).total_seconds() // 600): value
        for _, room, ts, value in buckets
    }
    expected = [
        (
            row_id,
            values.get((room, bucket + 600)),
            values.get((room, bucket - 1)),
            sum(
                values.get((room, bucket + offset)) is not None
                for offset in range(-3, 13)
            ),
        )
        for row_id, (room, bucket) in enumerate(values)
    ]
    assert (
        rows(
            with_neighbours(
                create_df(spark, READINGS_SCHEMA, buckets), frames, ["room"]
            ),
            "id",
            *frames,
        )
        == expected
    )


def test_running_totals_accumulate_across_chunks(spark):
    df = spark.range(-40, 60).selectExpr("id % 2 = 0 AS even", "id", "abs(id) % 7 AS n")
    window = Window.partitionBy("even")
    expected_df = df.select(
        "id", F.sum("n").over(window.orderBy("id")), F.sum("n").over(window)
    )
    result_df = with_running_totals(df, ["n"], ["even"], "id", floor(col("id") / 9))
    assert rows(result_df, "id", "n_so_far", "n_total") == rows(expected_df)


def test_merges_runs_across_midnight_and_nested_runs(spark):
    run_bounds = [
        (0, 10),
        (40, 50),
        (81, 90),
        (1430, 1440),
        (1450, 9000),
        (3000, 3010),
        (5000, 5010),
        (9030, 9040),
    ]
    runs_df = create_df(
        spark,
        "room string, run_start timestamp_ntz, run_end timestamp_ntz, n long",
        [("a", after(start), after(end), 1) for start, end in run_bounds],
    )
    assert rows(merge_runs(runs_df, ["room"], 30, {"n": F.sum("n")})) == [
        ("a", after(0), after(50), 2),
        ("a", after(81), after(90), 1),
        ("a", after(1430), after(9040), 5),
    ]


@pytest.mark.parametrize("min_minutes", [1, 30, 200])
def test_constant_runs_match_sequential_scan(chunking, min_minutes):
    readings = random_series(
        3, [0, 0, 1, 5, 9, 9, 20, 30] * 4 + [31], [1.0] * 14 + [2.0]
    )
    runs = []
    for _, room, ts, value in readings:
        if (
            runs
            and (room, value) == (runs[-1][0], runs[-1][4])
            and (ts - runs[-1][2]).total_seconds() <= 1800
        ):
            runs[-1] = (room, runs[-1][1], ts, runs[-1][3] + 1, value)
        else:
            runs.append((room, ts, ts, 1, value))
    expected = [
        run for run in runs if (run[2] - run[1]).total_seconds() >= min_minutes * 60
    ]
    assert expected
    assert (
        rows(
            find_constant_runs(
                create_df(chunking, READINGS_SCHEMA, readings),
                ["value"],
                ["room"],
                30,
                min_minutes,
            )
        )
        == expected
    )


def test_explodes_ranges_of_any_length(spark):
    ranges_df = create_df(
        spark, "low long, high long", [(3, 2), (7, 7), (-1000, 4000), (None, 1)]
    )
    result_df = explode_range(ranges_df, "n", col("low"), col("high"))
    assert rows(result_df, "low", "n") == [
        *((-1000, n) for n in range(-1000, 4001)),
        (7, 7),
    ]


def test_intervals_include_start_and_exclude_end(spark):
    readings_df = create_df(
        spark,
        READINGS_SCHEMA,
        [(0, "a", after(minute), float(minute)) for minute in (0, 5, 5, 10, 25, 30)],
    )
    bounds = [(0, 10), (5, 25), (5, 6), (11, 19), (-5000, 5000)]
    intervals_df = create_df(
        spark,
        "room string, start timestamp_ntz, end timestamp_ntz",
        [("a", *map(after, pair)) for pair in bounds],
    )
    result_df = summarise_intervals(
        intervals_df, "start", "end", readings_df, "value", ["room"]
    )
    expected = [
        (6, 12.5, 30),
        (3, 10 / 3, 5),
        (2, 5, 5),
        (3, 20 / 3, 10),
        (0, None, None),
    ]
    assert [row[3:] for row in rows(result_df)] == expected


def test_high_rate_series_is_aggregated_per_bucket_and_split_only_at_interval_bounds(
    spark,
):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '0.01' SECOND * id AS ts"
    readings_df = spark.range(180_000).selectExpr(
        "'a' AS room", ts_expr, "DOUBLE(id) AS value"
    )
    bounds = [(after(0), after(15)), (after(25.0001), after(4e9))]
    intervals_df = create_df(
        spark,
        "room string, start timestamp_ntz, end timestamp_ntz",
        [("a", *pair) for pair in bounds],
    )

    totals_df = aggregate_segment_totals(
        readings_df,
        "value",
        ["room"],
        intervals_df.limit(1).select(col("end").alias("ts")),
    )
    assert rows(totals_df, "ts", "_count") == [
        (after(n), size) for n, size in zip((0, 10, 15, 20), (6e4, 3e4, 3e4, 6e4))
    ]
    result_df = summarise_intervals(
        intervals_df, "start", "end", readings_df, "value", ["room"]
    )
    assert [row[3:] for row in rows(result_df)] == [
        (90_000, 44_999.5, 89_999),
        (29_999, 165_000, 179_999),
    ]


def test_very_long_interval_is_exploded_only_near_readings(spark):
    lesson_df = create_df(
        spark,
        "room string, start timestamp_ntz, end timestamp_ntz",
        [("a", after(-1e9), after(4e9))],
    )
    readings_df = create_df(
        spark, "room string, ts timestamp_ntz", [("a", after(0)), ("b", after(1e6))]
    )
    bucket_starts = {
        ts
        for (ts,) in rows(
            explode_interval_buckets(lesson_df, "start", "end", readings_df), "ts"
        )
    }
    assert {after(-1440), after(0), after(1440)} <= bucket_starts and len(
        bucket_starts
    ) <= 2048
