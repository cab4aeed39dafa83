"""Tests that the number of resampling tasks scales with a source's row count."""

import pytest
from pyspark.sql.functions import input_file_name

from sensorgrid import SensorData
from sensorgrid.operators.pieces import TASK_ROWS_SETTING
from sensorgrid.plans.cleaning import RECIPES, resample_source
from sensorgrid.sources.catalog import CLIMATE
from tests.support.awkward import write_tables
from tests.support.compare import after, create_df, rows


def test_resamples_long_room_history_in_bounded_tasks(spark, tmp_path):
    session = spark.newSession()
    bucket_starts = [1440 * day + 10 * slot for day in range(200) for slot in range(5)]
    session.conf.set(TASK_ROWS_SETTING, 100)
    readings = [
        (start + minute, co2)
        for start in bucket_starts
        for minute, co2 in ((0, 400), (0, 600), (5, 900))
    ]
    tables = {
        "lokalen": [("r1", "s", 0)],
        "lokalen_sensoren": [("r1", "klimaat", "k")],
        "klimaat": [
            (n, "k", after(minute), None, 20, 50, co2)
            for n, (minute, co2) in enumerate(readings)
        ],
    }
    buckets_df = resample_source(
        SensorData.open(session, write_tables(tmp_path, tables)), RECIPES[CLIMATE]
    ).buckets
    assert rows(buckets_df, "ts", "klimaat_co2") == [
        (after(start), 700) for start in bucket_starts
    ]
    assert (
        max(
            n_buckets
            for _, n_buckets in buckets_df.groupBy(input_file_name()).count().collect()
        )
        <= 100
    )


@pytest.mark.parametrize("task_rows, passes", [(100, 2), (3, 3)])
def test_runs_extra_count_pass_only_if_room_may_exceed_task_row_limit(
    spark, tmp_path, task_rows, passes
):
    session = spark.newSession()
    rows_scanned = spark.sparkContext.accumulator(0)
    session.conf.set(TASK_ROWS_SETTING, task_rows)
    dim_tables = {
        "lokalen": [("r1", "s", 0)],
        "lokalen_sensoren": [("r1", "klimaat", "k"), ("r1", "klimaat", "l")],
    }
    readings = [
        (1, "k", after(0), 400),
        (1, "k", after(0), 400),
        (2, "l", after(0), 700),
        (3, "l", after(5), 900),
        (4, "k", after(1440), None),
        (5, None, after(0), 1),
        (6, "unlisted", after(0), 1),
        (7, "k", None, 1),
    ]

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = create_df(
        session,
        "id long, sensor_id string, tijdstip timestamp_ntz, co2 float",
        readings,
    )
    data = SensorData.open(session, write_tables(tmp_path, dim_tables))
    recipe = RECIPES[CLIMATE].choosing(["co2"])
    resampled = resample_source(data, recipe, df.mapInArrow(count_rows, df.schema))
    assert rows(resampled.buckets) == [("r1", after(0), 700), ("r1", after(1440), None)]
    assert rows_scanned.value == passes * len(readings)
    assert rows(resample_source(data, recipe, df.limit(0)).buckets) == []
