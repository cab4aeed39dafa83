"""Tests that BucketStore shuffles each load once and re-aggregates only partitions that contain multiple loads."""

import pyarrow.parquet as pq
import pytest

from sensorgrid.operators.pieces import TASK_ROWS_SETTING
from sensorgrid.plans.bucket_store import BucketStore
from tests.support.compare import after, create_df, rows
from tests.support.work import count_operator_output_rows

READINGS_SCHEMA = "room string, ts timestamp_ntz, co2 double"


def test_reaggregates_only_partitions_with_multiple_loads(spark, tmp_path):
    first_load = [
        ("r1", after(0), 400),
        ("r1", after(0), 400),
        ("r1", after(5), 900),
        (None, after(0), None),
    ]
    store = BucketStore(spark, str(tmp_path), ["co2"], 24)
    store.add(create_df(spark, READINGS_SCHEMA, first_load), 0)
    assert count_operator_output_rows(store.instants.read(), "Aggregate") == []

    next_day_rows = [("r1", after(1440 + second / 60), 600) for second in range(100)]
    store = BucketStore(spark, str(tmp_path), ["co2"], 24)
    store.add(
        create_df(
            spark,
            READINGS_SCHEMA,
            [("r1", after(0), 700), ("r1", after(0), None), *next_day_rows],
        ),
        1,
    )
    store.add(create_df(spark, READINGS_SCHEMA, []), 2)
    assert max(count_operator_output_rows(store.instants.read(), "Aggregate")) <= 4
    assert rows(store.buckets.read()) == [
        ("r1", after(0), 700, 5, 2),
        ("r1", after(1440), 600, 100, 100),
        (None, after(0), None, 1, 1),
    ]


def test_aggregates_and_writes_load_with_single_shuffle(spark, tmp_path, monkeypatch):
    readings_df = create_df(
        spark, READINGS_SCHEMA, [("r1", after(minute), 400) for minute in range(20)]
    )
    plans = []
    original_write = type(readings_df).write

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(readings_df), "write", property(write_spy))
    BucketStore(spark, str(tmp_path), ["co2"], 24).add(readings_df, 0)
    assert plans[0].count("Exchange") == 1


@pytest.mark.parametrize("task_rows", [10, 6000])
def test_counts_duplicate_and_null_readings_consistently_with_or_without_skew(
    spark, tmp_path, task_rows
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, task_rows)
    edge_case_rows = [
        ("r1", after(5), 900),
        ("r1", after(6), None),
        (None, after(0), 500),
    ]
    store = BucketStore(session, str(tmp_path), ["co2"], 24)
    store.add(create_df(session, READINGS_SCHEMA, []), 0)
    assert rows(store.buckets.read()) == []
    for _ in range(2):
        store.add(
            create_df(
                session, READINGS_SCHEMA, [("r1", after(0), 400)] * 30 + edge_case_rows
            ),
            1,
        )
    with pytest.raises(ValueError):
        store.add(create_df(session, READINGS_SCHEMA, [("r1", None, 400)]), 2)
    assert rows(store.buckets.read()) == [
        ("r1", after(0), 650, 32, 3),
        (None, after(0), 500, 1, 1),
    ]


def test_splits_skewed_room_day_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 600)
    readings_df = create_df(
        session, READINGS_SCHEMA, [("r1", after(minute), 400) for minute in range(1440)]
    )
    BucketStore(session, str(tmp_path), ["co2"], 24).add(readings_df, 0)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "instants").rglob("*.parquet")
    ]
    assert sum(row_counts) == 1440 and max(row_counts) <= 600
