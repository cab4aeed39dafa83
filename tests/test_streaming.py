"""Tests that streaming jobs match the batch result regardless of arrival order or crashes."""

import os
import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorgrid import StoredTable
from sensorgrid.jobs import get_all_jobs
from sensorgrid.sources.catalog import CSV_EXPORTS, FORECAST_BLOCKS, SOURCES
from sensorgrid.streaming.devices import add_silence_status
from sensorgrid.streaming.live import Pace
from tests.support.awkward import to_arrow_table, make_edge_case_tables
from tests.support.compare import assert_same_rows, at, create_df, rows
from tests.support.running import started
from tests.support.stops import Stopped, stop_before_commit

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
READING_TABLES = [source.name for source in SOURCES]
N_DELIVERIES = 3
# For each delivery, the commits (file renames) before which successive attempts crash.
CRASH_POINTS = [[], [1], [3, 15]]


def make_deliveries() -> list[dict[str, list[tuple]]]:
    """Split the test data into three deliveries: readings up to June 2023, later readings, and a late-arriving 20%.

    CSV exports and forecast blocks are assigned to random deliveries.
    """
    rng = random.Random(5)
    deliveries = [{} for _ in range(N_DELIVERIES)]
    for name, table in make_edge_case_tables().items():
        for row in table:
            if name in READING_TABLES:
                index = 2 if rng.random() < 0.2 else int(row[2] > datetime(2023, 6, 1))
            else:
                index = (
                    rng.randrange(N_DELIVERIES)
                    if name in (CSV_EXPORTS, FORECAST_BLOCKS)
                    else 0
                )
            deliveries[index].setdefault(name, []).append(row)
    return deliveries


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    """Yield each job's output folder and final result after early and late crashes in its second and third updates."""
    root = tmp_path_factory.mktemp("streams")
    deliveries = make_deliveries()

    def run(name):
        feeds = root / name / "feeds"
        output = root / name / "output"
        run_job = partial(
            STREAMING_JOBS[name],
            spark,
            feeds,
            output=str(output),
            pace=Pace(partition_hours=6),
        )
        for index, delivery in enumerate(deliveries):
            for table, records in delivery.items():
                (feeds / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    to_arrow_table(table, records),
                    feeds / f"{table}.parquet" / f"{index}.parquet",
                )
            for crash_point in [*CRASH_POINTS[index], 0]:
                try:
                    with stop_before_commit(output, crash_point):
                        result = run_job()
                    break
                except (StreamingQueryException, Stopped) as error:
                    assert isinstance(error, Stopped) or Stopped.__name__ in str(error)
        return output, result

    with started(request, "job", run) as runs:
        yield runs


@pytest.mark.parametrize(
    "job", [name for name in STREAMING_JOBS if name != "stream_score_co2"]
)
def test_late_data_and_crashes_do_not_change_result(interrupted, awkward, job):
    _, result = interrupted[job].result()
    assert_same_rows(result, awkward.expected(job))


@pytest.mark.parametrize("job", ["stream_latest_forecast"])
def test_malformed_blocks_are_quarantined_exactly_once(interrupted, spark, job):
    output, _ = interrupted[job].result()
    malformed_df = StoredTable(spark, output / "malformed_blocks").read()
    assert sorted(row.forecast_id for row in malformed_df.collect()) == list(range(10))


@pytest.mark.parametrize("job", ["stream_export_ingest"])
def test_rejected_lines_are_quarantined_exactly_once(interrupted, spark, awkward, job):
    output, _ = interrupted[job].result()
    expected = awkward.query(
        "FROM quarantine_export_lines WHERE bron NOT LIKE 'lokalen%'",
        "quarantine_export_lines",
    )
    assert_same_rows(
        StoredTable(spark, output / "quarantine").read().drop("exported_at"), expected
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    feed = tmp_path / "klimaat.parquet"
    feed.mkdir()
    for index, modified_at in enumerate([datetime(2024, 6, 1), datetime(2024, 1, 1)]):
        pq.write_table(
            to_arrow_table("klimaat", [(index, "k", modified_at)]),
            feed / f"{index}.parquet",
        )
        os.utime(
            feed / f"{index}.parquet",
            (modified_at.timestamp(), modified_at.timestamp()),
        )
        sessions = STREAMING_JOBS["stream_sensor_sessions"](
            spark, tmp_path, output=str(tmp_path / "output")
        )
    assert sessions.count() == 2


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="klimaat"):
        STREAMING_JOBS["stream_sensor_sessions"](spark, tmp_path)


def test_resuming_without_checkpoint_raises(spark, awkward, tmp_path):
    StoredTable(spark, tmp_path / "sessions").append(spark.range(1), progress=41)
    with pytest.raises(FileNotFoundError, match="no stream checkpoint"):
        STREAMING_JOBS["stream_sensor_sessions"](
            spark, awkward.folder, output=str(tmp_path)
        )


def test_silence_status_is_exact_despite_stalled_feed_or_clock_skew(spark):
    last_seen = {
        "a": at("12:00"),
        "b": at("11:30"),
        "c": at("11:29:01"),
        "from the future": at("00:00", "2099-01-01"),
    }
    devices = create_df(
        spark, "device_id string, last_ts timestamp_ntz", list(last_seen.items())
    )
    assert [row[2:] for row in rows(add_silence_status(devices))] == [
        (0, False),
        (30, False),
        (30, True),
        (0, False),
    ]
    stalled_status = add_silence_status(devices, as_of=at("13:00"))
    assert [row[2:] for row in rows(stalled_status)] == [
        (60, True),
        (90, True),
        (90, True),
        (0, False),
    ]
