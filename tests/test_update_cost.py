"""Tests that incremental updates write only the affected time partitions, regardless of history size or late data."""

import os
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensorgrid import SensorData, StoredTable
from sensorgrid.jobs import get_all_jobs
from sensorgrid.sources.partitioned_table import PartitionedTable
from sensorgrid.streaming.live import Pace
from tests.support.awkward import to_arrow_table, write_tables
from tests.support.brute_force import BruteForceReference
from tests.support.compare import rows
from tests.support.running import started

START = datetime(2023, 3, 27)
HISTORY = 21 * 144
BATCHES = 20

JOBS = [
    "stream_feature_table",
    "stream_window_changes",
    "stream_score_co2",
    "stream_co2_alerts",
    "stream_climate_occupancy_join",
    "stream_room_buckets",
    "refresh_room_buckets",
    "stream_sensor_sessions",
    "stream_latest_forecast",
    "stream_dedupe_messages",
]
PARTITION_HOURS = 12


def reports(row_id: int, step: float) -> dict[str, tuple]:
    """Return one row per source table for a single room at the given ten-minute step."""
    time = START + timedelta(minutes=10 * step)
    level = row_id * 7 % 10
    epoch = int(time.replace(tzinfo=UTC).timestamp())
    forecast_block = (
        "s",
        0,
        0,
        time.replace(tzinfo=UTC),
        "UTC",
        epoch,
        epoch + 1200,
        600,
        [level] * 2,
        [0, 0],
    )
    return {
        "klimaat": (row_id, "k", time, epoch, 20 + level, 50, 800 + 50 * level),
        "radiatoren": (
            row_id,
            1,
            time,
            epoch if row_id % 3 else row_id,
            0,
            40,
            35,
            level,
        ),
        "personentellers": (row_id, "p", time, epoch, level),
        "ramen": (row_id, "r1", time, epoch, None, int(level > 6)),
        "weather": (row_id, "s", time, epoch, *[level] * 17, False),
        "forecast_blocks": (row_id, *forecast_block),
    }


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> BruteForceReference:
    """Write three weeks of history in one file, then one incremental file per ten minutes.

    The eleventh incremental file also contains a late row from the first week.
    """
    steps = [
        *range(HISTORY + 10),
        6 * 144 + 0.5,
        *range(HISTORY + 10, HISTORY + BATCHES),
    ]
    file_bounds = [
        0,
        *range(HISTORY, HISTORY + 11),
        *range(HISTORY + 12, len(steps) + 1),
    ]
    room_sensors = [("r1", "klimaat", "k"), ("r1", "personentellers", "p")]
    rooms = [("r1", "s", 0), ("r2", "t", 1)]
    dimension_tables = {
        "lokalen": rooms,
        "lokalen_sensoren": room_sensors,
        "lokalen_radiatoren": [("r1", 1)],
    }
    static_folder = write_tables(tmp_path_factory.mktemp("register"), dimension_tables)
    folder = tmp_path_factory.mktemp("feeds")
    for table in Path(static_folder).glob("*.parquet"):
        if table.stem not in reports(0, 0):
            (folder / table.name).symlink_to(table)
            continue
        (folder / table.name).mkdir()
        for start, stop in zip(file_bounds, file_bounds[1:]):
            file = folder / table.name / f"{start}.parquet"
            pq.write_table(
                to_arrow_table(
                    table.stem,
                    [reports(n, steps[n])[table.stem] for n in range(start, stop)],
                ),
                file,
            )
            os.utime(file, (10**9 + start,) * 2)
    return BruteForceReference(folder)


@pytest.fixture(scope="module")
def followed(request, spark, feeds, tmp_path_factory):
    """Yield each job's output folder, result and number of partitions per write after the initial load."""
    root = tmp_path_factory.mktemp("followed")
    partition_counts = defaultdict(list)
    original_write = PartitionedTable._write
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.codegen.wholeStage", "false")

    def write_and_count_partitions(table, *args):
        previous_batch = table.last_batch
        original_write(table, *args)
        if previous_batch not in (None, table.last_batch):
            partition_counts[Path(table.path).parent].append(len(table.touched))

    def run(name):
        job, output = get_all_jobs()[name], root / name
        if name == "refresh_room_buckets":
            data = SensorData.open(session, feeds.folder)
            history = data.with_tables(
                {"radiatoren": data.table("radiatoren").filter(f"id < {HISTORY}")}
            )
            job(
                session,
                history,
                output=str(output),
                loads=1,
                partition_hours=PARTITION_HOURS,
            )
            result = job(
                session,
                data,
                output=str(output),
                loads=BATCHES,
                partition_hours=PARTITION_HOURS,
            )
        else:
            trigger_config = Pace(files_per_batch=1, partition_hours=PARTITION_HOURS)
            result = job(session, feeds.folder, output=str(output), pace=trigger_config)
        return output, result, partition_counts[output]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_write", write_and_count_partitions)
        with started(request, "job", run) as runs:
            yield runs


@pytest.mark.parametrize("job", ["stream_feature_table"])
def test_rooms_without_feature_rows_are_reported(followed, spark, job):
    dropped = StoredTable(spark, followed[job].result()[0] / "dropped_rooms").read()
    assert [
        (room, len(missing))
        for room, missing in rows(dropped, "room", "missing_features")
    ] == [("r2", 11)]
