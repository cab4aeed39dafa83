"""Batch jobs that maintain a table are idempotent, support incremental loads, and resume after a crash."""

import pytest
from pyspark.sql.functions import col, lit

from sensorgrid import SensorData, StoredTable
from sensorgrid.plans.bucket_store import refresh_room_buckets
from sensorgrid.plans.ingest import (
    load_sensor_exports,
    merge_device_map_exports,
    quarantine_export_lines,
    upsert_climate_exports,
)
from sensorgrid.sources.catalog import CSV_EXPORTS, RADIATORS, SOURCES
from sensorgrid.sources.partitioned_table import BatchTable
from tests.support.compare import assert_same_rows, rows
from tests.support.stops import Stopped, stop_before_commit


@pytest.mark.parametrize("job", [upsert_climate_exports, merge_device_map_exports])
def test_export_merge_is_order_independent_and_idempotent(
    spark, awkward, tmp_path, job
):
    data = SensorData.open(spark, awkward.folder)
    for remainder in (0, 1, 1):
        exports_df = data.table(CSV_EXPORTS).filter(col("export_id") % 2 == remainder)
        result_df = job(
            spark, data.with_tables({CSV_EXPORTS: exports_df}), output=str(tmp_path)
        )
    assert_same_rows(result_df, awkward.expected(job.__name__))


def test_reload_overwrites_typed_tables(spark, awkward, tmp_path):
    initial_count = load_sensor_exports(
        spark, awkward.folder, output=str(tmp_path)
    ).count()
    assert (
        load_sensor_exports(spark, awkward.folder, output=str(tmp_path)).count()
        == initial_count
    )
    for source in SOURCES:
        stored_df = StoredTable(spark, tmp_path / source.name).read()
        assert stored_df.dtypes[: len(source.columns)] == list(source.columns.items())


def test_invalid_lines_are_quarantined_with_first_matching_reason(spark, awkward):
    rejected_df = quarantine_export_lines(spark, awkward.folder).filter("export_id = 0")
    assert dict(rows(rejected_df, "line_no", "reason")) == {
        **dict.fromkeys([7, 8, 9, 10, 11, 12, 13, 15], "bad_value"),
        14: "missing_key",
        **dict.fromkeys([16, 17, 18], "malformed"),
    }


def test_bucket_refresh_resumes_from_last_applied_id(spark, awkward, tmp_path):
    data = SensorData.open(spark, awkward.folder)
    partial_data = data.with_tables(
        {RADIATORS.name: data.table(RADIATORS.name).filter("id <= 1000")}
    )
    refresh_room_buckets(spark, partial_data, output=str(tmp_path), loads=1)
    assert BatchTable(spark, tmp_path / "instants", lit(0)).last_batch == 1000

    with stop_before_commit(tmp_path / "buckets", 2), pytest.raises(Stopped):
        refresh_room_buckets(spark, data, output=str(tmp_path), loads=2)
    result_df = refresh_room_buckets(spark, data, output=str(tmp_path))

    assert_same_rows(result_df, awkward.expected("refresh_room_buckets"))
    assert (
        len(
            {
                batch_dir.name
                for batch_dir in tmp_path.glob("instants/stretch=*/batch=*")
            }
        )
        == 1 + 1 + 3
    )
