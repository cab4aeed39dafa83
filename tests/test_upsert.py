"""Tests that upserts merge and write stored readings in tasks of bounded size."""

import pyarrow.parquet as pq
import pytest

from sensorgrid.operators.lookup import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from sensorgrid.operators.pieces import TASK_ROWS_SETTING
from sensorgrid.plans.ingest import upsert_climate_exports
from sensorgrid.sources.catalog import CLIMATE, CSV_EXPORTS, TABLE_SCHEMAS, to_ddl
from sensorgrid.sources.stored_table import SlicedTable
from tests.support.compare import after, create_df, rows

ROWS_PER_TASK = 5000


def run_upsert(spark, folder, existing_ids, incoming_ids, broadcasts):
    """The readings and the export are made up for the test."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, ROWS_PER_TASK)
    session.conf.set(
        BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT if broadcasts else -1
    )
    csv_text = "\n".join(
        ["id,tijdstip,co2", *(f"{key},2024-01-01 00:00:00,900" for key in incoming_ids)]
    )
    rows_by_table = {
        CLIMATE.name: [
            (key, None, after(0), None, 20, 50, 400) for key in existing_ids
        ],
        CSV_EXPORTS: [
            (1, CLIMATE.name, after(0), csv_text),
            (2, CLIMATE.name, after(0), None),
        ],
    }
    tables = {
        name: create_df(session, to_ddl(TABLE_SCHEMAS[name]), values)
        for name, values in rows_by_table.items()
    }
    return upsert_climate_exports(session, tables, output=str(folder))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_large_slice_is_written_by_multiple_bounded_tasks(spark, tmp_path, broadcasts):
    result = run_upsert(spark, tmp_path, range(6 * ROWS_PER_TASK), [7, -1], broadcasts)
    assert rows(result.groupBy("origin").count()) == [
        ("inserted", 1),
        ("kept", 6 * ROWS_PER_TASK - 1),
        ("replaced", 1),
    ]
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 1.5 * ROWS_PER_TASK
    )


def test_non_broadcast_upsert_uses_one_shuffle_and_one_sort(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_replace_slices = SlicedTable.replace_slices

    def capture_plan_and_replace(table, df, slices):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_replace_slices(table, df, slices)

    monkeypatch.setattr(SlicedTable, "replace_slices", capture_plan_and_replace)
    run_upsert(spark, tmp_path, range(2 * ROWS_PER_TASK), [7], broadcasts=False)
    assert [
        plans[0].count(node)
        for node in ("Exchange shufflepartitionid", "Exchange hash", "Sort [")
    ] == [1, 0, 1]


@pytest.mark.parametrize("broadcasts, copies", [(True, 2), (False, 1)])
def test_handles_null_duplicate_and_sparse_ids(spark, tmp_path, broadcasts, copies):
    result = run_upsert(
        spark, tmp_path, [1, 1, 2, 2, 2**62, None], [2, 2, -5], broadcasts
    )
    assert rows(result, "id", "co2", "origin") == [
        (-5, 900, "inserted"),
        *[(1, 400, "kept")] * copies,
        (2, 900, "replaced"),
        (2**62, 400, "kept"),
        (None, 400, "kept"),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_empty_input_produces_empty_table(spark, tmp_path, broadcasts):
    assert rows(run_upsert(spark, tmp_path, [], [], broadcasts)) == []
