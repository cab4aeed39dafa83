"""Tests that stored tables commit atomically, track load progress and rewrite only the affected slices."""

import os

import pytest
from pyspark.errors import PySparkException

from sensorgrid.sources.stored_table import SlicedTable, StoredTable
from tests.support.compare import create_df, rows


def counts(spark, *pairs):
    return create_df(spark, "key long, n long", list(pairs))


def test_replace_does_not_affect_readers_of_previous_version(spark, tmp_path):
    previous_df = StoredTable(spark, tmp_path).replace(
        counts(spark, (1, 1), (2, 2)), ["key"]
    )
    StoredTable(spark, tmp_path).replace(counts(spark, (2, 5)), ["key"])
    table = StoredTable(spark, tmp_path)
    assert rows(table.read()) == [(2, 5)]
    assert rows(previous_df) == [(1, 1), (2, 2)]
    assert (
        len(table.superseded_folders()) == 1
        and table.superseded_folders() != table.folders
    )


def test_partition_values_round_trip(spark, tmp_path):
    values = [(name, 1) for name in ("007", "2024-01-01", "B.2+", "a/b=c", "é 12")]
    assert (
        rows(
            StoredTable(spark, tmp_path).replace(
                create_df(spark, "room string, n int", values), ["room"]
            )
        )
        == values
    )


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    def failing_check(written_df):
        raise ValueError(f"{written_df.count()} rows are too few")

    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(counts(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "id AS key", "if(id < 7, id, raise_error('lost')) AS n"
            )
        )
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(counts(spark, (2, 2), (3, 3)), check=failing_check)
    assert rows(StoredTable(spark, tmp_path).read()) == [(1, 1)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = StoredTable(spark, tmp_path)
    second = StoredTable(spark, tmp_path)
    first.replace(counts(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        second.replace(counts(spark, (2, 2)))


def test_append_skips_replayed_loads(spark, tmp_path):
    for load_id in (0, 1, 1, 0):
        StoredTable(spark, tmp_path).append(
            counts(spark, (load_id, 1)), progress=load_id
        )
    assert rows(StoredTable(spark, tmp_path).read()) == [(0, 1), (1, 1)]


def test_replace_slices_preserves_other_slices(spark, tmp_path):
    table = SlicedTable(spark, tmp_path, "floor(key / 10)")
    table.replace(counts(spark, (-1, 1), (11, 1), (12, 1), (35, 1)))
    original_folders = set(table.folders)
    table.replace_slices(counts(spark, (11, 5), (25, 1)), [3])
    assert rows(StoredTable(spark, tmp_path).read()) == [(-1, 1), (11, 5), (25, 1)]
    assert [
        os.path.basename(folder) for folder in original_folders & set(table.folders)
    ] == ["slice_no=-1"]
    with pytest.raises(ValueError, match="is sliced by"):
        SlicedTable(spark, tmp_path, "floor(key / 100)")
