"""Incremental tables are plain Parquet, rewrite only affected partitions, and recover from a crash at any rename."""

from contextlib import suppress

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sensorgrid.runtime import run_concurrently, materialize, releasing_intermediates
from sensorgrid.sources.filesystem import FileSystem
from sensorgrid.sources.partitioned_table import BatchTable, ResultTable
from tests.support.compare import create_df, rows
from tests.support.stops import Stopped, stop_before_commit


def opened(table_cls, spark, path, partition_hours=10):
    return table_cls(spark, path, col("hour") * 3600, partition_hours)


def counts(spark, *records):
    return create_df(spark, "hour long, n long", list(records))


def positive_sums(df):
    return df.groupBy("hour").agg(F.sum("n").alias("n")).filter("n > 0")


def list_partition_dirs(path):
    return sorted(
        str(batch_dir.relative_to(path)) for batch_dir in path.glob("stretch=*/batch=*")
    )


def test_only_affected_partitions_are_recomputed_and_may_become_empty(spark, tmp_path):
    totals = opened(BatchTable, spark, tmp_path / "totals")
    sums = opened(ResultTable, spark, tmp_path / "sums")
    for batch_id, records in [
        (0, [(-1, 1), (11, 1), (12, 1), (35, 1)]),
        *[(1, [(11, 5), (35, -1)])] * 2,
        (0, [(0, 9)]),
    ]:
        totals.add(counts(spark, *records), batch_id)
        sums.recompute(totals, positive_sums)
    assert (
        rows(spark.read.parquet(sums.path), "hour", "n")
        == rows(sums.read())
        == [(-1, 1), (11, 6), (12, 1)]
    )
    assert list_partition_dirs(tmp_path / "sums") == [
        "stretch=-1/batch=0",
        "stretch=1/batch=1",
    ]
    assert (
        len(
            totals.read_between(
                counts(spark, (19, 0)), totals.clock, totals.clock + 3600
            ).inputFiles()
        )
        == 2
    )
    with pytest.raises(ValueError, match="partitions of 10 hours"):
        opened(ResultTable, spark, sums.path, 100)


def test_changes_propagate_to_rows_with_lookback(spark, tmp_path):
    def with_previous_hour(df):
        return df.join(df.selectExpr("hour + 1 AS hour", "n AS before"), "hour", "left")

    base = opened(BatchTable, spark, tmp_path / "base")
    derived = opened(ResultTable, spark, tmp_path / "derived")
    for batch_id, records in enumerate(
        [[(10, 1), (19, 2), (20, 3)], [(9, 4)], [(21, 5)]]
    ):
        base.add(counts(spark, *records), batch_id)
        derived.recompute(base, with_previous_hour, looks_back=True)
    assert rows(derived.read()) == [
        (9, 4, None),
        (10, 1, 4),
        (19, 2, None),
        (20, 3, 2),
        (21, 5, 3),
    ]


@pytest.mark.parametrize("stop", range(1, 6))
def test_batch_is_applied_exactly_once_after_crash_and_preserves_existing_files(
    spark, tmp_path, stop
):
    opened(ResultTable, spark, tmp_path).overwrite(
        counts(spark, (1, 1), (2, 1), (11, 1), (21, 1)), 0
    )
    original_files = {file.name for file in tmp_path.rglob("*.parquet")}
    for crash_at in (stop, 0):
        with stop_before_commit(tmp_path, crash_at), suppress(Stopped):
            table = opened(ResultTable, spark, tmp_path)
            old_df = table.read().filter("hour > 1")
            table.replace_rows(
                old_df,
                old_df.filter("hour != 11").withColumn("n", expr("n + INT(hour = 2)")),
                1,
            )
            assert not crash_at
    assert rows(table.read()) == [(1, 1), (2, 2), (21, 1)]
    assert list_partition_dirs(tmp_path) == ["stretch=0/batch=1", "stretch=2/batch=0"]
    assert (
        len(
            [
                file
                for file in tmp_path.rglob("*.parquet")
                if file.name in original_files
            ]
        )
        == 3
    )


def test_context_manager_releases_only_its_own_intermediates(spark):
    outer_df = materialize(spark.range(1))
    with releasing_intermediates(spark):
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
    assert [
        FileSystem(spark).exists(df.inputFiles()[0]) for df in (outer_df, inner_df)
    ] == [True, False]
