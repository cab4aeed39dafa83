"""Tests that the CLI exposes every job and its options."""

import pytest

from sensorgrid import StoredTable
from sensorgrid.cli import main
from sensorgrid.functions.time import bucket_index
from sensorgrid.jobs import get_all_jobs
from tests.support.compare import assert_same_rows, rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(spark, awkward, tmp_path):
    main(
        f"horizon_targets {awkward.folder} --periods autumn:2023-10-29:2023-10-29 --result {tmp_path}".split()
    )
    assert rows(StoredTable(spark, tmp_path).read().select("split").distinct()) == [
        ("autumn",)
    ]


def test_streaming_job_accepts_batch_and_partition_options(spark, awkward, tmp_path):
    stream_options = "--files-per-batch 1 --partition-hours 6"
    main(
        f"stream_sensor_sessions {awkward.folder} --output {tmp_path} {stream_options}".split()
    )
    sessions_df = spark.read.parquet(str(tmp_path / "sessions"))
    assert sessions_df.filter(
        sessions_df.stretch != bucket_index("session_end", 6 * 60)
    ).isEmpty()
    assert_same_rows(
        sessions_df.drop("stretch", "batch"), awkward.expected("stream_sensor_sessions")
    )
