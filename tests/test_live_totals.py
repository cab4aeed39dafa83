"""The streaming feature table writes each batch's per-timestamp totals once and reads them back from storage."""

from sensorgrid.functions.time import to_local_seconds
from sensorgrid.runtime import materialize
from sensorgrid.sources.partitioned_table import BatchTable
from sensorgrid.streaming import serving
from tests.support.awkward import write_tables
from tests.support.compare import after, create_df, rows


def test_read_last_returns_only_latest_batch_after_restart(spark, tmp_path):
    for batch_id, batch in enumerate(
        [[(after(0),), (after(3000),)], [(after(1),), (after(1500),)], []]
    ):
        BatchTable(spark, tmp_path, to_local_seconds("ts")).add(
            create_df(spark, "ts timestamp_ntz", batch), batch_id, True
        )
        assert (
            rows(BatchTable(spark, tmp_path, to_local_seconds("ts")).read_last())
            == batch
        )


def test_no_intermediate_table_has_one_row_per_timestamp(
    spark, tmp_path_factory, monkeypatch
):
    row_counts = []
    output_dir = tmp_path_factory.mktemp("served")

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(serving, "materialize", materialize_spy)
    tables = {
        "lokalen": [("r1", "s", 0)],
        "lokalen_sensoren": [("r1", "klimaat", "k")],
        "klimaat": [(n, "k", after(n // 2), None, 20, 50, 800) for n in range(200)],
    }
    serving.stream_feature_table(
        spark,
        write_tables(tmp_path_factory.mktemp("feeds"), tables),
        output=str(output_dir),
    )
    totals_df = BatchTable(spark, output_dir / "totals", to_local_seconds("ts")).read()
    assert rows(totals_df, "ts", "klimaat_co2_sum", "klimaat_co2_count") == [
        (after(n), 1600, 2) for n in range(100)
    ]
    assert max(row_counts) == 10
