"""Prediction intervals are fitted without materializing one row per sample."""

from pyspark.sql import DataFrameWriter

from sensorgrid import SensorData, StoredTable
from sensorgrid.models.conformal import INTERVAL_MODELS
from sensorgrid.periods import TRAINING
from tests.support.awkward import write_tables
from tests.support.compare import after, rows


def test_fit_writes_only_aggregates_weights_and_bounds(
    spark, tmp_path_factory, monkeypatch
):
    minutes_per_year = 365 * 1440
    output_dir = tmp_path_factory.mktemp("ranges")
    model = INTERVAL_MODELS[0]
    tables = {
        "lokalen": [("r1", "s", 0)],
        "lokalen_sensoren": [("r1", "klimaat", "k")],
        "klimaat": [
            (n, "k", after(10 * n - minutes_per_year), None, 20, 50, 600 + n * n % 97)
            for n in range(3 * 144)
        ],
    }
    data = SensorData.open(
        spark, write_tables(tmp_path_factory.mktemp("readings"), tables)
    )
    samples = model.target.samples(data, [TRAINING])
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    model.fit(samples, str(output_dir), 0.9, 100)
    calibration_keys = rows(
        StoredTable(spark, output_dir / "co2" / "calibration").read(), "room", "horizon"
    )
    assert calibration_keys == [
        (room, horizon) for room in ("r1", None) for horizon in range(1, 13)
    ]
    assert max(row_counts) == len(calibration_keys)
