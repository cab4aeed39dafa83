"""Prediction intervals achieve about 90% coverage and are sharper than an unconditional baseline interval."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from sensorgrid import SensorData, StoredTable
from sensorgrid.models.conformal import compute_conformal_bounds, forecast_intervals
from sensorgrid.periods import TRAINING
from tests.support.brute_force import BruteForceReference
from tests.support.compare import create_df

CHANGES_SQL = """SELECT now.room, now.measure_name AS target_name, now.ts, horizon::INT AS horizon, split,
        later.value - now.value AS change
    FROM bucket_values AS now, range(1, 13) AS steps (horizon), bucket_values AS later, seasons
    WHERE now.bron = 'klimaat' AND now.measure_name IN ('co2', 'temperatuur') AND later.value + now.value IS NOT NULL
      AND later.bron = now.bron AND later.measure_name = now.measure_name AND later.room = now.room
      AND later.ts = now.ts + to_minutes(10 * horizon) AND now.ts::DATE >= first_day AND later.ts::DATE <= last_day"""


def test_bounds_are_conformal_order_statistics_rounded_outwards(spark):
    rng = np.random.default_rng(0)
    scores = {
        "calm": rng.normal(0, 0.5, 399),
        "wild": rng.exponential(9, 199),
        "new": rng.normal(size=21),
    }
    scores[None] = rng.normal(size=19)
    records = [
        (room, 1, score) for room, values in scores.items() for score in values
    ] + [(None, 2, 0.0)] * 18
    bounds = compute_conformal_bounds(
        create_df(spark, "room string, horizon int, score double", records), 0.9, 100
    ).collect()
    assert {(row.room, row.horizon) for row in bounds} == {
        ("calm", 1),
        ("wild", 1),
        (None, 1),
    }
    for row in bounds:
        sorted_scores = np.arcsinh(np.sort(scores[row.room]))
        tail_rank = (len(scores[row.room]) + 1) // 20
        assert 0 <= sorted_scores[tail_rank - 1] - np.arcsinh(row.low) <= 0.01
        assert 0 <= np.arcsinh(row.high) - sorted_scores[-tail_rank] <= 0.01


def test_validation_coverage_holds_including_room_without_training_data(
    spark, data_folder, tmp_path
):
    data = SensorData.open(spark, data_folder / "sf0.1")
    climate_df = data.table("klimaat").where(
        ~(TRAINING.contains("tijdstip") & col("sensor_id").eqNullSafe("ks145381"))
    )
    data = data.with_tables({"klimaat": climate_df})
    result = forecast_intervals(spark, data, output=str(tmp_path)).toArrow().to_pandas()
    changes = BruteForceReference(data_folder / "sf0.1").query(
        CHANGES_SQL, "bucket_values, seasons"
    )
    assert (
        len(result) == len(result.merge(changes)) == (changes["split"] != "train").sum()
    )
    assert (
        result["predicted"].between(result["lower_bound"], result["upper_bound"]).all()
    )
    assert np.isfinite(result[["lower_bound", "upper_bound"]]).all(axis=None)
    assert (
        StoredTable(spark, tmp_path / "co2" / "calibration")
        .read()
        .where("room = 'np446'")
        .isEmpty()
    )

    def interval_score(actual, lower, upper):
        return np.mean(
            upper
            - lower
            + 20 * np.maximum(0, np.maximum(lower - actual, actual - upper))
        )

    report = StoredTable(spark, tmp_path / "coverage").read().toArrow().to_pandas()
    for target, rows in result.groupby("target_name"):
        is_covered = rows["actual"].between(rows["lower_bound"], rows["upper_bound"])
        assert (
            0.85 <= is_covered.mean() <= 0.95
            and is_covered.groupby(rows["horizon"]).mean().min() >= 0.8
        )
        assert is_covered[rows["room"] == "np446"].mean() >= 0.7
        train_changes = changes.query(
            "split == 'train' and target_name == @target"
        ).groupby("horizon")["change"]
        baseline_bounds = (
            rows["current_value"] + rows["horizon"].map(train_changes.quantile(q))
            for q in (0.05, 0.95)
        )
        score_ratio = interval_score(
            rows["actual"], rows["lower_bound"], rows["upper_bound"]
        ) / interval_score(rows["actual"], *baseline_bounds)
        target_report = report[report["target_name"] == target]
        assert score_ratio <= 0.6
        assert np.average(
            target_report["coverage"], weights=target_report["n_rows"]
        ) == pytest.approx(is_covered.mean())
