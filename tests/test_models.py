"""Models beat their baselines on held-out periods and do not leak future data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from sensorgrid import StoredTable
from sensorgrid.jobs import get_all_jobs
from sensorgrid.models.least_squares import fit_least_squares
from sensorgrid.sources.catalog import SOURCES
from tests.support.awkward import BRUSSELS, make_edge_case_tables, write_tables
from tests.support.compare import assert_same_rows, create_df, rows
from tests.support.running import started

JOBS = get_all_jobs()
MIDNIGHT = datetime(2023, 10, 29)


def mse(actual, predicted):
    return ((actual - predicted) ** 2).mean()


@pytest.fixture(scope="module")
def fitted(request, spark, realistic, tmp_path_factory):
    """Run each model on the realistic tables and provide its output directory and result."""
    output_root = tmp_path_factory.mktemp("models")

    def run_job(job):
        return (
            output_root / job,
            JOBS[job](spark, realistic.folder, output=str(output_root / job)).toArrow(),
        )

    with started(request, "job", run_job) as futures:
        yield futures


@pytest.mark.parametrize("job, target", [("forecast_temperature", "temperatuur")])
def test_two_hour_forecasts_halve_persistence_baseline_mse(
    fitted, spark, realistic, job, target
):
    output_dir, result = fitted[job].result()
    pairs_sql = f"SELECT * EXCLUDE target_name FROM persistence_pairs WHERE split <> 'train' AND target_name = '{target}'"
    assert_same_rows(
        result.drop_columns("predicted"),
        realistic.query(pairs_sql, "persistence_pairs"),
    )

    predictions = result.to_pandas()
    assert np.isfinite(predictions["predicted"]).all()
    assert mse(predictions["actual"], predictions["predicted"]) < 0.5 * mse(
        predictions["actual"], predictions["current_value"]
    )
    if target == "temperatuur":
        assert (
            1
            - mse(predictions["actual"], predictions["predicted"])
            / predictions["actual"].var(ddof=0)
            > 0.82
        )

    metrics = StoredTable(spark, output_dir / "metrics").read().toPandas()
    assert len(metrics) == predictions.groupby(["room", "split", "horizon"]).ngroups
    overall_mse = np.average(metrics["mse"], weights=metrics["n_pairs"])
    assert overall_mse == pytest.approx(
        mse(predictions["actual"], predictions["predicted"])
    )


@pytest.mark.parametrize("job", ["forecast_temperature_day_ahead"])
def test_day_ahead_forecast_beats_training_mean(fitted, realistic, job):
    _, result = fitted[job].result()
    hourly = realistic.query("FROM hourly_temperatures", "hourly_temperatures")
    assert_same_rows(
        result.drop_columns("predicted"), hourly[hourly["split"] != "train"]
    )
    predictions = result.to_pandas()
    train_mean = hourly["actual"][hourly["split"] == "train"].mean()
    assert np.isfinite(predictions["predicted"]).all()
    assert mse(predictions["actual"], predictions["predicted"]) < 0.3 * mse(
        predictions["actual"], train_mean
    )


@pytest.mark.parametrize("job", ["estimate_occupancy_from_climate"])
def test_occupancy_estimates_beat_training_mean(fitted, realistic, job):
    _, result = fitted[job].result()
    buckets = realistic.query(
        """SELECT room, ts, split, aantal_personen AS actual FROM climate_buckets
        JOIN seasons ON ts::DATE BETWEEN first_day AND last_day WHERE co2 IS NOT NULL""",
        "climate_buckets, seasons",
    )
    assert_same_rows(
        result.drop_columns("predicted"), buckets[buckets["split"] != "train"]
    )
    predictions = result.to_pandas()
    train_mean = buckets["actual"][buckets["split"] == "train"].mean()
    assert (predictions["predicted"] >= 0).all()
    assert mse(predictions["actual"], predictions["predicted"]) < 0.5 * mse(
        predictions["actual"], train_mean
    )


@pytest.mark.parametrize("job", ["predict_ventilation_need"])
def test_ventilation_need_probability_beats_base_rate(fitted, realistic, job):
    _, result = fitted[job].result()
    lessons = realistic.query("FROM labelled_lessons", "labelled_lessons")
    assert_same_rows(
        result.drop_columns("probability"), lessons[lessons["split"] != "train"]
    )
    predictions = result.to_pandas()
    base_rate = lessons["is_too_high"][lessons["split"] == "train"].mean()
    assert predictions["probability"].between(0, 1).all()
    assert mse(predictions["is_too_high"], predictions["probability"]) < mse(
        predictions["is_too_high"], base_rate
    )


@pytest.mark.parametrize("job", ["stream_score_co2"])
def test_streaming_predictions_beat_persistence_baseline(fitted, realistic, job):
    _, result = fitted[job].result()
    current_sql = "SELECT room, ts, co2 AS current_co2 FROM climate_buckets WHERE co2 IS NOT NULL AND ts >= '2023-04-01'"
    assert_same_rows(
        result.drop_columns("predicted_co2"),
        realistic.query(current_sql, "climate_buckets"),
    )
    predictions = result.to_pandas()
    pairs = predictions.merge(
        predictions[["room"]].assign(
            ts=predictions["ts"] - timedelta(hours=2), actual=predictions["current_co2"]
        )
    )
    assert mse(pairs["actual"], pairs["predicted_co2"]) < 0.7 * mse(
        pairs["actual"], pairs["current_co2"]
    )


@pytest.mark.parametrize("job", ["select_forecast_models"])
def test_selected_models_use_all_training_samples_and_can_be_served(
    fitted, spark, realistic, job
):
    output_dir, _ = fitted[job].result()
    sql = "SELECT count(*) FROM persistence_pairs WHERE split = 'train' AND target_name = 'co2'"
    n_samples = realistic.query(sql, "persistence_pairs").iloc[0, 0]
    model_df = (
        StoredTable(spark, output_dir / "co2_model")
        .read()
        .selectExpr("room IS NULL AS is_fallback", "n_samples")
    )
    assert rows(model_df.groupBy("is_fallback").sum()) == [
        (False, n_samples),
        (True, n_samples),
    ]
    predictions = JOBS["forecast_next_two_hours"](
        spark, realistic.folder, models=str(output_dir)
    ).toPandas()
    assert (
        np.isfinite(predictions["predicted"]).all()
        and (predictions["predicted"] != predictions["current_value"]).any()
    )


@pytest.mark.parametrize(
    "job, target",
    [("forecast_temperature", "temperatuur"), ("select_forecast_models", None)],
)
def test_selected_models_are_competitive_with_default_models(fitted, job, target):
    scores = fitted["select_forecast_models"].result()[1].to_pandas()
    if target is None:
        assert set(scores["scope"].dropna()) == {"blended", "pooled"}
        return
    best_scores = scores[scores["is_best"] & (scores["target_name"] == target)].dropna(
        subset="valid_mse"
    )
    baseline = fitted[job].result()[1].to_pandas()
    assert best_scores["n_valid"].sum() == len(baseline)
    errors = np.average(best_scores["valid_mse"], weights=best_scores["n_valid"]), mse(
        baseline["actual"], baseline["predicted"]
    )
    assert errors[0] < 1.02 * errors[1]


@pytest.fixture(scope="module")
def with_and_without_future(request, spark, awkward, tmp_path_factory):
    """Run each model on the edge-case tables and on a copy whose values are perturbed from MIDNIGHT onwards."""
    tables = make_edge_case_tables()

    def perturb(value):
        return (
            [perturb(item) for item in value]
            if isinstance(value, list)
            else value and value * 2
        )

    for source in SOURCES:
        future_rows = [row for row in tables[source.name] if row[2] >= MIDNIGHT]
        shuffled_values = random.Random(0).sample(
            [row[4:] for row in future_rows], len(future_rows)
        )
        past_rows = [row for row in tables[source.name] if row[2] < MIDNIGHT]
        tables[source.name] = past_rows + [
            (*row[:4], *values) for row, values in zip(future_rows, shuffled_values)
        ]
    tables["forecast_blocks"] = [
        (
            (*row[:9], *map(perturb, row[9:]))
            if row[4] >= MIDNIGHT.replace(tzinfo=BRUSSELS)
            else row
        )
        for row in tables["forecast_blocks"]
    ]
    input_dirs = awkward.folder, write_tables(
        tmp_path_factory.mktemp("other-future"), tables
    )
    with started(
        request,
        "job",
        lambda job: [JOBS[job](spark, path).toPandas() for path in input_dirs],
    ) as futures:
        yield futures


def test_least_squares_returns_null_coefficients_when_rank_deficient(spark):
    z_functions = {
        "sound": lambda x: x * x,
        "constant": lambda x: 0.1,
        "dependent": lambda x: 0.3 * x + 1,
    }
    samples = [
        (room, float(x), z_fn(x), 2 + 3 * x - z_fn(x))
        for room, z_fn in z_functions.items()
        for x in range(9)
    ]
    samples_df = create_df(spark, "room string, x double, z double, y double", samples)
    fits = {
        room: fit
        for room, *fit in rows(fit_least_squares(samples_df, ["x", "z"], "y", ["room"]))
    }
    assert fits["sound"] == pytest.approx([9, 2, 3, -1, 0], abs=1e-6)
    assert fits["constant"] == fits["dependent"] == [9, None, None, None, None]
