"""Tests that Kalman imputation matches a sequential smoother for any chunk size and gives calibrated variances."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sensorgrid import SensorData
from sensorgrid.functions.time import MINUTES_PER_HOUR, bucket_index
from sensorgrid.operators.kalman import StateSpaceModel
from sensorgrid.operators.series_model import SeriesModel, compute_sufficient_stats
from sensorgrid.operators.smoothing import impute_over_time
from sensorgrid.plans.cleaning import clean_climate, clean_weather
from sensorgrid.runtime import run_concurrently
from sensorgrid.sources.catalog import CLIMATE, WEATHER
from tests.support.compare import after, create_df

FIRST_DAY = 19723


def sequential_smoother(
    model: StateSpaceModel, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a reference Kalman filter and Rauch-Tung-Striebel smoother over a whole series."""
    transition, (obs_vector,), (covariance,), obs_noise = (
        model.transition,
        model.reading,
        model.stationary,
        model.noise.item(),
    )
    process_noise = covariance - transition @ covariance @ transition.T
    mean = np.zeros(len(transition))
    steps = []
    for value in values:
        mean, covariance = predicted = (
            transition @ mean,
            transition @ covariance @ transition.T + process_noise,
        )
        if not np.isnan(value):
            gain = (
                covariance
                @ obs_vector
                / (obs_vector @ covariance @ obs_vector + obs_noise)
            )
            mean = mean + gain * (value - obs_vector @ mean)
            covariance = covariance - np.outer(gain, obs_vector) @ covariance
        steps.append((predicted, (mean, covariance)))
    smoothed = [(mean, covariance)]
    for (_, (mean, covariance)), ((predicted_mean, predicted_cov), _) in zip(
        steps[-2::-1], steps[:0:-1]
    ):
        gain, (smoothed_mean, smoothed_cov) = (
            np.linalg.solve(predicted_cov, transition @ covariance).T,
            smoothed[-1],
        )
        correction = gain @ (smoothed_cov - predicted_cov) @ gain.T
        smoothed.append(
            (mean + gain @ (smoothed_mean - predicted_mean), covariance + correction)
        )
    means, covariances = map(np.array, zip(*smoothed[::-1]))
    return means @ obs_vector, covariances @ obs_vector @ obs_vector + obs_noise


def make_series_df(spark, **series):
    records = [
        (room, after(10 * n), x)
        for room, values in series.items()
        for n, x in enumerate(values)
        if x is not None
    ]
    return create_df(spark, "room string, ts timestamp_ntz, x double", records)


@pytest.mark.parametrize("chunk_days", [1, 28])
def test_chunked_imputation_matches_sequential_smoother(spark, chunk_days):
    rng = np.random.default_rng(0)
    steps = np.arange(40 * 144)
    values = np.sin(steps * np.pi / 72) + np.cumsum(rng.normal(0, 0.1, len(steps)))
    values += rng.normal(0, 0.1, len(steps))
    values[rng.random(len(steps)) < 0.3] = values[:200] = values[1000:4000] = values[
        5500:
    ] = np.nan
    grid = values.reshape(-1, 1, 144)
    days = FIRST_DAY + np.arange(40)
    model = SeriesModel.fit(compute_sufficient_stats(grid, days)[None])
    smoothed = sequential_smoother(
        model.state_space(), model.deviations(grid, days).ravel()
    )
    estimates, variances = (
        array.ravel()
        for array in model.restored(*(x.reshape(grid.shape) for x in smoothed), days)
    )

    index_ranges = [(0, 1500), (3900, len(steps) - 1)]
    spans = [("a", after(10 * first), after(10 * last)) for first, last in index_ranges]
    spans = create_df(
        spark, "room string, first_ts timestamp_ntz, last_ts timestamp_ntz", spans
    )
    buckets = make_series_df(
        spark, a=[None if np.isnan(value) else value for value in values]
    )
    actual = (
        impute_over_time(buckets, ["x"], spans=spans, chunk_days=chunk_days)
        .toArrow()
        .sort_by("ts")
    )
    indices = np.concatenate(
        [np.arange(first, last + 1) for first, last in index_ranges]
    )
    is_gap = np.isnan(values)
    assert actual["ts"].to_pylist() == [after(10 * int(index)) for index in indices]
    np.testing.assert_allclose(
        actual["x"], np.where(is_gap, estimates, values)[indices], atol=1e-7
    )
    np.testing.assert_allclose(
        actual["x_variance"], (is_gap * variances)[indices], rtol=1e-6
    )
    assert actual["n_filled"].to_pylist() == is_gap[indices].tolist()


def test_handles_long_outages_spikes_and_degenerate_series(spark):
    rng = np.random.default_rng(1)
    long_gap = [None] * (200 * 144)
    low, high = ((level + rng.normal(0, 0.1, 288)).tolist() for level in (10, 20))
    ramp = [n / 10 for n in range(144)]
    buckets = make_series_df(
        spark,
        step=[*low, *long_gap, *high],
        spiked=[*ramp[:50], 1e30, None, None, *ramp[53:]],
        constant=[0.1, None, 0.1],
        two=[1.0, None, 2.0],
        never=[float("nan"), None, float("inf")],
    )
    by_room = dict(
        list(
            impute_over_time(buckets, ["x"])
            .toArrow()
            .to_pandas()
            .sort_values("ts")
            .groupby("room")
        )
    )
    imputed, variances = (
        by_room["step"][name].to_numpy()[288:-288] for name in ("x", "x_variance")
    )
    assert (
        imputed[0] < 10.5
        and imputed[-1] > 19.5
        and (np.diff(imputed[:: 20 * 144]) > 0).all()
    )
    assert (
        0 < variances[0] < variances[144] < variances[100 * 144]
        and np.isfinite(variances).all()
    )
    assert by_room["spiked"]["x"][50:53].tolist() == pytest.approx(
        [1e30, 5.1, 5.2], abs=0.02
    )
    assert by_room["constant"][["x", "x_variance", "n_filled"]].iloc[1].tolist() == [
        0.1,
        0,
        1,
    ]
    assert (
        by_room["two"]["x"].iloc[1] == pytest.approx(1.5, abs=0.01)
        and by_room["two"]["x_variance"].iloc[1] > 0
    )
    assert (
        by_room["never"][["x", "x_variance"]].isna().all(axis=None)
        and by_room["never"]["n_filled"].tolist() == [0] * 3
    )


def test_imputation_of_masked_hours_is_calibrated_and_comparable_to_interpolation(
    spark, realistic
):
    data = SensorData.open(spark, realistic.folder)
    is_unmasked = bucket_index("tijdstip", MINUTES_PER_HOUR) % 7 != 0
    masked_data = data.with_tables(
        {
            source.name: data.table(source.name).withColumns(
                {n: when(is_unmasked, col(n)) for n in source.measures}
            )
            for source in (CLIMATE, WEATHER)
        }
    )
    climate, weather = run_concurrently(
        spark,
        [
            lambda job=job: job(spark, masked_data, over_time=True).toArrow()
            for job in (clean_climate, clean_weather)
        ],
    )
    tables = {
        "klimaat_temperatuur": climate,
        "klimaat_co2": climate,
        "weather_air_temperature": weather,
    }
    for name, table in tables.items():
        key = table.column_names[0]
        sql = f"SELECT series AS {key}, ts, value FROM unfilled_series WHERE bron || '_' || measure_name = '{name}'"
        merged = (
            table.to_pandas()
            .merge(realistic.query(sql, "unfilled_series"))
            .sort_values([key, "ts"])
        )
        is_masked = (merged[f"{name}_variance"] > 0) & merged["value"].notna()
        interpolated = (
            merged["value"]
            .mask(is_masked)
            .groupby(merged[key])
            .transform(lambda values: values.interpolate())
        )
        squared_errors = ((merged[name] - merged["value"]) ** 2)[is_masked]
        variances = merged[f"{name}_variance"][is_masked]
        rmse_ratio = np.sqrt(
            squared_errors.mean()
            / ((interpolated - merged["value"]) ** 2)[is_masked].mean()
        )
        assert (
            is_masked.sum() > 250
            and rmse_ratio < 1.1
            and (squared_errors <= 4 * variances).mean() >= 0.85
        )
        assert variances.median() < 3 * squared_errors.mean()
