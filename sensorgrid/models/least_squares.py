"""Interpretable linear models, fitted per group by ordinary least squares (OLS) on aggregated moments."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    covar_pop,
    pandas_udf,
    try_divide,
    var_pop,
    when,
)

from sensorgrid.functions.stats import root_mean_squared_error, varies
from sensorgrid.models.holdout import Holdout
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.periods import TRAINING, Period, is_in_periods
from sensorgrid.plans.forecasts import pair_forecasts_with_actuals
from sensorgrid.runtime import materialize, resolve_output_folder
from sensorgrid.sources.catalog import CLIMATE, COUNTERS, RADIATORS, WEATHER
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table

MIN_THERMAL_SAMPLES = 30

# Features are collinear, up to rounding error, if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def _solve_normal_equations(
    means: np.ndarray, upper_triangle: np.ndarray
) -> list[float] | None:
    row_indices, col_indices = np.triu_indices(len(means))
    covariance = np.zeros((len(means), len(means)))
    covariance[row_indices, col_indices] = covariance[col_indices, row_indices] = (
        upper_triangle
    )
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if not stddevs.all():
        return None
    correlations = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    coefficients = (
        np.linalg.solve(correlations, covariance[:-1, -1] / stddevs) / stddevs
    )
    residual_variance = max(
        covariance[-1, -1] - coefficients @ covariance[:-1, -1], 0.0
    )
    return [
        means[-1] - coefficients @ means[:-1],
        *coefficients,
        residual_variance**0.5,
    ]


def _solve_batch(means: pd.Series, covariances: pd.Series) -> pd.Series:
    return pd.Series(
        [_solve_normal_equations(*moments) for moments in zip(means, covariances)],
        dtype=object,
    )


def fit_least_squares(
    samples: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning ``n_samples``, ``intercept``, one ``coef_<feature>`` per feature and ``rmse``.

    Samples with a missing feature or target are dropped. If the solution is not unique, e.g. because a feature is
    constant, all statistics except ``n_samples`` are null.
    """
    columns = [*features, target]
    moments = (
        samples.dropna(subset=columns)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_samples"),
            array_min(array(*map(varies, features))).alias("all_vary"),
            array(*map(avg, columns)).alias("means"),
            array(
                *(
                    covar_pop(*pair)
                    for pair in combinations_with_replacement(columns, 2)
                )
            ).alias("covariances"),
        )
    )
    solve_udf = pandas_udf(_solve_batch, "array<double>")
    solved = moments.withColumn(
        "fit", when(col("all_vary"), solve_udf("means", "covariances"))
    )
    output_columns = ["intercept", *(f"coef_{name}" for name in features), "rmse"]
    return solved.select(
        *keys,
        "n_samples",
        *(col("fit")[i].alias(name) for i, name in enumerate(output_columns)),
    )


def fit_room_thermal_model(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    training: Period = TRAINING,
    min_samples: int = MIN_THERMAL_SAMPLES,
) -> DataFrame:
    """Regress each room's ten-minute temperature change on the outdoor-indoor difference, radiators and occupancy.

    Writes ``coefficients`` under `output` for rooms with at least `min_samples` samples in the training period.
    """
    coefficients = fit_thermal_model(
        thermal_samples(SensorData.open(spark, tables), training), min_samples
    )
    return write_table(
        coefficients,
        f"{resolve_output_folder(spark, output, 'thermal-model')}/coefficients",
    )


def thermal_samples(data: SensorData, training: Period) -> DataFrame:
    """Build the thermal features and the temperature ``change`` to the next bucket, dropping incomplete rows."""
    measures = {
        CLIMATE: ["temperatuur"],
        RADIATORS: ["delta_t"],
        COUNTERS: ["aantal_personen"],
        WEATHER: ["air_temperature"],
    }
    buckets = data.room_buckets(measures, [training]).dropna(subset="temperatuur")
    samples = with_neighbours(
        buckets, {"later": Frame.at("temperatuur", 1)}, ["room"]
    ).selectExpr(
        "room",
        "air_temperature - temperatuur AS outside",
        "delta_t AS radiator",
        "aantal_personen AS persons",
        "later - temperatuur AS change",
    )
    return samples.dropna()


def fit_thermal_model(samples: DataFrame, min_samples: int) -> DataFrame:
    """Fit coefficients for each room with at least `min_samples` rows from `thermal_samples`."""
    coefficients = fit_least_squares(
        samples, ["outside", "radiator", "persons"], "change", ["room"]
    )
    return coefficients.where(col("n_samples") >= min_samples)


def calibrate_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Fit a linear calibration per site from forecast apparent temperature to measured air temperature.

    Models are trained on measured temperatures but receive forecasts at inference time. Writes the coefficients to
    ``lines`` under `output` and reports the validation RMSE before and after calibration.
    """
    pairs = materialize(pair_forecasts_with_actuals(SensorData.open(spark, tables)))
    slope = try_divide(covar_pop("actual", "forecast"), var_pop("forecast"))
    fitted = (
        pairs.where(holdout.training.contains())
        .groupBy("site")
        .agg(
            count("*").alias("n_train"),
            (avg("actual") - slope * avg("forecast")).alias("intercept"),
            when(varies("forecast"), slope).alias("slope"),
        )
    )
    coefficients = write_table(
        fitted.dropna(subset="slope"),
        f"{resolve_output_folder(spark, output, 'calibration')}/lines",
    )

    calibrated = col("intercept") + col("slope") * col("forecast")
    metrics = (
        Lookup.of(coefficients)
        .attach(pairs.where(is_in_periods(holdout.validation)), ["site"])
        .groupBy("site")
        .agg(
            count("*").alias("n_valid"),
            root_mean_squared_error(col("forecast") - col("actual")).alias(
                "rmse_before"
            ),
            root_mean_squared_error(calibrated - col("actual")).alias("rmse_after"),
        )
    )
    report = coefficients.join(metrics, "site", "left").fillna({"n_valid": 0})
    return report.select(
        "site", "n_train", "n_valid", "intercept", "slope", "rmse_before", "rmse_after"
    )
