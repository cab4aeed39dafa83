"""Prediction intervals for the two-hour forecasts, using locally weighted split conformal prediction (Lei et al., 2018).

Most training days are used to fit the forecast model and a spread model, which predicts the absolute error (small at
night, large before a lesson). The remaining days form the calibration set, scored as residual divided by spread. Whole
days are held out because adjacent buckets are too strongly autocorrelated to give an independent error estimate.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sinh,
    struct,
    when,
)

from sensorgrid.functions.time import MINUTES_PER_DAY, bucket_index
from sensorgrid.models import co2, temperature
from sensorgrid.models.holdout import Holdout
from sensorgrid.models.ridge import Design, RoomModel
from sensorgrid.models.short_term import Target
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import run_concurrently, resolve_output_folder
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table
from sensorgrid.sources.stored_table import StoredTable

# Hold out every Nth day for calibration. N is coprime with 7, so the calibration set covers every day of the week.
CALIBRATION_INTERVAL = 3

# Scores are binned at about 1% resolution, so quantiles can be computed from small, mergeable histograms.
_BINS_PER_UNIT = 100
# Fallback interval half-width, as a multiple of the spread, when no calibration is available.
_UNCALIBRATED_SPREAD_MULTIPLIER = 3.0


def compute_conformal_bounds(
    scores: DataFrame, coverage: float, min_samples: int
) -> DataFrame:
    """Compute the ``low`` and ``high`` conformal bounds on ``score`` per ``room`` and ``horizon``.

    The bounds are the order statistics that guarantee `coverage` for exchangeable scores, rounded outwards. A null room
    is the pooled group. Other rooms with fewer than `min_samples`, and any group too small for a guarantee, are dropped.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage lies between 0 and 1")
    window = Window.partitionBy("room", "horizon")
    histograms = (
        scores.groupBy(
            "room", "horizon", floor(asinh("score") * _BINS_PER_UNIT).alias("bin")
        )
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(window.orderBy("bin")),
                "n_samples": F.sum("count").over(window),
            }
        )
    )
    n_samples = col("n_samples")
    rank = col("rank")
    tail_count = floor(F.round((n_samples + 1) * (1 - coverage) / 2, 6))
    return (
        histograms.filter(
            (tail_count >= 1) & (col("room").isNull() | (n_samples >= min_samples))
        )
        .groupBy("room", "horizon", "n_samples")
        .agg(
            sinh(F.min(when(rank >= tail_count, col("bin"))) / _BINS_PER_UNIT).alias(
                "low"
            ),
            sinh(
                F.min(when(rank > n_samples - tail_count, col("bin") + 1))
                / _BINS_PER_UNIT
            ).alias("high"),
        )
    )


@dataclass(frozen=True)
class PredictionIntervalModel:
    """Prediction intervals for one `target`. The spread has `typical_error` as baseline and `sensor_noise` as minimum."""

    target: Target
    typical_error: float
    sensor_noise: float

    @property
    def spread_design(self) -> Design:
        """Design of the spread model: the forecast features plus the magnitude of recent and predicted change."""
        design = self.target.design.extended(
            "abs(forecast - level)", "abs(rise)", "abs(trend)"
        )
        return replace(
            design,
            baseline=f"{self.typical_error}D",
            bounds=(self.sensor_noise, 20 * self.typical_error),
        )

    def fit(
        self, samples: DataFrame, folder: str, coverage: float, min_samples: int
    ) -> None:
        """Fit on training samples and write ``model``, ``spread_model`` and ``calibration`` under `folder`.

        Held-out samples are also scored with a null room, to calibrate the wider intervals used for unseen rooms.
        Forecasts are recomputed where needed, which is much cheaper than materializing them with all their features.
        """
        model_table, spread_table, calibration_table = self._tables(samples, folder)
        is_held_out = (
            pmod(bucket_index("ts", MINUTES_PER_DAY), lit(CALIBRATION_INTERVAL)) == 0
        )
        RoomModel.fit(samples.filter(~is_held_out), self.target.design, model_table)
        residual = col("actual") - col("forecast")
        abs_errors = self._with_forecast(
            samples.filter(~is_held_out), model_table
        ).withColumn("actual", F.abs(residual))
        RoomModel.fit(abs_errors, self.spread_design, spread_table)
        calibration_samples = samples.filter(is_held_out).withColumn(
            "room", explode(array("room", lit(None)))
        )
        predictions = self._with_spread(
            self._with_forecast(calibration_samples, model_table), spread_table
        )
        scores = predictions.select(
            "room", "horizon", (residual / col("spread")).alias("score")
        )
        calibration_table.replace(
            compute_conformal_bounds(scores, coverage, min_samples)
        )

    def predict(self, samples: DataFrame, folder: str) -> DataFrame:
        """Add a finite ``predicted`` between ``lower_bound`` and ``upper_bound``, using the models under `folder`."""
        model_table, spread_table, calibration_table = self._tables(samples, folder)
        room_bounds = Lookup.of(
            calibration_table.read().select(
                "room", "horizon", struct("low", "high").alias("own")
            )
        )
        pooled_bounds = room_bounds.narrowed(
            lambda df: df.filter("room IS NULL").selectExpr("horizon", "own AS pooled")
        )
        forecasts = self._with_spread(
            self._with_forecast(samples, model_table), spread_table
        )
        forecasts = pooled_bounds.attach(
            room_bounds.attach(forecasts, ["room", "horizon"], "left"),
            ["horizon"],
            "left",
        )
        low = least(
            coalesce("own.low", "pooled.low", lit(-_UNCALIBRATED_SPREAD_MULTIPLIER)),
            lit(0.0),
        )
        high = greatest(
            coalesce("own.high", "pooled.high", lit(_UNCALIBRATED_SPREAD_MULTIPLIER)),
            lit(0.0),
        )
        return forecasts.select(
            *samples.columns,
            col("forecast").alias("predicted"),
            (col("forecast") + low * col("spread")).alias("lower_bound"),
            (col("forecast") + high * col("spread")).alias("upper_bound"),
        )

    def _tables(self, samples: DataFrame, folder: str) -> list[StoredTable]:
        names = ("model", "spread_model", "calibration")
        return [
            StoredTable(samples.sparkSession, f"{folder}/{self.target.name}/{name}")
            for name in names
        ]

    def _with_forecast(self, samples: DataFrame, table: StoredTable) -> DataFrame:
        return (
            RoomModel.load(self.target.design, table)
            .predict(samples)
            .withColumnRenamed("predicted", "forecast")
        )

    def _with_spread(self, samples: DataFrame, table: StoredTable) -> DataFrame:
        return (
            RoomModel.load(self.spread_design, table)
            .predict(samples)
            .withColumnRenamed("predicted", "spread")
        )


INTERVAL_MODELS = (
    PredictionIntervalModel(co2.TARGET, 50.0, 8.0),
    PredictionIntervalModel(temperature.TARGET, 0.2, 0.04),
)


def forecast_intervals(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
    coverage: float = 0.9,
    min_samples: int = 500,
) -> DataFrame:
    """Return the two-hour CO2 and temperature forecasts for the validation periods, with prediction intervals.

    Intervals target the nominal `coverage` and are fitted on the training period only. A room with fewer than
    `min_samples` calibration samples for a horizon falls back to the pooled calibration. Writes each target's models
    and calibration, the ``intervals`` and their empirical ``coverage`` under `output`.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "forecast-intervals")

    def fit_and_predict(model: PredictionIntervalModel) -> DataFrame:
        samples = model.target.samples(data, holdout.periods)
        is_training = col("split") == holdout.training.name
        model.fit(samples.filter(is_training), folder, coverage, min_samples)
        df = model.predict(samples.filter(~is_training), folder).withColumn(
            "target_name", lit(model.target.name)
        )
        base_columns = [
            "room",
            "target_name",
            "ts",
            "horizon",
            "split",
            "current_value",
            "actual",
        ]
        return df.select(*base_columns, "predicted", "lower_bound", "upper_bound")

    combined = union_by_name(
        run_concurrently(
            spark, [partial(fit_and_predict, model) for model in INTERVAL_MODELS]
        )
    )
    intervals = write_table(combined, f"{folder}/intervals")
    write_table(compute_interval_metrics(intervals, coverage), f"{folder}/coverage")
    return intervals


def compute_interval_metrics(intervals: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Compute empirical coverage, mean width and mean interval score per room, target, split and horizon.

    The interval (Winkler) score is the width plus a penalty for how far the actual value lies outside the interval.
    It is minimised by the true quantiles.
    """
    lower = col("lower_bound")
    upper = col("upper_bound")
    actual = col("actual")
    distance_outside = greatest(lower - actual, actual - upper, lit(0.0))
    return intervals.groupBy("room", "target_name", "split", "horizon").agg(
        count("*").alias("n_rows"),
        avg((distance_outside == 0).cast("int")).alias("coverage"),
        avg(upper - lower).alias("mean_width"),
        avg(upper - lower + 2 / (1 - coverage) * distance_outside).alias(
            "interval_score"
        ),
    )
