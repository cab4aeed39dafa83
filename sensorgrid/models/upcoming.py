"""Forecast from the latest readings, and derive ventilation advice from forecasts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from sensorgrid.functions.values import clip
from sensorgrid.models import co2
from sensorgrid.models.holdout import Holdout
from sensorgrid.models.ridge import RoomModel
from sensorgrid.models.selection import TARGETS, get_model_table
from sensorgrid.models.short_term import Target
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.features import CO2_LIMIT, HORIZON_STEPS, with_upcoming_lesson
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.runtime import run_concurrently, resolve_output_folder
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_feature_table


def forecast_next_two_hours(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    models: str | None = None,
    as_of: datetime | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Forecast each room's CO2 and temperature twelve steps ahead of its latest readings, for heating and ventilation.

    Uses the same models as `forecast_co2` and `forecast_temperature`. They are fitted on the training period and
    written under `output`, unless `models` points to the output folder of an earlier run or `select_forecast_models`.
    If `as_of` is given, the forecast starts from the readings before that wall-clock time.
    """
    data = SensorData.open(spark, tables)
    available_data = data if as_of is None else data.before(as_of)
    folder = models or resolve_output_folder(spark, output, "two-hour-models")

    def forecast_target(target: Target) -> DataFrame:
        model_table = get_model_table(spark, folder, target)

        def fit_or_load_model() -> RoomModel:
            if models is None:
                RoomModel.fit(
                    target.samples(data, [holdout.training]), target.design, model_table
                )
            return RoomModel.load(target.design, model_table)

        model, latest_samples = run_concurrently(
            spark,
            [fit_or_load_model, lambda: target.newest(available_data, holdout.periods)],
        )
        return model.predict(latest_samples).select(
            "room",
            lit(target.name).alias("target_name"),
            "horizon",
            "ts",
            "target_ts",
            "current_value",
            "predicted",
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(forecast_target, target) for target in TARGETS)
        )
    )


def plan_ventilation(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
    limit: float = CO2_LIMIT,
) -> DataFrame:
    """Return ventilation advice for each room and bucket of the validation periods that has a CO2 value.

    The advice is 'off' if there is no lesson within four hours, 'full' if CO2 is predicted to peak above `limit` within
    two hours, and 'normal' otherwise. The peak is modelled separately, because the maximum of twelve mean forecasts
    would underestimate it. Writes ``model`` and ``advice`` (one dataset per room) under `output`.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "ventilation-plan")
    clipped_co2 = clip("current_value", *co2.ALL_SENSORS.bounds)
    lookahead_frames = {
        "peak": Frame(F.max(clipped_co2), 1, HORIZON_STEPS),
        "n_ahead": Frame(count(clipped_co2), 1, HORIZON_STEPS),
    }
    history = with_neighbours(
        co2.TARGET.history(data, holdout.periods), lookahead_frames, ["room", "split"]
    )
    samples = co2.with_busiest_horizon(history).withColumns(
        {
            "horizon": lit(HORIZON_STEPS),
            "actual": when(col("n_ahead") == HORIZON_STEPS, col("peak")),
        }
    )
    peaks = holdout.predict(samples, co2.ALL_SENSORS, folder).select(
        "room", "ts", "current_value", "predicted"
    )

    has_lesson = col("lesson_start").isNotNull()
    advice = with_upcoming_lesson(peaks, data.lessons()).select(
        "room",
        "ts",
        col("current_value").alias("current_co2"),
        has_lesson.alias("has_lesson_ahead"),
        col("predicted").alias("expected_peak"),
        when(~has_lesson, "off")
        .when(col("predicted") > limit, "full")
        .otherwise("normal")
        .alias("advice"),
    )
    return write_feature_table(advice, f"{folder}/advice")
