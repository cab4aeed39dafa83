"""Day-ahead forecast of each room's hourly temperature, issued at midnight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, lit

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    to_local_date,
    minutes,
    slot_of_day,
)
from sensorgrid.functions.values import clip
from sensorgrid.models.holdout import Holdout, store_scored
from sensorgrid.models.inputs import (
    PLAUSIBLE,
    TYPICAL_INDOORS,
    TYPICAL_OUTDOORS,
    plausible,
    with_time_of_week,
)
from sensorgrid.models.ridge import Design
from sensorgrid.operators.features import HEATING_HOURS
from sensorgrid.operators.forecast import join_forecast_as_of
from sensorgrid.operators.intervals import explode_interval_buckets
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.operators.resample import resample, resample_mean
from sensorgrid.operators.series import split_by_period
from sensorgrid.runtime import materialize, resolve_output_folder
from sensorgrid.sources.catalog import CLIMATE, FORECAST_BLOCKS
from sensorgrid.sources.forecast_blocks import forecast_steps
from sensorgrid.sources.sensor_data import SensorData, Tables

_EVENING_START_HOUR = 22

# Room temperature drifts from the previous evening's value until heating takes effect, or all day on unheated days.
_DRIFT_WEIGHT = f"(1 - workday * least(1D, greatest(0D, (hour_of_day - {HEATING_HOURS[0] + 1}) / 4)))"
_DRIFT_FEATURES = (
    "1",
    f"(evening - {TYPICAL_INDOORS})",
    f"(coalesce(apparent_temperature, air_temperature) - {TYPICAL_OUTDOORS})",
)

DAY_AHEAD_DESIGN = Design(
    baseline=str(TYPICAL_INDOORS),
    inputs=(
        *(
            f"workday * DOUBLE(hour_of_day = {hour})"
            for hour in range(HEATING_HOURS[0], 24)
        ),
        *(
            f"{_DRIFT_WEIGHT} * {feature} * {time_term}"
            for feature in _DRIFT_FEATURES
            for time_term in ("1", "sqrt(hour_of_day)")
        ),
        "lesson_buckets",
    ),
    bounds=PLAUSIBLE["temperatuur"],
    scarce_samples=10.0,
    borrowed_samples=100.0,
)


def forecast_temperature_day_ahead(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Forecast hourly temperatures for the validation periods, using only data available before each day starts.

    Features come from the calendar, the timetable, the previous evening's room and outdoor temperatures, and the latest
    weather forecast. Writes ``model``, ``predictions`` and ``metrics`` (per room and split) under `output`.
    """
    data = SensorData.open(spark, tables)
    readings = data.room_readings(CLIMATE, ["temperatuur"])
    hourly = materialize(
        resample_mean(
            readings, ["temperatuur"], ["site", "room"], MINUTES_PER_HOUR
        ).dropna()
    )
    lesson_buckets = (
        explode_interval_buckets(data.lessons(), "lesson_start", "lesson_end", hourly)
        .select("room", "ts")
        .distinct()
    )
    lesson_bucket_counts = resample(
        lesson_buckets, {"lesson_buckets": count("*")}, every=MINUTES_PER_HOUR
    )

    features = (
        split_by_period(hourly, holdout.periods)
        .withColumnRenamed("temperatuur", "actual")
        .withColumn("day", to_local_date("ts"))
        .join(disable_broadcast(lesson_bucket_counts), ["room", "ts"], "left")
        .join(
            _previous_evening_mean(hourly, "room", "temperatuur", "evening"),
            ["room", "day"],
            "left",
        )
        .join(_day_ahead_weather_forecast(data, hourly), ["site", "ts"], "left")
    )
    samples = materialize(
        with_time_of_week(plausible(features)).withColumn("horizon", lit(0))
    )
    folder = resolve_output_folder(spark, output, "day-ahead-forecast")
    predictions = holdout.predict(samples, DAY_AHEAD_DESIGN, folder)
    return store_scored(
        predictions.selectExpr(
            "room", "ts AS hour_start", "split", "actual", "predicted"
        ),
        folder,
    )


def _previous_evening_mean(
    df: DataFrame, key: str, measure: str, output_column: str
) -> DataFrame:
    """Return the mean of `measure` over the previous evening, per `key` and ``day``."""
    evening_rows = df.filter(F.hour("ts") >= _EVENING_START_HOUR)
    mean = avg(clip(measure, *PLAUSIBLE[measure]))
    return evening_rows.groupBy(key, date_add(to_local_date("ts"), 1).alias("day")).agg(
        mean.alias(output_column)
    )


def _day_ahead_weather_forecast(data: SensorData, hourly: DataFrame) -> DataFrame:
    """Return the temperature forecast as of just before midnight and the previous evening's mean, per site and hour."""
    requests = (
        hourly.select("site", "ts")
        .distinct()
        .select(
            "site",
            col("ts").alias("hour_start"),
            to_local_date("ts").alias("day"),
            (to_local_date("ts").cast("timestamp_ntz") - minutes(BUCKET_MINUTES)).alias(
                "ts"
            ),
            (slot_of_day("ts") + 1).alias("horizon"),
        )
    )
    forecasts = join_forecast_as_of(
        requests,
        forecast_steps(data.table(FORECAST_BLOCKS)),
        MINUTES_PER_DAY // BUCKET_MINUTES,
    )
    evening_means = _previous_evening_mean(
        data.weather(["air_temperature"]), "site", "air_temperature", "air_temperature"
    )
    weather = forecasts.join(evening_means, ["site", "day"], "left")
    return weather.selectExpr(
        "site", "hour_start AS ts", "apparent_temperature", "air_temperature"
    )
