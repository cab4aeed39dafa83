"""Forecast each room's temperature for the next two hours, so that heating can start early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from sensorgrid.functions.time import BUCKET_MINUTES, MINUTES_PER_HOUR
from sensorgrid.models.holdout import Holdout
from sensorgrid.models.inputs import PLAUSIBLE, TYPICAL_OUTDOORS, with_time_of_week
from sensorgrid.models.ridge import Design
from sensorgrid.models.short_term import Target, with_history
from sensorgrid.operators.features import (
    DAY_SETPOINT,
    HEATING_HOURS,
    HORIZON_STEPS,
    NIGHT_SETPOINT,
)
from sensorgrid.operators.forecast import join_forecast_as_of
from sensorgrid.runtime import resolve_output_folder
from sensorgrid.sources.catalog import (
    CLIMATE,
    COUNTERS,
    FORECAST_BLOCKS,
    RADIATORS,
    WEATHER,
    WINDOWS,
)
from sensorgrid.sources.forecast_blocks import forecast_steps
from sensorgrid.sources.sensor_data import SensorData, Tables

# "scheduled" is the fraction of the forecast horizon within heating hours; "heated" is the same on workdays only.
# Heating reduces the shortfall from the setpoint at a limited rate; at night it only maintains the night setpoint.
AUTOREGRESSIVE_DESIGN = Design(
    baseline="level",
    inputs=(
        "shortfall",
        "rise",
        "trend",
        "scheduled",
        "scheduled * shortfall",
        "heated",
        "heated * shortfall",
        "heated * least(shortfall, 0D)",
        "heated * least(shortfall, 2D)",
        "heated * trend",
        f"(1 - heated) * greatest(0D, {NIGHT_SETPOINT + 1} - level)",
    ),
    bounds=PLAUSIBLE["temperatuur"],
    scarce_samples=20.0,
)

# Radiators, occupants and sunlight add heat. A room loses heat to the outside when it is unheated or a window is open.
ALL_SENSORS = AUTOREGRESSIVE_DESIGN.extended(
    "delta_t",
    "heated * delta_t",
    "aantal_personen",
    "brightness_east",
    "raamopen",
    f"(1 - heated) * (air_temperature - {TYPICAL_OUTDOORS})",
    f"(1 - heated) * (apparent_temperature - {TYPICAL_OUTDOORS})",
)


def forecast_temperature(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Forecast temperature for the next twelve buckets of the validation periods, from heating, occupancy and weather.

    Writes ``model``, ``predictions`` and ``metrics`` (per room, split and horizon) under `output`.
    """
    folder = resolve_output_folder(spark, output, "temperature-forecast")
    return TARGET.evaluate(SensorData.open(spark, tables), holdout, folder)


def _with_weather_forecast(data: SensorData, buckets: DataFrame) -> DataFrame:
    """As-of join the mid-horizon weather forecast, then add temperature history and time-of-week features."""
    mid_horizon = HORIZON_STEPS // 2
    steps = forecast_steps(data.table(FORECAST_BLOCKS))
    joined = join_forecast_as_of(
        buckets.withColumn("horizon", lit(mid_horizon)), steps, mid_horizon
    )
    return with_time_of_week(
        with_history(
            joined.drop("horizon", "forecast_id", "precipitation"), "temperatuur"
        )
    )


def _with_heating_features(samples: DataFrame) -> DataFrame:
    start_hour = col("hour_of_day")
    horizon_hours = col("horizon") * BUCKET_MINUTES / MINUTES_PER_HOUR
    overlap = least(start_hour + horizon_hours, lit(HEATING_HOURS[1])) - greatest(
        start_hour, lit(HEATING_HOURS[0])
    )
    scheduled = greatest(overlap, lit(0.0)) / horizon_hours
    return samples.withColumns(
        {
            "shortfall": DAY_SETPOINT - col("level"),
            "scheduled": scheduled,
            "heated": scheduled * col("workday"),
        }
    )


TARGET = Target(
    name="temperatuur",
    sources={
        CLIMATE: ["temperatuur"],
        RADIATORS: ["delta_t"],
        COUNTERS: ["aantal_personen"],
        WINDOWS: ["raamopen"],
        WEATHER: ["air_temperature", "brightness_east"],
    },
    per_bucket=_with_weather_forecast,
    per_horizon=_with_heating_features,
    own_history=AUTOREGRESSIVE_DESIGN,
    design=ALL_SENSORS,
)
