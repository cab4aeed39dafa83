"""Features, targets and evaluation metrics for forecasting models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hour,
    month,
    quarter,
    struct,
    weekday,
    when,
)

from sensorgrid.functions.stats import mean_squared_error, r_squared
from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    bucket_index,
    bucket_index_at_or_after,
    bucket_index_to_timestamp,
    to_local_date,
    minutes,
    slot_of_day,
)
from sensorgrid.operators.intervals import explode_interval_buckets
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.operators.ordered import Frame, carry, with_neighbours
from sensorgrid.operators.resample import densify
from sensorgrid.operators.series import ROOM
from sensorgrid.runtime import materialize

# Forecast horizon: twelve buckets (two hours).
HORIZON_STEPS = 12

# Heating schedule: the day setpoint applies from 07:00 until 19:00, the night minimum otherwise (°C).
HEATING_HOURS = (7, 19)
DAY_SETPOINT = 20
NIGHT_SETPOINT = 15

# CO2 threshold for poor air quality (ppm), and the minutes without a lesson it takes for the air to recover unaided.
CO2_LIMIT = 1000
VENTILATION_LOOKAHEAD_MINUTES = 240


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add each bucket's slot of day (0-based), day of week (Monday is 0), and month and quarter (1-based)."""
    local_date = to_local_date("ts")
    return df.withColumns(
        {
            "slot_of_day": slot_of_day("ts"),
            "day_of_week": weekday(local_date),
            "month_of_year": month(local_date),
            "quarter_of_year": quarter(local_date),
        }
    )


def with_setpoint(
    df: DataFrame,
    day_setpoint: int = DAY_SETPOINT,
    night_setpoint: int = NIGHT_SETPOINT,
) -> DataFrame:
    """Add the heating ``regime`` ('day' or 'night') and its ``setpoint``."""
    is_day = (hour("ts") >= HEATING_HOURS[0]) & (hour("ts") < HEATING_HOURS[1])
    return df.withColumns(
        {
            "regime": when(is_day, "day").otherwise("night"),
            "setpoint": when(is_day, day_setpoint).otherwise(night_setpoint),
        }
    )


def with_targets(
    buckets: DataFrame,
    targets: Sequence[str],
    keys: Sequence[str] = ROOM,
    horizons: Sequence[int] = range(1, HORIZON_STEPS + 1),
) -> DataFrame:
    """Return one row per bucket and ``horizon``, with ``target_ts`` and the values at that time as ``target_<name>``.

    A target is null if its bucket is missing. Include the split column in `keys` to prevent leakage across splits.
    """
    frames = {
        f"_{name}_{step}": Frame.at(name, step) for step in horizons for name in targets
    }
    stack_args = ", ".join(
        f"{step}, " + ", ".join(f"`_{name}_{step}`" for name in targets)
        for step in horizons
    )
    stack_expr = expr(f"stack({len(horizons)}, {stack_args})").alias(
        "horizon", *(f"target_{name}" for name in targets)
    )
    unpivoted = with_neighbours(buckets, frames, keys).select(
        *buckets.columns, stack_expr
    )
    return unpivoted.withColumn(
        "target_ts", col("ts") + minutes(col("horizon") * BUCKET_MINUTES)
    )


def with_upcoming_lesson(
    buckets: DataFrame,
    lessons: DataFrame,
    within_minutes: int = VENTILATION_LOOKAHEAD_MINUTES,
) -> DataFrame:
    """Add the earliest ``lesson_start`` of the room's lessons in progress or starting within `within_minutes`, or null."""
    buckets = materialize(buckets)
    lesson_buckets = explode_interval_buckets(
        lessons, col("lesson_start") - minutes(within_minutes), "lesson_end", buckets
    )
    earliest_starts = lesson_buckets.groupBy("room", "ts").agg(
        F.min("lesson_start").alias("lesson_start")
    )
    return buckets.join(disable_broadcast(earliest_starts), ["room", "ts"], "left")


def sample_last_observed(
    readings: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each feature's latest value as of every bucket start in a series' time range.

    ``<feature>_ts`` holds the timestamp of that reading. Ties on timestamp go to the highest ``id``.
    """
    latest_aggs = (
        F.max(
            when(col(name).isNotNull(), struct("ts", "id", col(name).alias("value")))
        ).alias(name)
        for name in features
    )
    first_visible_bucket = bucket_index_at_or_after("ts").alias("_visible")
    bucket_summary = materialize(
        readings.groupBy(*keys, first_visible_bucket).agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last"), *latest_aggs
        )
    )
    spans = bucket_summary.groupBy(*keys).agg(
        bucket_index_to_timestamp(bucket_index(F.min("_first"))).alias("first_ts"),
        bucket_index_to_timestamp(bucket_index(F.max("_last"))).alias("last_ts"),
    )
    columns = {name: col(name).value for name in features} | {
        f"{name}_ts": col(name).ts for name in features
    }
    observations = bucket_summary.select(
        *keys,
        bucket_index_to_timestamp("_visible").alias("ts"),
        *(value.alias(name) for name, value in columns.items()),
    )
    return densify(
        observations,
        keys,
        spans=spans,
        fill=lambda grid: carry(grid, keys, forward=list(columns)),
    )


def compute_forecast_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_pairs``, ``mse`` and ``r2`` per group, over rows where both actual and predicted are non-null."""
    pairs = df.filter(col(actual_col).isNotNull() & col(predicted_col).isNotNull())
    return pairs.groupBy(*keys).agg(
        count("*").alias("n_pairs"),
        mean_squared_error(col(actual_col) - col(predicted_col)).alias("mse"),
        r_squared(actual_col, predicted_col).alias("r2"),
    )
