"""Resample a step function, such as a weather forecast, to a finer or a different time grid.

A step's values apply from ``step_epoch`` (inclusive) to ``until_epoch`` (exclusive), both in seconds. A null
stays null for its whole step; it is never forward-filled from an earlier step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    validate_bucket_width,
    from_local_seconds,
    to_local_seconds,
)
from sensorgrid.functions.values import ceil_div, floor_div
from sensorgrid.operators.intervals import explode_range
from sensorgrid.operators.ordered import with_next_row

# A series ends at its last point, so the final step lasts only one minute.
LAST_STEP_SECONDS = 60


def sample_steps(
    steps: DataFrame, output_col: str, interval_minutes: int = 1
) -> DataFrame:
    """Emit a row for each multiple of `interval_minutes` within a step, with its time in seconds in `output_col`."""
    interval_seconds = interval_minutes * 60
    ticks = explode_range(
        steps,
        output_col,
        ceil_div("step_epoch", interval_seconds),
        ceil_div("until_epoch", interval_seconds) - 1,
    )
    return ticks.withColumn(output_col, col(output_col) * interval_seconds)


def time_weighted_average(
    steps: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    bucket_minutes: Column | int,
    origin: Column | int = 0,
) -> DataFrame:
    """Return time-weighted means per ``bucket_epoch``, along with the ``n_minutes`` covered by steps.

    Buckets are `bucket_minutes` wide and aligned to `origin`. Each step is weighted by its overlap with each
    bucket, so the series is never expanded to one row per minute.
    """
    step_start = col("step_epoch")
    step_end = col("until_epoch")
    bucket_start = col("bucket_epoch")
    width = col("_width")
    grid_origin = col("_origin")
    with_grid = steps.withColumns(
        {"_width": lit(bucket_minutes) * 60, "_origin": lit(origin)}
    )
    overlaps = (
        explode_range(
            with_grid,
            "_bucket",
            floor_div(step_start - grid_origin, width),
            ceil_div(step_end - grid_origin, width) - 1,
        )
        .withColumn("bucket_epoch", grid_origin + col("_bucket") * width)
        .withColumn(
            "_minutes",
            (least(step_end, bucket_start + width) - greatest(step_start, bucket_start))
            / 60,
        )
    )

    def weighted_mean(name: str) -> Column:
        weight = when(col(name).isNotNull(), col("_minutes"))
        return (F.sum(col(name) * weight) / F.sum(weight)).alias(name)

    n_minutes = F.sum("_minutes").cast("int").alias("n_minutes")
    return overlaps.groupBy(*keys, "bucket_epoch").agg(
        n_minutes, *map(weighted_mean, features)
    )


def upsample_ffill(
    df: DataFrame, keys: Sequence[str], interval_minutes: int = 1
) -> DataFrame:
    """Upsample a wall-clock series to `interval_minutes`, forward-filling each row until the next."""
    ticks = sample_steps(_to_step_intervals(df, keys), "_tick", interval_minutes)
    return ticks.withColumn("ts", from_local_seconds("_tick")).select(*df.columns)


def resample_time_weighted(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Resample a wall-clock series to time-weighted bucket means, treating each row as valid until the next."""
    validate_bucket_width(bucket_minutes)
    means = time_weighted_average(
        _to_step_intervals(df, keys), features, keys, bucket_minutes
    )
    return means.select(
        *keys, from_local_seconds("bucket_epoch").alias("ts"), *features
    )


def _to_step_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    step_start = to_local_seconds("ts")
    step_end = coalesce(to_local_seconds("next.ts"), step_start + LAST_STEP_SECONDS)
    steps = with_next_row(df, ["ts"], keys).withColumns(
        {"step_epoch": step_start, "until_epoch": step_end}
    )
    return steps.filter(col("step_epoch") < col("until_epoch"))
