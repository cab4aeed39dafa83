"""Validate landed weather forecasts, resample them to the sensor grid, and evaluate them against station readings."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from sensorgrid.functions.stats import mean_absolute_error, root_mean_squared_error
from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    bucket_start,
    validate_bucket_width,
    to_local_date,
    epoch_to_local,
    local_to_epoch,
)
from sensorgrid.functions.values import floor_div
from sensorgrid.operators.features import HORIZON_STEPS
from sensorgrid.operators.forecast import (
    truncate_last_step,
    join_with_actuals,
    select_forecast_horizon,
    join_forecast_as_of,
)
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.operators.nearest import (
    has_valid_coordinates,
    match_nearest_fresh_candidate,
)
from sensorgrid.operators.steps import time_weighted_average, sample_steps
from sensorgrid.runtime import run_concurrently, materialize, resolve_output_folder
from sensorgrid.sources.catalog import FORECAST_BLOCKS, FORECAST_VARIABLES
from sensorgrid.sources.forecast_blocks import (
    forecast_steps,
    to_local_time,
    malformed_blocks,
    explode_blocks,
    get_valid_blocks,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table

_COORDINATE_TOLERANCE_DEGREES = 1e-4


def _steps_with_midnight(blocks: DataFrame) -> DataFrame:
    """Explode valid blocks into steps, adding the epoch of local ``midnight`` at the start of each block's first day."""
    timezone = col("timezone")
    midnight = local_to_epoch(
        to_local_date(epoch_to_local("start_epoch", timezone)).cast("timestamp_ntz"),
        timezone,
    )
    return explode_blocks(blocks.withColumn("midnight", midnight))


def _resample_to_model_grid(
    blocks: DataFrame,
    key_cols: Sequence[str],
    horizon_minutes: int,
    every: int,
    start: datetime | None = None,
) -> DataFrame:
    """Resample the horizon of valid blocks per ``bucket_epoch``. The first of `key_cols` uniquely identifies a block."""
    validate_bucket_width(every)
    if horizon_minutes < 0:
        raise ValueError("The horizon cannot be negative")
    # Align wider buckets to local time while keeping their starts on sensor bucket boundaries.
    origin = floor_div("midnight", BUCKET_MINUTES * 60) * (BUCKET_MINUTES * 60)
    steps = select_forecast_horizon(
        _steps_with_midnight(blocks), horizon_minutes, start
    )
    return time_weighted_average(
        steps, FORECAST_VARIABLES, [*key_cols, "timezone", "utc_offset"], every, origin
    ).select(
        key_cols[0],
        "bucket_epoch",
        *key_cols[1:],
        to_local_time("bucket_epoch").alias("ts"),
        *FORECAST_VARIABLES,
    )


def prepare_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    start: datetime | None = None,
    horizon_minutes: int = HORIZON_STEPS * BUCKET_MINUTES,
    every: int = BUCKET_MINUTES,
    location: tuple[float, float] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Resample each landed forecast's horizon (two hours by default) to the model grid using time-weighted means.

    `start` defaults to the bucket in which each forecast was issued, and `location` is a latitude and
    longitude to filter on. Invalid blocks are written with their rejection reason to ``malformed_blocks`` under
    `output`. Precipitation is averaged like temperature, so its totals are not preserved.
    """
    blocks = SensorData.open(spark, tables).table(FORECAST_BLOCKS)
    if location is not None:
        distance = greatest(
            F.abs(col("latitude") - location[0]), F.abs(col("longitude") - location[1])
        )
        blocks = blocks.filter(distance <= _COORDINATE_TOLERANCE_DEGREES)
    resampled = _resample_to_model_grid(
        get_valid_blocks(blocks), ["forecast_id", "site"], horizon_minutes, every, start
    )
    write_table(
        malformed_blocks(blocks),
        f"{resolve_output_folder(spark, output, 'forecast')}/malformed_blocks",
    )
    return resampled


def serve_nearest_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    requests: DataFrame | str | None = None,
    horizon_minutes: int = HORIZON_STEPS * BUCKET_MINUTES,
    every: int = BUCKET_MINUTES,
    max_age_seconds: int = 3600,
    output: str | None = None,
) -> DataFrame:
    """Serve the nearest fresh forecast for arbitrary coordinates, e.g. as a fallback when the forecast service fails.

    `requests` is a DataFrame or Parquet path with a unique ``request_id``, ``latitude``, ``longitude`` and the instant
    ``start_at``. Each request gets the buckets that `prepare_forecast` would return from its start, using the nearest
    valid block issued at most `max_age_seconds` earlier. Ties are broken by latest issue time, then by highest id.

    Without `requests`, each landed forecast becomes a request that excludes its own block. This leave-one-out check
    shows how well locations substitute for each other. Requests with no result are written with their reason to
    ``unanswered_requests`` under `output`.
    """
    blocks = SensorData.open(spark, tables).table(FORECAST_BLOCKS)
    if requests is None:
        requests_df = blocks.filter(has_valid_coordinates()).withColumn(
            "request_id", col("forecast_id")
        )
        requests_df = requests_df.selectExpr(
            "request_id",
            "latitude",
            "longitude",
            "issued_at AS at",
            "forecast_id AS own_id",
        )
    else:
        requests_df = (
            spark.read.parquet(requests) if isinstance(requests, str) else requests
        )
        requests_df = requests_df.selectExpr(
            "request_id",
            "latitude",
            "longitude",
            "start_at AS at",
            "BIGINT(NULL) AS own_id",
        )
    join_inputs = (requests_df.distinct(), get_valid_blocks(blocks))
    requests_df, valid_blocks = run_concurrently(
        spark, [partial(materialize, df) for df in join_inputs]
    )
    candidates = valid_blocks.selectExpr(
        "forecast_id AS offer_id", "latitude", "longitude", "issued_at AS at"
    )
    nearest = match_nearest_fresh_candidate(
        requests_df, candidates, max_age_seconds
    ).withColumnRenamed("offer_id", "source_id")

    source_blocks = disable_broadcast(
        valid_blocks.drop("issued_at").withColumnRenamed("forecast_id", "source_id")
    )
    matched_blocks = (
        requests_df.selectExpr("request_id", "at AS issued_at")
        .join(nearest, "request_id")
        .join(source_blocks, "source_id")
    )
    responses = materialize(
        _resample_to_model_grid(matched_blocks, nearest.columns, horizon_minutes, every)
    )

    reason = when(~has_valid_coordinates(), "bad_coordinates").when(
        col("source_id").isNull(), "no_fresh_forecast"
    )
    unanswered = requests_df.join(responses, "request_id", "left_anti").join(
        nearest, "request_id", "left"
    )
    unanswered = unanswered.withColumn(
        "reason", reason.otherwise("outside_forecast")
    ).drop("own_id")
    folder = resolve_output_folder(spark, output, "nearest-forecast")
    write_table(
        unanswered.withColumnRenamed("at", "start_at"), f"{folder}/unanswered_requests"
    )
    return responses


def land_forecast_steps(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Write valid forecasts as timestamped ``steps`` and invalid ones as ``malformed_blocks``."""
    blocks = SensorData.open(spark, tables).table(FORECAST_BLOCKS)
    folder = resolve_output_folder(spark, output, "forecast-steps")
    steps = forecast_steps(blocks).select(
        "forecast_id",
        "step_no",
        "site",
        "step_epoch",
        to_local_time("step_epoch").alias("ts"),
        *FORECAST_VARIABLES,
    )
    written_steps, _ = run_concurrently(
        spark,
        [
            lambda: write_table(steps, f"{folder}/steps"),
            lambda: write_table(malformed_blocks(blocks), f"{folder}/malformed_blocks"),
        ],
    )
    return written_steps


def upsample_forecast_minutes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Forward-fill each forecast at one-minute resolution up to its last point, to align it with raw readings."""
    steps = truncate_last_step(
        forecast_steps(SensorData.open(spark, tables).table(FORECAST_BLOCKS))
    )
    return sample_steps(steps, "minute_epoch").select(
        "forecast_id",
        "minute_epoch",
        to_local_time("minute_epoch").alias("ts"),
        *FORECAST_VARIABLES,
    )


def regrid_forecasts(
    spark: SparkSession, tables: Tables, *, widths: Sequence[int] = (10, 30, 60)
) -> DataFrame:
    """Resample full forecasts to each bucket width using time-weighted means, with buckets aligned to local midnight."""
    for width in widths:
        validate_bucket_width(width)
    blocks = get_valid_blocks(SensorData.open(spark, tables).table(FORECAST_BLOCKS))
    steps = truncate_last_step(_steps_with_midnight(blocks))
    steps_per_width = steps.withColumn(
        "width_minutes", explode(lit(sorted(set(widths))))
    )
    group_keys = ["forecast_id", "width_minutes"]
    return time_weighted_average(
        steps_per_width,
        FORECAST_VARIABLES,
        group_keys,
        col("width_minutes"),
        col("midnight"),
    )


def attach_forecast(
    spark: SparkSession, tables: Tables, *, steps_ahead: int = HORIZON_STEPS
) -> DataFrame:
    """As-of join the latest available forecast for each step ahead to every bucket in which a site's station reported.

    Forecasts issued later are excluded, so the result can be used for training without data leakage.
    """
    data = SensorData.open(spark, tables)
    station_buckets = (
        data.weather([]).select("site", bucket_start("ts").alias("ts")).distinct()
    )
    requests = station_buckets.withColumn(
        "horizon", explode(sequence(lit(1), lit(steps_ahead)))
    )
    return join_forecast_as_of(
        requests, forecast_steps(data.table(FORECAST_BLOCKS)), steps_ahead
    )


def pair_forecasts_with_actuals(data: SensorData) -> DataFrame:
    """Join each forecast apparent temperature with the air temperature later measured at its site."""
    steps = forecast_steps(data.table(FORECAST_BLOCKS), ["apparent_temperature"])
    return join_with_actuals(
        steps, data.weather(["air_temperature"]), "air_temperature"
    )


def forecast_error_by_lead(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the bias, MAE and RMSE of the temperature forecast per site and lead time in whole hours."""
    error = col("forecast") - col("actual")
    return (
        pair_forecasts_with_actuals(SensorData.open(spark, tables))
        .groupBy("site", "lead_hours")
        .agg(
            count("*").alias("n_entries"),
            avg(error).alias("bias"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
    )
