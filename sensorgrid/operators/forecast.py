"""Filter the steps of ingested weather forecasts and join them to timestamps and measurements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    least,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    SITE_TIMEZONE,
    epoch_to_local,
    local_to_epoch,
    seconds_interval,
    timestamp_ntz_literal,
)
from sensorgrid.functions.values import ceil_div, floor_div
from sensorgrid.operators.intervals import summarise_intervals
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.operators.steps import LAST_STEP_SECONDS, sample_steps

_BUCKET_SECONDS = BUCKET_MINUTES * 60
_MICROS_PER_SECOND = 1_000_000


def _available_from_epoch() -> Column:
    """Return ``issued_at`` rounded up to a whole epoch second."""
    return ceil_div(unix_micros("issued_at"), _MICROS_PER_SECOND)


def truncate_last_step(
    steps: DataFrame, horizon_end: Column | None = None
) -> DataFrame:
    """Truncate each forecast's last step, or the last one starting at or before `horizon_end`, to one minute."""
    is_last = col("until_epoch") == col("end_epoch")
    if horizon_end is not None:
        is_last |= col("until_epoch") > horizon_end
    until_epoch = when(is_last, col("step_epoch") + LAST_STEP_SECONDS).otherwise(
        col("until_epoch")
    )
    return steps.withColumn("until_epoch", until_epoch)


def select_forecast_horizon(
    steps: DataFrame, horizon_minutes: int, start: datetime | None = None
) -> DataFrame:
    """Keep the steps from the one containing `start` through the last one that starts within the horizon.

    A naive `start` is interpreted in each forecast's time zone. If omitted, it defaults to the start of the
    bucket in which the forecast was issued.
    """
    if start is None:
        horizon_start = (
            floor_div(unix_seconds("issued_at"), _BUCKET_SECONDS) * _BUCKET_SECONDS
        )
    elif start.tzinfo is None:
        horizon_start = local_to_epoch(timestamp_ntz_literal(start), col("timezone"))
    else:
        horizon_start = lit(int(start.timestamp())).cast("long")
    horizon_end = horizon_start + horizon_minutes * 60
    return truncate_last_step(
        steps.filter(
            (col("until_epoch") > horizon_start) & (col("step_epoch") <= horizon_end)
        ),
        horizon_end,
    )


def join_forecast_as_of(
    requests: DataFrame,
    steps: DataFrame,
    max_horizon: int,
    timezone: str = SITE_TIMEZONE,
) -> DataFrame:
    """As-of join each (``site``, ``ts``, ``horizon``) request to the latest forecast available at ``ts``.

    Adds ``forecast_id``, ``apparent_temperature`` and ``precipitation`` for the time ``horizon`` buckets
    later, or nulls if there is no match. Forecasts with no temperature for that time are skipped. Overlapping
    forecasts are first deduplicated to the latest one per bucket of lead time, so each request has at most
    `max_horizon` + 1 candidates.
    """
    valid_steps = steps.filter(
        col("site").isNotNull() & col("apparent_temperature").isNotNull()
    )
    lead_buckets = least(
        floor_div(col("_target") - _available_from_epoch(), _BUCKET_SECONDS),
        lit(max_horizon),
    )
    candidate_struct = struct(
        "issued_at", "forecast_id", "apparent_temperature", "precipitation", "_notice"
    )
    candidates = (
        sample_steps(valid_steps, "_target", BUCKET_MINUTES)
        .withColumn("_notice", lead_buckets)
        .filter(col("_notice") >= 0)
        .groupBy("site", "_target", "_notice")
        .agg(F.max(candidate_struct).alias("_offer"))
        .groupBy("site", "_target")
        .agg(collect_list("_offer").alias("_offers"))
    )
    keyed_requests = requests.withColumn(
        "_target", local_to_epoch("ts", timezone) + col("horizon") * _BUCKET_SECONDS
    )
    latest_forecast = array_max(
        F.filter("_offers", lambda candidate: candidate["_notice"] >= col("horizon"))
    )
    joined = keyed_requests.join(
        disable_broadcast(candidates), ["site", "_target"], "left"
    ).withColumn("_newest", latest_forecast)
    return joined.select(
        *requests.columns,
        "_newest.forecast_id",
        "_newest.apparent_temperature",
        "_newest.precipitation",
    )


def select_future_steps(steps: DataFrame, timezone: str = SITE_TIMEZONE) -> DataFrame:
    """Return the steps with a site, a temperature and a non-negative lead time, with local ``ts`` and ``end_ts``."""
    lead_seconds = col("step_epoch") - _available_from_epoch()
    local_start = epoch_to_local("step_epoch", timezone)
    future_steps = steps.filter(
        col("site").isNotNull()
        & col("apparent_temperature").isNotNull()
        & (lead_seconds >= 0)
    )
    return future_steps.select(
        "forecast_id",
        "step_no",
        "site",
        local_start.alias("ts"),
        (local_start + seconds_interval(col("step_seconds"))).alias("end_ts"),
        floor_div(lead_seconds, 3600).cast("int").alias("lead_hours"),
        "apparent_temperature",
    )


def join_with_actuals(
    steps: DataFrame, readings: DataFrame, value_col: str, timezone: str = SITE_TIMEZONE
) -> DataFrame:
    """Pair each temperature from `select_future_steps` with the ``actual`` mean measured at its site during the step."""
    future_steps = select_future_steps(steps, timezone).withColumn(
        "forecast", col("apparent_temperature").cast("double")
    )
    intervals = future_steps.select("site", "ts", "end_ts").distinct()
    actuals = summarise_intervals(
        intervals, "ts", "end_ts", readings, value_col, ["site"]
    ).filter(col("n_values") > 0)
    pairs = future_steps.join(disable_broadcast(actuals), ["site", "ts", "end_ts"])
    return pairs.select(
        "site", "ts", "lead_hours", "forecast", col("mean_value").alias("actual")
    )
