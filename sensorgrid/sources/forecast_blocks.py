"""Ingested weather forecasts: one row (block) per response, with a time axis and an array per variable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, posexplode, when

from sensorgrid.functions.time import (
    MINUTES_PER_DAY,
    epoch_to_local,
    from_local_seconds,
    to_local_seconds,
)
from sensorgrid.functions.values import finite_or_null
from sensorgrid.sources.catalog import FORECAST_VARIABLES

# IANA time zones that Spark accepts but that are missing from Java's list of region IDs.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the time zones this cluster supports. Converting to any other fails the job instead of returning null."""
    jvm = spark.sparkContext._jvm
    zone_ids = (
        jvm.java.time.ZoneId.getAvailableZoneIds().toString().strip("[]").split(", ")
    )
    return sorted(
        {zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/")}.union(
            _FIXED_OFFSET_ZONES
        )
    )


def add_rejection_reason(blocks: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule that a block fails, or null if it is valid."""
    timezones_sql = ", ".join(
        f"'{name}'" for name in _get_supported_timezones(blocks.sparkSession)
    )
    length_check = (
        "array_size({}) * BIGINT(step_seconds) = try_subtract(end_epoch, start_epoch)"
    )
    rules = {
        "unknown_timezone": f"timezone IN ({timezones_sql})",
        "bad_start": "start_epoch > 0 AND start_epoch % 60 = 0",
        "bad_step": "step_seconds > 0 AND step_seconds % 60 = 0",
        "empty_axis": "end_epoch > start_epoch",
        "length_mismatch": " AND ".join(map(length_check.format, FORECAST_VARIABLES)),
    }
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    return blocks.withColumn("reason", expr(f"CASE {cases} END"))


def get_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Return the valid blocks, deduplicated by ``forecast_id`` because a cache may serve the same response again."""
    return (
        add_rejection_reason(blocks)
        .filter(col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["forecast_id"])
    )


def malformed_blocks(blocks: DataFrame) -> DataFrame:
    """Return the invalid blocks with their rejection ``reason``, deduplicated by ``forecast_id``."""
    return (
        add_rejection_reason(blocks)
        .filter(col("reason").isNotNull())
        .dropDuplicates(["forecast_id"])
    )


def forecast_steps(
    blocks: DataFrame, variables: Sequence[str] = FORECAST_VARIABLES
) -> DataFrame:
    """Explode the valid, deduplicated blocks into one row per time step. See `explode_blocks`."""
    return explode_blocks(get_valid_blocks(blocks), variables)


def explode_blocks(
    blocks: DataFrame, variables: Sequence[str] = FORECAST_VARIABLES
) -> DataFrame:
    """Explode valid blocks into one row per array index ``step_no``, spanning ``step_epoch`` to ``until_epoch``.

    Non-finite values become null. ``utc_offset`` is null if the offset may change during the block, e.g. due to DST.
    """
    offset_df = blocks.withColumn("utc_offset", _has_constant_offset())
    metadata_cols = [
        name for name in offset_df.columns if name not in FORECAST_VARIABLES
    ]
    step_start = col("start_epoch") + col("step_no").cast("long") * col("step_seconds")
    return offset_df.select(
        *metadata_cols, posexplode(arrays_zip(*variables)).alias("step_no", "entry")
    ).select(
        *metadata_cols,
        "step_no",
        step_start.alias("step_epoch"),
        (step_start + col("step_seconds")).alias("until_epoch"),
        *(finite_or_null(col("entry")[name]).alias(name) for name in variables),
    )


def to_local_time(epoch_col: str) -> Column:
    """Convert an epoch in or just before a block to local time. Time zone rules apply only if the offset is null."""
    return coalesce(
        from_local_seconds(col(epoch_col) + col("utc_offset")),
        epoch_to_local(epoch_col, col("timezone")),
    )


def _has_constant_offset() -> Column:
    """Return the block's UTC offset in seconds if it is known to be constant, otherwise null.

    No time zone changes its offset and reverts within a week, so equal offsets less than a week apart hold in between.
    """
    seconds_per_day = MINUTES_PER_DAY * 60
    bounds = [col("start_epoch") - seconds_per_day, col("end_epoch")]
    start_offset, end_offset = (
        to_local_seconds(epoch_to_local(epoch, col("timezone"))) - epoch
        for epoch in bounds
    )
    return when(
        (start_offset == end_offset) & (bounds[1] - bounds[0] < 7 * seconds_per_day),
        start_offset,
    )
