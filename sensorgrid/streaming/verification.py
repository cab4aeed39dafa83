"""Verify streaming weather forecasts against later observations from each site's weather station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from sensorgrid.functions.time import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    bucket_index,
    bucket_index_before,
    from_local_seconds,
)
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.forecast import select_future_steps
from sensorgrid.operators.intervals import explode_range
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.pieces import PARTITION_COLUMN, apply_partitioned
from sensorgrid.runtime import run_concurrently, materialize
from sensorgrid.sources.catalog import FORECAST_BLOCKS, WEATHER
from sensorgrid.sources.forecast_blocks import explode_blocks, add_rejection_reason
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.streaming.deliveries import quarantine_malformed_blocks
from sensorgrid.streaming.live import StreamingJob, Pace

_WATERMARK_POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"
_ENTRY_COLUMNS = [
    "forecast_id",
    "step_no",
    "site",
    "ts",
    "lead_hours",
    "apparent_temperature",
]


def stream_verify_forecasts(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
    watermark_hours: int = 6,
) -> DataFrame:
    """Update ``verified`` with each forecast step and the mean temperature measured during it so far.

    This exposes a bad forecast while it is still in use. A stream-stream join combines the two feeds and evicts an hour's
    state once both are `watermark_hours` past it. Blocks and readings that arrive later are still included: their site
    and hour are rejoined from the source files, which must be retained for as long as late data can arrive. Invalid
    blocks are quarantined in ``malformed_blocks``.
    """
    if watermark_hours < 1 or spark.conf.get(_WATERMARK_POLICY_KEY) != "min":
        raise ValueError(
            f"The join needs at least an hour of patience, and {_WATERMARK_POLICY_KEY} at its default"
        )
    job = StreamingJob(spark, tables, output, pace, "live-forecast-errors")
    pairs = job.batch_table("pairs")
    verified = job.result_table("verified")
    clock = job.clock()
    malformed = job.table("malformed_blocks")

    def write_pairs(matched: DataFrame, batch_id: int) -> None:
        partitioned = apply_partitioned(
            matched, pairs.partition_of(pairs.clock), ["forecast_id"]
        )
        pairs.add(partitioned.drop(PARTITION_COLUMN), batch_id, gathered=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        matched, arrivals, rejected = (
            batch.dropna(subset=record_type).select(f"{record_type}.*")
            for record_type in batch.columns
        )
        if clock.now is not None:
            # The join's watermark follows the slower feed, so it never exceeds this cutoff.
            late_arrivals = arrivals.filter(
                unix_seconds("hour") <= clock.now - watermark_hours * 3600
            )
            matched = union_by_name(
                [
                    matched,
                    *_rejoin_hours(
                        job.data, late_arrivals.select("site", "hour").distinct()
                    ),
                ]
            )
        writes = [
            lambda: write_pairs(matched, batch_id),
            lambda: quarantine_malformed_blocks(rejected, malformed, batch_id),
        ]
        run_concurrently(spark, writes)
        verified.recompute(pairs, _verified)
        clock.advance(
            arrivals.filter("is_reading").select(F.max(unix_seconds("hour"))).first()[0]
        )

    blocks = add_rejection_reason(job.feed(FORECAST_BLOCKS))
    join_inputs = [
        _explode_entries_by_hour(blocks),
        _key_readings_by_hour(job.data, job.feed(WEATHER.name)),
    ]
    streams_by_type = {
        "pair": _join_entries_to_readings(
            *(
                df.withWatermark("hour", f"{watermark_hours} hours")
                for df in join_inputs
            )
        ),
        "arrival": union_by_name(
            df.select("site", "hour", lit(df is join_inputs[1]).alias("is_reading"))
            for df in join_inputs
        ),
        "block": blocks.dropna(subset="reason"),
    }
    job.run(
        union_by_name(
            df.select(struct("*").alias(record_type))
            for record_type, df in streams_by_type.items()
        ),
        process_batch,
        "append",
    )
    return verified.read()


def _explode_entries_by_hour(validated_blocks: DataFrame) -> DataFrame:
    """Explode each future forecast step into one row per wall-clock ``hour`` that it overlaps."""
    entries = select_future_steps(
        explode_blocks(
            validated_blocks.filter(col("reason").isNull()), ["apparent_temperature"]
        )
    )
    first_hour = bucket_index("ts", MINUTES_PER_HOUR)
    last_hour = bucket_index_before("end_ts", MINUTES_PER_HOUR)
    return explode_range(entries, "hour", first_hour, last_hour).withColumn(
        "hour", timestamp_seconds(col("hour") * 3600)
    )


def _key_readings_by_hour(data: SensorData, raw_readings: DataFrame) -> DataFrame:
    readings = data.weather(["air_temperature"], raw_readings).dropna(
        subset="air_temperature"
    )
    return readings.select(
        "site",
        timestamp_seconds(bucket_index("ts", MINUTES_PER_HOUR) * 3600).alias("hour"),
        col("id").alias("reading_id"),
        col("ts").alias("measured_at"),
        "air_temperature",
    )


def _join_entries_to_readings(entries: DataFrame, readings: DataFrame) -> DataFrame:
    """Interval-join steps to readings. The hour in the join key reduces site skew and lets state expire for any step length."""
    joined = entries.join(readings, ["site", "hour"]).filter(
        "measured_at >= ts AND measured_at < end_ts"
    )
    return joined.select(*_ENTRY_COLUMNS, "reading_id", "air_temperature")


def _rejoin_hours(data: SensorData, site_hours: DataFrame) -> list[DataFrame]:
    """Recompute the pairs for `site_hours` from that time range of the source files. Return [] if there are no hours."""
    site_hours = Lookup.of(site_hours)
    if site_hours.is_empty:
        return []
    start, end = site_hours.rows.select(
        F.min(unix_seconds("hour")), F.max(unix_seconds("hour")) + 3600
    ).first()
    # Wall-clock time differs from a block's epoch times by less than a day.
    margin_seconds = MINUTES_PER_DAY * 60
    blocks = data.table(FORECAST_BLOCKS).filter(
        (col("end_epoch") > start - margin_seconds)
        & (col("start_epoch") < end + margin_seconds)
    )
    in_range = col("tijdstip").between(
        *(from_local_seconds(lit(bound)) for bound in (start, end))
    )
    join_inputs = _explode_entries_by_hour(
        add_rejection_reason(blocks)
    ), _key_readings_by_hour(data, data.table(WEATHER.name).filter(in_range))
    return [
        _join_entries_to_readings(
            *(
                site_hours.attach(df, ["site", "hour"], "left_semi")
                for df in join_inputs
            )
        )
    ]


def _verified(pairs: DataFrame) -> DataFrame:
    """Compute the forecast error per step, deduplicating pairs from redelivered blocks and rejoined hours."""

    def aggregate_by_step(partitioned: DataFrame) -> DataFrame:
        steps = partitioned.distinct().groupBy(PARTITION_COLUMN, *_ENTRY_COLUMNS)
        return steps.agg(
            avg("air_temperature").alias("actual"), count("*").alias("n_values")
        )

    actuals = apply_partitioned(
        pairs, bucket_index("ts", MINUTES_PER_DAY), ["forecast_id"], aggregate_by_step
    ).drop(PARTITION_COLUMN)
    return actuals.withColumn(
        "forecast_error", col("apparent_temperature") - col("actual")
    )
