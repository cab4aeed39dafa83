"""Room-level streaming aggregations and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from sensorgrid.functions.time import BUCKET_MINUTES, bucket_start
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.features import CO2_LIMIT
from sensorgrid.operators.lookup import Lookup
from sensorgrid.plans.bucket_store import (
    BucketStore,
    merge_partial_aggregates,
    to_partial_aggregates,
    mean_from_partial_aggregates,
)
from sensorgrid.sources.catalog import CLIMATE, COUNTERS, RADIATORS, VENTILATION
from sensorgrid.sources.sensor_data import Tables
from sensorgrid.streaming.live import StreamingJob, Pace

STATE_MEASURES = {
    CLIMATE: ["temperatuur", "co2"],
    RADIATORS: ["delta_t"],
    VENTILATION: ["aanvoersnelheid"],
    COUNTERS: ["aantal_personen"],
}
ALERT_WINDOW_MINUTES = 30


def stream_room_buckets(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``buckets``: 10-minute climate means per room, averaged per timestamp first as in the cleaning jobs."""
    job = StreamingJob(spark, tables, output, pace, "live-climate")
    store = BucketStore(spark, job.folder, list(CLIMATE.measures), pace.partition_hours)
    job.run(job.room_feed(CLIMATE, store.measures), store.add)
    return store.buckets.read().drop("n_instants")


def stream_climate_occupancy_join(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``joined``: mean CO2 and occupancy for each room and bucket in which both feeds have reported.

    Each feed updates its own partial aggregates in a shared row, so neither has to wait for the other.
    """
    job = StreamingJob(spark, tables, output, pace, "live-climate-occupancy")
    partial_aggregates = job.batch_table("totals")
    joined = job.result_table("joined")

    def get_matched_buckets(partials_df: DataFrame) -> DataFrame:
        mean_cols = (
            mean_from_partial_aggregates(measure).alias(measure)
            for measure in ("co2", "aantal_personen")
        )
        matched_df = merge_partial_aggregates(partials_df).dropna(
            subset=["n_climate", "n_counter"]
        )
        return matched_df.select("room", "ts", *mean_cols, "n_climate", "n_counter")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggregates.add(merge_partial_aggregates(batch_df), batch_id)
        joined.recompute(partial_aggregates, get_matched_buckets)

    climate_df = to_partial_aggregates(
        job.room_feed(CLIMATE, ["co2"]), ["co2"], "n_climate"
    )
    occupancy_df = to_partial_aggregates(
        job.room_feed(COUNTERS, ["aantal_personen"]), ["aantal_personen"], "n_counter"
    )
    job.run(
        union_by_name([climate_df, occupancy_df]).withColumn("ts", bucket_start("ts")),
        process_batch,
    )
    return joined.read()


def stream_co2_alerts(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
    limit: float = CO2_LIMIT,
) -> DataFrame:
    """Maintain ``alerts``: the 30-minute sliding windows in which a room's mean CO2 exceeds `limit`.

    An alert is retracted when late readings bring its mean back within the limit.
    """
    job = StreamingJob(spark, tables, output, pace, "live-co2-alerts")
    partial_aggregates = job.batch_table("totals")
    alerts = job.result_table("alerts", "window_start")

    def get_windows_above_limit(partials_df: DataFrame) -> DataFrame:
        high_co2_df = merge_partial_aggregates(partials_df).filter(
            mean_from_partial_aggregates("co2") > limit
        )
        return high_co2_df.select(
            "room",
            col("ts").alias("window_start"),
            mean_from_partial_aggregates("co2").alias("mean_co2"),
            col("co2_max").alias("max_co2"),
            col("co2_count").alias("n_values"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggregates.add(merge_partial_aggregates(batch_df), batch_id)
        alerts.recompute(partial_aggregates, get_windows_above_limit)

    sliding_window = window(
        "ts", f"{ALERT_WINDOW_MINUTES} minutes", f"{BUCKET_MINUTES} minutes"
    )
    readings_df = (
        job.room_feed(CLIMATE, ["co2"])
        .filter(col("co2").isNotNull())
        .withColumn("ts", sliding_window.start)
    )
    job.run(
        readings_df.selectExpr(
            "room", "ts", "co2 AS co2_sum", "1L AS co2_count", "co2 AS co2_max"
        ),
        process_batch,
    )
    return alerts.read()


def stream_latest_room_state(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``state``: each room's latest value of five measures, averaged over the readings at that timestamp.

    A null never overwrites a known value, and a late reading never replaces a newer one.
    """
    job = StreamingJob(spark, tables, output, pace, "live-room-state")
    state = job.table("state")
    key_cols = ["room", "measure_name"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state.has_applied(batch_id):
            return
        combined_df = (
            batch_df.unionByName(state.read().drop("latest_value"))
            if state.exists
            else batch_df
        )
        # Find the latest timestamp per key first, so that only the matching readings are shuffled.
        latest_timestamps = Lookup.of(
            combined_df.groupBy(*key_cols).agg(F.max("last_ts").alias("last_ts"))
        )
        latest_df = (
            latest_timestamps.attach(combined_df, [*key_cols, "last_ts"])
            .groupBy(*key_cols, "last_ts")
            .agg(
                (F.sum("total") / F.sum("n_values")).alias("latest_value"),
                F.sum("n_values").alias("n_values"),
                F.sum("total").alias("total"),
            )
        )
        state.replace(latest_df, progress=batch_id)

    unpivoted_df = union_by_name(
        job.room_feed(source, measures).unpivot(
            ["room", "ts"], measures, "measure_name", "total"
        )
        for source, measures in STATE_MEASURES.items()
    )
    job.run(
        unpivoted_df.dropna(subset="total").selectExpr(
            *key_cols, "ts AS last_ts", "1L AS n_values", "total"
        ),
        process_batch,
    )
    return state.read().drop("total")
