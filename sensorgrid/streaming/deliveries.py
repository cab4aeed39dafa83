"""Streaming ingestion of CSV exports and weather forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from sensorgrid.functions.time import to_local_date
from sensorgrid.operators.align import union_by_name
from sensorgrid.runtime import run_concurrently, materialize
from sensorgrid.sources.catalog import CSV_EXPORTS, FORECAST_BLOCKS, FORECAST_VARIABLES
from sensorgrid.sources.csv_exports import (
    READING_SCHEMAS,
    parse_records,
    get_rejected_records,
    cast_valid_records,
)
from sensorgrid.sources.forecast_blocks import forecast_steps, malformed_blocks
from sensorgrid.sources.sensor_data import Tables
from sensorgrid.sources.stored_table import StoredTable
from sensorgrid.streaming.live import StreamingJob, Pace


def stream_export_ingest(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each CSV export exactly once and return load statistics per source and export date.

    Valid records are appended to one typed table per source and invalid records to ``quarantine``. Every file,
    even an empty one, is logged in ``files``.
    """
    job = StreamingJob(spark, tables, output, pace, "live-exports")
    sinks = {
        name: job.table(name) for name in (*READING_SCHEMAS, "quarantine", "files")
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(
            parse_records(batch_df, list(READING_SCHEMAS)), ["bron"]
        )
        dfs_by_table = {
            source: cast_valid_records(records_df, source) for source in READING_SCHEMAS
        }
        dfs_by_table |= {
            "quarantine": get_rejected_records(records_df),
            "files": batch_df.drop("csv_text"),
        }
        run_concurrently(
            spark,
            (
                partial(sinks[name].append, df, batch_id)
                for name, df in dfs_by_table.items()
            ),
        )

    job.run(
        job.feed(CSV_EXPORTS).filter(col("bron").isin(*READING_SCHEMAS)), process_batch
    )

    loaded_dfs = (
        sinks[source]
        .read()
        .selectExpr(f"'{source}' AS bron", "exported_at", "id", "tijdstip")
        for source in READING_SCHEMAS
    )
    rejected_df = sinks["quarantine"].read().select("bron", "exported_at", "reason")
    return (
        union_by_name([sinks["files"].read(), rejected_df, *loaded_dfs])
        .groupBy("bron", to_local_date("exported_at").alias("export_date"))
        .agg(
            count("export_id").alias("n_files"),
            count("id").alias("n_loaded"),
            count("reason").alias("n_rejected"),
            count_distinct("id").alias("n_ids"),
            F.min("tijdstip").alias("first_ts"),
            F.max("tijdstip").alias("last_ts"),
        )
    )


def stream_latest_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``forecast``: the most recently issued values for each site and step, regardless of arrival order.

    Malformed blocks are quarantined in ``malformed_blocks`` with their rejection reason.
    """
    job = StreamingJob(spark, tables, output, pace, "live-forecast")
    candidates = job.batch_table("offers", col("step_epoch"))
    forecast = job.result_table("forecast", col("step_epoch"))
    quarantine = job.table("malformed_blocks")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps_df = _get_latest_steps(
            forecast_steps(batch_df.filter(col("site").isNotNull()))
        )
        run_concurrently(
            spark,
            [
                lambda: candidates.add(steps_df, batch_id),
                lambda: quarantine_malformed_blocks(batch_df, quarantine, batch_id),
            ],
        )
        forecast.recompute(candidates, _get_latest_steps)

    job.run(job.feed(FORECAST_BLOCKS), process_batch)
    return forecast.read().drop("issued_at")


def quarantine_malformed_blocks(
    batch_df: DataFrame, table: StoredTable, batch_id: int
) -> None:
    """Append a batch's malformed blocks to a table, skipping any whose ``forecast_id`` is already stored."""
    malformed_df = malformed_blocks(batch_df)
    table.append(
        (
            malformed_df.join(table.read(), "forecast_id", "left_anti")
            if table.exists
            else malformed_df
        ),
        batch_id,
    )


def _get_latest_steps(steps: DataFrame) -> DataFrame:
    latest = F.max(
        struct("issued_at", "forecast_id", "step_seconds", *FORECAST_VARIABLES)
    )
    return (
        steps.groupBy("site", "step_epoch")
        .agg(latest.alias("newest"))
        .select("site", "step_epoch", "newest.*")
    )
