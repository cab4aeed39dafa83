"""Approximate aggregates over all raw readings, using small mergeable sketches to avoid shuffling the readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
    year,
)

from sensorgrid.functions.time import (
    bucket_start,
    to_local_date,
    month_start,
    ingestion_delay_seconds,
)
from sensorgrid.runtime import resolve_output_folder
from sensorgrid.sources.catalog import CLIMATE
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table

# A quantile's rank error is at most the number of values divided by the accuracy.
_CO2_ACCURACY = 1_000
_DELAY_ACCURACY = 10_000

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_co2_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each room's monthly median, 95th and 99th percentile of CO2, with at most 0.1% rank error."""
    percentiles = (50, 95, 99)
    readings = (
        SensorData.open(spark, tables)
        .room_readings(CLIMATE, ["co2"])
        .filter(col("co2").isNotNull())
    )
    monthly = readings.groupBy("room", month_start("ts").alias("month_start")).agg(
        count("*").alias("n_values"),
        percentile_approx(
            "co2", [percentile / 100 for percentile in percentiles], _CO2_ACCURACY
        ).alias("levels"),
    )
    quantile_cols = (
        col("levels")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return monthly.select("room", "month_start", "n_values", *quantile_cols)


def approx_delay_quantiles(
    spark: SparkSession,
    tables: Tables,
    *,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate ingestion delay quantiles per source, with at most 0.01% rank error, to help choose a watermark."""
    readings = (
        SensorData.open(spark, tables)
        .all_readings()
        .withColumn("delay", ingestion_delay_seconds("ts", "msg_timestamp"))
    )
    per_source = readings.groupBy("bron").agg(
        count("delay").alias("n_values"),
        percentile_approx(
            "delay", [quantile / 1000 for quantile in per_mille], _DELAY_ACCURACY
        ).alias("delays"),
    )
    quantile_cols = explode(map_from_arrays(lit(list(per_mille)), "delays")).alias(
        "per_mille", "delay_seconds"
    )
    return per_source.select("bron", "n_values", quantile_cols).select(
        "bron", "per_mille", "n_values", "delay_seconds"
    )


def approx_reporting_minutes(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct reporting devices and device-minutes per source, by month and overall ('all').

    Writes two HyperLogLog sketches per source and date to ``daily_sketches`` under `output` and merges them
    for the result, so other date ranges can be queried later without rescanning the readings.
    """
    readings = (
        SensorData.open(spark, tables)
        .all_readings()
        .filter(col("device_id").isNotNull())
    )
    sketch_keys = {
        "devices": xxhash64("device_id"),
        "device_minutes": xxhash64("device_id", "minute"),
    }
    daily_sketches = (
        readings.withColumn("minute", bucket_start("ts", 1))
        .groupBy("bron", to_local_date("ts").alias("day_date"))
        .agg(
            count("*").alias("n_readings"),
            *(
                hll_sketch_agg(key, _REGISTER_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    stored_sketches = write_table(
        daily_sketches,
        f"{resolve_output_folder(spark, output, 'reporting')}/daily_sketches",
    )
    month = format_string("%04d-%02d", year("day_date"), F.month("day_date"))
    return (
        stored_sketches.withColumn("period_name", explode(array(month, lit("all"))))
        .groupBy("bron", "period_name")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in sketch_keys
            ),
        )
    )


def approx_flooding_sensors(
    spark: SparkSession, tables: Tables, *, share: float = 0.075
) -> DataFrame:
    """Find heavy hitters: the climate sensors that account for at least `share` of all rows.

    Partial aggregation needs only one counter per sensor in each task, so the counts can be exact.
    """
    readings = (
        SensorData.open(spark, tables)
        .table(CLIMATE.name)
        .filter(col("sensor_id").isNotNull())
    )
    counts = readings.groupBy("sensor_id").agg(count("*").alias("approx_readings"))
    counts_with_total = counts.withColumn(
        "n_total", counts.select(F.sum("approx_readings")).scalar()
    )
    return counts_with_total.filter(col("approx_readings") >= share * col("n_total"))
