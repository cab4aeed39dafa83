"""Detect regime changes in room time series, to check the boundaries of training and validation periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    isnull,
    lag,
    weekday,
    when,
)

from sensorgrid.functions.time import to_local_date
from sensorgrid.operators.changepoints import segment_by_mean_shift
from sensorgrid.operators.features import HEATING_HOURS
from sensorgrid.periods import SEASONS, Period, period_name
from sensorgrid.plans.cleaning import Names
from sensorgrid.sources.catalog import CLIMATE, COUNTERS, RADIATORS, VENTILATION
from sensorgrid.sources.sensor_data import SensorData, Tables

REGIME_MEASURES = {
    CLIMATE: ["temperatuur", "co2"],
    RADIATORS: ["delta_t"],
    VENTILATION: ["aanvoersnelheid"],
    COUNTERS: ["aantal_personen"],
}

_SERIES_KEYS = ["site", "room", "measure_name"]


def working_day_means(data: SensorData) -> DataFrame:
    """Compute the heating-hours mean ``day_value`` per room, measure and ``day_date``, Monday to Friday.

    Nights and weekends are excluded because their seasonality would be detected as a regime change twice a week.
    """
    measures = [name for names in REGIME_MEASURES.values() for name in names]
    is_working_time = hour("ts").between(HEATING_HOURS[0], HEATING_HOURS[1] - 1) & (
        weekday(to_local_date("ts")) < 5
    )
    return (
        data.stacked_readings(REGIME_MEASURES)
        .filter(is_working_time)
        .groupBy("site", "room", to_local_date("ts").alias("day_date"))
        .agg(*(avg(name).alias(name) for name in measures))
        .unpivot(["site", "room", "day_date"], measures, "measure_name", "day_value")
        .dropna(subset="day_value")
    )


def _detect_regimes(data: SensorData, penalty: float) -> DataFrame:
    segments = segment_by_mean_shift(
        working_day_means(data), _SERIES_KEYS, "day_date", "day_value", penalty
    )
    return segments.withColumnsRenamed(
        {"first": "first_date", "last": "last_date", "n_points": "n_days"}
    )


def find_regime_changes(
    spark: SparkSession, tables: Tables, *, rooms: Names = None, penalty: float = 1.0
) -> DataFrame:
    """Segment each room's working-day climate, heating, ventilation and occupancy into regimes with a stable mean.

    Each regime has a ``mean_value`` and a ``level_shift`` from the previous one. A higher `penalty` gives fewer regimes.
    """
    return _detect_regimes(SensorData.open(spark, tables, rooms), penalty).drop("site")


def site_regime_changes(
    spark: SparkSession,
    tables: Tables,
    *,
    periods: Sequence[Period] = SEASONS,
    penalty: float = 1.0,
) -> DataFrame:
    """Count the rooms that changed regime per site, measure and date, and flag changes that fall inside a split.

    A change in most rooms suggests a building-system or calendar effect. If ``within_split`` is set, that split mixes two
    regimes and should be divided there. The change occurred after ``unchanged_until``, which matters after an outage.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("first_date")
    site_window = Window.partitionBy("site", "measure_name")
    regimes = _detect_regimes(SensorData.open(spark, tables), penalty).withColumns(
        {
            "before": lag("last_date").over(series_window),
            "n_rooms": count_if(isnull("level_shift")).over(site_window),
        }
    )
    changes = (
        regimes.dropna(subset="before")
        .groupBy("site", "measure_name", col("first_date").alias("change_date"))
        .agg(
            F.max("before").alias("unchanged_until"),
            F.max("n_rooms").alias("n_rooms"),
            count("*").alias("n_changed"),
            count_if(col("level_shift") > 0).alias("n_risen"),
            avg("level_shift").alias("mean_shift"),
        )
    )
    timestamp_cols = {
        f"{name}_ts": col(name).cast("timestamp_ntz")
        for name in ("unchanged_until", "change_date")
    }
    split_before, split_after = (period_name(periods, name) for name in timestamp_cols)
    return changes.withColumns(timestamp_cols).select(
        *changes.columns,
        when(split_before == split_after, split_after).alias("within_split"),
    )
