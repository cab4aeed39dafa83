"""Reports on room heating, ventilation and occupancy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    max_by,
    median,
    min_by,
    rank,
    struct,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_HOUR,
    to_local_date,
    minute_of_day,
    minutes,
    month_start,
)
from sensorgrid.operators.features import (
    CO2_LIMIT,
    DAY_SETPOINT,
    HEATING_HOURS,
    NIGHT_SETPOINT,
    with_calendar_features,
    with_setpoint,
)
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.operators.resample import resample
from sensorgrid.operators.runs import merge_runs
from sensorgrid.sources.catalog import CLIMATE, COUNTERS, RADIATORS, WINDOWS
from sensorgrid.sources.sensor_data import SensorData, Tables

# A radiator counts as heating if its water temperature drops by more than this many degrees Celsius.
HEATING_DELTA_T = 2


def _any_window_open() -> Column:
    """Return an aggregate that is true if any window is open, or null if no contact reported a state."""
    return bool_or(col("raamopen") == 1)


def _merge_consecutive_buckets(
    buckets: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    intervals = buckets.withColumns(
        {"run_start": col("ts"), "run_end": col("ts") + minutes(BUCKET_MINUTES)}
    )
    return merge_runs(intervals, ["room"], 0, aggregates)


def _load_room_temperatures(data: SensorData) -> DataFrame:
    return data.room_buckets({CLIMATE: ["temperatuur"]}).filter(
        col("temperatuur").isNotNull()
    )


def heating_setpoint_deficit(
    spark: SparkSession,
    tables: Tables,
    *,
    day: int = DAY_SETPOINT,
    night: int = NIGHT_SETPOINT,
) -> DataFrame:
    """Compute how long and how far the temperature was below its setpoint, per room, date and heating regime."""
    deficit = greatest(col("setpoint") - col("temperatuur"), lit(0.0))
    return (
        with_setpoint(
            _load_room_temperatures(SensorData.open(spark, tables)), day, night
        )
        .groupBy("room", to_local_date("ts").alias("day_date"), "regime", "setpoint")
        .agg(
            count("*").alias("n_buckets"),
            count_if(deficit > 0).alias("n_below"),
            F.min("temperatuur").alias("min_temperatuur"),
            (F.sum(deficit) / (MINUTES_PER_HOUR / BUCKET_MINUTES)).alias(
                "degree_hours"
            ),
        )
    )


def morning_warmup(
    spark: SparkSession, tables: Tables, *, setpoint: int = DAY_SETPOINT
) -> DataFrame:
    """Compute each room's daily time to reach its setpoint after heating starts, and its all-time maximum.

    The maximum indicates the horizon that a temperature forecast must cover.
    """
    elapsed_minutes = minute_of_day("ts") - HEATING_HOURS[0] * MINUTES_PER_HOUR
    daytime_buckets = with_setpoint(
        _load_room_temperatures(SensorData.open(spark, tables))
    ).filter(col("regime") == "day")
    daily_warmup = daytime_buckets.groupBy(
        "room", to_local_date("ts").alias("day_date")
    ).agg(
        F.max(when(elapsed_minutes == 0, col("temperatuur"))).alias(
            "start_temperatuur"
        ),
        F.min(when(col("temperatuur") >= setpoint, elapsed_minutes)).alias(
            "warmup_minutes"
        ),
    )
    # After aggregation each room has one row per date, so its full history fits in one window partition.
    max_warmup = F.max("warmup_minutes").over(Window.partitionBy("room"))
    return daily_warmup.filter(col("start_temperatuur").isNotNull()).withColumn(
        "worst_minutes", max_warmup
    )


def co2_episodes(
    spark: SparkSession, tables: Tables, *, limit: float = CO2_LIMIT
) -> DataFrame:
    """Find contiguous periods in which a room's CO2 exceeded `limit`, with their peak and person-minutes of exposure."""
    buckets = SensorData.open(spark, tables).room_buckets(
        {CLIMATE: ["co2"], COUNTERS: ["aantal_personen"]}
    )
    peak_sort_key = struct((-col("co2")).alias("rank"), "ts", "co2")
    over_limit = buckets.filter(col("co2") > limit).withColumn("peak", peak_sort_key)
    return _merge_consecutive_buckets(
        over_limit, {"peak": F.min("peak"), "aantal_personen": F.sum("aantal_personen")}
    ).select(
        "room",
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        col("peak.co2").alias("peak_co2"),
        col("peak.ts").alias("peak_ts"),
        (col("aantal_personen") * BUCKET_MINUTES).alias("person_minutes"),
    )


def window_airing_effect(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the CO2 and temperature change per open-window period, from the preceding bucket to its last bucket."""
    measures = ["co2", "temperatuur"]
    readings = SensorData.open(spark, tables).stacked_readings(
        {WINDOWS: ["raamopen"], CLIMATE: measures}
    )
    buckets = resample(
        readings,
        {"is_open": _any_window_open()} | {name: avg(name) for name in measures},
    )
    lag_frames = {f"{name}_before": Frame.at(name, -1) for name in measures}
    open_periods = _merge_consecutive_buckets(
        with_neighbours(buckets, lag_frames, ["room"]).filter("is_open"),
        {name: min_by(name, "run_start") for name in lag_frames}
        | {name: max_by(name, "run_end") for name in measures},
    )
    return open_periods.select(
        "room",
        col("run_start").alias("spell_start"),
        col("run_end").alias("spell_end"),
        *(
            (col(name) - col(f"{name}_before")).alias(f"{name}_change")
            for name in measures
        ),
    )


def heating_with_open_window(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank each site's rooms, per month, by the number of buckets in which they were heated with a window open."""
    readings = SensorData.open(spark, tables).stacked_readings(
        {RADIATORS: ["delta_t"], WINDOWS: ["raamopen"]}
    )
    state_aggregates = {
        "is_heating": avg("delta_t") > HEATING_DELTA_T,
        "is_open": _any_window_open(),
    }
    monthly_counts = (
        resample(readings, state_aggregates, ["site", "room"])
        .dropna(subset=list(state_aggregates))
        .groupBy("room", month_start("ts").alias("month_start"), "site")
        .agg(
            count("*").alias("n_known"),
            count_if("is_heating").alias("n_heating"),
            count_if(col("is_heating") & col("is_open")).alias("n_wasted"),
        )
    )
    rank_window = Window.partitionBy("site", "month_start").orderBy(desc("n_wasted"))
    return monthly_counts.withColumn("waste_rank", rank().over(rank_window))


def occupancy_week_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each room's weekly occupancy profile by weekday and time slot.

    Each group has only one value per week, so an exact median is affordable.
    """
    buckets = SensorData.open(spark, tables).room_buckets(
        {COUNTERS: ["aantal_personen"]}
    )
    person_count = col("aantal_personen")
    return (
        with_calendar_features(buckets.filter(person_count.isNotNull()))
        .groupBy("room", "day_of_week", "slot_of_day")
        .agg(
            count("*").alias("n_days"),
            avg(person_count).alias("mean_persons"),
            median(person_count).alias("median_persons"),
            (count_if(person_count >= 1) / count("*")).alias("occupied_share"),
        )
    )
