"""Data quality checks on the raw readings. Run these before relying on imputed values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from sensorgrid.functions.stats import correlation, mean_absolute_error
from sensorgrid.functions.time import (
    to_local_date,
    minutes,
    month_start,
    seconds_between,
    ingestion_delay_seconds,
)
from sensorgrid.functions.values import to_finite_double, finite_or_null
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.ordered import with_previous_row
from sensorgrid.operators.resample import summarise_grid_gaps, resample, resample_mean
from sensorgrid.operators.runs import find_constant_runs
from sensorgrid.operators.series import (
    compute_aligned_extents,
    is_in_span,
    intersect_spans,
)
from sensorgrid.plans.linking import (
    DEVICE_KEYS,
    summarise_device_activity,
    device_rooms,
    summarise_room_activity,
)
from sensorgrid.runtime import checkpoint, materialize
from sensorgrid.sources.catalog import (
    CLIMATE,
    COUNTERS,
    RADIATORS,
    ROOM_SOURCES,
    SOURCES,
    VENTILATION,
    WEATHER,
    WINDOWS,
    Source,
    get_source_by_name,
)
from sensorgrid.sources.sensor_data import SensorData, Tables

_PERCENT_RANGE = (0.0, 100.0)

# Inclusive valid range for each measure, based on its unit.
UNIT_RANGES = {
    CLIMATE: {"relatieve_vochtigheid": _PERCENT_RANGE},
    RADIATORS: {"positie_kraan": _PERCENT_RANGE},
    VENTILATION: {
        "aanvoersnelheid": _PERCENT_RANGE,
        "afvoersnelheid": _PERCENT_RANGE,
        "rel_vochtigheid": _PERCENT_RANGE,
    },
    COUNTERS: {"aantal_personen": (0.0, float("inf")), "vochtigheid": _PERCENT_RANGE},
    WINDOWS: {"raamopen": (0.0, 1.0)},
    WEATHER: {"relative_humidity": _PERCENT_RANGE},
}

# Devices report at least every ten minutes, so a gap longer than this threshold is an outage.
OUTAGE_MINUTES = 30


def check_grid(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise the missing 10-minute buckets and the gaps they form between each device's first and last reading."""
    readings = (
        SensorData.open(spark, tables)
        .all_readings()
        .filter(col("device_id").isNotNull())
    )
    return summarise_grid_gaps(readings, DEVICE_KEYS).drop("n_rows")


def clock_skew(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise clock skew per device: insertion time minus device time in seconds, negative if the device is ahead."""
    readings = (
        SensorData.open(spark, tables)
        .all_readings()
        .filter(col("device_id").isNotNull())
    )
    return (
        readings.withColumn("skew", ingestion_delay_seconds("ts", "msg_timestamp"))
        .groupBy(*DEVICE_KEYS)
        .agg(
            count("*").alias("n_readings"),
            count("skew").alias("n_compared"),
            F.min("skew").alias("min_skew"),
            F.max("skew").alias("max_skew"),
            avg("skew").alias("mean_skew"),
            count_if(F.abs("skew") > 60).alias("n_over_minute"),
        )
    )


def missing_patterns(
    spark: SparkSession, tables: Tables, *, source: str = VENTILATION.name
) -> DataFrame:
    """Count missing-value patterns per device. A pattern has a '1' for each missing measure, in column order."""
    source_spec = get_source_by_name(source)
    values = (
        finite_or_null(name) if sql_type == "float" else col(name)
        for name, sql_type in source_spec.measures.items()
    )
    pattern = concat(*(when(value.isNull(), "1").otherwise("0") for value in values))
    readings = (
        SensorData.open(spark, tables)
        .table(source)
        .filter(col(source_spec.device).isNotNull())
    )
    pattern_counts = readings.groupBy(
        source_spec.device, pattern.alias("missing_pattern")
    ).agg(
        count("*").alias("n_readings"),
        F.min("tijdstip").alias("first_ts"),
        F.max("tijdstip").alias("last_ts"),
    )
    share = (
        col("n_readings")
        / F.sum("n_readings").over(Window.partitionBy(source_spec.device))
    ).alias("share")
    return pattern_counts.select(
        source_spec.device,
        "missing_pattern",
        "n_readings",
        share,
        "first_ts",
        "last_ts",
    )


def profile_measures(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each float measure by month: null and non-finite counts, min, max, mean and standard deviation."""
    data = SensorData.open(spark, tables)
    columns = [
        (source, name)
        for source in SOURCES
        for name, sql_type in source.measures.items()
        if sql_type == "float"
    ]

    def unpivot_measures(source: Source) -> DataFrame:
        stack_args = [
            f"{index}, {name}"
            for index, (column_source, name) in enumerate(columns)
            if column_source is source
        ]
        readings = data.table(source.name).withColumn(
            "month_start", month_start("tijdstip")
        )
        return readings.selectExpr(
            "month_start",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, raw)",
        )

    value = to_finite_double("raw")
    profile = (
        union_by_name(
            unpivot_measures(source)
            for source in SOURCES
            if "float" in source.measures.values()
        )
        .groupBy("column_no", "month_start")
        .agg(
            count("*").alias("n_rows"),
            (count("*") - count("raw")).alias("n_null"),
            (count("raw") - count(value)).alias("n_not_finite"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("stddev_value"),
        )
    )
    return profile.select(
        lit([source.name for source, _ in columns])[col("column_no")].alias("bron"),
        lit([name for _, name in columns])[col("column_no")].alias("measure_name"),
        *profile.columns[1:],
    )


def validate_ranges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every value outside the valid range for its unit. Missing values are not violations."""
    data = SensorData.open(spark, tables)
    return union_by_name(_find_range_violations(data, source) for source in UNIT_RANGES)


def _find_range_violations(data: SensorData, source: Source) -> DataFrame:
    violations = {
        name: when(col(name) < low, "below").when(col(name) > high, "above")
        for name, (low, high) in UNIT_RANGES[source].items()
    }
    checks = (
        struct(
            lit(name).alias("measure_name"),
            col(name).alias("bad_value"),
            violation.alias("violation"),
        )
        for name, violation in violations.items()
    )
    return (
        data.readings(source, list(violations))
        .filter(coalesce(*violations.values()).isNotNull())
        .select("id", "device_id", "ts", inline(array(*checks)))
        .filter(col("violation").isNotNull())
        .selectExpr(
            f"'{source.name}' AS bron",
            "id",
            "measure_name",
            "STRING(device_id) AS device_id",
            "ts AS tijdstip",
            "bad_value",
            "violation",
        )
    )


def cleaning_row_accounting(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile row counts before and after cleaning for each room source.

    Readings are dropped if their device is unlinked, or they fall outside the common window or before the aligned start.
    """
    data = SensorData.open(spark, tables)
    devices = checkpoint(
        summarise_device_activity(data, ROOM_SOURCES, keep_unnamed=True)
    )
    linked_devices = checkpoint(device_rooms(data, devices))
    all_sources = spark.range(1).select(
        explode(lit([source.name for source in ROOM_SOURCES])).alias("bron")
    )
    counts = union_by_name(
        [
            all_sources,
            devices.select("bron", "n_readings"),
            devices.join(linked_devices, DEVICE_KEYS, "left_anti").selectExpr(
                "bron", "n_readings AS n_unlinked"
            ),
            linked_devices.selectExpr("bron", "n_readings AS n_links"),
            _count_retained_readings(data, linked_devices),
        ]
    )
    totals = counts.groupBy("bron").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:])
    )
    return totals.selectExpr(
        "bron",
        "n_readings",
        "n_unlinked",
        "n_links",
        "n_links - n_inside AS n_outside_window",
        "n_inside - n_kept AS n_before_anchor",
        "n_kept",
    )


def _count_retained_readings(data: SensorData, linked_devices: DataFrame) -> DataFrame:
    """Return partial counts to be summed per source.

    ``n_inside`` counts readings in the common window, and ``n_kept`` those among them from the aligned start onwards.
    """
    series_keys = ["bron", "room"]
    site_keys = ["bron", "site"]
    common_windows = intersect_spans(summarise_room_activity(linked_devices), site_keys)
    device_lookup = Lookup.of(
        linked_devices.select(*DEVICE_KEYS, "site", "room").join(
            common_windows, site_keys
        )
    )
    in_window = device_lookup.attach(
        data.all_readings(ROOM_SOURCES).drop("msg_timestamp"), DEVICE_KEYS
    ).filter(is_in_span())
    buckets = materialize(
        resample(
            in_window,
            {"n_inside": count("*"), "first_reading": F.min("ts")},
            series_keys,
        )
    )
    extent_lookup = Lookup.of(
        compute_aligned_extents(buckets, series_keys, observed_at="first_reading")
    )
    retained_count = when(col("ts") >= col("first_ts"), col("n_inside"))
    return extent_lookup.attach(buckets, series_keys, "left").select(
        "bron", "n_inside", retained_count.alias("n_kept")
    )


def stuck_sensor_runs(
    spark: SparkSession, tables: Tables, *, min_minutes: int = 30
) -> DataFrame:
    """Find runs in which a climate sensor repeats identical values, which can mask missing data."""
    measures = list(CLIMATE.measures)
    readings = SensorData.open(spark, tables).readings(CLIMATE, measures).dropna()
    return find_constant_runs(
        readings, measures, ["device_id"], OUTAGE_MINUTES, min_minutes
    ).select(
        col("device_id").alias("sensor_id"),
        "run_start",
        "run_end",
        "n_readings",
        *(col(name).cast("float") for name in measures),
    )


def redundant_sensor_agreement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure pairwise agreement between a room's CO2 sensors, before averaging them or using one as a fallback.

    Readings are first aggregated to one value per sensor and bucket, so the self-join fan-out is bounded by the
    few sensors mapped to each room, regardless of how often they report.
    """
    data = SensorData.open(spark, tables)
    readings = union_by_name(
        data.room_readings(source, ["co2"]).withColumn(
            "sensor", concat(lit(f"{source.name}:"), "device_id")
        )
        for source in (CLIMATE, VENTILATION)
    )
    bucket_means = resample_mean(
        readings.filter(col("co2").isNotNull()), ["co2"], ["room", "sensor"]
    )
    left, right = (
        bucket_means.withColumnsRenamed({"sensor": f"sensor_{side}", "co2": side})
        for side in "ab"
    )
    difference = col("a") - col("b")
    return (
        left.join(right, ["room", "ts"])
        .filter(col("sensor_a") < col("sensor_b"))
        .groupBy("room", "sensor_a", "sensor_b")
        .agg(
            count("*").alias("n_buckets"),
            avg(difference).alias("bias"),
            mean_absolute_error(difference).alias("mae"),
            correlation("a", "b").alias("correlation"),
        )
    )


def energy_counter_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each radiator's daily energy counter increase with its power integrated over time.

    Intervals that span an outage or a counter reset are excluded from both totals.
    """
    measures = ["vermogen", "energieteller"]
    readings = SensorData.open(spark, tables).readings(RADIATORS, measures).dropna()
    intervals = with_previous_row(readings, ["ts", *measures], ["device_id"])
    counter_delta = col("energieteller") - col("previous.energieteller")
    integrated_kwh = (
        col("previous.vermogen") * seconds_between("previous.ts", "ts") / 3600
    )
    return (
        intervals.filter(col("ts") <= col("previous.ts") + minutes(OUTAGE_MINUTES))
        .groupBy(
            col("device_id").alias("radiator_id"), to_local_date("ts").alias("day_date")
        )
        .agg(
            count("*").alias("n_steps"),
            count_if(counter_delta < 0).alias("n_resets"),
            F.sum(when(counter_delta < 0, 0.0).otherwise(counter_delta)).alias(
                "counter_kwh"
            ),
            F.sum(when(counter_delta < 0, 0.0).otherwise(integrated_kwh)).alias(
                "power_kwh"
            ),
        )
    )
