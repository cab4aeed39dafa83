"""Features and targets for CO2 and temperature forecasting, and the analyses used to select them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    try_divide,
)

from sensorgrid.functions.stats import correlation
from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    validate_bucket_width,
    minute_of_day,
    minutes,
    whole_seconds_between,
)
from sensorgrid.operators.features import (
    HORIZON_STEPS,
    compute_forecast_metrics,
    sample_last_observed,
    with_calendar_features,
    with_targets,
)
from sensorgrid.operators.forecast import join_forecast_as_of
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.operators.ordered import with_running_totals
from sensorgrid.operators.resample import aggregate_by_timestamp, resample
from sensorgrid.operators.series import split_by_period
from sensorgrid.periods import SEASONS, TRAINING, VALIDATION, Period, is_in_periods
from sensorgrid.plans.feature_tables import FeatureSet
from sensorgrid.runtime import run_concurrently, materialize, resolve_output_folder
from sensorgrid.sources.catalog import (
    CLIMATE,
    COUNTERS,
    FORECAST_BLOCKS,
    RADIATORS,
    WEATHER,
)
from sensorgrid.sources.forecast_blocks import forecast_steps
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_splits

TARGETS = ("temperatuur", "co2")
OUTDOOR_TEMPERATURES = ("air_temperature", "housing_temperature")

# The R-squared that a forecast should exceed to be useful for control.
R2_GOAL = 0.82


def calendar_features(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each room's 10-minute temperature and CO2 with time-of-day, weekday, month and quarter features."""
    buckets = with_calendar_features(
        SensorData.open(spark, tables).room_buckets({CLIMATE: TARGETS})
    )
    return buckets.select(
        "room",
        "ts",
        "slot_of_day",
        "day_of_week",
        "month_of_year",
        "quarter_of_year",
        *TARGETS,
    )


def last_observed_weather(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each site's latest air and housing temperature as of every bucket start, with their age in seconds."""
    readings = SensorData.open(spark, tables).weather(OUTDOOR_TEMPERATURES)
    return sample_last_observed(readings, OUTDOOR_TEMPERATURES, ["site"]).select(
        "site",
        "ts",
        col("air_temperature").cast("float"),
        whole_seconds_between("air_temperature_ts", "ts").alias("air_age_seconds"),
        col("housing_temperature").cast("float"),
        whole_seconds_between("housing_temperature_ts", "ts").alias(
            "housing_age_seconds"
        ),
    )


def _load_climate_with_targets(
    data: SensorData, periods: Sequence[Period]
) -> DataFrame:
    buckets = split_by_period(data.room_buckets({CLIMATE: TARGETS}, periods), periods)
    return with_targets(buckets, TARGETS, ["room", "split"])


def horizon_targets(
    spark: SparkSession, tables: Tables, *, periods: Sequence[Period] = SEASONS
) -> DataFrame:
    """Return temperature and CO2 targets 1 to 12 steps after each observed bucket, never crossing a split boundary."""
    return _load_climate_with_targets(SensorData.open(spark, tables), periods).select(
        "room",
        "ts",
        "horizon",
        "split",
        "target_ts",
        "target_temperatuur",
        "target_co2",
    )


def persistence_metrics(
    spark: SparkSession, tables: Tables, *, periods: Sequence[Period] = SEASONS
) -> DataFrame:
    """Evaluate the persistence (last-value) forecast, the baseline that any model has to beat."""
    forecasts = (
        expr(
            f"struct('{name}' AS target_name, {name} AS predicted, target_{name} AS actual)"
        )
        for name in TARGETS
    )
    pairs = _load_climate_with_targets(SensorData.open(spark, tables), periods).select(
        "*", inline(array(*forecasts))
    )
    metrics = compute_forecast_metrics(
        pairs, "actual", "predicted", ["room", "split", "target_name", "horizon"]
    )
    return metrics.withColumn("meets_goal", coalesce(col("r2") > R2_GOAL, lit(False)))


def resample_lesson_hours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resample room climate and occupancy to hourly buckets, offset by 30 minutes to match lesson start times."""
    readings = SensorData.open(spark, tables).stacked_readings(
        {CLIMATE: TARGETS, COUNTERS: ["aantal_personen"]}
    )
    mean_aggs = {name: avg(name) for name in (*TARGETS, "aantal_personen")}
    per_timestamp = aggregate_by_timestamp(
        readings, mean_aggs | {"n_readings": count("*")}
    )
    hourly = resample(
        per_timestamp,
        mean_aggs | {"n_readings": F.sum("n_readings")},
        every=60,
        offset=30,
    )
    return hourly.withColumnRenamed("ts", "hour_start")


def rollup_resolutions(
    spark: SparkSession, tables: Tables, *, widths: Sequence[int] = (10, 30, 60, 1440)
) -> DataFrame:
    """Roll up count, mean, min and max of room climate to several resolutions from a single 10-minute aggregation."""
    for width in widths:
        validate_bucket_width(width)
        if width % BUCKET_MINUTES:
            raise ValueError(f"A width must be a multiple of {BUCKET_MINUTES} minutes")
    partial_aggs = {
        name: expr(
            f"struct(count({name}) AS n, sum({name}) AS sum, min({name}) AS min, max({name}) AS max)"
        )
        for name in TARGETS
    }
    buckets = resample(
        SensorData.open(spark, tables).room_readings(CLIMATE, TARGETS), partial_aggs
    )
    interval_start = col("ts") - minutes(minute_of_day("ts") % col("width_minutes"))
    return (
        buckets.unpivot(["room", "ts"], list(TARGETS), "measure_name", "total")
        .filter(col("total.n") > 0)
        .withColumn("width_minutes", explode(lit(sorted(set(widths)))))
        .groupBy("room", "measure_name", "width_minutes", interval_start.alias("ts"))
        .agg(
            F.sum("total.n").alias("n_values"),
            (F.sum("total.sum") / F.sum("total.n")).alias("mean_value"),
            F.min("total.min").alias("min_value"),
            F.max("total.max").alias("max_value"),
        )
    )


def feature_lag_correlation(
    spark: SparkSession, tables: Tables, *, max_lag: int = HORIZON_STEPS
) -> DataFrame:
    """Compute the lagged correlation of heating, occupancy and weather features with room temperature and CO2."""
    features_by_source = {
        RADIATORS: ["delta_t"],
        COUNTERS: ["aantal_personen"],
        WEATHER: ["air_temperature", "brightness_east"],
    }
    feature_cols = [name for names in features_by_source.values() for name in names]
    buckets = SensorData.open(spark, tables).room_buckets(
        features_by_source | {CLIMATE: TARGETS}
    )
    targets = array(*(f"target_{name}" for name in TARGETS))
    pairs = (
        with_targets(buckets, TARGETS, horizons=range(max_lag + 1))
        .select(
            "room",
            "horizon",
            *feature_cols,
            posexplode(targets).alias("target_no", "target"),
        )
        .filter(col("target").isNotNull())
        .select("*", posexplode(array(*feature_cols)).alias("feature_no", "feature"))
        .filter(col("feature").isNotNull())
    )
    return (
        pairs.groupBy("room", "feature_no", "target_no", "horizon")
        .agg(
            count("*").alias("n_pairs"),
            correlation("feature", "target").alias("correlation"),
        )
        .select(
            "room",
            lit(feature_cols)[col("feature_no")].alias("feature_name"),
            lit(list(TARGETS))[col("target_no")].alias("target_name"),
            col("horizon").alias("lag_buckets"),
            "n_pairs",
            "correlation",
        )
    )


def split_drift(
    spark: SparkSession,
    tables: Tables,
    *,
    training: Period = TRAINING,
    validation: Sequence[Period] = VALIDATION,
) -> DataFrame:
    """Measure room climate drift from training to each validation period as the exact Kolmogorov-Smirnov distance."""
    measures = list(CLIMATE.measures)
    keys = ["room", "measure_name", "split"]
    count_cols = ["train", "valid"]
    readings = split_by_period(
        SensorData.open(spark, tables).room_readings(CLIMATE, measures),
        [training, *validation],
    )
    values = readings.unpivot(
        ["room", "split"], measures, "measure_name", "value"
    ).filter(col("value").isNotNull())
    validation_counts = (
        struct(
            lit(period.name).alias("split"),
            count_if(col("split") == period.name).alias("valid"),
        )
        for period in validation
    )
    histogram = materialize(
        values.groupBy("room", "measure_name", "value")
        .agg(
            count_if(col("split") == training.name).alias("train"),
            array(*validation_counts).alias("periods"),
        )
        .select("room", "measure_name", "value", "train", inline("periods"))
    )
    # Log-scale bins preserve sort order and split any value range into a modest number of chunks.
    log_bin = signum("value") * ceil(log1p(F.abs("value")) * 16)
    cdf_diff = try_divide("train_so_far", "train_total") - try_divide(
        "valid_so_far", "valid_total"
    )
    return (
        with_running_totals(histogram, count_cols, keys, "value", log_bin.cast("long"))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in count_cols),
            *(
                try_divide(F.sum(col(name) * col("value")), F.sum(name)).alias(
                    f"mean_{name}"
                )
                for name in count_cols
            ),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
        .filter((col("n_train") > 0) & (col("n_valid") > 0))
    )


def model_input_table(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    periods: Sequence[Period] = SEASONS,
) -> DataFrame:
    """Build the training table: cleaned and calendar features, point-in-time outdoor conditions and two-hour targets.

    Writes ``model_inputs`` under `output`, one dataset per split and room.
    """
    data = SensorData.open(spark, tables)
    feature_cols = [
        "klimaat_temperatuur",
        "klimaat_co2",
        "radiatoren_delta_t",
        "ramen_raamopen",
        "personentellers_aantal_personen",
        "weather_brightness_east",
    ]
    features, outdoor_conditions, site_lookup = run_concurrently(
        spark,
        [
            lambda: FeatureSet.prepare(data)
            .splits(periods)
            .select("room", "ts", "split", *feature_cols),
            lambda: materialize(_load_outdoor_conditions(data, periods)),
            data.site_rooms,
        ],
    )
    labeled = with_targets(
        features,
        ["klimaat_temperatuur", "klimaat_co2"],
        ["room", "split"],
        [HORIZON_STEPS],
    )
    model_inputs = with_calendar_features(
        site_lookup.attach(labeled, ["room"]).join(
            disable_broadcast(outdoor_conditions), ["site", "ts"], "left"
        )
    ).select(
        "room",
        "ts",
        "split",
        "slot_of_day",
        "day_of_week",
        "month_of_year",
        "quarter_of_year",
        *feature_cols,
        col("apparent_temperature")
        .cast("double")
        .alias("forecast_apparent_temperature"),
        *(col(name).alias(f"last_{name}") for name in OUTDOOR_TEMPERATURES),
        *(col(f"target_klimaat_{name}").alias(f"target_{name}") for name in TARGETS),
    )
    return write_splits(
        model_inputs,
        f"{resolve_output_folder(spark, output, 'model-inputs')}/model_inputs",
    )


def _load_outdoor_conditions(data: SensorData, periods: Sequence[Period]) -> DataFrame:
    """Return the latest outdoor temperatures and the two-hour-ahead forecast for each site and bucket."""
    latest = sample_last_observed(
        data.weather(OUTDOOR_TEMPERATURES), OUTDOOR_TEMPERATURES, ["site"]
    )
    requests = latest.filter(is_in_periods(periods)).withColumn(
        "horizon", lit(HORIZON_STEPS)
    )
    with_forecast = join_forecast_as_of(
        requests, forecast_steps(data.table(FORECAST_BLOCKS)), HORIZON_STEPS
    )
    return with_forecast.select(
        "site", "ts", *OUTDOOR_TEMPERATURES, "apparent_temperature"
    )
