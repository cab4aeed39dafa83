"""Models that estimate occupancy from indoor climate and predict ventilation need from occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    bucket_index,
    bucket_index_to_timestamp,
    minutes,
    seconds_between,
)
from sensorgrid.models.holdout import Holdout, store_scored
from sensorgrid.models.inputs import (
    OUTDOOR_CO2,
    PLAUSIBLE,
    WORKDAY_SHAPE,
    plausible,
    with_workday_shape,
)
from sensorgrid.models.ridge import Design
from sensorgrid.operators.features import CO2_LIMIT
from sensorgrid.operators.intervals import explode_interval_buckets
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.operators.series import split_by_period
from sensorgrid.runtime import materialize, resolve_output_folder
from sensorgrid.sources.catalog import CLIMATE, COUNTERS
from sensorgrid.sources.sensor_data import SensorData, Tables

# Ventilation has to be decided this long before a lesson starts.
LESSON_LOOKAHEAD_MINUTES = 60

_LAGS = (1, 2, 3)

# Occupants are the source term in a room's CO2 mass balance: the observed rise plus the fraction of the
# excess CO2 removed by air exchange.
OCCUPANCY_DESIGN = Design(
    baseline="0D",
    inputs=(
        f"co2 - {OUTDOOR_CO2}",
        f"(co2 - {OUTDOOR_CO2}) * DOUBLE(co2 >= co2_1)",
        f"(co2 - {OUTDOOR_CO2}) * DOUBLE(co2_1 IS NULL)",
        *(f"least(co2 - {OUTDOOR_CO2}, {knot}D)" for knot in (100, 300)),
        *(f"tanh((co2 - co2_{lag}) / {scale})" for lag in _LAGS for scale in (40, 200)),
        "tanh(temperatuur - temperatuur_2)",
        "tanh((relatieve_vochtigheid - relatieve_vochtigheid_2) / 5)",
        *WORKDAY_SHAPE,
    ),
    bounds=PLAUSIBLE["aantal_personen"],
    scarce_samples=25.0,
    borrowed_samples=150.0,
)

# Least squares on a binary label directly minimises the squared error of the probability (Brier score).
VENTILATION_NEED_DESIGN = Design(
    baseline="0.25D",
    inputs=(
        "least(lesson_hours, 3D)",
        f"tanh((co2 - {OUTDOOR_CO2}) / 500)",
        "follows_lesson",
        "aantal_personen",
    ),
    bounds=(0.01, 0.99),
    penalty=0.1,
    borrowed_samples=15.0,
)


def estimate_occupancy_from_climate(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Estimate occupancy in the validation periods from indoor climate alone, as a fallback for people counters.

    Counter readings only provide the ``actual`` label for training and evaluation. Writes ``model``, ``predictions``
    and ``metrics`` (per room and split) under `output`.
    """
    measures = {CLIMATE: list(CLIMATE.measures), COUNTERS: ["aantal_personen"]}
    buckets = SensorData.open(spark, tables).room_buckets(measures, holdout.periods)
    climate = plausible(
        buckets.filter(col("co2").isNotNull()).withColumnRenamed(
            "aantal_personen", "actual"
        )
    )
    lags = {
        f"{name}_{lag}": Frame.at(name, -lag)
        for name in CLIMATE.measures
        for lag in _LAGS
    }
    history = with_workday_shape(with_neighbours(climate, lags, ["room"])).withColumn(
        "horizon", lit(0)
    )

    folder = resolve_output_folder(spark, output, "occupancy-estimate")
    predictions = holdout.predict(
        materialize(split_by_period(history, holdout.periods)), OCCUPANCY_DESIGN, folder
    )
    return store_scored(
        predictions.select("room", "ts", "split", "actual", "predicted"), folder
    )


def predict_ventilation_need(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Predict, one hour ahead, the probability that CO2 exceeds the limit in each lesson of the validation periods.

    The prediction uses the room's history, the lesson's duration, whether it follows another lesson, and the last
    complete bucket at prediction time. Lessons without a CO2 value are excluded. Writes ``model`` under `output`.
    """
    data = SensorData.open(spark, tables)
    buckets = materialize(
        data.room_buckets({CLIMATE: ["co2"], COUNTERS: ["aantal_personen"]})
    )
    lessons = materialize(data.lessons())
    required_times = buckets.select("room", "ts").union(
        lessons.select("room", "lesson_start")
    )
    lesson_buckets = materialize(
        explode_interval_buckets(lessons, "lesson_start", "lesson_end", required_times)
    )
    occupied = lesson_buckets.select(
        "room", col("ts").alias("just_before"), lit(1).alias("follows_lesson")
    ).distinct()

    labelled = (
        split_by_period(lesson_buckets, holdout.periods, "lesson_start")
        .join(buckets.filter(col("co2").isNotNull()), ["room", "ts"])
        .groupBy("room", "lesson_start", "lesson_end", "split")
        .agg((F.max("co2") > CO2_LIMIT).alias("is_too_high"))
    )
    first_bucket_ts = bucket_index_to_timestamp(bucket_index("lesson_start"))
    lesson_features = labelled.withColumns(
        {
            "horizon": lit(0),
            "actual": col("is_too_high").cast("double"),
            "lesson_hours": seconds_between("lesson_start", "lesson_end") / 3600,
            "ts": first_bucket_ts - minutes(LESSON_LOOKAHEAD_MINUTES + BUCKET_MINUTES),
            "just_before": first_bucket_ts - minutes(BUCKET_MINUTES),
        }
    )
    samples = lesson_features.join(plausible(buckets), ["room", "ts"], "left").join(
        occupied, ["room", "just_before"], "left"
    )
    folder = resolve_output_folder(spark, output, "ventilation-need")
    return holdout.predict(
        materialize(samples), VENTILATION_NEED_DESIGN, folder
    ).selectExpr(
        "room",
        "lesson_start",
        "lesson_end",
        "split",
        "is_too_high",
        "predicted AS probability",
    )
