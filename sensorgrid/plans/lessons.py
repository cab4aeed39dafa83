"""Reports that join the lesson timetable with sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, greatest, lit, when

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    bucket_index,
    bucket_index_before,
    bucket_index_to_timestamp,
    to_local_date,
    minutes,
    whole_minutes_between,
)
from sensorgrid.operators.features import (
    VENTILATION_LOOKAHEAD_MINUTES,
    CO2_LIMIT,
    with_upcoming_lesson,
)
from sensorgrid.operators.intervals import summarise_intervals
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.operators.resample import resample_max
from sensorgrid.runtime import materialize
from sensorgrid.sources.catalog import CLIMATE, COUNTERS, VENTILATION
from sensorgrid.sources.sensor_data import SensorData, Tables


def upcoming_lesson(
    spark: SparkSession,
    tables: Tables,
    *,
    within_minutes: int = VENTILATION_LOOKAHEAD_MINUTES
) -> DataFrame:
    """Flag room buckets that need ventilation because a lesson is in progress or starts within `within_minutes`."""
    data = SensorData.open(spark, tables)
    buckets = with_upcoming_lesson(
        data.room_buckets({CLIMATE: ["co2"]}), data.lessons(), within_minutes
    )
    has_lesson = col("lesson_start").isNotNull()
    minutes_to_lesson = whole_minutes_between("ts", greatest("ts", "lesson_start"))
    return buckets.select(
        "room",
        "ts",
        "co2",
        has_lesson.alias("has_lesson_ahead"),
        when(has_lesson, minutes_to_lesson).alias("minutes_to_lesson"),
    )


def idle_ventilation(
    spark: SparkSession,
    tables: Tables,
    *,
    within_minutes: int = VENTILATION_LOOKAHEAD_MINUTES
) -> DataFrame:
    """Count the minutes per room and day that ventilation ran with no current or upcoming lesson, or was off during one."""
    data = SensorData.open(spark, tables)
    supply_speed = col("aanvoersnelheid")
    readings = data.room_readings(VENTILATION, ["aanvoersnelheid"]).filter(
        supply_speed.isNotNull()
    )
    buckets = with_upcoming_lesson(
        resample_max(readings, ["aanvoersnelheid"]), data.lessons(), within_minutes
    )
    metric_conditions = {
        "known_minutes": lit(True),
        "running_minutes": supply_speed > 0,
        "idle_minutes": (supply_speed > 0) & col("lesson_start").isNull(),
        "unventilated_minutes": (supply_speed <= 0)
        & (col("lesson_start") <= col("ts")),
    }
    return buckets.groupBy("room", to_local_date("ts").alias("day_date")).agg(
        *(
            (count_if(condition) * BUCKET_MINUTES).alias(name)
            for name, condition in metric_conditions.items()
        )
    )


def lesson_attendance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each lesson's attendance from the people counters, since the timetable does not record it."""
    data = SensorData.open(spark, tables)
    person_counts = data.room_readings(COUNTERS, ["aantal_personen"])
    return (
        summarise_intervals(
            data.lessons(),
            "lesson_start",
            "lesson_end",
            person_counts,
            "aantal_personen",
            ["room"],
        )
        .withColumnsRenamed(
            {
                "n_values": "n_readings",
                "mean_value": "mean_persons",
                "max_value": "peak_persons",
            }
        )
        .withColumn("is_no_show", col("mean_persons") < 1)
    )


def co2_recovery(
    spark: SparkSession,
    tables: Tables,
    *,
    limit: float = CO2_LIMIT,
    within_minutes: int = VENTILATION_LOOKAHEAD_MINUTES
) -> DataFrame:
    """Compute the CO2 recovery time after each lesson that ended above `limit`, and whether another lesson followed.

    This evaluates the rule that ventilation may stop when a room has no lesson for the next four hours.
    """
    data = SensorData.open(spark, tables)
    lessons = materialize(data.lessons())
    recovery_frame = Frame(
        F.min(when(col("co2") <= limit, col("ts"))),
        1,
        within_minutes // BUCKET_MINUTES + 1,
    )
    buckets = with_neighbours(
        data.room_buckets({CLIMATE: ["co2"]}), {"fresh_ts": recovery_frame}, ["room"]
    )

    deadline = col("lesson_end") + minutes(within_minutes)
    recovered_ts = when(col("fresh_ts") <= deadline, col("fresh_ts"))
    is_followed = (col("last_start") >= col("lesson_end")) | (
        col("next_start") <= deadline
    )
    return (
        lessons.select("room", "lesson_end")
        .distinct()
        .withColumn("ts", bucket_index_to_timestamp(bucket_index_before("lesson_end")))
        .join(buckets.filter(col("co2") > limit), ["room", "ts"])
        .withColumn("block", bucket_index("lesson_end", within_minutes))
        .join(
            _lesson_starts_by_block(lessons, within_minutes), ["room", "block"], "left"
        )
        .select(
            "room",
            "lesson_end",
            col("co2").alias("end_co2"),
            recovered_ts.alias("recovered_ts"),
            whole_minutes_between("lesson_end", recovered_ts).alias("recovery_minutes"),
            coalesce(is_followed, lit(False)).alias("is_followed"),
        )
    )


def _lesson_starts_by_block(lessons: DataFrame, block_minutes: int) -> DataFrame:
    """Return, per room and time block, its last lesson start (``last_start``) and the next block's first (``next_start``).

    An interval one block long contains a lesson start if and only if it contains one of these two.
    """
    lesson_start = col("lesson_start")
    is_current_block = col("back") == 0
    return (
        lessons.withColumn("back", explode(lit([0, 1])))
        .groupBy(
            "room",
            (bucket_index(lesson_start, block_minutes) - col("back")).alias("block"),
        )
        .agg(
            F.max(when(is_current_block, lesson_start)).alias("last_start"),
            F.min(when(~is_current_block, lesson_start)).alias("next_start"),
        )
    )
