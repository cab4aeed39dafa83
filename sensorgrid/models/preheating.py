"""Plan each room's latest heating start time by simulating its thermal model forward from midnight."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    to_local_date,
    minute_of_day,
    minutes,
)
from sensorgrid.models.holdout import Holdout
from sensorgrid.models.least_squares import (
    MIN_THERMAL_SAMPLES,
    fit_thermal_model,
    thermal_samples,
)
from sensorgrid.operators.features import DAY_SETPOINT, HEATING_HOURS, NIGHT_SETPOINT
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.resample import resample_mean
from sensorgrid.periods import is_in_periods
from sensorgrid.runtime import materialize, resolve_output_folder
from sensorgrid.sources.catalog import CLIMATE, WEATHER
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_feature_table, write_table


def plan_preheating(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    holdout: Holdout = Holdout(),
    day_setpoint: float = float(DAY_SETPOINT),
    night_setpoint: float = float(NIGHT_SETPOINT),
    warm_hour: int = HEATING_HOURS[0],
) -> DataFrame:
    """Find the latest ``heat_start`` that reaches the day setpoint by `warm_hour`, per room and validation day.

    The simulation starts from the last bucket before midnight and assumes an empty room and constant weather. Radiators
    run at their maximum training-period output from ``heat_start``, and whenever the room is below the night setpoint.
    If no start time reaches the setpoint, heating starts at midnight and ``is_reachable`` is false. Rooms without a
    positive radiator coefficient are excluded. Writes the ``coefficients`` fitted on the training period and the
    per-room ``plan`` under `output`.
    """
    if not 0 <= warm_hour < 24:
        raise ValueError("The hour to be warm lies from 0 to 23")
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "preheating")
    samples = materialize(thermal_samples(data, holdout.training))
    max_radiator_output = samples.groupBy("room").agg(
        F.max("radiator").alias("full_delta_t")
    )
    fits = fit_thermal_model(samples, MIN_THERMAL_SAMPLES).join(
        max_radiator_output, "room"
    )
    coefficients = write_table(fits, f"{folder}/coefficients")

    measures = {CLIMATE: ["temperatuur"], WEATHER: ["air_temperature"]}
    last_readings = data.stacked_readings(measures).filter(
        minute_of_day("ts") >= MINUTES_PER_DAY - BUCKET_MINUTES
    )
    last_buckets = resample_mean(
        last_readings, ["temperatuur", "air_temperature"]
    ).dropna()
    initial_states = last_buckets.withColumn(
        "ts", col("ts") + minutes(BUCKET_MINUTES)
    ).filter(is_in_periods(holdout.validation))
    simulation_inputs = Lookup.of(coefficients.filter(col("coef_radiator") > 0)).attach(
        initial_states, ["room"]
    )

    n_buckets = warm_hour * MINUTES_PER_HOUR // BUCKET_MINUTES
    outcomes = transform(
        sequence(lit(0), lit(n_buckets)),
        lambda start: struct(
            start.alias("start"),
            _predict_morning_temperature(start, n_buckets, night_setpoint).alias(
                "temperatuur"
            ),
        ),
    )
    latest_feasible = array_max(
        F.filter("outcomes", lambda outcome: outcome.temperatuur >= day_setpoint)
    )
    selected_outcome = coalesce("latest", col("outcomes")[0])
    plan = simulation_inputs.withColumn("outcomes", outcomes).withColumn(
        "latest", latest_feasible
    )
    plan = plan.select(
        "room",
        to_local_date("ts").alias("day_date"),
        col("temperatuur").alias("start_temperatuur"),
        (col("ts") + minutes(selected_outcome.start * BUCKET_MINUTES)).alias(
            "heat_start"
        ),
        col("latest").isNotNull().alias("is_reachable"),
        selected_outcome.temperatuur.alias("expected_temperatuur"),
    )
    return write_feature_table(plan, f"{folder}/plan")


def _predict_morning_temperature(
    start_bucket: Column, n_buckets: int, night_setpoint: float
) -> Column:
    """Predict the temperature `n_buckets` after midnight, with heating starting at `start_bucket`."""

    def simulate_step(temperature: Column, bucket: Column) -> Column:
        delta_t = when(
            (bucket >= start_bucket) | (temperature < night_setpoint),
            col("full_delta_t"),
        ).otherwise(0.0)
        outdoor_term = col("coef_outside") * (col("air_temperature") - temperature)
        return (
            temperature
            + col("intercept")
            + outdoor_term
            + col("coef_radiator") * delta_t
        )

    return aggregate(
        sequence(lit(-1), lit(n_buckets - 1)), col("temperatuur"), simulate_step
    )
