"""Detect sensor faults by cross-checking each device against other sensors in the same room."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    kurtosis,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from sensorgrid.functions.stats import correlation, varies
from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    bucket_index,
    minutes,
    month_start,
)
from sensorgrid.functions.values import (
    to_finite_double,
    temperature_drop,
    window_state_flag,
)
from sensorgrid.models.inputs import OUTDOOR_CO2, PLAUSIBLE
from sensorgrid.models.ridge import Design, RoomModel
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.entities import attach_room, expand_site_rows_to_rooms
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.operators.pieces import PARTITION_COLUMN, apply_partitioned
from sensorgrid.operators.resample import resample
from sensorgrid.periods import TRAINING, Period
from sensorgrid.runtime import run_concurrently, materialize, resolve_output_folder
from sensorgrid.sources.catalog import (
    CLIMATE,
    COUNTERS,
    RADIATORS,
    VENTILATION,
    WEATHER,
    WINDOWS,
    Source,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table
from sensorgrid.sources.stored_table import StoredTable


class QuantitySpec(NamedTuple):
    """A quantity's valid range, smallest meaningful shift (`tolerance`) and change any device must detect (`swing`)."""

    name: str
    low: float
    high: float
    tolerance: float
    swing: float


_ROOM_TEMPERATURE = QuantitySpec(
    "room air", *PLAUSIBLE["temperatuur"], tolerance=0.5, swing=1.0
)
_HUMIDITY = QuantitySpec(
    "humidity", *PLAUSIBLE["relatieve_vochtigheid"], tolerance=3.0, swing=6.0
)
_CO2 = QuantitySpec("co2", *PLAUSIBLE["co2"], tolerance=50.0, swing=100.0)
_OUTDOOR_TEMPERATURE = QuantitySpec(
    "outside air", *PLAUSIBLE["air_temperature"], tolerance=1.0, swing=2.0
)
_OCCUPANCY = QuantitySpec(
    "people", *PLAUSIBLE["aantal_personen"], tolerance=2.0, swing=8.0
)
_TEMPERATURE_DROP = QuantitySpec(
    "temperature drop", *PLAUSIBLE["delta_t"], tolerance=1.0, swing=2.0
)
_WINDOW_OPEN = QuantitySpec(
    "open window", *PLAUSIBLE["raamopen"], tolerance=0.1, swing=0.5
)

# Occupancy is the source term in a room's CO2 mass balance: the rise around a bucket plus the excess lost to ventilation.
CO2_OCCUPANCY_DESIGN = Design(
    baseline="0D",
    inputs=(
        f"co2 - {OUTDOOR_CO2}",
        *(
            f"tanh(({rise}) / {scale})"
            for rise in ("co2 - co2_before", "co2_after - co2")
            for scale in (40, 200)
        ),
    ),
    bounds=PLAUSIBLE["aantal_personen"],
)

# Measures to check, by source. Measures of the same quantity should agree within a room.
MONITORED_MEASURES = {
    CLIMATE: {
        "temperatuur": _ROOM_TEMPERATURE,
        "relatieve_vochtigheid": _HUMIDITY,
        "co2": _CO2,
    },
    VENTILATION: {
        "afvoer_temp": _ROOM_TEMPERATURE,
        "rel_vochtigheid": _HUMIDITY,
        "co2": _CO2,
        "buiten_temp": _OUTDOOR_TEMPERATURE,
    },
    COUNTERS: {
        "temperatuur": _ROOM_TEMPERATURE,
        "vochtigheid": _HUMIDITY,
        "aantal_personen": _OCCUPANCY,
    },
    RADIATORS: {"delta_t": _TEMPERATURE_DROP},
    WINDOWS: {"raamopen": _WINDOW_OPEN},
    WEATHER: {"air_temperature": _OUTDOOR_TEMPERATURE},
}

# Classification requires six hours of comparisons and, for some faults, two hours in which the expected value changed.
MIN_BUCKETS = 36
MIN_CHANGING_BUCKETS = 12

IMPLAUSIBLE_RATIO_THRESHOLD = 0.05
MISWIRED_CORRELATION_THRESHOLD = 0.3
DRIFT_STDDEV_THRESHOLD = 3

# A flatline lasts at least two hours. The expected value counts as changed if its ranges in the first and last half
# hour are more than `swing` apart.
MIN_FLATLINE_BUCKETS = 12
_HALF_HOUR_BUCKETS = 3

_CHANNEL_KEYS = ["bron", "device_id", "room", "measure_name"]
_CHANNEL_MONTH_KEYS = [*_CHANNEL_KEYS, "month_start"]

# During the shuffle, ``measure`` is encoded as an index into this list.
_MEASURES = [
    (source, name) for source, names in MONITORED_MEASURES.items() for name in names
]
_QUANTITIES = [MONITORED_MEASURES[source][name] for source, name in _MEASURES]
_MAX_MEASURES_PER_SOURCE = max(map(len, MONITORED_MEASURES.values()))


def detect_sensor_faults(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    training: Period = TRAINING,
) -> DataFrame:
    """Classify faults per device, measure and month by comparing readings with an expected value.

    The expected value is the median of the room's sensors for the same quantity. With only two sensors it is the other
    sensor's value, so a fault shows on both. A room's only people counter is compared with occupancy estimated from CO2.
    Radiators and windows can legitimately differ within a room, so they are compared with their own redundant signals.
    Each device's baseline offset and standard deviation are learned from the training period and written to
    ``normal_behaviour`` under `output`, along with the ``people_from_co2`` model. ``fault`` is the first that applies:

    * 'implausible': more than 5% of the readings are outside the physical range;
    * 'frozen': the value is constant for two hours, starting at ``frozen_from``, or all month, while the expected value
      changes. Real CO2 is never constant for two hours, so it needs no comparison;
    * 'miswired': the value changes but correlates poorly with the expected value;
    * 'drifting': the offset differs from its baseline by more than both three standard deviations and the tolerance;
    * 'unchecked': there are under six hours of comparisons, or the value was constant while the room barely changed;
    * 'none': the checks ran and found no fault. ``drift`` is null if no baseline offset could be learned.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "sensor-faults")
    readings = union_by_name(
        run_concurrently(
            spark,
            (
                partial(_load_room_readings, data, source)
                for source in MONITORED_MEASURES
            ),
        )
    )
    buckets = _with_measure_metadata(
        apply_partitioned(
            readings,
            bucket_index("ts", MINUTES_PER_DAY),
            ["room"],
            _aggregate_device_buckets,
        )
    )
    model_table = StoredTable(spark, f"{folder}/people_from_co2")
    buckets = _with_estimated_occupancy(
        materialize(_with_expected_values(buckets)), training, model_table
    )
    monthly_stats = materialize(
        _aggregate_monthly_stats(buckets, training).join(
            _detect_flatlines(buckets), _CHANNEL_MONTH_KEYS, "left"
        )
    )
    baselines = write_table(
        _compute_channel_baselines(monthly_stats), f"{folder}/normal_behaviour"
    )

    drift = col("offset") - col("normal_offset")
    has_enough_data = col("n_compared") >= MIN_BUCKETS
    expected_varies = (
        has_enough_data
        & (col("expected_spread") > col("tolerance"))
        & (col("n_moving") >= MIN_CHANGING_BUCKETS)
    )
    fault = (
        when(
            col("n_implausible") > IMPLAUSIBLE_RATIO_THRESHOLD * col("n_readings"),
            "implausible",
        )
        .when(
            col("frozen_from").isNotNull() | (expected_varies & ~col("changes")),
            "frozen",
        )
        .when(
            expected_varies & (col("correlation") < MISWIRED_CORRELATION_THRESHOLD),
            "miswired",
        )
        .when(
            has_enough_data
            & (
                F.abs(drift)
                > greatest("tolerance", DRIFT_STDDEV_THRESHOLD * col("scatter"))
            ),
            "drifting",
        )
    )
    return monthly_stats.join(baselines, _CHANNEL_KEYS, "left").select(
        *_CHANNEL_KEYS,
        "month_start",
        "n_readings",
        "n_implausible",
        "n_compared",
        "correlation",
        drift.alias("drift"),
        "frozen_from",
        coalesce(
            fault, when(has_enough_data & col("changes"), "none").otherwise("unchecked")
        ).alias("fault"),
        fault.isNotNull().alias("is_faulty"),
    )


def _cross_check_expressions() -> dict[str, Column]:
    return {
        "delta_t": temperature_drop("aanvoer_temp", "retour_temp"),
        "raamopen": window_state_flag("raamstand"),
    }


def _lookup_by_measure(values: Iterable) -> Column:
    """Look up each row's ``measure`` index in `values`, which must be ordered like `_MEASURES`."""
    return get(lit(list(values)), "measure")


def _load_room_readings(data: SensorData, source: Source) -> DataFrame:
    """Load one row per reading and linked room.

    ``raw_<n>`` holds the measure at index ``first_measure`` + n, and ``witness_<n>`` its cross-check value, if any.
    """
    readings = data.table(source.name).withColumnsRenamed(
        {source.device: "device_id", "tijdstip": "ts"}
    )
    if source is WEATHER:
        linked = expand_site_rows_to_rooms(
            readings.withColumn("site", col("device_id")), data.site_rooms()
        )
    elif source is WINDOWS:
        linked = attach_room(readings, data.contact_links(readings))
    else:
        linked = attach_room(readings, data.bridge_links(source))
    names = list(MONITORED_MEASURES[source])
    cross_checks = _cross_check_expressions()
    return linked.select(
        lit(_MEASURES.index((source, names[0]))).alias("first_measure"),
        col("device_id").cast("string"),
        "room",
        "ts",
        *(to_finite_double(name).alias(f"raw_{n}") for n, name in enumerate(names)),
        *(
            cross_checks[name].cast("double").alias(f"witness_{n}")
            for n, name in enumerate(names)
            if name in cross_checks
        ),
    )


def _aggregate_device_buckets(readings: DataFrame) -> DataFrame:
    """Average plausible readings (``value``) and their cross-checks (``witness``) per device, room, measure and bucket."""
    positions = range(_MAX_MEASURES_PER_SOURCE)
    position = col("place")
    raw = col("raw")
    exploded = readings.select(
        "*", posexplode(array(*(f"raw_{n}" for n in positions))).alias("place", "raw")
    )
    exploded = exploded.filter(raw.isNotNull()).withColumn(
        "measure", col("first_measure") + position
    )
    cross_checks = (
        when(position == n, col(f"witness_{n}"))
        for n in positions
        if f"witness_{n}" in readings.columns
    )
    low = _lookup_by_measure(spec.low for spec in _QUANTITIES)
    high = _lookup_by_measure(spec.high for spec in _QUANTITIES)
    is_plausible = raw.between(low, high)
    aggregations = {
        "n_readings": count("*"),
        "n_implausible": count_if(~is_plausible),
        "value": avg(when(is_plausible, raw)),
        "lowest": F.min(when(is_plausible, raw)),
        "highest": F.max(when(is_plausible, raw)),
        "witness": avg(when(is_plausible, coalesce(*cross_checks))),
    }
    buckets = resample(
        exploded, aggregations, [PARTITION_COLUMN, "device_id", "room", "measure"]
    )
    constant_value = when(col("lowest") == col("highest"), col("lowest"))
    return buckets.withColumn("still_at", constant_value).drop("lowest", "highest")


def _with_measure_metadata(buckets: DataFrame) -> DataFrame:
    """Decode ``measure`` into metadata columns. Cross-checked measures get a null ``quantity``, so they have no peers."""
    cross_checks = _cross_check_expressions()
    quantity_names = (
        None if name in cross_checks else MONITORED_MEASURES[source][name].name
        for source, name in _MEASURES
    )
    metadata_columns = {
        "bron": _lookup_by_measure(source.name for source, _ in _MEASURES),
        "measure_name": _lookup_by_measure(name for _, name in _MEASURES),
        "quantity": _lookup_by_measure(quantity_names),
        "tolerance": _lookup_by_measure(spec.tolerance for spec in _QUANTITIES),
        "swing": _lookup_by_measure(spec.swing for spec in _QUANTITIES),
    }
    return buckets.withColumns(metadata_columns).drop("measure")


def _with_expected_values(buckets: DataFrame) -> DataFrame:
    """Add each device's ``expected`` value. Window partitions are small: one bucket of the few sensors in one room."""
    peer_window = Window.partitionBy("ts", "room", "quantity", PARTITION_COLUMN)
    peer_value = when(col("quantity").isNotNull(), col("value"))
    peer_stats = buckets.withColumns(
        {
            "median": F.median(peer_value).over(peer_window),
            "votes": count(peer_value).over(peer_window),
        }
    )
    median = col("median")
    n_sensors = col("votes")
    consensus = when(n_sensors > 2, median).when(
        n_sensors == 2, 2 * median - col("value")
    )
    expected = when(col("value").isNotNull(), coalesce("witness", consensus))
    return peer_stats.withColumn("expected", expected).drop(
        "median", "votes", "witness", PARTITION_COLUMN
    )


def _with_estimated_occupancy(
    buckets: DataFrame, training: Period, model: StoredTable
) -> DataFrame:
    """Fill ``expected`` with occupancy estimated from CO2 for people counters that have no peers.

    All rooms share one model, because a per-room model would fit a faulty counter and mask the fault.
    """
    is_counter = col("quantity").eqNullSafe(_OCCUPANCY.name) & col("value").isNotNull()
    room_co2 = (
        buckets.filter(col("quantity") == _CO2.name)
        .groupBy("room", "ts")
        .agg(F.median("value").alias("co2"))
    )
    co2_features = with_neighbours(
        room_co2,
        {"co2_before": Frame.at("co2", -1), "co2_after": Frame.at("co2", 1)},
        ["room"],
    )
    samples = materialize(
        buckets.filter(is_counter)
        .join(co2_features, ["room", "ts"], "left")
        .withColumns(
            {
                "own_room": col("room"),
                "room": lit("all"),
                "horizon": lit(0),
                "actual": col("value"),
            }
        )
    )
    RoomModel.fit(
        samples.filter(training.contains()).dropna(subset="co2"),
        CO2_OCCUPANCY_DESIGN,
        model,
    )
    fitted = RoomModel.load(CO2_OCCUPANCY_DESIGN, model)
    if fitted.weights.is_empty:
        return buckets
    expected = coalesce("expected", when(col("co2").isNotNull(), col("predicted")))
    counters = fitted.predict(samples).withColumns(
        {"room": col("own_room"), "expected": expected}
    )
    return buckets.filter(~is_counter).unionByName(counters.select(*buckets.columns))


def _detect_flatlines(buckets: DataFrame) -> DataFrame:
    """Return ``frozen_from`` per channel and month: the start of the first unexpected two-hour flatline.

    A flatline is attributed to the month in which it ends. Only constant buckets (non-null ``still_at``) count.
    """
    start_offset = 1 - MIN_FLATLINE_BUCKETS
    frames = {
        "n_seen": count("still_at"),
        "run_low": F.min("still_at"),
        "run_high": F.max("still_at"),
    }
    frames = {
        name: Frame(aggregate, start_offset, 0) for name, aggregate in frames.items()
    }
    for name, start in (("early", start_offset), ("late", 1 - _HALF_HOUR_BUCKETS)):
        frames[f"{name}_low"] = Frame(
            F.min("expected"), start, start + _HALF_HOUR_BUCKETS - 1
        )
        frames[f"{name}_high"] = Frame(
            F.max("expected"), start, start + _HALF_HOUR_BUCKETS - 1
        )
    expected_change = greatest(
        col("late_low") - col("early_high"), col("early_low") - col("late_high")
    )
    should_change = (expected_change > col("swing")) | (col("quantity") == _CO2.name)
    is_constant = (col("n_seen") == MIN_FLATLINE_BUCKETS) & (
        col("run_low") == col("run_high")
    )
    flatline_ends = with_neighbours(
        buckets.dropna(subset="still_at"), frames, _CHANNEL_KEYS
    ).filter(is_constant & should_change)
    frozen_from = F.min("ts") + minutes(start_offset * BUCKET_MINUTES)
    return flatline_ends.groupBy(
        *_CHANNEL_KEYS, month_start("ts").alias("month_start")
    ).agg(frozen_from.alias("frozen_from"))


def _aggregate_monthly_stats(buckets: DataFrame, training: Period) -> DataFrame:
    value = when(col("expected").isNotNull(), col("value"))
    offset = value - col("expected")
    training_offset = when(training.contains(), offset)
    return buckets.groupBy(
        *_CHANNEL_KEYS, "tolerance", month_start("ts").alias("month_start")
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_implausible").alias("n_implausible"),
        count(offset).alias("n_compared"),
        avg(offset).alias("offset"),
        varies(value).alias("changes"),
        stddev_pop("expected").alias("expected_spread"),
        # Effective number of buckets contributing to the variance, which is about 1 for a single spike.
        (count(offset) / (kurtosis("expected") + 3)).alias("n_moving"),
        correlation(value, "expected").alias("correlation"),
        count(training_offset).alias("n_learned"),
        F.sum(training_offset).alias("learned_sum"),
        F.sum(training_offset * training_offset).alias("learned_squares"),
    )


def _compute_channel_baselines(monthly_stats: DataFrame) -> DataFrame:
    mean, mean_square = (
        try_divide(F.sum(name), F.sum("n_learned"))
        for name in ("learned_sum", "learned_squares")
    )
    baselines = monthly_stats.groupBy(*_CHANNEL_KEYS).agg(
        F.sum("n_learned").alias("n_buckets"),
        mean.alias("normal_offset"),
        sqrt(greatest(mean_square - mean * mean, lit(0.0))).alias("scatter"),
    )
    return baselines.filter(col("n_buckets") >= MIN_BUCKETS)
