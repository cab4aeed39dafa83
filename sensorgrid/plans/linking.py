"""Reports on how devices and raw names resolve to rooms, and on source coverage per room."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from sensorgrid.functions import values
from sensorgrid.functions.time import timestamp_ntz_literal
from sensorgrid.operators import entities
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.fuzzy import match_fuzzy
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import checkpoint
from sensorgrid.sources.catalog import (
    BRIDGED_SOURCES,
    CLIMATE,
    ROOM_SOURCES,
    SENSOR_BRIDGE,
    SOURCES,
    WEATHER,
    WINDOWS,
    Source,
)
from sensorgrid.sources.sensor_data import SensorData, Tables

DEVICE_KEYS = ["bron", "device_id"]


def summarise_device_activity(
    data: SensorData, sources: Sequence[Source], keep_unnamed: bool = False
) -> DataFrame:
    """Return one row per reporting device, with its ``n_readings``, ``first_ts`` and ``last_ts``.

    Reports join this small aggregate to rooms instead of joining the raw readings. With `keep_unnamed`,
    readings with a null device id are also included, as one row per source.
    """
    readings = data.all_readings(sources).filter(
        col("device_id").isNotNull() | lit(keep_unnamed)
    )
    return readings.groupBy(*DEVICE_KEYS).agg(
        count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def device_rooms(data: SensorData, devices: DataFrame) -> DataFrame:
    """Join `devices` on ``bron`` and ``device_id`` to every ``site`` and ``room`` that their readings belong to."""
    contact_links = data.contact_rooms(
        devices.filter(col("bron") == WINDOWS.name)
    ).filter("is_close")
    links = union_by_name(
        [
            _match_bridges_to_rooms(data).filter(
                col("bron").isin([source.name for source in BRIDGED_SOURCES])
            ),
            contact_links,
            data.rooms.withColumns(
                {"bron": lit(WEATHER.name), "device_id": col("site")}
            ),
        ]
    )
    return devices.join(
        links.select(*DEVICE_KEYS, "site", "room").distinct(), DEVICE_KEYS
    )


def summarise_room_activity(linked_devices: DataFrame) -> DataFrame:
    """Aggregate the activity of linked devices per room and source, with the device count in ``n_devices``."""
    return linked_devices.groupBy("site", "room", "bron").agg(
        count("*").alias("n_devices"),
        F.sum("n_readings").alias("n_readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _summarise_all_sources(data: SensorData) -> DataFrame:
    return summarise_room_activity(
        device_rooms(data, checkpoint(summarise_device_activity(data, SOURCES)))
    )


def _match_bridges_to_rooms(data: SensorData) -> DataFrame:
    return entities.match_by_containment(data.bridges(), "lokaal_naam", data.rooms)


def _load_climate_bridge(data: SensorData) -> DataFrame:
    return data.bridge(SENSOR_BRIDGE).filter(col("bron") == CLIMATE.name)


def resolve_device_rooms(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every link from a bridged device to a listed room, with a summary of its raw names and its reading count."""
    data = SensorData.open(spark, tables)
    links = (
        _match_bridges_to_rooms(data)
        .groupBy(*DEVICE_KEYS, "room", "site")
        .agg(
            count_distinct("lokaal_naam").alias("n_names"),
            F.min("lokaal_naam").alias("first_name"),
        )
    )
    reading_counts = summarise_device_activity(data, BRIDGED_SOURCES).select(
        *DEVICE_KEYS, "n_readings"
    )
    return links.join(reading_counts, DEVICE_KEYS, "left").fillna({"n_readings": 0})


def match_rooms_by_rank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pair each site's sorted raw names with its sorted rooms, to show where positional matching fails.

    Groups whose name and room counts differ are not paired. ``is_contained`` is false for a name paired with the wrong room.
    """
    data = SensorData.open(spark, tables)
    pairs = entities.match_by_rank(
        _match_bridges_to_rooms(data),
        "lokaal_naam",
        data.rooms,
        ["site", "bron"],
        strict=False,
    )
    return pairs.withColumn(
        "is_contained",
        values.normalize_id("lokaal_naam").contains(values.normalize_id("room")),
    )


def match_window_ids_fuzzy(
    spark: SparkSession, tables: Tables, *, cutoff: float = entities.SIMILARITY_CUTOFF
) -> DataFrame:
    """Fuzzy-match each window-contact id to the most similar listed room. Unmatched ids resolve to themselves."""
    data = SensorData.open(spark, tables)
    grouped_contacts = summarise_device_activity(data, [WINDOWS]).groupBy(
        values.normalize_id("device_id").alias("raam_id")
    )
    contact_ids = checkpoint(
        grouped_contacts.agg(F.sum("n_readings").alias("n_readings"))
    )
    return contact_ids.join(
        match_fuzzy(contact_ids, "raam_id", data.rooms, cutoff), "raam_id", "left"
    ).select(
        "raam_id",
        coalesce("room", "raam_id").alias("resolved_name"),
        "score",
        col("room").isNotNull().alias("is_matched"),
        "n_readings",
    )


def filter_rooms_exact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the raw climate readings of sensors whose bridge name exactly matches a listed room."""
    data = SensorData.open(spark, tables)
    exact_matches = entities.filter_rooms_exact(
        _load_climate_bridge(data), "lokaal_naam", data.rooms
    )
    links = Lookup.of(
        exact_matches.selectExpr(
            "device_id AS sensor_id", "lokaal_naam AS room"
        ).distinct()
    )
    return entities.attach_room(data.table(CLIMATE.name), links, "sensor_id").select(
        "id",
        "room",
        "sensor_id",
        "tijdstip",
        *(values.finite_or_null(name).alias(name) for name in CLIMATE.measures)
    )


def strip_device_suffix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Look up each climate sensor's rooms by its id without the suffix, and flag sensors that match only that way."""
    data = SensorData.open(spark, tables)
    matches = entities.match_by_containment(
        _load_climate_bridge(data), "lokaal_naam", data.rooms
    )
    rooms_by_device = matches.groupBy("device_id").agg(
        array_join(array_sort(collect_set("room")), ",").alias("room_list")
    )
    sensors = summarise_device_activity(data, [CLIMATE]).withColumn(
        "base_id", values.strip_device_suffix("device_id")
    )
    return (
        sensors.join(
            rooms_by_device.withColumnRenamed("room_list", "own_rooms"),
            "device_id",
            "left",
        )
        .join(
            rooms_by_device.withColumnRenamed("device_id", "base_id"), "base_id", "left"
        )
        .select(
            col("device_id").alias("sensor_id"),
            "base_id",
            "room_list",
            (col("room_list").isNotNull() & col("own_rooms").isNull()).alias(
                "is_recovered"
            ),
            "n_readings",
            "first_ts",
            "last_ts",
        )
    )


def unlinked_devices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the reporting devices that match no listed room, with the reason. Their readings are dropped during cleaning."""
    data = SensorData.open(spark, tables)
    devices = checkpoint(summarise_device_activity(data, ROOM_SOURCES))
    is_contact = col("bron") == WINDOWS.name

    registered_devices = (
        data.bridges()
        .select(*DEVICE_KEYS, lit("room_not_listed").alias("reason"))
        .distinct()
    )
    unmatched_bridged = (
        devices.filter(~is_contact)
        .join(_match_bridges_to_rooms(data), DEVICE_KEYS, "left_anti")
        .join(registered_devices, DEVICE_KEYS, "left")
        .fillna({"reason": "not_in_bridge"})
    )
    unmatched_contacts = (
        devices.filter(is_contact)
        .join(
            data.contact_rooms(devices.filter(is_contact).select("device_id")),
            "device_id",
            "left",
        )
        .filter(~col("is_close").eqNullSafe(True))
        .withColumn(
            "reason",
            when(col("room").isNull(), "no_room_in_id").otherwise("below_cutoff"),
        )
    )
    return union_by_name([unmatched_bridged, unmatched_contacts]).select(
        *DEVICE_KEYS, "reason", "n_readings", "first_ts", "last_ts"
    )


def source_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether and when each of the six sources has readings for each listed room, in room-list order."""
    data = SensorData.open(spark, tables)
    expected_pairs = data.rooms.withColumn(
        "bron", explode(lit([source.name for source in SOURCES]))
    )
    coverage = expected_pairs.join(
        _summarise_all_sources(data), ["site", "room", "bron"], "left"
    ).select(
        "room",
        "bron",
        "room_order",
        col("n_readings").isNotNull().alias("has_source"),
        "n_devices",
        "n_readings",
        "first_ts",
        "last_ts",
    )
    return coverage.fillna({"n_devices": 0, "n_readings": 0}).orderBy(
        "room_order", "room", "bron"
    )


def common_windows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the raw time range common to all rooms of a site, per source and overall ('all'), and the rooms that bound it."""
    first_ts_desc_key = timestamp_ntz_literal("1970-01-01") - col("first_ts")
    return (
        _summarise_all_sources(SensorData.open(spark, tables))
        .withColumn("bron", explode(array("bron", lit("all"))))
        .groupBy("site", "bron")
        .agg(
            count("*").alias("n_series"),
            F.max("first_ts").alias("start_ts"),
            F.min("last_ts").alias("end_ts"),
            min_by("room", struct(first_ts_desc_key, "room")).alias("start_room"),
            min_by("room", struct("last_ts", "room")).alias("end_room"),
        )
        .withColumn("is_empty", col("start_ts") > col("end_ts"))
    )
