"""Read the raw tables and map their rows to rooms."""

import os
import threading
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from sensorgrid.functions.time import timestamp_ntz_literal
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.entities import (
    SIMILARITY_CUTOFF,
    attach_room,
    match_by_containment,
    match_longest_room,
    expand_site_rows_to_rooms,
)
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.resample import resample_mean
from sensorgrid.operators.series import ROOM, select_features, set_event_time
from sensorgrid.periods import Period, is_in_periods
from sensorgrid.runtime import run_concurrently
from sensorgrid.sources.catalog import (
    LESSONS,
    RADIATOR_BRIDGE,
    RADIATORS,
    ROOM_LIST,
    SENSOR_BRIDGE,
    SOURCES,
    TABLE_SCHEMAS,
    WEATHER,
    WINDOWS,
    Source,
    to_ddl,
)


class SensorData:
    """Reader for the raw tables at ``<folder>/<table>.parquet``. DataFrames passed by table name take precedence."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        selected_rooms: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._frames = dict(frames or {})
        self._chosen_rooms = selected_rooms
        self._bridge_links: dict[str, Lookup] = {}
        self._bridge_locks = {
            SENSOR_BRIDGE: threading.Lock(),
            RADIATOR_BRIDGE: threading.Lock(),
        }

    @classmethod
    def open(
        cls, spark: SparkSession, tables: "Tables", rooms: Sequence[str] | None = None
    ) -> "SensorData":
        """Return a `SensorData` for any `Tables` input, optionally restricted to a subset of the room list."""
        if isinstance(tables, SensorData):
            data = tables
        else:
            data = (
                cls(spark, frames=tables)
                if isinstance(tables, Mapping)
                else cls(spark, os.fspath(tables))
            )
        return data if rooms is None else data.for_rooms(rooms)

    def for_rooms(self, rooms: Sequence[str]) -> "SensorData":
        """Return a copy that maps readings only to the given rooms. Raise ValueError for an unknown room."""
        filtered_data = SensorData(self.spark, self._folder, self._frames, list(rooms))
        known_rooms = filtered_data.rooms.select(collect_set("room")).first()[0]
        if unknown_rooms := sorted(set(rooms) - set(known_rooms)):
            raise ValueError(f"Not on the room list: {', '.join(unknown_rooms)}")
        return filtered_data

    def with_tables(self, frames: Mapping[str, DataFrame]) -> "SensorData":
        """Return a copy with the given tables overridden."""
        return SensorData(
            self.spark, self._folder, self._frames | dict(frames), self._chosen_rooms
        )

    def before(self, cutoff: date) -> "SensorData":
        """Return a copy that contains only the readings before `cutoff`, in local wall-clock time."""
        is_before_cutoff = col("tijdstip") < timestamp_ntz_literal(cutoff)
        return self.with_tables(
            {
                source.name: self.table(source.name).filter(is_before_cutoff)
                for source in SOURCES
            }
        )

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        if self._folder is None:
            raise FileNotFoundError(
                f"No folder was given in which to find the table {name}"
            )
        return f"{self._folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, resolving columns by name."""
        schema = TABLE_SCHEMAS[name]
        if name not in self._frames:
            return self.spark.read.schema(to_ddl(schema)).parquet(self.path(name))
        df = self._frames[name]
        available_cols = (column for column in schema if column in df.columns)
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {schema[column]}) AS `{column}`"
                for column in available_cols
            )
        )

    @property
    def rooms(self) -> DataFrame:
        """The selected rooms from the room list, with columns ``room``, ``site`` and ``room_order``."""
        return self._only_chosen(self._all_rooms())

    def site_rooms(self) -> Lookup:
        """Return a lookup of ``site`` and ``room`` for the selected rooms."""
        return Lookup.of(self.rooms.select("site", "room"))

    def _all_rooms(self) -> DataFrame:
        return self.table(ROOM_LIST).withColumnRenamed("naam", "room")

    def _only_chosen(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._chosen_rooms is None
            else df.filter(col("room").isin(self._chosen_rooms))
        )

    def bridge(self, name: str) -> DataFrame:
        """Read the sensor or radiator bridge table as ``bron``, ``lokaal_naam`` and a string ``device_id``."""
        df = self.table(name)
        if name == RADIATOR_BRIDGE:
            df = df.withColumns(
                {
                    "bron": lit(RADIATORS.name),
                    "device_id": col("radiator_id").cast("string"),
                }
            )
        return df.select("bron", "lokaal_naam", "device_id")

    def bridges(self) -> DataFrame:
        """Return the union of both bridge tables."""
        return self.bridge(SENSOR_BRIDGE).unionByName(self.bridge(RADIATOR_BRIDGE))

    def bridge_links(self, source: Source) -> Lookup:
        """Return a lookup from ``device_id`` to each ``site`` and ``room`` contained in its bridge ``lokaal_naam``."""
        bridge_name = _get_bridge_name(source)
        with self._bridge_locks[bridge_name]:
            if bridge_name not in self._bridge_links:
                matches_df = match_by_containment(
                    self.bridge(bridge_name), "lokaal_naam", self.rooms
                )
                self._bridge_links[bridge_name] = Lookup.of(
                    matches_df.select("bron", "device_id", "site", "room").distinct()
                )
        return self._bridge_links[bridge_name].narrowed(
            lambda links_df: _filter_bridge_by_source(links_df, source)
        )

    def bridged_devices(self, source: Source) -> DataFrame:
        """Return the distinct ``device_id`` values that the bridge table maps to any listed room, selected or not."""
        bridge_df = _filter_bridge_by_source(
            self.bridge(_get_bridge_name(source)), source
        )
        return (
            match_by_containment(bridge_df, "lokaal_naam", self._all_rooms())
            .select("device_id")
            .distinct()
        )

    def contact_rooms(self, contacts_df: DataFrame) -> DataFrame:
        """Return the rows whose ``device_id`` contains a room name, adding ``site``, ``room`` and ``is_close``.

        ``is_close`` is true if the match meets the similarity threshold.
        """
        matches_df = self._only_chosen(
            match_longest_room(
                contacts_df, "device_id", self._all_rooms().drop("room_order")
            )
        )
        return matches_df.withColumn(
            "is_close", col("similarity") >= SIMILARITY_CUTOFF
        ).drop("similarity")

    def contact_links(self, readings_df: DataFrame) -> Lookup:
        """Return a lookup like `bridge_links` for the window contact sensors that occur in `readings_df`."""
        return Lookup.of(
            self.link_devices(WINDOWS, readings_df.select("device_id").distinct())
        )

    def link_devices(self, source: Source, devices_df: DataFrame) -> DataFrame:
        """Join a DataFrame with one row per ``device_id`` to every ``site`` and ``room`` that the device serves."""
        if source is WINDOWS:
            linked_df = self.contact_rooms(devices_df).filter("is_close")
        elif source is WEATHER:
            linked_df = devices_df.join(self.rooms, col("device_id") == col("site"))
        else:
            joined_df = devices_df.join(
                _filter_bridge_by_source(self.bridge(_get_bridge_name(source)), source),
                "device_id",
            )
            linked_df = (
                match_by_containment(joined_df, "lokaal_naam", self.rooms)
                .drop("lokaal_naam")
                .distinct()
            )
        return linked_df.select(*devices_df.columns, "site", "room")

    def readings(
        self,
        source: Source,
        measures: Sequence[str] = (),
        raw_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``id``, ``device_id``, ``ts`` and the measures as finite doubles, from `raw_df` or the raw table."""
        source.check_measures(measures)
        raw_df = self.table(source.name) if raw_df is None else raw_df
        events_df = set_event_time(raw_df).withColumnRenamed(source.device, "device_id")
        return select_features(
            events_df,
            measures,
            [key for key in ("id", "device_id") if key in events_df.columns],
        )

    def all_readings(self, sources: Sequence[Source] = SOURCES) -> DataFrame:
        """Union the readings of several sources as ``bron``, a string ``device_id``, ``ts`` and ``msg_timestamp``."""
        return union_by_name(
            self.table(source.name).selectExpr(
                f"'{source.name}' AS bron",
                f"STRING({source.device}) AS device_id",
                "tijdstip AS ts",
                "msg_timestamp",
            )
            for source in sources
        )

    def weather(
        self, measures: Sequence[str], raw_df: DataFrame | None = None
    ) -> DataFrame:
        """Return ``id``, ``site``, ``ts`` and the measures for weather readings with a non-null site."""
        return (
            self.readings(WEATHER, measures, raw_df)
            .withColumnRenamed("device_id", "site")
            .filter("site IS NOT NULL")
        )

    def room_readings(
        self,
        source: Source,
        measures: Sequence[str] = (),
        raw_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``device_id``, ``site``, ``room``, ``ts`` and the measures, one row per reading and matched room."""
        readings_df = self.readings(source, measures, raw_df).drop("id")
        return attach_room(
            readings_df,
            (
                self.contact_links(readings_df)
                if source is WINDOWS
                else self.bridge_links(source)
            ),
        )

    def stacked_readings(self, measures: Mapping[Source, Sequence[str]]) -> DataFrame:
        """Union several sources as ``site``, ``room``, ``ts`` and their measures. Each row comes from one source.

        Measures with the same name share a column. Weather is averaged per time bucket and then replicated to
        every room at its site.
        """

        def read_source(source: Source, measure_names: Sequence[str]) -> DataFrame:
            if source is WEATHER:
                return expand_site_rows_to_rooms(
                    resample_mean(self.weather(measure_names), measure_names, ["site"]),
                    self.site_rooms(),
                )
            return self.room_readings(source, measure_names).drop("device_id")

        return union_by_name(
            run_concurrently(
                self.spark, (partial(read_source, *item) for item in measures.items())
            )
        )

    def room_buckets(
        self,
        measures: Mapping[Source, Sequence[str]],
        periods: Sequence[Period] | None = None,
        keys: Sequence[str] = ROOM,
    ) -> DataFrame:
        """Return the unweighted mean of each measure for every room and time bucket with a reading from any source."""
        readings_df = self.stacked_readings(measures)
        if periods is not None:
            readings_df = readings_df.filter(is_in_periods(periods))
        return resample_mean(
            readings_df, [name for names in measures.values() for name in names], keys
        )

    def lessons(self) -> DataFrame:
        """Return distinct ``room``, ``lesson_start`` and ``lesson_end`` for every room named in a timetable row.

        Lessons without a positive duration are dropped.
        """
        timetable_df = self.table(LESSONS).filter(
            col("lesson_end") > col("lesson_start")
        )
        matches_df = match_by_containment(
            timetable_df.select("lokaal_naam").distinct(), "lokaal_naam", self.rooms
        )
        joined_df = Lookup.of(matches_df.select("lokaal_naam", "room")).attach(
            timetable_df, ["lokaal_naam"]
        )
        return joined_df.select("room", "lesson_start", "lesson_end").distinct()


def _get_bridge_name(source: Source) -> str:
    return RADIATOR_BRIDGE if source is RADIATORS else SENSOR_BRIDGE


def _filter_bridge_by_source(bridge_df: DataFrame, source: Source) -> DataFrame:
    """Filter a bridge table to one source and cast ``device_id`` to the type used in that source's readings."""
    filtered_df = bridge_df.filter(col("bron") == source.name).drop("bron")
    return filtered_df.withColumn(
        "device_id", col("device_id").try_cast(source.device_type)
    )


# Input accepted by every job: a directory of Parquet tables, DataFrames keyed by table name, or a `SensorData`.
Tables = str | os.PathLike | Mapping[str, DataFrame] | SensorData
