"""Clean each raw source into gap-free 10-minute series.

Room-level readings are matched to rooms, cropped to the period that all rooms of a site cover, aggregated per
timestamp, resampled, trimmed to the first full bucket, densified, and imputed. Weather has one series per
site and goes straight to resampling.

With `over_time`, gaps are instead imputed by Kalman smoothing over earlier and later observations. Each feature then
has a ``<feature>_variance`` column, and ``n_filled`` counts the imputed values in each row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regexp_replace

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    bucket_index,
    whole_minutes_between,
)
from sensorgrid.functions.values import floor_div
from sensorgrid.operators.chained import fit_chained_imputer
from sensorgrid.operators.entities import (
    SIMILARITY_CUTOFF,
    attach_room,
    mark_covered_rooms,
    match_by_containment,
)
from sensorgrid.operators.fuzzy import match_fuzzy
from sensorgrid.operators.impute import Imputer, fit_mean, fit_mode
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.pieces import PARTITION_COLUMN, RowCounts, apply_partitioned
from sensorgrid.operators.resample import aggregate_by_timestamp, densify, resample
from sensorgrid.operators.series import (
    compute_aligned_extents,
    is_in_span,
    intersect_spans,
    narrow_to_common_window,
    prefix_columns,
    compute_series_extents,
)
from sensorgrid.operators.smoothing import impute_over_time
from sensorgrid.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)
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

Names = Sequence[str] | None

# Flags are aggregated with max instead of mean, so a bucket shows whether it rained, or a window was open, at any time.
FLAG_COLUMNS = ("precipitation", "raamopen")


@dataclass(frozen=True)
class Recipe:
    """Cleaning configuration for a source: the measures to use as features and the imputation strategy."""

    source: Source
    measures: Sequence[str]
    imputer: Literal["chained", "mean", "mode"]

    def __post_init__(self) -> None:
        self.source.check_measures(self.measures)
        if not self.measures or len(set(self.measures)) < len(self.measures):
            raise ValueError(
                f"Choose at least one measure of {self.source.name}, and each only once"
            )

    @property
    def features(self) -> list[str]:
        """The output column names."""
        return [f"{self.source.name}_{name}" for name in self.measures]

    @property
    def key(self) -> str:
        """The column that identifies a series."""
        return "site" if self.source is WEATHER else "room"

    def choosing(self, measures: Names) -> "Recipe":
        """Return a copy with the given measures, or this recipe if `measures` is None."""
        return self if measures is None else replace(self, measures=tuple(measures))


# The default features, in the column order of the feature table.
RECIPES = {
    recipe.source: recipe
    for recipe in (
        Recipe(
            WEATHER,
            (
                "air_temperature",
                "housing_temperature",
                "global_radiation",
                "brightness_east",
                "precipitation",
            ),
            "chained",
        ),
        Recipe(RADIATORS, ("delta_t",), "chained"),
        Recipe(VENTILATION, ("aanvoersnelheid", "afvoersnelheid"), "chained"),
        Recipe(CLIMATE, ("temperatuur", "relatieve_vochtigheid", "co2"), "chained"),
        Recipe(COUNTERS, ("aantal_personen",), "mean"),
        Recipe(WINDOWS, ("raamopen",), "mode"),
    )
}


@dataclass(frozen=True)
class BucketedSource:
    """A resampled source that has not been densified yet.

    `buckets` holds only the buckets with readings, and `spans` holds the start and end of each series. Keeping
    them separate lets a job densify only the part of the grid that it needs.
    """

    recipe: Recipe
    buckets: DataFrame
    spans: Lookup

    def observed(self) -> DataFrame:
        """Return the buckets within their series' span, with the span columns attached."""
        return self.spans.attach(self.buckets, [self.recipe.key]).filter(is_in_span())

    def fit_fill(self, fit_filter: Column | None = None) -> Imputer:
        """Fit an imputer on each series' full history, or on the buckets that match `fit_filter`."""
        observed_df = self.observed()
        keys = [self.recipe.key]
        features = self.recipe.features
        # A single feature has no predictors, so chained imputation reduces to mean imputation.
        if self.recipe.imputer == "chained" and len(features) > 1:
            series_length = (
                floor_div(whole_minutes_between("first_ts", "last_ts"), BUCKET_MINUTES)
                + 1
            )
            return fit_chained_imputer(
                observed_df, features, keys, fit_filter, series_length=series_length
            )
        fit = fit_mode if self.recipe.imputer == "mode" else fit_mean
        return fit(observed_df, features, keys, fit_filter)

    def series(self, over_time: bool = False) -> DataFrame:
        """Return the densified and imputed series."""
        if over_time:
            return impute_over_time(
                self.observed(),
                self.recipe.features,
                [self.recipe.key],
                self.spans.rows,
            )
        return densify(
            self.buckets,
            [self.recipe.key],
            spans=self.spans.rows,
            fill=self.fit_fill().apply,
        )

    def coverage(self, data: SensorData) -> DataFrame:
        """Return, for each site, the first and last bucket covered by all of its series."""
        spans = self.spans.rows
        return (
            spans
            if self.recipe.key == "site"
            else intersect_spans(spans.join(data.rooms, "room"), ["site"])
        )

    def uncovered_rooms(self, rooms: DataFrame) -> DataFrame:
        """Return the rooms that have no series, in room-list order."""
        uncovered = mark_covered_rooms(rooms, self.spans.rows).filter(
            ~col("has_source")
        )
        return uncovered.select(*rooms.columns).orderBy("room_order", "room")


def resample_source(
    data: SensorData,
    recipe: Recipe,
    df: DataFrame | None = None,
    guesses: DataFrame | None = None,
) -> BucketedSource:
    """Resample a source's table, or its subset `df`, to buckets. All later steps work on that smaller result.

    `guesses` maps extra devices to rooms (``device_id``, ``site``, ``room``). They do not affect the common window.
    """
    aggregations = {
        name: F.max(name) if name in FLAG_COLUMNS else avg(name)
        for name in recipe.measures
    }
    keys = group_keys = [recipe.key]
    if recipe.source is WEATHER:
        df = data.weather(recipe.measures, df)
    else:
        # A first pass over two columns computes each device's extent, which determines each site's common window.
        readings = data.readings(recipe.source, recipe.measures, df).drop("id")
        # Max is associative, so a flag-only recipe can skip the per-timestamp aggregation.
        needs_pre_aggregation = not set(recipe.measures) <= set(FLAG_COLUMNS)
        needs_counts = needs_pre_aggregation and guesses is None
        day = bucket_index("ts", MINUTES_PER_DAY)
        extents = (
            _compute_extents_with_counts(readings, day)
            if needs_counts
            else compute_series_extents(readings, ["device_id"])
        )
        devices = narrow_to_common_window(data.link_devices(recipe.source, extents))
        if guesses is not None:
            devices = devices.unionByName(
                guesses.join(intersect_spans(devices, ["site"]), "site")
            )
        device_lookup = Lookup.of(devices)
        df = attach_room(readings, device_lookup).filter(is_in_span())
        if needs_pre_aggregation:
            group_keys, max_row_counts = [PARTITION_COLUMN, *keys], (
                _estimate_max_row_counts(device_lookup.rows) if needs_counts else None
            )
            df = apply_partitioned(
                df,
                day,
                keys,
                lambda partitioned: aggregate_by_timestamp(
                    partitioned, aggregations, group_keys
                ),
                max_row_counts,
            )

    # A series' first aligned reading is also the first in its bucket, so the start can be computed after resampling.
    buckets = materialize(
        resample(df, aggregations | {"first_reading": F.min("ts")}, group_keys).drop(
            PARTITION_COLUMN
        )
    )
    spans = Lookup.of(
        compute_aligned_extents(buckets, keys, observed_at="first_reading")
    )
    features = prefix_columns(buckets, recipe.source.name, recipe.measures)
    return BucketedSource(
        recipe, features.select(recipe.key, "ts", *recipe.features), spans
    )


def _compute_extents_with_counts(readings: DataFrame, day: Column) -> DataFrame:
    """Return each device's extent, total reading count and maximum daily reading count."""
    daily_extents = compute_series_extents(
        readings.withColumn("day", day),
        ["device_id", "day"],
        [count("*").alias("n_readings")],
    )
    return daily_extents.groupBy("device_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
        F.max("n_readings").alias("n_busiest_day"),
    )


def _estimate_max_row_counts(devices: DataFrame) -> RowCounts:
    """Return upper bounds on the row counts of matched devices, assuming no cropping and that all peak on one day."""
    room_counts = devices.groupBy("room").agg(
        F.sum("n_readings").alias("total"), F.sum("n_busiest_day").alias("in_a_day")
    )
    return RowCounts(
        *room_counts.select(
            F.sum("total"), F.sum("in_a_day"), F.max("in_a_day")
        ).first()
    )


def clean_source(
    data: SensorData,
    recipe: Recipe,
    output: str | None = None,
    guesses: DataFrame | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return the gap-free series of one source.

    Writes a ``coverage`` report under `output` and, for a room-level source, an ``uncovered_rooms`` report.
    """
    folder = resolve_output_folder(data.spark, output, f"clean-{recipe.source.name}")
    bucketed = resample_source(data, recipe, guesses=guesses)
    actions = [
        lambda: bucketed.series(over_time),
        lambda: write_table(bucketed.coverage(data), f"{folder}/coverage"),
    ]
    if recipe.key == "room":
        actions.append(
            lambda: write_table(
                bucketed.uncovered_rooms(data.rooms), f"{folder}/uncovered_rooms"
            )
        )
    return run_concurrently(data.spark, actions)[0]


def clean_weather(
    spark: SparkSession,
    tables: Tables,
    *,
    measures: Names = None,
    output: str | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return each site's outdoor temperatures, sunshine and rain flag, with gaps imputed by chained regression."""
    data = SensorData.open(spark, tables)
    return clean_source(
        data, RECIPES[WEATHER].choosing(measures), output, over_time=over_time
    )


def clean_radiators(
    spark: SparkSession,
    tables: Tables,
    *,
    measures: Names = None,
    rooms: Names = None,
    output: str | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return each room's supply-minus-return temperature, a proxy for radiator output, with mean-imputed gaps."""
    data = SensorData.open(spark, tables, rooms)
    return clean_source(
        data, RECIPES[RADIATORS].choosing(measures), output, over_time=over_time
    )


def clean_ventilation(
    spark: SparkSession,
    tables: Tables,
    *,
    measures: Names = None,
    rooms: Names = None,
    output: str | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return supply and exhaust speeds for rooms with a ventilation unit, with gaps imputed by chained regression."""
    data = SensorData.open(spark, tables, rooms)
    return clean_source(
        data, RECIPES[VENTILATION].choosing(measures), output, over_time=over_time
    )


def clean_climate(
    spark: SparkSession,
    tables: Tables,
    *,
    measures: Names = None,
    rooms: Names = None,
    output: str | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return each room's temperature, humidity and CO2, with gaps imputed by chained regression."""
    data = SensorData.open(spark, tables, rooms)
    return clean_source(
        data, RECIPES[CLIMATE].choosing(measures), output, over_time=over_time
    )


def clean_occupancy(
    spark: SparkSession,
    tables: Tables,
    *,
    measures: Names = None,
    rooms: Names = None,
    output: str | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return each room's occupant count. Gaps are imputed with the room's mean, so counts may be fractional."""
    data = SensorData.open(spark, tables, rooms)
    return clean_source(
        data, RECIPES[COUNTERS].choosing(measures), output, over_time=over_time
    )


def clean_window_contacts(
    spark: SparkSession,
    tables: Tables,
    *,
    measures: Names = None,
    rooms: Names = None,
    output: str | None = None,
    over_time: bool = False,
) -> DataFrame:
    """Return whether any window was open, per room and bucket. Gaps are imputed with the room's mode."""
    data = SensorData.open(spark, tables, rooms)
    return clean_source(
        data, RECIPES[WINDOWS].choosing(measures), output, over_time=over_time
    )


def clean_window_contacts_fuzzy(
    spark: SparkSession,
    tables: Tables,
    *,
    cutoff: float = SIMILARITY_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Like `clean_window_contacts`, but fuzzy-match device ids that contain no room name to the most similar room.

    A match is rejected if two rooms tie, or if the id lacks the room's digits and so may refer to an unlisted room.
    Fuzzy-matched devices are cropped to the common window of the site's exactly matched devices, so they never remove
    rows. All matches are written to ``guesses`` under `output`, with an ``is_used`` flag.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "clean-ramen-fuzzy")
    device_ids = checkpoint(data.readings(WINDOWS).select("device_id").distinct())
    unmatched_ids = device_ids.join(
        match_by_containment(device_ids, "device_id", data.rooms),
        "device_id",
        "left_anti",
    )
    id_digits, room_digits = (
        regexp_replace(name, r"\D", "") for name in ("device_id", "room")
    )
    matches = match_fuzzy(
        unmatched_ids, "device_id", data.rooms, cutoff, mark_ties=True
    ).join(data.rooms, "room")
    flagged_matches = write_table(
        matches.withColumn(
            "is_used", ~col("is_tied") & id_digits.contains(room_digits)
        ),
        f"{folder}/guesses",
    )
    return clean_source(
        data,
        RECIPES[WINDOWS],
        folder,
        flagged_matches.filter("is_used").select("device_id", "site", "room"),
    )
