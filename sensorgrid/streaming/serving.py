"""Streaming jobs that serve up-to-date features and forecasts to a building controller."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    size,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    bucket_index,
    bucket_start,
    minutes,
    to_local_seconds,
)
from sensorgrid.models.co2 import OWN_HISTORY, with_co2_history
from sensorgrid.models.ridge import RoomModel
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.features import HORIZON_STEPS, with_targets
from sensorgrid.operators.impute import count_null_features
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.ordered import carry
from sensorgrid.operators.pieces import PARTITION_COLUMN, apply_partitioned
from sensorgrid.operators.resample import densify, resample
from sensorgrid.operators.runs import merge_runs
from sensorgrid.periods import TRAINING, Period
from sensorgrid.plans.bucket_store import (
    merge_partial_aggregates,
    to_partial_aggregates,
    mean_from_partial_aggregates,
)
from sensorgrid.plans.cleaning import FLAG_COLUMNS, RECIPES, Recipe
from sensorgrid.plans.linking import DEVICE_KEYS
from sensorgrid.runtime import checkpoint, run_concurrently, materialize
from sensorgrid.sources.catalog import (
    BRIDGED_SOURCES,
    CLIMATE,
    VENTILATION,
    WEATHER,
    WINDOWS,
)
from sensorgrid.sources.partitioned_table import (
    BatchTable,
    PartitionedTable,
    ResultTable,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.streaming.live import StreamingJob, Pace

_IS_FLAG = {
    feature: name in FLAG_COLUMNS
    for recipe in RECIPES.values()
    for name, feature in zip(recipe.measures, recipe.features)
}
FEATURES = list(_IS_FLAG)
_REQUIRED_FEATURES = [
    name for name in FEATURES if name not in RECIPES[VENTILATION].features
]


def stream_score_co2(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
    training: Period = TRAINING,
) -> DataFrame:
    """Update ``predictions`` with a two-hour CO2 forecast for each room and bucket after the training period.

    The ``model`` is fitted on the first run and loaded from storage on later runs. It has a one-hour lookback, so a
    late reading also updates the predictions that follow it.
    """
    job = StreamingJob(spark, tables, output, pace, "live-co2-forecast")
    aggregates = job.batch_table("totals")
    predictions = job.result_table("predictions")
    model_table = job.table("model")
    if not model_table.exists:
        history = with_co2_history(
            job.data.room_buckets({CLIMATE: ["co2"]}, [training])
        )
        samples = with_targets(
            history, ["co2"], horizons=[HORIZON_STEPS]
        ).withColumnRenamed("target_co2", "actual")
        RoomModel.fit(samples, OWN_HISTORY, model_table)
    model = RoomModel.load(OWN_HISTORY, model_table)

    def score_buckets(buckets: DataFrame) -> DataFrame:
        return score_co2(
            merge_partial_aggregates(buckets).select(
                "room", "ts", mean_from_partial_aggregates("co2").alias("co2")
            ),
            model,
            training,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        aggregates.add(merge_partial_aggregates(batch), batch_id)
        predictions.recompute(aggregates, score_buckets, looks_back=True)

    readings = job.room_feed(CLIMATE, ["co2"]).filter(
        col("ts") >= training.end - minutes(MINUTES_PER_DAY)
    )
    job.run(
        to_partial_aggregates(readings, ["co2"]).withColumn("ts", bucket_start("ts")),
        process_batch,
    )
    return predictions.read()


def score_co2(
    buckets: DataFrame, model: RoomModel, training: Period = TRAINING
) -> DataFrame:
    """Return two-hour forecasts for the buckets after the training period that have a ``co2`` value."""
    inputs = (
        with_co2_history(buckets)
        .filter(col("ts") >= training.end)
        .withColumn("horizon", lit(HORIZON_STEPS))
    )
    return model.predict(inputs).selectExpr(
        "room", "ts", "co2 AS current_co2", "predicted AS predicted_co2"
    )


def stream_feature_table(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the ``features`` inference table, which holds thirteen features per room and 10-minute bucket.

    Observed buckets have the same values as in training. A streaming job cannot look ahead, so gaps are
    forward-filled, and ``n_filled`` counts the imputed values. A room's rows start once all its required
    features have been observed and end at its latest reading. Ventilation is null until its first reading.
    ``dropped_rooms`` lists the rooms that have no rows yet, with their ``missing_features``.
    """
    job = StreamingJob(spark, tables, output, pace, "live-features")
    aggregates = job.batch_table("totals")
    features = job.result_table("features")
    extents = job.table("extents")
    dropped_rooms = job.table("dropped_rooms")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if extents.has_applied(batch_id):
            return
        if not aggregates.has_applied(batch_id):
            linked = _resolve_remaining_rooms(job.data, batch)
            partition = aggregates.partition_of(aggregates.clock)
            batch_aggregates = apply_partitioned(
                linked,
                partition,
                ["room"],
                lambda df: merge_partial_aggregates(df, within=[PARTITION_COLUMN]),
            )
            aggregates.add(
                batch_aggregates.drop(PARTITION_COLUMN), batch_id, gathered=True
            )
        changed_buckets = materialize(_aggregate_to_buckets(aggregates.read_last()))
        old_extents = extents.read() if extents.exists else None
        new_extents = checkpoint(_compute_room_extents(changed_buckets, old_extents))

        def write_features() -> None:
            if old_extents is None:
                features.overwrite(
                    densify(changed_buckets, fill=_forward_fill_features), batch_id
                )
            elif not features.has_applied(batch_id):
                _recompute_served_features(
                    aggregates,
                    features,
                    _find_stale_spans(
                        aggregates, changed_buckets, old_extents, new_extents
                    ),
                )

        run_concurrently(
            spark,
            [
                write_features,
                lambda: dropped_rooms.replace(
                    _find_dropped_rooms(job.data.rooms, new_extents)
                ),
            ],
        )
        extents.replace(new_extents, progress=batch_id)

    job.run(
        union_by_name(_read_feed_as_totals(job, recipe) for recipe in RECIPES.values()),
        process_batch,
    )
    return features.read()


def _read_feed_as_totals(job: StreamingJob, recipe: Recipe) -> DataFrame:
    """Read a feed as one partial aggregate per reading, keyed by ``room`` for bridged sources, else by ``device_id``."""
    source = recipe.source
    if source in BRIDGED_SOURCES:
        key = "room"
        readings = job.room_feed(source, recipe.measures)
    else:
        key = "device_id"
        readings = job.data.readings(source, recipe.measures, job.feed(source.name))
    if source is WEATHER:
        # Weather uses a simple mean per bucket, so give all readings in a bucket the same timestamp.
        readings = readings.withColumn("ts", bucket_start("ts"))
    aggregate_exprs = []
    for name, feature in zip(recipe.measures, recipe.features):
        if _IS_FLAG[feature]:
            aggregate_exprs.append(f"{name} AS {feature}_max")
        else:
            aggregate_exprs += [
                f"{name} AS {feature}_sum",
                f"BIGINT({name} IS NOT NULL) AS {feature}_count",
            ]
    return readings.selectExpr(f"'{source.name}' AS bron", key, "ts", *aggregate_exprs)


def _resolve_remaining_rooms(data: SensorData, batch: DataFrame) -> DataFrame:
    """Look up the rooms of the batch's window contacts and weather stations."""
    devices = checkpoint(batch.select(*DEVICE_KEYS).dropna().distinct())
    links = union_by_name(
        data.link_devices(source, devices.filter(col("bron") == source.name))
        for source in (WINDOWS, WEATHER)
    )
    linked = Lookup.of(links.select(*DEVICE_KEYS, col("room").alias("found"))).attach(
        batch, DEVICE_KEYS, "left"
    )
    return (
        linked.withColumn("room", coalesce("room", "found"))
        .dropna(subset="room")
        .drop(*DEVICE_KEYS, "found")
    )


def _pooled(aggregates: DataFrame) -> DataFrame:
    return _aggregate_to_buckets(merge_partial_aggregates(aggregates))


def _aggregate_to_buckets(aggregates: DataFrame) -> DataFrame:
    """Compute features per bucket. The partial aggregates must be unique by room and timestamp, as within one batch."""
    aggregate_exprs = {
        name: (
            F.max(f"{name}_max") if is_flag else avg(mean_from_partial_aggregates(name))
        )
        for name, is_flag in _IS_FLAG.items()
    }
    return resample(aggregates, aggregate_exprs)


def _compute_room_extents(buckets: DataFrame, before: DataFrame | None) -> DataFrame:
    """Return each room's ``first_ts`` and ``last_ts``, plus a column per feature with its first non-null bucket."""
    observed_ts_columns = (
        when(col(name).isNotNull(), col("ts")).alias(name) for name in FEATURES
    )
    bucket_extents = buckets.select(
        "room",
        col("ts").alias("last_ts"),
        col("ts").alias("first_ts"),
        *observed_ts_columns,
    )
    min_exprs = (F.min(name).alias(name) for name in ("first_ts", *FEATURES))
    all_extents = (
        bucket_extents if before is None else union_by_name([bucket_extents, before])
    )
    return all_extents.groupBy("room").agg(
        F.max("last_ts").alias("last_ts"), *min_exprs
    )


def _non_null_column_names(names: list[str]) -> Column:
    return array_compact(array(*(when(col(name).isNotNull(), name) for name in names)))


def _find_dropped_rooms(rooms: DataFrame, extents: DataFrame) -> DataFrame:
    missing = array_except(
        lit(_REQUIRED_FEATURES), _non_null_column_names(_REQUIRED_FEATURES)
    ).alias("missing_features")
    return (
        rooms.join(extents, "room", "left")
        .select(*rooms.columns, missing)
        .filter(size("missing_features") > 0)
    )


def _find_stale_spans(
    aggregates: BatchTable,
    changed_buckets: DataFrame,
    before: DataFrame,
    after: DataFrame,
) -> Lookup:
    """Return the time spans per room, ``first_ts`` to ``last_ts``, in which served rows are new or may change.

    A changed value is forward-filled until the feature's next observation, which is nearly always within the next hour.
    Otherwise the span extends to the room's last bucket. A span with no earlier served row starts at the room's first reading.
    """

    def get_first_observations(
        buckets: DataFrame, offset_hours: int, output_column: str
    ) -> DataFrame:
        hour = (bucket_index("ts", MINUTES_PER_HOUR) - offset_hours).alias("hour")
        observations = buckets.withColumn(
            "feature", explode(_non_null_column_names(FEATURES))
        )
        return observations.groupBy("room", "feature", hour).agg(
            F.min("ts").alias(output_column)
        )

    next_hour = (bucket_index("ts", MINUTES_PER_HOUR) + 1) * 3600
    next_observations = get_first_observations(
        _pooled(aggregates.read_between(changed_buckets, next_hour, next_hour + 3599)),
        1,
        "seen_again",
    )
    fill_spans = get_first_observations(changed_buckets, 0, "run_start").join(
        next_observations, ["room", "feature", "hour"], "left"
    )
    appended_spans = before.select(
        "room", (col("last_ts") + minutes(BUCKET_MINUTES)).alias("run_start")
    )

    first_served = before.dropna(subset=_REQUIRED_FEATURES).select(
        "room", greatest(*_REQUIRED_FEATURES).alias("first_served")
    )
    served_rooms = after.dropna(subset=_REQUIRED_FEATURES).join(
        first_served, "room", "left"
    )
    start = col("run_start")
    end = coalesce("seen_again", "last_ts")
    effective_start = (
        when(start > col("first_served"), start)
        .otherwise(col("first_ts"))
        .alias("run_start")
    )
    spans = (
        union_by_name([fill_spans, appended_spans])
        .join(served_rooms, "room")
        .filter(start <= end)
    )
    spans = spans.select("room", effective_start, end.alias("run_end"))
    return Lookup.of(
        merge_runs(spans, ["room"], BUCKET_MINUTES, {}).toDF(
            "room", "first_ts", "last_ts"
        )
    )


def _recompute_served_features(
    aggregates: BatchTable, features: ResultTable, spans: Lookup
) -> None:
    """Recompute the rows in `spans`. The served row before each span seeds the forward fill, replacing earlier history."""

    def read_spans(table: PartitionedTable, lookback_steps: int) -> DataFrame:
        start = col("first_ts") - minutes(lookback_steps * BUCKET_MINUTES)
        end_exclusive = col("last_ts") + minutes(BUCKET_MINUTES)
        rows = table.read_between(
            spans.rows, to_local_seconds(start), to_local_seconds(end_exclusive) - 1
        )
        return spans.attach(rows, ["room"]).filter(
            (col("ts") >= start) & (col("ts") < end_exclusive)
        )

    existing = materialize(read_spans(features, 1))
    is_seed = col("ts") < col("first_ts")
    seeds = existing.filter(is_seed).select("room", "ts", *FEATURES)
    padded_spans = spans.rows.withColumn(
        "first_ts", col("first_ts") - minutes(BUCKET_MINUTES)
    )
    buckets = _pooled(read_spans(aggregates, 0).drop("first_ts", "last_ts"))
    filled = densify(
        materialize(union_by_name([buckets, seeds])),
        spans=padded_spans,
        fill=_forward_fill_features,
    )
    recomputed = filled.join(seeds, ["room", "ts"], "left_anti")
    features.replace_rows(
        existing.filter(~is_seed).select(*recomputed.columns),
        recomputed,
        aggregates.last_batch,
    )


def _forward_fill_features(grid: DataFrame) -> DataFrame:
    null_count = count_null_features(FEATURES)
    return (
        carry(grid.withColumn("n_filled", null_count), ["room"], forward=FEATURES)
        .withColumn("n_filled", col("n_filled") - null_count)
        .dropna(subset=_REQUIRED_FEATURES)
    )
