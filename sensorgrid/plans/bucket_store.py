"""Incrementally maintained 10-minute buckets that stay exact as new and late-arriving readings are added."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from sensorgrid.functions.time import MINUTES_PER_HOUR, bucket_index, to_local_seconds
from sensorgrid.operators.pieces import (
    PARTITION_COLUMN,
    apply_partitioned,
    weighted_row_counts,
)
from sensorgrid.operators.resample import resample
from sensorgrid.runtime import resolve_output_folder, releasing_intermediates
from sensorgrid.sources.catalog import RADIATORS
from sensorgrid.sources.partitioned_table import (
    PARTITION_HOURS,
    BatchTable,
    ResultTable,
)
from sensorgrid.sources.sensor_data import SensorData, Tables

_MIN_ID_SENTINEL = -(2**63)
# Aggregate rows are twice as wide as readings, and a task holds three copies: partial sums, final sums and sorted rows.
_TOTALS_WEIGHT = 2 * 3


def to_partial_aggregates(
    readings: DataFrame,
    measures: Sequence[str],
    count_col: str = "n_readings",
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert each room reading to a sum and a count per measure. Unlike means, these can be merged later."""
    return readings.select(
        *within,
        "room",
        "ts",
        lit(1).cast("long").alias(count_col),
        *(col(name).alias(f"{name}_sum") for name in measures),
        *(
            col(name).isNotNull().cast("long").alias(f"{name}_count")
            for name in measures
        ),
    )


def merge_partial_aggregates(
    partials: DataFrame, key: str = "room", within: Sequence[str] = ()
) -> DataFrame:
    """Merge to one row per `within` group, key and timestamp. ``*_max`` columns take the maximum; others are summed."""
    value_cols = [name for name in partials.columns if name not in (*within, key, "ts")]
    return partials.groupBy(*within, key, "ts").agg(
        *(
            (F.max if name.endswith("_max") else F.sum)(name).alias(name)
            for name in value_cols
        )
    )


def mean_from_partial_aggregates(measure: str) -> Column:
    """Return a measure's mean from its sum and count columns, or null if the count is zero."""
    return try_divide(f"{measure}_sum", f"{measure}_count")


class _TimestampAggregates(BatchTable):
    """Partial aggregates per room and timestamp. Each batch contributes at most one row per combination."""

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return one row per room and timestamp. Only partitions written by multiple batches are shuffled to merge."""
        selected = set(self.partitions if partitions is None else partitions)
        multi_batch = {
            partition
            for partition in selected
            if len(self._files.names(f"{self.path}/stretch={partition}")) > 1
        }
        single_batch_df = super().read(selected - multi_batch)
        return (
            single_batch_df.unionByName(
                merge_partial_aggregates(super().read(multi_batch))
            )
            if multi_batch
            else single_batch_df
        )


class BucketStore:
    """Stores bucket means along with the per-timestamp aggregates needed to update them.

    A bucket is the mean of its per-timestamp means, and a late reading may share a timestamp with earlier ones. Each
    batch's partial aggregates are therefore kept in ``instants``, and affected ``buckets`` partitions are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        measures: Sequence[str],
        partition_hours: int,
    ) -> None:
        self.measures = measures
        self.instants = _TimestampAggregates(
            spark, f"{folder}/instants", to_local_seconds("ts"), partition_hours
        )
        self.buckets = ResultTable(
            spark, f"{folder}/buckets", to_local_seconds("ts"), partition_hours
        )
        # Recover in case an earlier run stopped between the two table writes.
        self.buckets.recompute(self.instants, self._bucket)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Apply a batch of room readings. Idempotent: replaying an applied batch has no effect."""
        if not self.instants.has_applied(batch_id):
            # Repartition by table partition so that one task both aggregates and writes, after a single shuffle.
            # Including the hour in the key spreads a skewed room over several tasks.
            with_hour = readings.withColumn(
                "hour", bucket_index("ts", MINUTES_PER_HOUR)
            )
            partition = self.instants.partition_of(self.instants.clock)
            keys = ["room", "hour"]
            row_counts = weighted_row_counts(with_hour, partition, keys, _TOTALS_WEIGHT)
            partials = apply_partitioned(
                with_hour, partition, keys, self._per_instant, row_counts
            )
            self.instants.add(partials.drop(PARTITION_COLUMN), batch_id, gathered=True)
        self.buckets.recompute(self.instants, self._bucket)

    def _per_instant(self, readings: DataFrame) -> DataFrame:
        return merge_partial_aggregates(
            to_partial_aggregates(readings, self.measures, within=[PARTITION_COLUMN]),
            within=[PARTITION_COLUMN],
        )

    def _bucket(self, partials: DataFrame) -> DataFrame:
        means = {
            name: avg(mean_from_partial_aggregates(name)) for name in self.measures
        }
        counts = {"n_readings": F.sum("n_readings"), "n_instants": count("*")}
        return resample(partials, means | counts)


def refresh_room_buckets(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    loads: int = 3,
    partition_hours: int = PARTITION_HOURS,
) -> DataFrame:
    """Incrementally refresh the stored radiator buckets.

    The store records the highest applied row id as a high-water mark. Newer rows are split by id into `loads` batches,
    so an interruption loses at most one batch of work. Each batch rewrites only the partitions that it affects.
    """
    if loads < 1:
        raise ValueError("At least one load is needed")
    data = SensorData.open(spark, tables)
    store = BucketStore(
        spark,
        resolve_output_folder(spark, output, "radiator-buckets"),
        ["delta_t"],
        partition_hours,
    )
    pending = data.table(RADIATORS.name)
    if store.instants.last_batch is not None:
        pending = pending.filter(col("id") > store.instants.last_batch)

    for first_id, last_id in _split_id_range(
        *pending.select(F.min("id"), F.max("id")).first(), loads
    ):
        batch = data.room_readings(
            RADIATORS,
            store.measures,
            pending.filter(col("id").between(first_id, last_id)),
        )
        with releasing_intermediates(spark):
            store.add(batch, last_id)
    return store.buckets.read()


def _split_id_range(
    min_id: int | None, max_id: int | None, n_ranges: int
) -> list[tuple[int, int]]:
    """Split ids evenly into inclusive ranges. Without ids, return one empty range so the tables still get created."""
    if min_id is None:
        return [(_MIN_ID_SENTINEL, _MIN_ID_SENTINEL)]
    boundaries = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_ranges for i in range(n_ranges + 1)}
    )
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]
