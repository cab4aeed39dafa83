"""Range joins implemented as equi-joins on bucket indices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    bucket_index,
    bucket_index_before,
    bucket_index_at_or_after,
    bucket_index_to_timestamp,
    from_local_seconds,
    to_local_seconds,
)
from sensorgrid.functions.values import ColumnOrName, floor_div
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.runtime import materialize

_MAX_ARRAY_LENGTH = 1024
_BUCKET_SECONDS = BUCKET_MINUTES * 60


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. An empty range yields no rows.

    Long ranges are exploded in blocks to avoid building one large array.
    """
    blocks = df.withColumn(
        "_block",
        explode(when(first <= last, sequence(first, last, lit(_MAX_ARRAY_LENGTH)))),
    )
    block_end = least(col("_block") + (_MAX_ARRAY_LENGTH - 1), last)
    return blocks.withColumn(output_col, explode(sequence("_block", block_end))).drop(
        "_block"
    )


def _explode_nearby_buckets(
    df: DataFrame,
    first: Column,
    last: Column,
    reference_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Like `explode_range` into ``_bucket``, but only for blocks within a day of a `reference_df` row with the same key.

    The semi-join spreads the blocks of a long range across tasks, and prunes the years that a mistyped end would add.
    """
    buckets_per_day = MINUTES_PER_DAY // BUCKET_MINUTES

    def explode_blocks(first: Column, last: Column) -> Column:
        return explode(
            when(
                first <= last,
                sequence(
                    *(floor_div(bound, _MAX_ARRAY_LENGTH) for bound in (first, last))
                ),
            )
        )

    nearby_blocks = reference_df.select(
        *keys,
        explode_blocks(
            bucket_index("ts") - buckets_per_day, bucket_index("ts") + buckets_per_day
        ).alias("_block")
    ).distinct()
    matched_blocks = df.withColumn("_block", explode_blocks(first, last)).join(
        disable_broadcast(nearby_blocks), [*keys, "_block"], "left_semi"
    )
    block_start = col("_block") * _MAX_ARRAY_LENGTH
    bucket_indices = sequence(
        greatest(first, block_start), least(last, block_start + _MAX_ARRAY_LENGTH - 1)
    )
    return matched_blocks.select(*df.columns, explode(bucket_indices).alias("_bucket"))


def explode_interval_buckets(
    df: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    reference_df: DataFrame,
    keys: Sequence[str] = ("room",),
) -> DataFrame:
    """Explode each row into one row per bucket start ``ts`` in [start, end).

    Buckets more than a day away from every ``ts`` in `reference_df` for the same key may be omitted.
    """
    exploded = _explode_nearby_buckets(
        df,
        bucket_index_at_or_after(start),
        bucket_index_before(end),
        reference_df,
        keys,
    )
    return exploded.withColumn("ts", bucket_index_to_timestamp("_bucket")).drop(
        "_bucket"
    )


def summarise_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    readings: DataFrame,
    value_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``n_values``, ``mean_value`` and ``max_value`` of the readings in [start, end) to distinct intervals.

    Intervals may overlap and have any length. Each combines the partial aggregates from
    `aggregate_segment_totals` that fall inside it.
    """
    intervals = materialize(intervals)
    boundaries = intervals.select(explode(array(start_col, end_col)).alias("ts"))
    totals = materialize(
        aggregate_segment_totals(readings, value_col, keys, boundaries)
    )
    bucketed_totals = totals.withColumn(
        "_bucket", bucket_index("ts")
    ).withColumnRenamed("ts", "_from")
    matched_segments = (
        _explode_nearby_buckets(
            intervals,
            bucket_index(start_col),
            bucket_index_before(end_col),
            totals,
            keys,
        )
        .join(disable_broadcast(bucketed_totals), [*keys, "_bucket"])
        .filter((col("_from") >= col(start_col)) & (col("_from") < col(end_col)))
    )
    return (
        matched_segments.unionByName(intervals, allowMissingColumns=True)
        .groupBy(*intervals.columns)
        .agg(
            coalesce(F.sum("_count"), lit(0)).alias("n_values"),
            (F.sum("_sum") / F.sum("_count")).alias("mean_value"),
            F.max("_max").alias("max_value"),
        )
    )


def aggregate_segment_totals(
    readings: DataFrame, value_col: str, keys: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Compute the count, sum and maximum per key and time segment, where ``ts`` is the start of the segment.

    A segment is a whole bucket, unless the time of day of one of the `boundaries` splits it. Tasks only need those
    times of day, so readings are pre-aggregated map-side. Individual timestamps are kept only within a second that
    a boundary splits.
    """
    second = col("_second")
    has_subsecond = col("ts") != from_local_seconds(to_local_seconds("ts"))
    second_of_day = pmod(to_local_seconds("ts"), lit(MINUTES_PER_DAY * 60))
    next_boundary = lead(second).over(
        Window.partitionBy(floor_div(second, _BUCKET_SECONDS)).orderBy(second)
    )
    segment_length = coalesce(
        next_boundary - second, _BUCKET_SECONDS - second % _BUCKET_SECONDS
    )
    boundary_offsets = (
        boundaries.groupBy(second_of_day.alias("_second"))
        .agg(bool_or(has_subsecond).alias("_divided"))
        .filter((second % _BUCKET_SECONDS > 0) | col("_divided"))
        .withColumn("_length", segment_length)
        .withColumn("_elapsed", explode(sequence(lit(0), col("_length") - 1)))
        .select((second + col("_elapsed")).alias("_second"), "_elapsed", "_divided")
    )
    # After a sub-second boundary, the next segment starts at the following whole second.
    elapsed = coalesce(
        col("_elapsed") - col("_divided").cast("int"), second % _BUCKET_SECONDS
    )
    segment_start = when(elapsed < 0, col("ts")).otherwise(
        from_local_seconds(to_local_seconds("ts") - elapsed)
    )
    # The broadcast side is bounded at 86,400 rows, one per second of the day.
    return (
        readings.filter(col(value_col).isNotNull())
        .withColumn("_second", second_of_day)
        .join(broadcast(boundary_offsets), "_second", "left")
        .groupBy(*keys, segment_start.alias("ts"))
        .agg(
            count(value_col).alias("_count"),
            F.sum(value_col).alias("_sum"),
            F.max(value_col).alias("_max"),
        )
    )
