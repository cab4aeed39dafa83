"""Resample irregular readings to a regular time grid. `every` is the bucket width in minutes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    asc_nulls_last,
    avg,
    bit_count,
    btrim,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    bucket_index,
    bucket_start,
    bucket_index_to_timestamp,
    validate_bucket_width,
    minutes,
)
from sensorgrid.functions.values import floor_div
from sensorgrid.operators.series import ROOM, compute_series_extents

_BITS_PER_WORD = 60


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def aggregate_by_timestamp(
    df: DataFrame, aggregates: Mapping[str, Column], keys: Sequence[str] = ROOM
) -> DataFrame:
    """Aggregate to one row per series and timestamp, so a timestamp counts once however many devices report."""
    return df.groupBy(*keys, "ts").agg(*_alias_aggregates(aggregates))


def mean_by_timestamp(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ROOM
) -> DataFrame:
    """Return the mean across a series' devices at each timestamp."""
    return aggregate_by_timestamp(df, {name: avg(name) for name in features}, keys)


def max_by_timestamp(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ROOM
) -> DataFrame:
    """Return the maximum across a series' devices at each timestamp, e.g. a room is open if any of its windows is."""
    return aggregate_by_timestamp(df, {name: F.max(name) for name in features}, keys)


def resample(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    keys: Sequence[str] = ROOM,
    every: int = BUCKET_MINUTES,
    offset: int = 0,
) -> DataFrame:
    """Aggregate each non-empty bucket, labelled by its start time. Buckets begin `offset` minutes after midnight."""
    return df.groupBy(*keys, bucket_start("ts", every, offset).alias("ts")).agg(
        *_alias_aggregates(aggregates)
    )


def resample_mean(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    every: int = BUCKET_MINUTES,
) -> DataFrame:
    """Return the mean of each feature per bucket."""
    return resample(df, {name: avg(name) for name in features}, keys, every)


def resample_max(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    every: int = BUCKET_MINUTES,
) -> DataFrame:
    """Return the maximum of each feature per bucket."""
    return resample(df, {name: F.max(name) for name in features}, keys, every)


def densify(
    buckets: DataFrame,
    keys: Sequence[str] = ROOM,
    every: int = BUCKET_MINUTES,
    spans: DataFrame | None = None,
    fill: Callable[[DataFrame], DataFrame] | None = None,
    span_columns: Sequence[str] = (),
    overlay: bool = False,
) -> DataFrame:
    """Return exactly one row for every bucket of every span, with null values for missing buckets.

    `spans` defaults to each series' own extent. A series may have several non-overlapping spans, and rows outside
    them are dropped. `span_columns` are additional columns to copy from a span to its buckets. With `overlay`, a
    bucket may arrive as several partially populated rows, which are merged in the same shuffle.

    Only existing buckets and one marker row per day are shuffled. Until the final explode, consecutive empty
    buckets within a day are run-length encoded as one row, so even months-long outages are cheap. `fill` is applied
    to this encoded form, so it must assign the same values to consecutive empty buckets.
    """
    validate_bucket_width(every)
    buckets_per_day = MINUTES_PER_DAY // every
    value_columns = [name for name in buckets.columns if name not in (*keys, "ts")]
    markers = _build_day_boundaries(
        compute_series_extents(buckets, keys) if spans is None else spans,
        [*keys, *span_columns],
        every,
    )
    observed = buckets.select(
        *keys, bucket_index("ts", every).alias("_slot"), *value_columns
    )

    # A marker sorts before its day's buckets, so the span end can be forward-filled from it. Each row then emits itself
    # and the gap up to the next row. A marker that coincides with an existing bucket emits nothing.
    day_window = Window.partitionBy(*keys, "_day").orderBy(
        "_slot", asc_nulls_last("_stop")
    )
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    marker_columns = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in ("_stop", *span_columns)
    }
    slot = col("_slot")
    end_slot = least("_stop", "_next")
    is_gap = col("_is_gap")
    combined = markers.unionByName(observed, allowMissingColumns=True).withColumn(
        "_day", floor_div(slot, buckets_per_day)
    )
    if overlay:
        grouped = combined.repartition(*keys, "_day").groupBy(
            *keys, "_day", "_slot", "_stop", *span_columns
        )
        combined = grouped.agg(*(F.max(name).alias(name) for name in value_columns))
    segments = (
        combined.withColumns(marker_columns | {"_next": lead(slot).over(day_window)})
        .withColumn("_is_gap", explode(lit([False, True])))
        .filter(col("_stop").isNotNull() & (slot + is_gap.cast("int") < end_slot))
        .select(
            *keys,
            bucket_index_to_timestamp(slot + is_gap.cast("int"), every).alias("ts"),
            *(when(~is_gap, col(name)).alias(name) for name in value_columns),
            *span_columns,
            when(is_gap, bucket_index_to_timestamp(end_slot - 1, every)).alias(
                "_gap_end"
            ),
        )
    )
    timestamps = coalesce(sequence("ts", "_gap_end", minutes(every)), array("ts"))
    return (
        (segments if fill is None else fill(segments))
        .withColumn("ts", explode(timestamps))
        .drop("_gap_end")
    )


def _build_day_boundaries(
    spans: DataFrame, columns: Sequence[str], every: int
) -> DataFrame:
    """Return one row per span and day, with its first bucket index ``_slot`` and its exclusive end ``_stop``."""
    buckets_per_day = MINUTES_PER_DAY // every
    indexed_spans = spans.withColumns(
        {
            "_first": bucket_index("first_ts", every),
            "_last": bucket_index("last_ts", every),
        }
    )
    days = sequence(
        floor_div("_first", buckets_per_day), floor_div("_last", buckets_per_day)
    )
    day_start = col("_day") * buckets_per_day
    return indexed_spans.withColumn(
        "_day", explode(when(col("_first") <= col("_last"), days))
    ).select(
        *columns,
        greatest("_first", day_start).alias("_slot"),
        least(col("_last") + 1, day_start + buckets_per_day).alias("_stop"),
    )


def summarise_grid_gaps(
    df: DataFrame, keys: Sequence[str] = ROOM, every: int = BUCKET_MINUTES
) -> DataFrame:
    """Return each series' row count, present and missing bucket counts, number of gaps and longest gap.

    Bucket presence is stored as a bitmap, which reduces a series to a few words per day before the shuffle.
    """
    validate_bucket_width(every)
    word_index = floor_div("_slot", _BITS_PER_WORD)
    word_start = col("_word") * _BITS_PER_WORD
    bitmaps = (
        df.withColumn("_slot", bucket_index("ts", every))
        .groupBy(*keys, word_index.alias("_word"))
        .agg(
            count("*").alias("_rows"),
            expr(f"bit_or(shiftleft(1L, pmod(_slot, {_BITS_PER_WORD}))) AS _mask"),
        )
    )
    last_slot = word_start + F.length(F.bin("_mask")) - 1
    trimmed_bits = btrim(F.bin("_mask"), lit("0"))
    first_slot = last_slot - F.length(trimmed_bits) + 1
    leading_gap = (
        first_slot - lag(last_slot).over(Window.partitionBy(*keys).orderBy("_word")) - 1
    )
    inner_gaps = transform(
        split(trimmed_bits, "1+"), lambda zeros: F.length(zeros).cast("long")
    )
    gaps = F.filter(array_append(inner_gaps, leading_gap), lambda length: length > 0)

    n_missing = F.max("_last") - F.min("_first") + 1 - F.sum(bit_count("_mask"))
    return (
        bitmaps.withColumns({"_first": first_slot, "_last": last_slot, "_gaps": gaps})
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("n_rows"),
            bucket_index_to_timestamp(F.min("_first"), every).alias("first_ts"),
            bucket_index_to_timestamp(F.max("_last"), every).alias("last_ts"),
            F.sum(bit_count("_mask")).alias("n_present"),
            n_missing.alias("n_missing"),
            F.sum(size("_gaps")).alias("n_bad_steps"),
            coalesce(F.max(array_max("_gaps")), lit(0)).alias("longest_gap"),
            (n_missing == 0).alias("is_regular"),
        )
    )
