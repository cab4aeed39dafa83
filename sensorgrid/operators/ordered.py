"""Skew-resistant operators that depend on row order within a series.

A window over a whole series would send all rows of a high-volume device to one task. These operators split each
series into time chunks, process the chunks in parallel, and propagate only boundary values between them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    minute,
    pmod,
    sequence,
    sqrt,
    struct,
    try_subtract,
    when,
)

from sensorgrid.functions.time import (
    BUCKET_MINUTES,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    bucket_index,
    bucket_start,
    timestamp_ntz_literal,
)
from sensorgrid.functions.values import ColumnOrName, floor_div
from sensorgrid.operators.lookup import Lookup, disable_broadcast

CHUNK_ROWS_SETTING = "spark.sensorgrid.chunkRows"
DEFAULT_CHUNK_ROWS = 10_000

# Columns added by `with_chunk_keys`. Sorting by them puts a series' chunks in order.
CHUNK_KEYS = ("_hour", "_minute", "_instant", "_id_range")

_BURST_THRESHOLD_RATIO = 0.1
_CHUNK_BUCKETS = 512


def with_chunk_keys(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add keys that split each series, ordered by ``ts`` and then ``id``, into consecutive chunks of limited size.

    A chunk is one hour by default. An initial pass over the key columns finds hours that exceed the row limit, which
    are split by minute. A minute holding a large fraction of such an hour is a burst. Bursts are split into time ranges
    according to their row count, repeatedly while any range is oversized. A single timestamp is split into id ranges.
    """
    max_rows = int(
        readings.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    hour_keys = [*keys, "_hour"]
    row_count = col("_rows")
    default_keys = {name: lit(0).cast("long") for name in CHUNK_KEYS[1:]}
    chunked = readings.withColumn(
        "_hour", bucket_start("ts", MINUTES_PER_HOUR)
    ).withColumns(default_keys)
    skewed_hours = Lookup.of(
        chunked.groupBy(*hour_keys)
        .agg(count("*").alias("_flood"))
        .filter(col("_flood") > max_rows)
    )
    if skewed_hours.is_empty:
        return chunked

    in_skewed_hour = col("_flood").isNotNull()
    chunked = skewed_hours.attach(chunked, hour_keys, "left").withColumn(
        "_minute", when(in_skewed_hour, minute("ts")).otherwise(0)
    )
    # One task handles all chunk boundaries of a series, so a very large burst gets about sqrt(n) chunks of sqrt(n) rows.
    bursts = _compute_chunk_stats(
        chunked.filter(in_skewed_hour), keys, "_flood"
    ).filter(row_count > _BURST_THRESHOLD_RATIO * col("_flood"))
    chunk_stats = bursts.withColumn(
        "_allowed", greatest(sqrt(row_count), lit(max_rows))
    ).drop("_flood")
    while not (oversized := Lookup.of(_find_oversized_chunks(chunk_stats))).is_empty:
        chunked = _split_chunks(
            oversized.attach(chunked.drop("_allowed"), [*keys, *CHUNK_KEYS], "left")
        )
        chunk_stats = _compute_chunk_stats(
            chunked.filter(col("_allowed").isNotNull()), keys, "_allowed"
        )
    return chunked.select(*readings.columns, *CHUNK_KEYS)


def _microsecond_of_hour() -> Column:
    """Return the offset of ``ts`` from the start of its hour, in microseconds."""
    return ((col("ts") - col("_hour")) * 1_000_000).cast("long")


def _compute_chunk_stats(
    df: DataFrame, keys: Sequence[str], extra_key: str
) -> DataFrame:
    """Return each chunk's row count ``_rows`` and its time range, or its id range if it has a single timestamp."""
    split_by_time = F.min("ts") < F.max("ts")
    low, high = (
        when(split_by_time, agg_fn(_microsecond_of_hour())).otherwise(agg_fn("id"))
        for agg_fn in (F.min, F.max)
    )
    return df.groupBy(*keys, *CHUNK_KEYS, extra_key).agg(
        count("*").alias("_rows"),
        split_by_time.alias("_by_time"),
        low.alias("_low"),
        high.alias("_high"),
    )


def _find_oversized_chunks(chunk_stats: DataFrame) -> DataFrame:
    """Return the splittable chunks over their row limit, with a range width ``_step`` that targets half that limit."""
    n_ranges = ceil(2 * col("_rows") / col("_allowed"))
    step = ceil((col("_high").cast("decimal(20)") - col("_low") + 1) / n_ranges).cast(
        "long"
    )
    oversized = chunk_stats.filter(
        (col("_rows") > col("_allowed")) & (col("_low") < col("_high"))
    )
    return oversized.withColumn("_step", step).drop("_rows", "_high")


def _split_chunks(df: DataFrame) -> DataFrame:
    """Split the chunks found by `_find_oversized_chunks` into ranges, each keyed by its lower bound."""

    def range_start(value: Column) -> Column:
        return greatest("_low", try_subtract(value, pmod(value, "_step")))

    range_keys = {
        "_instant": when(
            col("_by_time"), range_start(_microsecond_of_hour())
        ).otherwise(col("_instant")),
        "_id_range": when(~col("_by_time"), range_start(col("id"))).otherwise(
            col("_id_range")
        ),
    }
    return df.withColumns(range_keys).drop("_by_time", "_low", "_step")


def with_previous_row(
    readings: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the `columns` of the series' preceding reading, regardless of age, or null."""
    # Packing time and id into one number lets Spark find each chunk's last row by hash aggregation; a struct needs a sort.
    position = _microsecond_of_hour().cast("decimal(10)") * Decimal(2**64) + col("id")
    return _with_adjacent_row(
        with_chunk_keys(readings, keys),
        "previous",
        columns,
        keys,
        CHUNK_KEYS,
        ["ts", "id"],
        position,
    )


def with_next_row(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct with the `columns` of the following row, or null. ``ts`` must be unique per series."""
    chunked = df.withColumn("_days_ago", -bucket_index("ts", MINUTES_PER_DAY))
    reverse_position = timestamp_ntz_literal(date.max) - col("ts")
    return _with_adjacent_row(
        chunked,
        "next",
        columns,
        keys,
        ["_days_ago"],
        [desc_nulls_first("ts")],
        reverse_position,
    )


def _with_adjacent_row(
    df: DataFrame,
    output_column: str,
    columns: Sequence[str],
    keys: Sequence[str],
    chunk_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    position: Column,
) -> DataFrame:
    """Lag `columns` by prepending the previous chunk's last row to each chunk, so one sort per chunk is enough.

    `position` must increase with `order_by` within a chunk, and `order_by` must sort nulls first.
    """
    series_window = Window.partitionBy(*keys).orderBy(*chunk_keys)
    chunk_window = Window.partitionBy(*keys, *chunk_keys).orderBy(*order_by)
    last_row = struct(*(max_by(name, position).alias(name) for name in columns))
    last_rows = df.groupBy(*keys, *chunk_keys).agg(last_row.alias("_closing"))
    boundary_rows = last_rows.select(
        *keys, *chunk_keys, lag("_closing").over(series_window).alias("_handed_on")
    )
    combined = df.unionByName(
        boundary_rows.filter(col("_handed_on").isNotNull()), allowMissingColumns=True
    )
    adjacent = lag(coalesce("_handed_on", struct(*columns))).over(chunk_window)
    return (
        combined.withColumn(output_column, adjacent)
        .filter(col("_handed_on").isNull())
        .drop(*chunk_keys, "_handed_on")
    )


def carry(
    buckets: DataFrame,
    keys: Sequence[str],
    forward: Sequence[str] = (),
    backward: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill nulls in the `forward` columns and backward-fill nulls in the `backward` columns, per series.

    Gaps of any length are filled. ``ts`` must be unique per series.
    """
    sort_directions = {
        **{name: asc for name in forward},
        **{name: desc for name in backward},
    }

    def last_non_null(
        name: str, partition_by: Sequence[str], order_by: str, frame_end: int
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            sort_directions[name](order_by)
        )
        return F.last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def boundary_value(name: str) -> Column:
        agg_fn = max_by if name in forward else min_by
        return agg_fn(name, when(col(name).isNotNull(), col("ts"))).alias(name)

    chunked = buckets.withColumn("_day", bucket_index("ts", MINUTES_PER_DAY))
    day_boundaries = chunked.groupBy(*keys, "_day").agg(
        *map(boundary_value, sort_directions)
    )
    seed_columns = (
        last_non_null(name, keys, "_day", -1).alias(f"_{name}")
        for name in sort_directions
    )
    day_seeds = day_boundaries.select(*keys, "_day", *seed_columns)
    filled = {
        name: coalesce(last_non_null(name, [*keys, "_day"], "ts", 0), f"_{name}")
        for name in sort_directions
    }
    return (
        chunked.join(disable_broadcast(day_seeds), [*keys, "_day"], "left")
        .withColumns(filled)
        .select(*buckets.columns)
    )


@dataclass(frozen=True)
class Frame:
    """An aggregate over a window frame from bucket offset `first` to `last`. Negative offsets look back."""

    aggregate: Column
    first: int
    last: int

    @classmethod
    def at(cls, column: ColumnOrName, offset: int) -> "Frame":
        """Return a frame for the value exactly `offset` buckets away, which is null if that bucket is missing."""
        return cls(F.max(column), offset, offset)


def with_neighbours(
    buckets: DataFrame,
    frames: Mapping[str, Frame],
    keys: Sequence[str],
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Add one column per frame. Frames are time-based rather than row-based, so missing buckets count towards offsets.

    Buckets near a chunk boundary are replicated to the adjacent chunk, so all frames share a single shuffle.
    """
    lookahead = max(0, *(frame.last for frame in frames.values()))
    lookback = max(0, *(-frame.first for frame in frames.values()))
    slot = col("_slot")
    target_chunks = sequence(
        floor_div(slot - lookahead, _CHUNK_BUCKETS),
        floor_div(slot + lookback, _CHUNK_BUCKETS),
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_slot")
    columns = {
        name: f.aggregate.over(chunk_window.rangeBetween(f.first, f.last))
        for name, f in frames.items()
    }
    return (
        buckets.withColumn("_slot", bucket_index("ts", bucket_minutes))
        .withColumn("_chunk", explode(target_chunks))
        .withColumns(columns)
        .filter(col("_chunk") == floor_div(slot, _CHUNK_BUCKETS))
        .drop("_slot", "_chunk")
    )


def with_running_totals(
    df: DataFrame,
    count_columns: Sequence[str],
    keys: Sequence[str],
    order_by: str,
    chunk_key: Column,
) -> DataFrame:
    """Add the cumulative sum ``<count>_so_far`` (current row included) and the sum ``<count>_total`` per group.

    `order_by` must be unique within a group, and `chunk_key` must be non-decreasing in `order_by`.
    """
    chunked = df.withColumn("_chunk", chunk_key)
    group_window = Window.partitionBy(*keys)
    preceding_chunks = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_sums = chunked.groupBy(*keys, "_chunk").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    offsets = chunk_sums.select(
        *keys,
        "_chunk",
        *(
            coalesce(F.sum(name).over(preceding_chunks), lit(0)).alias(f"{name}_so_far")
            for name in count_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in count_columns
        ),
    )
    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(chunk_window)
        for name in count_columns
    }
    return (
        chunked.join(disable_broadcast(offsets), [*keys, "_chunk"])
        .withColumns(running_totals)
        .drop("_chunk")
    )
