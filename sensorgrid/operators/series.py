"""Select, crop and label keyed time series.

A span is a row of key columns with ``first_ts`` and ``last_ts``, both inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from sensorgrid.functions.time import BUCKET_MINUTES, minute_of_day, minutes
from sensorgrid.functions.values import to_finite_double
from sensorgrid.operators.lookup import Lookup
from sensorgrid.periods import Period, validate_periods, is_in_periods, period_name

ROOM = ("room",)


def set_event_time(df: DataFrame, column: str = "tijdstip") -> DataFrame:
    """Use the insertion time as the event time ``ts``, because device timestamps are often missing or wrong."""
    return df.withColumnRenamed(column, "ts").drop("msg_timestamp")


def select_features(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ROOM
) -> DataFrame:
    """Select the keys, ``ts`` and the features cast to finite doubles, in the given order."""
    if unknown := [name for name in features if name not in df.columns]:
        raise ValueError(f"Unknown measures: {', '.join(unknown)}")
    return df.select(
        *keys, "ts", *(to_finite_double(name).alias(name) for name in features)
    )


def prefix_columns(df: DataFrame, prefix: str, features: Sequence[str]) -> DataFrame:
    """Prefix feature columns with their source, so that shared names such as ``co2`` do not collide in a join."""
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in features})


def compute_series_extents(
    df: DataFrame, keys: Sequence[str] = ROOM, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute each series' span and any `extra_aggregates` in one pass. Rows with null values are included."""
    return df.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *extra_aggregates
    )


def intersect_spans(spans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the latest start and earliest end of each group's spans. If they are disjoint, the end precedes the start."""
    return spans.groupBy(*group_keys).agg(
        F.max("first_ts").alias("first_ts"), F.min("last_ts").alias("last_ts")
    )


def compute_common_window(
    df: DataFrame, keys: Sequence[str] = ROOM, group_keys: Sequence[str] = ("site",)
) -> DataFrame:
    """Compute the span covered by all series in each group."""
    return intersect_spans(compute_series_extents(df, [*group_keys, *keys]), group_keys)


def narrow_to_common_window(
    spans: DataFrame, keys: Sequence[str] = ROOM, group_keys: Sequence[str] = ("site",)
) -> DataFrame:
    """Replace each sub-series span (e.g. per device in a room) with its group's span from `compute_common_window`."""
    series_window = Window.partitionBy(*group_keys, *keys)
    group_window = Window.partitionBy(*group_keys)
    return (
        spans.repartition(*group_keys)
        .withColumns(
            {
                "first_ts": F.min("first_ts").over(series_window),
                "last_ts": F.max("last_ts").over(series_window),
            }
        )
        .withColumns(
            {
                "first_ts": F.max("first_ts").over(group_window),
                "last_ts": F.min("last_ts").over(group_window),
            }
        )
    )


def is_in_span() -> Column:
    """Return whether a row's ``ts`` falls within its joined span."""
    return col("ts").between(col("first_ts"), col("last_ts"))


def crop_to_window(
    df: DataFrame, spans: Lookup, join_keys: Sequence[str] = ("site",)
) -> DataFrame:
    """Filter to the rows that fall within their group's span."""
    joined = spans.narrowed(
        lambda spans_df: spans_df.select(*join_keys, "first_ts", "last_ts")
    ).attach(df, join_keys)
    return joined.filter(is_in_span()).select(*df.columns)


def compute_aligned_extents(
    df: DataFrame,
    keys: Sequence[str] = ROOM,
    bucket_minutes: int = BUCKET_MINUTES,
    observed_at: str = "ts",
) -> DataFrame:
    """Compute each series' span, starting at its earliest row observed in the first minute of a bucket.

    This ensures that the first bucket is complete. Series with no such row are omitted.
    """
    is_bucket_start = minute_of_day(observed_at) % bucket_minutes == 0
    first_ts = F.min(when(is_bucket_start, col("ts"))).alias("first_ts")
    return (
        df.groupBy(*keys)
        .agg(first_ts, F.max("ts").alias("last_ts"))
        .dropna(subset="first_ts")
    )


def trim_to_aligned_start(
    df: DataFrame, keys: Sequence[str] = ROOM, bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Drop each series' rows before the start found by `compute_aligned_extents`."""
    return crop_to_window(
        df, Lookup.of(compute_aligned_extents(df, keys, bucket_minutes)), keys
    )


def split_by_period(
    df: DataFrame, periods: Sequence[Period], column: str = "ts"
) -> DataFrame:
    """Add the name of each row's period as ``split``, and drop the rows outside all periods."""
    return df.withColumn("split", period_name(periods, column)).filter(
        is_in_periods(periods, column)
    )


def clip_spans_to_periods(
    spans: DataFrame, periods: Sequence[Period], bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Intersect bucket spans with the periods, returning one row per non-empty overlap."""
    validate_periods(periods)
    bounds = (
        struct(
            period.start.alias("_from"),
            (period.end - minutes(bucket_minutes)).alias("_to"),
        )
        for period in periods
    )
    clipped = spans.select("*", inline(array(*bounds))).withColumns(
        {"first_ts": greatest("first_ts", "_from"), "last_ts": least("last_ts", "_to")}
    )
    return clipped.filter(col("first_ts") <= col("last_ts")).select(*spans.columns)
