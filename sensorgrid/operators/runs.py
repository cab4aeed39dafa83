"""Find maximal runs in a series (gaps and islands), such as sessions, episodes and stuck-sensor periods.

Runs are first found within time chunks in parallel. Only the resulting partial runs of a series are merged in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from sensorgrid.functions.time import MINUTES_PER_DAY, bucket_index, minutes
from sensorgrid.operators.ordered import CHUNK_KEYS, with_chunk_keys


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_minutes: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Merge ``run_start`` to ``run_end`` intervals that overlap or are at most `gap_minutes` apart.

    Aggregation runs in two stages, so each aggregate must read the column it is named after and be
    associative, like a sum or a maximum.
    """

    def merge_intervals(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("run_start", "run_end")
        prev_max_end = F.max("run_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return _merge_consecutive_runs(
            df,
            group_keys,
            window,
            col("run_start") <= prev_max_end + minutes(gap_minutes),
            aggregates,
        )

    by_day = intervals.withColumn("_day", bucket_index("run_start", MINUTES_PER_DAY))
    return merge_intervals(merge_intervals(by_day, [*keys, "_day"]), keys)


def find_constant_runs(
    readings: DataFrame,
    value_columns: Sequence[str],
    keys: Sequence[str],
    gap_minutes: int,
    min_minutes: int,
) -> DataFrame:
    """Find runs of consecutive readings with equal `value_columns` that last at least `min_minutes`.

    Readings are ordered by ``ts``, then ``id``. A gap of more than `gap_minutes` ends a run.
    """
    partial_runs = _find_chunk_runs(readings, value_columns, keys, gap_minutes)
    meets_min_duration = col("run_end") >= col("run_start") + minutes(min_minutes)
    is_chunk_start = col("_place") == 1
    # A short run that touches no chunk boundary cannot be extended to the minimum duration, so drop it early.
    candidates = partial_runs.filter(
        is_chunk_start | col("_closes") | meets_min_duration
    )

    series_window = Window.partitionBy(*keys).orderBy(*CHUNK_KEYS, "_place")
    prev_end, prev_values = (
        lag(column).over(series_window)
        for column in ("run_end", struct(*value_columns))
    )
    continues_run = is_chunk_start & _is_same_run(
        prev_end, col("run_start"), prev_values, value_columns, gap_minutes
    )
    aggregates = {name: first(name) for name in value_columns} | {
        "n_readings": F.sum("n_readings")
    }
    runs = _merge_consecutive_runs(
        candidates, keys, series_window, continues_run, aggregates
    )
    return runs.filter(meets_min_duration).select(
        *keys, "run_start", "run_end", "n_readings", *value_columns
    )


def _find_chunk_runs(
    readings: DataFrame,
    value_columns: Sequence[str],
    keys: Sequence[str],
    gap_minutes: int,
) -> DataFrame:
    """Find the runs within each chunk, with their first row number ``_place`` and an end-of-chunk flag ``_closes``.

    A run is built from only its first and last readings, whose row numbers give its length. Single-reading runs are
    dropped unless they are at a chunk boundary.
    """
    ts = col("ts")
    chunk_window = Window.partitionBy(*keys, *CHUNK_KEYS).orderBy("ts", "id")
    prev_ts, prev_values = (
        lag(column).over(chunk_window) for column in (ts, struct(*value_columns))
    )
    next_ts, next_values = (
        lead(column).over(chunk_window) for column in (ts, struct(*value_columns))
    )
    flagged = with_chunk_keys(readings, keys).withColumns(
        {
            "run_start": ts,
            "run_end": ts,
            "_place": row_number().over(chunk_window),
            "_closes": next_ts.isNull(),
            "_continues": _is_same_run(
                prev_ts, ts, prev_values, value_columns, gap_minutes
            ),
            "_is_continued": _is_same_run(
                ts, next_ts, next_values, value_columns, gap_minutes
            ),
        }
    )
    endpoints = flagged.filter(
        (col("_continues") != col("_is_continued"))
        | (col("_place") == 1)
        | col("_closes")
    )
    aggregates = {name: first(name) for name in value_columns} | {
        "n_readings": F.max("_place") - F.min("_place") + 1,
        "_place": F.min("_place"),
        "_closes": F.max("_closes"),
    }
    return _merge_consecutive_runs(
        endpoints, [*keys, *CHUNK_KEYS], chunk_window, col("_continues"), aggregates
    )


def _is_same_run(
    earlier_ts: Column,
    later_ts: Column,
    adjacent_values: Column,
    value_columns: Sequence[str],
    gap_minutes: int,
) -> Column:
    """Return whether a row is within `gap_minutes` of the adjacent row and has equal values; false if there is none."""
    return coalesce(
        (later_ts <= earlier_ts + minutes(gap_minutes))
        & (struct(*value_columns) == adjacent_values),
        lit(False),
    )


def _merge_consecutive_runs(
    partial_runs: DataFrame,
    group_keys: Sequence[str],
    window: WindowSpec,
    continues_run: Column,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate consecutive partial runs, starting a new run at each row where `continues_run` is not true."""
    flagged = partial_runs.withColumn("_break", when(continues_run, 0).otherwise(1))
    with_run_ids = flagged.withColumn("_run", F.sum("_break").over(window))
    runs = with_run_ids.groupBy(*group_keys, "_run").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return runs.drop("_run")
