"""Repartition by row count, for steps whose memory use grows with the number of rows per task.

Spark sizes tasks by compressed bytes, and sensor data compresses so well that one task may get tens of millions of
rows. An aggregation with nearly as many groups as rows then holds them all in memory without reducing the shuffle.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

TASK_ROWS_SETTING = "spark.sensorgrid.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Column added by `apply_partitioned`. Aggregations and windows that include it in their keys need no further shuffle.
PARTITION_COLUMN = "_piece"

_PARTITIONS_PER_TASK = 4
# Minimum rows per task to justify scheduling extra tasks on idle cores.
_MIN_TASK_ROWS = 20_000


class RowCounts(NamedTuple):
    """Row counts of a DataFrame, its largest period and its largest (period, key) group. All None if it is empty."""

    total: int | None
    largest_period: int | None
    largest_group: int | None


def apply_partitioned(
    df: DataFrame,
    period: Column,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    upper_bounds: RowCounts | None = None,
) -> DataFrame:
    """Repartition and apply `transform`, sizing the task count from an initial row count over the key columns.

    Rows with the same `period` and `keys` share a `PARTITION_COLUMN` value, and each period spans few partitions.
    `transform` may aggregate such rows and must preserve that column. If a skewed key exceeds the task row limit within
    one period, `transform` runs before the repartition so that map-side aggregation reduces the skew. Passing
    `upper_bounds` skips the counting pass, provided that the bounds rule out such skew.
    """
    spark = df.sparkSession
    max_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    bounds_rule_out_skew = (
        upper_bounds is not None and (upper_bounds.largest_group or 0) <= max_rows
    )
    row_counts = upper_bounds if bounds_rule_out_skew else _count_rows(df, period, keys)
    n_rows, largest_period, largest_group = (count or 1 for count in row_counts)

    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS)
    n_tasks = max(math.ceil(n_rows / max_rows), usable_cores)
    shards_per_period = math.ceil(
        _PARTITIONS_PER_TASK * n_tasks * largest_period / n_rows
    )
    keyed = df.withColumn(
        PARTITION_COLUMN,
        xxhash64(period, pmod(xxhash64(*keys), lit(shards_per_period))),
    )
    if largest_group > max_rows:
        return transform(keyed).repartition(n_tasks, PARTITION_COLUMN)
    return transform(keyed.repartition(n_tasks, PARTITION_COLUMN))


def weighted_row_counts(
    df: DataFrame, period: Column, keys: Sequence[str], weight: int
) -> RowCounts:
    """Return bounds that scale `apply_partitioned`'s task count for a step that holds `weight` times its input rows."""
    total, largest_period, largest_group = (
        count or 0 for count in _count_rows(df, period, keys)
    )
    return RowCounts(weight * total, weight * largest_period, largest_group)


def _count_rows(df: DataFrame, period: Column, keys: Sequence[str]) -> RowCounts:
    group_counts = df.groupBy(period.alias("_period"), *keys).agg(
        F.count("*").alias("_rows")
    )
    period_counts = group_counts.groupBy("_period").agg(
        F.sum("_rows").alias("total"), F.max("_rows").alias("most")
    )
    return RowCounts(
        *period_counts.select(F.sum("total"), F.max("total"), F.max("most")).first()
    )
