"""Mergeable quantile sketches with a relative error bound (DDSketch: Masson, Rim and Lee, 2019), stored as rows.

A sketch counts non-negative values in geometrically growing buckets. Sketches merge by summing their counts, so the
result is independent of partitioning and row order. Each sketch has at most a few thousand rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.005

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold fall into bucket 0 and are reported as zero.
_MIN_VALUE = 1e-6


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-null values per key, as rows of the key columns, a ``bucket`` and its count ``n``."""
    bucket = ceil(
        log(greatest(col(value_col) / _MIN_VALUE, lit(1.0))) / math.log(_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example to roll up subgroups or combine several batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` per key and, for each named quantile, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*keys)
    bucket_value = when(
        col("bucket") > 0,
        _MIN_VALUE * (1 - RELATIVE_ERROR) * F.pow(_GROWTH_FACTOR, "bucket"),
    ).otherwise(0.0)
    cdf_df = sketches.withColumn(
        "reached", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    estimates = [
        F.min(when(col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cdf_df.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
