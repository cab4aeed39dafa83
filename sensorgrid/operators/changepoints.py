"""Penalised changepoint detection: split series into segments of constant mean (PELT; Killick et al., 2012)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    lag,
    pandas_udf,
    struct,
)

# Equality tolerances: absolute for values, and relative to the whole series' cost for costs.
_SAME_VALUE, _SAME_COST = 1e-9, 1e-12


def segment_by_mean_shift(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    penalty_factor: float = 1.0,
) -> DataFrame:
    """Return one row per segment: ``first`` and ``last`` of `order_col`, ``n_points``, ``mean_value`` and ``level_shift``.

    The segmentation minimises the squared deviations from the segment means plus a penalty per changepoint. For a series
    of n points, the penalty is `penalty_factor` * ln(n) * the mean squared first difference. Ties go to the fewest
    changepoints, then the earliest. The first segment has a null ``level_shift``, and null values are ignored.

    The search is exact, so each series is collected into a single task. Downsample first, e.g. to one point per day.
    """
    if penalty_factor < 0:
        raise ValueError("A cut cannot have a negative price")

    @pandas_udf("array<int>")
    def assign_segment_ids(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: np.searchsorted(
                find_changepoints(values, penalty_factor),
                np.arange(len(values)),
                "right",
            )
        )

    sorted_points = array_sort(
        collect_list(struct(col(order_col).alias("at"), col(value_col).alias("value")))
    )
    series = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(sorted_points.alias("_point"))
    )
    segments = (
        series.withColumn("_segment", assign_segment_ids("_point.value"))
        .select(*keys, inline(arrays_zip("_point", "_segment")))
        .groupBy(*keys, "_segment")
        .agg(
            F.min("_point.at").alias("first"),
            F.max("_point.at").alias("last"),
            count("*").cast("int").alias("n_points"),
            avg("_point.value").alias("mean_value"),
        )
    )
    previous_mean = lag("mean_value").over(
        Window.partitionBy(*keys).orderBy("_segment")
    )
    return segments.withColumn("level_shift", col("mean_value") - previous_mean).drop(
        "_segment"
    )


def find_changepoints(values: np.ndarray, penalty_factor: float = 1.0) -> list[int]:
    """Return the start index of every segment after the first.

    Uses dynamic programming over the suffixes of the series, with segment costs computed from cumulative sums. A
    candidate end for the first segment is pruned once its cost exceeds the best by more than the penalty, as it can
    never be optimal again. Pruning keeps the running time close to linear.
    """
    n = len(values)
    if np.ptp(values) < _SAME_VALUE:
        return []
    penalty = penalty_factor * np.log(n) * np.mean(np.diff(values) ** 2)
    centred = values - np.mean(values)
    cumsum, cumsum_sq = (np.append(0, np.cumsum(centred**power)) for power in (1, 2))
    tolerance = _SAME_COST * cumsum_sq[-1]

    # Per suffix: its minimum cost including a leading changepoint, its segment count, and the end of its first segment.
    cost = np.zeros(n + 1)
    n_segments = np.zeros(n + 1, np.int64)
    first_end = np.full(n + 1, n)
    ends = np.array([n])
    for start in reversed(range(n)):
        total_costs = (
            cumsum_sq[ends]
            - cumsum_sq[start]
            - (cumsum[ends] - cumsum[start]) ** 2 / (ends - start)
            + cost[ends]
        )
        best_ends = ends[total_costs <= total_costs.min() + tolerance]
        first_end[start] = best_ends[n_segments[best_ends].argmin()]
        cost[start], n_segments[start] = (
            total_costs.min() + penalty,
            n_segments[first_end[start]] + 1,
        )
        ends = np.append(start, ends[total_costs <= cost[start] + tolerance])

    boundaries = [int(first_end[0])]
    while boundaries[-1] < n:
        boundaries.append(int(first_end[boundaries[-1]]))
    return boundaries[:-1]
