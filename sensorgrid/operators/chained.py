"""Chained-equation imputation (MICE), fitted per series without collecting a series' rows in one task.

Missing values are initialised to the column means. Each sweep then regresses every feature on the others and
re-imputes its missing values. These steps are linear, so rows with the same missingness pattern share one affine
map from observed to imputed values, and fitting needs only each pattern's count, means and covariances:

1. Spark aggregates those moments per series and pattern.
2. `chained_solver` runs the sweeps on the moments and yields those at which the series may have converged.
3. One pass over the incomplete rows finds the first of these sweeps in which every row is within tolerance.
4. That sweep's maps are joined to the rows and applied as column expressions.

The number of passes over the data does not depend on the number of sweeps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    expr,
    get,
    greatest,
    lit,
    min_by,
    nanvl,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from sensorgrid.operators.chained_solver import PatternMoments, iter_stopping_candidates
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.series import ROOM
from sensorgrid.runtime import checkpoint, materialize, repartition_across_cores

MAX_SWEEPS = 10
TOLERANCE = 1e-3

_MAX_FEATURES = 62
_CANDIDATE_FIELDS = [
    StructField("_pattern", LongType()),
    StructField("_sweep", IntegerType()),
    StructField("_map", ArrayType(DoubleType())),
    StructField("_change", ArrayType(DoubleType())),
    StructField("_allowed_change", DoubleType()),
]


@dataclass(frozen=True)
class ChainedImputer:
    """One fitted affine map per series and missingness pattern. Rows with an unseen pattern are not imputed."""

    maps: Lookup
    features: Sequence[str]
    keys: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Return `df` with missing feature values imputed."""
        joined = self.maps.attach(
            _with_missing_pattern(df, self.features), [*self.keys, "_pattern"], "left"
        )
        predicted = joined.withColumn(
            "_predicted", _apply_affine_map("_map", self.features)
        )
        imputed_columns = {
            name: coalesce(name, nanvl(get("_predicted", index), lit(None)))
            for index, name in enumerate(self.features)
        }
        return predicted.withColumns(imputed_columns).select(*df.columns)


def impute_chained(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    fit_filter: Column | None = None,
    max_sweeps: int = MAX_SWEEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Impute each series' missing values using chained Bayesian ridge regressions on its other features."""
    materialized_df = materialize(df)
    return fit_chained_imputer(
        materialized_df, features, keys, fit_filter, max_sweeps, tolerance
    ).apply(materialized_df)


def fit_chained_imputer(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    fit_filter: Column | None = None,
    max_sweeps: int = MAX_SWEEPS,
    tolerance: float = TOLERANCE,
    series_length: Column | None = None,
) -> ChainedImputer:
    """Fit the imputation maps for each series. `df` is read twice, so it should be materialized.

    Fitting stops after `max_sweeps`, or once every row's summed absolute change in a sweep is below `tolerance`
    times the series' largest absolute observed value. If `df` omits rows in which all features are null, pass
    each series' total row count as `series_length` to account for them. Rows that fail `fit_filter` get a map
    for their pattern but do not affect the fit.
    """
    if not 0 < len(features) <= _MAX_FEATURES or max_sweeps < 1:
        raise ValueError(
            f"Chained imputation takes 1 to {_MAX_FEATURES} features and at least one sweep"
        )
    flagged_df = _with_missing_pattern(df, features).withColumn(
        "_learns", lit(True) if fit_filter is None else fit_filter
    )
    schema = StructType([*(df.schema[key] for key in keys), *_CANDIDATE_FIELDS])

    def fit_series(key: tuple, patterns: pd.DataFrame) -> pd.DataFrame:
        bitmasks, moments = _unpack_pattern_moments(
            patterns.sort_values("_pattern"), len(features)
        )
        allowed_change = tolerance * patterns["largest"].fillna(0.0).max()
        candidate_rows = [
            (
                *key,
                bitmask,
                sweep.number,
                affine_map.ravel(),
                change.ravel(),
                None if sweep.is_final else allowed_change,
            )
            for sweep in iter_stopping_candidates(moments, allowed_change, max_sweeps)
            for bitmask, affine_map, change in zip(bitmasks, sweep.maps, sweep.changes)
            if bitmask
        ]
        return pd.DataFrame(candidate_rows, columns=schema.names)

    total_rows = (
        series_length if series_length is not None and fit_filter is None else lit(0)
    )
    moments = repartition_across_cores(
        _aggregate_pattern_moments(flagged_df, features, keys, total_rows), keys
    )
    candidates = Lookup.of(moments.groupBy(*keys).applyInPandas(fit_series, schema))

    non_final_sweeps = candidates.narrowed(
        lambda sweeps: sweeps.dropna(subset="_allowed_change").drop("_map")
    )
    row_change = aggregate(
        _apply_affine_map("_change", features),
        lit(0.0),
        lambda acc, change: acc + F.abs(change),
    )
    # The inner join drops complete rows. An explicit filter would reference every feature, and Spark infers a
    # constraint from such a filter for each combination of aliased columns.
    unconverged = (
        non_final_sweeps.attach(flagged_df.where("_learns"), [*keys, "_pattern"])
        .where(row_change >= col("_allowed_change"))
        .select(*keys, "_sweep")
        .distinct()
    )
    stopping_sweeps = candidates.rows.join(unconverged, [*keys, "_sweep"], "left_anti")
    maps = stopping_sweeps.groupBy(*keys, "_pattern").agg(
        min_by("_map", "_sweep").alias("_map")
    )
    return ChainedImputer(
        Lookup(checkpoint(maps), candidates.fits_broadcast), features, keys
    )


def _with_missing_pattern(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``_pattern`` bitmask in which bit i is set if feature i is null."""
    bits = (
        f"if(`{name}` IS NULL, {1 << index}L, 0L)"
        for index, name in enumerate(features)
    )
    return df.withColumn("_pattern", expr(" + ".join(bits)))


def _apply_affine_map(matrix_col: str, features: Sequence[str]) -> Column:
    """Multiply a row-major flattened matrix by the observed values followed by a 1. Null if the matrix is null.

    Uses higher-order functions because expanding every product would generate code too large for the JVM to compile.
    """
    inputs = "".join(f"coalesce(`{name}`, 0D), " for name in features) + "1D"
    width = len(features) + 1
    products = f"zip_with(slice({matrix_col}, _start, {width}), array({inputs}), (weight, value) -> weight * value)"
    row_starts = f"sequence(1, array_size({matrix_col}), {width})"
    return expr(
        f"transform({row_starts}, _start -> aggregate({products}, 0D, (total, term) -> total + term))"
    )


def _aggregate_pattern_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], series_length: Column
) -> DataFrame:
    values = [when(col("_learns"), col(name)) for name in features]
    pairs = combinations_with_replacement(values, 2)
    return df.groupBy(*keys, "_pattern").agg(
        count_if("_learns").alias("n_rows"),
        F.max(series_length).alias("series_length"),
        F.max(greatest(lit(0.0), *map(F.abs, values))).alias("largest"),
        array(*map(avg, values)).alias("means"),
        array(*(covar_pop(left, right) for left, right in pairs)).alias("covariances"),
    )


def _unpack_pattern_moments(
    patterns: pd.DataFrame, n_features: int
) -> tuple[np.ndarray, PatternMoments]:
    """Convert one series' aggregated moments to arrays, appending a pattern for omitted all-null rows if absent."""
    bitmasks = patterns["_pattern"].to_numpy()
    counts = patterns["n_rows"].to_numpy()
    n_omitted = patterns["series_length"].max() - counts.sum()
    all_missing = (1 << n_features) - 1
    if all_missing not in bitmasks:
        bitmasks = np.append(bitmasks, all_missing)
        counts = np.append(counts, max(n_omitted, 0))

    n_patterns, (row_idx, col_idx) = len(patterns), np.triu_indices(n_features)
    means = np.zeros((len(bitmasks), n_features))
    covariances = np.zeros((len(bitmasks), n_features, n_features))
    means[:n_patterns] = np.nan_to_num(np.stack(patterns["means"]))
    upper_triangles = np.nan_to_num(np.stack(patterns["covariances"]))
    covariances[:n_patterns, row_idx, col_idx] = covariances[
        :n_patterns, col_idx, row_idx
    ] = upper_triangles
    missing = (bitmasks[:, None] >> np.arange(n_features)) & 1 == 1
    return bitmasks, PatternMoments(missing, counts, means, covariances)
