"""Impute missing values in each series from its own observations. Observed values are never modified.

Fitting and applying are separate steps, so an imputer can be fitted on the observed buckets, stored, and applied
to a dense grid or to later data. `fit_filter` restricts the rows used for fitting, e.g. to a training period.
A feature stays null if the series has no observations of it in those rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, mode, struct

from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.series import ROOM


class Imputer(Protocol):
    """Interface for a fitted imputer."""

    features: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute null feature values, returning the same rows and columns."""


@dataclass(frozen=True)
class ConstantImputer:
    """Imputes one constant per series and feature. `values` holds the key columns and one column per feature."""

    values: Lookup
    features: Sequence[str]
    keys: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute null feature values, returning the same rows and columns."""
        fill_values = self.values.narrowed(
            lambda rows: rows.select(*self.keys, struct(*self.features).alias("_fill"))
        )
        imputed_cols = {
            name: coalesce(name, col("_fill")[name]) for name in self.features
        }
        return (
            fill_values.attach(df, self.keys, "left")
            .withColumns(imputed_cols)
            .select(*df.columns)
        )


def fit_mean(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    fit_filter: Column | None = None,
) -> ConstantImputer:
    """Fit an imputer that uses each series' mean."""
    return _fit_constant_imputer(
        df, {name: avg(name) for name in features}, keys, fit_filter
    )


def fit_mode(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    fit_filter: Column | None = None,
) -> ConstantImputer:
    """Fit an imputer that uses each series' mode, for flags and states. Ties go to the smallest value."""
    return _fit_constant_imputer(
        df,
        {name: mode(name, deterministic=True) for name in features},
        keys,
        fit_filter,
    )


def _fit_constant_imputer(
    df: DataFrame,
    statistics: dict[str, Column],
    keys: Sequence[str],
    fit_filter: Column | None,
) -> ConstantImputer:
    train_df = df if fit_filter is None else df.filter(fit_filter)
    fill_values = train_df.groupBy(*keys).agg(
        *(statistic.alias(name) for name, statistic in statistics.items())
    )
    return ConstantImputer(Lookup.of(fill_values), list(statistics), keys)


def impute_mean(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    fit_filter: Column | None = None,
) -> DataFrame:
    """Impute nulls with the series' mean."""
    return fit_mean(df, features, keys, fit_filter).apply(df)


def impute_mode(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ROOM,
    fit_filter: Column | None = None,
) -> DataFrame:
    """Impute nulls with the series' most frequent value."""
    return fit_mode(df, features, keys, fit_filter).apply(df)


def count_null_features(features: Sequence[str]) -> Column:
    """Count the null features in each row."""
    return sum(col(name).isNull().cast("int") for name in features)


def impute_and_count(df: DataFrame, imputer: Imputer) -> DataFrame:
    """Apply an imputer and add ``n_filled``, the number of values imputed in each row."""
    null_count = count_null_features(imputer.features)
    return imputer.apply(df.withColumn("n_filled", null_count)).withColumn(
        "n_filled", col("n_filled") - null_count
    )
