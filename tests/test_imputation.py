"""Tests that moment-based chained imputation matches the row-wise reference implementation."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sensorgrid.operators import chained_solver
from sensorgrid.operators.chained import fit_chained_imputer, impute_chained
from sensorgrid.operators.impute import impute_and_count, fit_mean, impute_mean
from sensorgrid.runtime import materialize
from sensorgrid.sources.catalog import WEATHER
from tests.support import rowwise_imputer
from tests.support.compare import assert_same_rows, create_df, rows

PAIRS_SCHEMA = "room string, n int, x double, y double"
FEATURES = ["a", "b", "c", "d"]


def make_correlated_series(seed: int) -> np.ndarray:
    """Generate four features from two latent factors, with different scales and random missing-value rates."""
    rng = np.random.default_rng(seed)
    length = rng.integers(12, 120)
    noise = rng.normal(size=(length, 4)) * rng.choice([0.05, 0.3, 1.0])
    values = (rng.normal(size=(length, 2)) @ rng.normal(size=(2, 4)) + noise) * [
        1,
        3,
        10,
        0.5,
    ] + [0, 20, 5, -2]
    values[rng.random(values.shape) < rng.uniform(0.02, 0.35, size=4)] = np.nan
    values[rng.random(length) < rng.choice([0, 0.1])] = np.nan
    return values


@pytest.fixture(scope="module")
def many_series() -> pd.DataFrame:
    room_pdfs = (
        pd.DataFrame(make_correlated_series(seed), columns=FEATURES).assign(
            room=f"r{seed}"
        )
        for seed in range(150)
    )
    return pd.concat(room_pdfs, ignore_index=True).reset_index(names="n")


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def test_each_series_stops_at_same_iteration_as_rowwise_reference(spark, many_series):
    iteration_counts = {
        rowwise_imputer.impute_series(make_correlated_series(seed))[1]
        for seed in range(150)
    }
    assert iteration_counts >= set(range(2, 11))
    imputed_df = impute_chained(
        to_spark_df(spark, many_series).repartition(5), FEATURES
    )
    assert_same_rows(
        imputed_df, rowwise_imputer.impute_per_series(many_series, "room", FEATURES)
    )


def test_all_null_rows_can_be_excluded_from_fit(spark, many_series):
    full_df = to_spark_df(spark, many_series)
    observed_df = full_df.dropna(how="all", subset=FEATURES).join(
        full_df.groupBy("room").count(), "room"
    )
    imputer = fit_chained_imputer(observed_df, FEATURES, series_length=col("count"))
    assert_same_rows(
        imputer.apply(full_df),
        rowwise_imputer.impute_per_series(many_series, "room", FEATURES),
    )


def test_imputes_renamed_columns_at_weather_schema_width(spark):
    rng = np.random.default_rng(0)
    features = [f"f{i}" for i in range(len(WEATHER.measures))]
    values = rng.normal(size=(200, 3)) @ rng.normal(
        size=(3, len(features))
    ) + rng.normal(size=(200, len(features)))
    pdf = (
        pd.DataFrame(values, columns=features)
        .mask(rng.random(values.shape) < 0.02)
        .assign(room="a")
    )
    pdf = pdf.reset_index(names="n")
    renamed_df = materialize(to_spark_df(spark, pdf.add_prefix("raw_"))).toDF(
        *pdf.columns
    )
    imputed_df = fit_chained_imputer(renamed_df, features).apply(renamed_df)
    assert_same_rows(
        imputed_df, rowwise_imputer.impute_per_series(pdf, "room", features)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), length=st.integers(1, 60), width=st.integers(1, 5))
def test_bayesian_ridge_from_moments_matches_rowwise_reference(seed, length, width):
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(length, width)) * rng.uniform(0.5, 20, size=width)
    target = inputs @ rng.normal(size=width) + rng.normal(size=length)
    x = inputs - inputs.mean(axis=0)
    y = target - target.mean()
    coefficients = chained_solver.fit_bayesian_ridge(x.T @ x, x.T @ y, y @ y, length)
    assert coefficients == pytest.approx(
        rowwise_imputer.bayesian_ridge(inputs, target)[0], abs=1e-6
    )


def test_imputes_edge_case_series(spark):
    linear = [
        ("line", x, float(x), None if x == 5 else 2.0 * x + 1) for x in range(1, 21)
    ]
    jointly_missing = [
        ("together", n, *pair)
        for n, pair in enumerate([(1.0, 10.0), (None, None), (3.0, 20.0), (5.0, 60.0)])
    ]
    single_feature = [("lone", n, x, None) for n, x in enumerate([1.0, None, 5.0])]
    constant = [("flat", 0, 0.0, 0.0), ("flat", 1, 0.0, None)]
    df = create_df(
        spark,
        PAIRS_SCHEMA,
        linear
        + jointly_missing
        + single_feature
        + constant
        + [("blank", 0, None, None)],
    )

    imputed = {
        row[:2]: row[2:]
        for row in rows(impute_and_count(df, fit_chained_imputer(df, ["x", "y"])))
    }

    assert imputed["line", 5] == pytest.approx((5, 11, 1), abs=1e-3)
    assert imputed["line", 6] == (6, 13, 0)
    assert imputed["together", 1] == pytest.approx((3, 30, 2))
    assert imputed["lone", 1] == (3, None, 1)
    assert imputed["flat", 1] == (0, 0, 1)
    assert imputed["blank", 0] == (None, None, 0)


@pytest.mark.parametrize("impute, expected", [(impute_chained, 201), (impute_mean, 10)])
def test_rows_outside_fit_filter_are_imputed_but_excluded_from_fit(
    spark, impute, expected
):
    train_rows = [("a", n, float(n), 2.0 * n + 1) for n in range(10)]
    holdout_rows = [
        ("a", 10, 3.0, -5000.0),
        ("a", 11, 100.0, None),
        ("new", 12, 1.0, None),
        ("new", 13, 1.0, 7.0),
    ]
    imputed = dict(
        rows(
            impute(
                create_df(spark, PAIRS_SCHEMA, train_rows + holdout_rows),
                ["x", "y"],
                fit_filter=col("n") < 10,
            ),
            "n",
            "y",
        )
    )
    assert imputed[11] == pytest.approx(expected, abs=1e-2)
    assert (imputed[10], imputed[12]) == (-5000, None)


def test_fitted_mean_imputer_applies_to_new_data(spark):
    imputer = fit_mean(
        create_df(spark, PAIRS_SCHEMA, [("a", 0, 1.0, None), ("a", 1, 2.0, None)]),
        ["x", "y"],
    )
    new_df = create_df(spark, PAIRS_SCHEMA, [("a", 2, None, None), ("b", 3, None, 4.0)])
    assert rows(imputer.apply(new_df)) == [("a", 2, 1.5, None), ("b", 3, None, 4.0)]
