"""Helpers to build small DataFrames and compare results regardless of row order."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def at(time_of_day: str, day: str = "2024-01-01") -> datetime:
    """Return a naive datetime on `day` for a time such as '00:10' or '00:20:30'."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def after(minutes: float) -> datetime:
    """Return the datetime `minutes` minutes after 2024-01-01 00:00."""
    return at("00:00") + timedelta(minutes=minutes)


def create_df(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that naive timestamps are not subject to time zone conversion."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = list(zip(*(column.to_pylist() for column in table.columns)))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, column order and rows match, as well as types if `expected` is an Arrow table."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        assert actual_table.column_names == list(expected.columns)
        expected = pa.Table.from_pandas(
            expected, actual_table.schema, preserve_index=False
        )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows

    non_float_columns = [
        field.name
        for field in actual_table.schema
        if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    for name in actual_table.column_names:
        left, right = actual_table[name], expected[name]
        if name in non_float_columns:
            is_equal = pc.fill_null(pc.equal(left, right), False).to_numpy()
        else:
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
        mismatches = np.flatnonzero(
            ~(is_equal | (left.is_null().to_numpy() & right.is_null().to_numpy()))
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first {actual_table.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
