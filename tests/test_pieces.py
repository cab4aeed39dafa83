"""The number of tasks scales with the input size, so rows per task stay bounded."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sensorgrid.operators.pieces import (
    PARTITION_COLUMN,
    TASK_ROWS_SETTING,
    apply_partitioned,
)
from sensorgrid.streaming.verification import _verified
from tests.support.compare import after, create_df, rows

ROWS_PER_TASK = 500


@pytest.fixture
def session(spark):
    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_SETTING, ROWS_PER_TASK)
    return small_task_session


def max_rows_per_task(df, count_col):
    return max(
        total for _, total in df.groupBy(spark_partition_id()).sum(count_col).collect()
    )


@pytest.mark.parametrize("n_rows, n_periods", [(4000, 1), (16_000, 1), (16_000, 400)])
def test_task_size_is_bounded_for_any_distribution_over_periods(
    session, n_rows, n_periods
):
    df = session.range(n_rows).selectExpr(
        "id DIV 4 AS key", f"id DIV 4 % {n_periods} AS period"
    )
    counts_df = apply_partitioned(
        df,
        col("period"),
        ["key"],
        lambda partitioned_df: partitioned_df.groupBy(PARTITION_COLUMN, "key").count(),
    )
    assert rows(counts_df, "key", "count") == [(key, 4) for key in range(n_rows // 4)]
    assert max_rows_per_task(counts_df, "count") <= 3 * ROWS_PER_TASK


def test_aggregation_is_exact_for_skewed_null_keys_and_empty_input(session):
    df = session.range(5000).selectExpr(
        "if(id < 10, id, NULL) AS key", "if(id < 5, 0, NULL) AS period"
    )
    for input_df, expected in (
        (df, [*((key, 1) for key in range(10)), (None, 4990)]),
        (df.limit(0), []),
    ):
        counts_df = apply_partitioned(
            input_df,
            col("period"),
            ["key"],
            lambda partitioned_df: partitioned_df.groupBy(
                PARTITION_COLUMN, "key"
            ).count(),
        )
        assert rows(counts_df, "key", "count") == expected


def test_forecast_steps_are_verified_in_small_tasks(session):
    step_schema = "forecast_id long, step_no int, site string, ts timestamp_ntz, lead_hours int, apparent_temperature float"
    pairs = [
        (n // 4, 0, "s", after(n // 4), 1, 5.0, n, float(n % 4)) for n in range(10_000)
    ]
    verified_df = _verified(
        create_df(
            session,
            f"{step_schema}, reading_id long, air_temperature double",
            pairs * 2,
        )
    )
    assert rows(verified_df, "forecast_id", "n_values", "forecast_error") == [
        (n, 4, 3.5) for n in range(2500)
    ]
    assert 2 * max_rows_per_task(verified_df, "n_values") <= 3 * ROWS_PER_TASK
