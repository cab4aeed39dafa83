"""Tests that sketch-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from sensorgrid.plans.sketches import (
    approx_co2_quantiles,
    approx_delay_quantiles,
    approx_reporting_minutes,
)
from tests.support.compare import rows


@pytest.fixture(params=["awkward", "realistic"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability, rank_error):
    sorted_values = np.sort(values)
    ranks = [
        math.floor((probability - rank_error) * len(sorted_values)),
        math.ceil((probability + rank_error) * len(sorted_values)),
    ]
    low, high = sorted_values[np.clip(ranks, 1, len(sorted_values)) - 1]
    assert low <= estimate <= high


def test_co2_quantiles(spark, tables):
    exact = tables.query(
        """SELECT list(value) AS found FROM room_values
        WHERE bron = 'klimaat' AND measure_name = 'co2' AND value IS NOT NULL
        GROUP BY room, date_trunc('month', tijdstip) ORDER BY room, date_trunc('month', tijdstip)""",
        "room_values",
    )
    estimated = rows(approx_co2_quantiles(spark, tables.folder))
    for (_, _, count, *quantiles), values in zip(
        estimated, exact["found"], strict=True
    ):
        assert count == len(values)
        for quantile, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(quantile, values, probability, 0.001)


def test_delay_quantiles(spark, tables):
    delays = tables.query(
        "SELECT bron, delay FROM readings WHERE delay IS NOT NULL", "readings"
    )
    estimated = rows(approx_delay_quantiles(spark, tables.folder))
    assert len(estimated) == 4 * delays["bron"].nunique()
    for source, per_mille, count, delay in estimated:
        values = delays["delay"][delays["bron"] == source]
        assert count == len(values)
        assert_near_quantile(delay, values, per_mille / 1000, 0.0001)


def test_reporting_minutes(spark, tables):
    exact = tables.query(
        """SELECT bron, period_name, count(*), count(DISTINCT device_id),
               count(DISTINCT (device_id, date_trunc('minute', tijdstip)))
        FROM (SELECT *, unnest([strftime(tijdstip, '%Y-%m'), 'all']) AS period_name FROM readings)
        WHERE device_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        "readings",
    )
    estimated = rows(approx_reporting_minutes(spark, tables.folder))
    for actual, expected in zip(estimated, exact.itertuples(index=False), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)
