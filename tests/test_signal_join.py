"""Tests that joining signals by day gives the same correlations as joining them by bucket."""

import numpy as np
import pandas as pd
import pytest

from sensorgrid.operators.signal_join import correlate_candidate_pairs
from tests.support.compare import after, create_df, rows
from tests.support.work import count_operator_output_rows


def test_daily_join_with_gaps_matches_correlation_over_shared_buckets(spark):
    rng, n_days = np.random.default_rng(0), 4
    base_signal = rng.normal(size=n_days * 144) + np.repeat(np.arange(n_days), 144)
    values = pd.DataFrame(
        {
            signal: base_signal + rng.normal(0, 0.1, len(base_signal))
            for signal in range(3)
        }
    )
    values = values.mask(rng.random(values.shape) < 0.2)
    values.loc[:71, 0] = values.loc[72:287, 1] = np.nan
    points = [
        (n, "moving", after(10 * bucket), value)
        for n in values
        for bucket, value in values[n].dropna().items()
    ]
    points += [
        (n, "still", after(10 * bucket), 0.1) for n in values for bucket in range(200)
    ]
    signals = create_df(
        spark, "signal_id long, channel string, ts timestamp_ntz, value double", points
    )

    actual = correlate_candidate_pairs(signals, signals)
    expected = []
    for left, right in (
        (left, right) for left in values for right in values if left != right
    ):
        shared = values[[left, right]].dropna()
        expected.append(
            (
                left,
                right,
                "moving",
                len(shared),
                pytest.approx(shared[left].corr(shared[right]), abs=1e-12),
            )
        )
        expected.append((left, right, "still", 200, None))
    assert rows(actual) == expected
    assert max(count_operator_output_rows(actual, "Join")) <= len(expected) * n_days
