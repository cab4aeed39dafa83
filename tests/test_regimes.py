"""The pruned changepoint search is exact and detects injected level shifts."""

from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.operators.changepoints import find_changepoints
from sensorgrid.plans.regimes import site_regime_changes
from tests.support.awkward import write_tables
from tests.support.brute_force import find_change_points_unpruned


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 9]), min_size=2, max_size=9),
    st.sampled_from([0, 0.1, 0.3, 1]),
)
@settings(deadline=None, max_examples=200)
def test_changepoints_are_optimal_with_ties_broken_by_fewest_then_earliest(
    series, penalty_factor
):
    values = np.array(series, float)
    penalty = penalty_factor * np.log(len(values)) * np.mean(np.diff(values) ** 2)

    def sort_key(changepoints):
        cost = sum(
            values[start:end].var() * (end - start)
            for start, end in pairwise([0, *changepoints, len(values)])
        )
        return (
            round(cost + penalty * len(changepoints), 9),
            len(changepoints),
            changepoints,
        )

    candidates = (
        list(indices)
        for count in range(len(values))
        for indices in combinations(range(1, len(values)), count)
    )
    assert find_changepoints(values, penalty_factor) == min(candidates, key=sort_key)


def test_pruned_search_matches_unpruned_and_constant_series_have_no_changepoints():
    rng = np.random.default_rng(0)
    values = 1e6 + np.repeat(rng.normal(0, 3, 12), rng.integers(1, 40, 12))
    values += rng.normal(size=len(values))
    assert find_changepoints(values) == find_change_points_unpruned(values) != []
    assert (
        find_changepoints(np.array([0.3, 0.1 + 0.2] * 9))
        == find_changepoints(np.array([7.0]))
        == []
    )


def test_detects_setpoint_change_within_split_in_all_rooms(spark, tmp_path):
    rng = np.random.default_rng(1)
    rooms = ["r1", "r2", "r3"]
    changed_at = datetime(2023, 11, 13)
    timestamps = [
        datetime(2023, 10, 1) + timedelta(hours=hours) for hours in range(0, 90 * 24, 3)
    ]

    def simulate_temperature(ts):
        is_heated = ts.weekday() < 5 and 7 <= ts.hour < 19
        return (19 + (ts >= changed_at) if is_heated else 15) + rng.normal(0, 0.3)

    readings = [
        (room, ts, None, simulate_temperature(ts))
        for room in rooms
        for ts in timestamps
    ]
    tables = {
        "lokalen": [(room, "north", 0) for room in rooms],
        "lokalen_sensoren": [(room, "klimaat", room) for room in rooms],
        "klimaat": [
            (reading_id, *reading) for reading_id, reading in enumerate(readings)
        ],
    }
    (change,) = site_regime_changes(spark, write_tables(tmp_path, tables)).collect()
    assert change[:7] == (
        "north",
        "temperatuur",
        changed_at.date(),
        date(2023, 11, 10),
        3,
        3,
        3,
    )
    assert abs(change.mean_shift - 1) < 0.1 and change.within_split == "valid1"
