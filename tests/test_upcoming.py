"""Tests for two-hour forecasts and the ventilation advice derived from them."""

import numpy as np
import pytest
from sensorgrid.models.temperature import forecast_temperature
from sensorgrid.models.upcoming import forecast_next_two_hours, plan_ventilation
from tests.support.compare import assert_same_rows, at


def test_forecasts_twelve_steps_from_latest_value_per_room(spark, realistic):
    actual = forecast_next_two_hours(spark, realistic.folder).toArrow()
    expected = realistic.query(
        """SELECT room, target_name, horizon, ts, ts + horizon * INTERVAL 10 MINUTE AS target_ts, current_value
        FROM (SELECT room, measure_name AS target_name, max(ts) AS ts, arg_max(value, ts) AS current_value
              FROM bucket_values WHERE bron = 'klimaat' AND measure_name IN ('co2', 'temperatuur') AND value IS NOT NULL
              GROUP BY ALL), range(1, 13) AS steps(horizon)""",
        "bucket_values",
    )
    assert_same_rows(actual.drop_columns("predicted"), expected)
    assert np.isfinite(actual["predicted"]).all()


def test_advice_follows_timetable_and_peak_forecast_beats_persistence_baseline(
    spark, realistic, tmp_path
):
    result = plan_ventilation(spark, realistic.folder, output=str(tmp_path)).toArrow()
    expected = realistic.query(
        """SELECT room, ts, co2 AS current_co2, has_lesson_ahead,
               if(count(*) OVER ahead = 12, max(co2) OVER ahead, NULL) AS peak
        FROM upcoming_lesson JOIN seasons ON ts::DATE BETWEEN first_day AND last_day
        WHERE co2 IS NOT NULL AND split <> 'train'
        WINDOW ahead AS (PARTITION BY room ORDER BY ts
                         RANGE BETWEEN INTERVAL 10 MINUTE FOLLOWING AND INTERVAL 2 HOUR FOLLOWING)""",
        "upcoming_lesson, seasons",
    )
    assert_same_rows(result.select(range(4)), expected.drop(columns="peak"))

    merged = result.to_pandas().merge(expected[["room", "ts", "peak"]])
    expected_advice = np.select(
        [~merged["has_lesson_ahead"], merged["expected_peak"] > 1000],
        ["off", "full"],
        "normal",
    )
    assert (
        list(merged["advice"]) == list(expected_advice)
        and len(set(expected_advice)) == 3
    )
    mse = (
        merged[["expected_peak", "current_co2"]]
        .sub(merged["peak"], axis=0)
        .pow(2)
        .mean()
    )
    assert mse["expected_peak"] < 0.5 * mse["current_co2"]
    assert len(list(tmp_path.glob("advice/data/*/room=*"))) == merged["room"].nunique()
