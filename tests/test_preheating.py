"""The preheating plan respects custom setpoints and a custom target hour."""

from sensorgrid.models.preheating import plan_preheating
from tests.support.compare import assert_same_rows


def test_custom_setpoints_and_warm_hour(spark, realistic, tmp_path):
    options = {"day_setpoint": 22.5, "night_setpoint": 17.0, "warm_hour": 3}
    expected = realistic.plan_preheating(*options.values())
    assert_same_rows(
        plan_preheating(spark, realistic.folder, output=str(tmp_path), **options),
        expected,
    )
    assert expected["is_reachable"].nunique() == 2
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("plan/data/*/room=*")
    } == set("room=" + expected["room"])
