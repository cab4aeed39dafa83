"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorgrid import SensorData
from sensorgrid.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from sensorgrid.plans import forecasts, lessons, model_inputs, quality
from sensorgrid.runtime import get_shared_folder
from tests.support.compare import rows


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(job):
        job(spark, awkward.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_readings_are_column_pruned_and_broadcast_joined_to_rooms(plan_of):
    plan = plan_of(model_inputs.calendar_features)
    assert (
        "ReadSchema: struct<sensor_id:string,tijdstip:timestamp_ntz,temperatuur:float,co2:float>"
        in plan
    )
    assert "BroadcastHashJoin" in plan and "partial_avg" in plan
    assert count_shuffles(plan) == 1


def test_period_filters_are_pushed_down_and_horizons_share_one_shuffle(plan_of):
    plan = plan_of(model_inputs.horizon_targets)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(tijdstip", plan)
    assert count_shuffles(plan) == 2


def test_forecast_regridding_reuses_deduplication_shuffle(plan_of):
    assert count_shuffles(plan_of(forecasts.regrid_forecasts)) == 1


@pytest.mark.parametrize(
    "job",
    [
        forecasts.attach_forecast,
        lessons.lesson_attendance,
        lessons.co2_recovery,
        quality.stuck_sensor_runs,
    ],
)
def test_range_and_ordering_logic_avoids_nested_loop_joins_and_python_udfs(
    plan_of, job
):
    assert not re.search("NestedLoop|Cartesian|Python|InPandas", plan_of(job))


@pytest.mark.parametrize(
    "job", [lessons.lesson_attendance, forecasts.forecast_error_by_lead]
)
def test_interval_joins_do_not_broadcast_unbounded_tables(plan_of, job):
    assert "BroadcastExchange" not in plan_of(job)


def test_timetable_joins_prematched_names_without_per_row_regex(plan_of):
    assert "regexp" not in plan_of(
        lambda spark, input_dir: SensorData.open(spark, input_dir).lessons()
    )


def test_lookup_size_is_measured_in_bytes(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    assert Lookup.of(session.range(100)).fits_broadcast
    assert not Lookup.of(session.range(1000)).fits_broadcast
    assert not Lookup.of(
        session.range(1).selectExpr("repeat('x', 10000) AS text")
    ).fits_broadcast
    assert not Lookup.of(
        session.range(1).selectExpr("array_repeat(1D, 2000) AS weights")
    ).fits_broadcast


def test_hot_key_is_salted_across_tasks_above_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(8000).selectExpr("id AS reading", "id DIV 8000 AS id")
    joined_df = Lookup.of(session.range(3)).attach(facts_df, ["id"])
    rows_per_task = [
        count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 4000


def test_oversized_lookup_is_not_auto_broadcast_from_size_estimate(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    large_lookup = Lookup.of(
        session.range(3).selectExpr("id", "repeat('x', 10000 + int(id)) AS text")
    )
    large_lookup.attach(session.range(10**9), ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_very_large_lookup_is_not_replicated_and_hot_key_is_still_split(
    spark, monkeypatch
):
    monkeypatch.setattr("sensorgrid.operators.lookup._MAX_COPIED_BYTES", 1000)
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    large_lookup = Lookup.of(session.range(100))
    facts_df = session.range(0, 80_000, 1, 8).selectExpr(
        "id AS reading", "id DIV 80000 AS id"
    )
    partition_ids = (
        large_lookup.attach(facts_df, ["id"])
        .select("reading", spark_partition_id().alias("task"))
        .toPandas()["task"]
    )
    assert (
        large_lookup.salts == 1
        and len(partition_ids) == 80_000
        and partition_ids.value_counts().max() <= 20_000
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
