"""Every job with an exact result matches its SQL or NumPy reference implementation."""

import pytest

from sensorgrid.jobs import get_all_jobs
from sensorgrid.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.support.awkward import write_tables
from tests.support.compare import assert_same_rows
from tests.support.running import started

JOBS = get_all_jobs()


def compare(session, reference, job):
    assert_same_rows(JOBS[job](session, reference.folder), reference.expected(job))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward):
    with started(request, "job", lambda job: compare(spark, awkward, job)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_realistic_tables(request, spark, realistic):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.ansi.enabled", "false")
    with started(
        request, "job", lambda job: compare(session, realistic, job)
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, awkward):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with started(request, "job", lambda job: compare(session, awkward, job)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    with started(
        request, "job", lambda job: JOBS[job](spark, input_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "job",
    [
        "match_window_ids_fuzzy",
        "stream_latest_room_state",
        "upsert_climate_exports",
    ],
)
def test_lookups_too_large_to_broadcast(without_broadcasts, job):
    without_broadcasts[job].result()


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables(on_empty_tables, job):
    result = on_empty_tables[job].result()
    if job == "cleaning_row_accounting":
        assert [row[1:] for row in result] == [(0,) * 6] * 5
    else:
        assert result == []
