"""Open-window alerts fire on an event-time timer across restarts, and late events merge or retract alert intervals."""

import itertools

import pyarrow.parquet as pq

from sensorgrid.streaming.live import Pace
from sensorgrid.streaming.open_windows import stream_window_left_open
from tests.support.awkward import to_arrow_table
from tests.support.compare import at, rows


def test_alert_lifecycle(spark, tmp_path):
    session = spark.newSession()
    ids = itertools.count()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def append_rows(table_name, records):
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, records),
            tmp_path / f"{table_name}.parquet" / f"{next(ids)}.parquet",
        )

    def ingest_and_get_alerts(window_events, occupancy_events=()):
        append_rows(
            "ramen",
            [
                (next(ids), sensor_id, at(time), None, None, is_open)
                for sensor_id, time, is_open in window_events
            ],
        )
        append_rows(
            "personentellers",
            [
                (next(ids), "p", at(time), None, n_people)
                for time, n_people in occupancy_events
            ],
        )
        options = {
            "output": str(tmp_path / "output"),
            "pace": Pace(partition_hours=1),
            "patience_hours": 1,
        }
        alerts = rows(
            stream_window_left_open(session, tmp_path, **options),
            "spell_start",
            "spell_end",
            "is_ongoing",
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", is_ongoing)
            for start, end, is_ongoing in alerts
        ]

    def count_state_rows():
        return (
            session.read.format("statestore")
            .load(str(tmp_path / "output" / "stream_after"))
            .count()
        )

    append_rows("lokalen", [("r1", "north", 0)])
    append_rows("lokalen_sensoren", [("r1", "personentellers", "p")])
    assert (
        ingest_and_get_alerts(
            [("r1", "10:05", 1), ("hall", "10:19", None)], [("10:01", 0)]
        )
        == []
    )
    assert (
        not list(tmp_path.glob("output/stretches/stretch=*"))
        and count_state_rows() == 1
    )
    # The room sends no new events. A row with no room or value advances event time to exactly when the alert is due.
    assert ingest_and_get_alerts([("hall", "10:20", None)]) == [
        ("10:05", "10:20", True)
    ]
    closed_alerts = ingest_and_get_alerts(
        [("R1", "10:45", 1), ("hall", "15:00", 0)], [("10:45", 0)]
    )
    assert (
        closed_alerts == [("10:05", "10:31", False), ("10:45", "11:15", False)]
        and count_state_rows() == 0
    )
    assert ingest_and_get_alerts(
        [("r1", "10:30", 1)], [("10:10", 3), ("10:30", 0)]
    ) == [("10:30", "11:15", False)]
