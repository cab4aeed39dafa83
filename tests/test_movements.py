"""First and second differences are computed only for the measures a device reports."""

from sensorgrid import SensorData
from sensorgrid.models import device_rooms
from sensorgrid.operators.ordered import with_neighbours
from tests.support.awkward import write_tables
from tests.support.compare import after


def test_measures_share_window_frames_and_keep_column_names(
    spark, tmp_path, monkeypatch
):
    frame_counts = []

    def with_neighbours_spy(buckets, frames, keys):
        frame_counts.append(len(frames))
        return with_neighbours(buckets, frames, keys)

    monkeypatch.setattr(device_rooms, "with_neighbours", with_neighbours_spy)
    tables = {
        "klimaat": [
            (n, "k", after(10 * n), None, 20 + n, 50, 500 + 10 * n * n)
            for n in range(5)
        ],
        "personentellers": [
            (n, "p", after(10 * n), None, 3 * n, 30 + n * n) for n in range(5)
        ],
    }
    differences_df = device_rooms._compute_measure_differences(
        SensorData.open(spark, write_tables(tmp_path, tables))
    )
    middle_rows = (
        differences_df.filter("minute(ts) = 20")
        .drop("signal_id", "ts")
        .orderBy("bron")
        .collect()
    )
    # The people counter's last temperature (46 degrees) is clamped to the maximum plausible value.
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in middle_rows
    ] == [
        {
            "bron": "klimaat",
            "temperatuur_step": 2,
            "temperatuur_bend": 0,
            "co2_step": 80,
            "co2_bend": 80,
        },
        {
            "bron": "personentellers",
            "temperatuur_step": 8,
            "temperatuur_bend": 7,
            "aantal_personen_step": 6,
            "aantal_personen_bend": 0,
        },
    ]
    assert frame_counts == [8]
