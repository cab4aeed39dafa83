"""Tests that frozen-sensor detection scans only buckets with a constant value."""

from sensorgrid.models import faults
from sensorgrid.operators.ordered import with_neighbours
from tests.support.awkward import write_tables
from tests.support.compare import after, rows


def test_detects_freeze_across_month_boundary_scanning_only_constant_buckets(
    spark, tmp_path, monkeypatch
):
    scanned_counts = []

    def with_neighbours_spy(buckets_df, frames, keys):
        if "device_id" in keys:
            scanned_counts.append(buckets_df.count())
        return with_neighbours(buckets_df, frames, keys)

    monkeypatch.setattr(faults, "with_neighbours", with_neighbours_spy)
    # One non-constant bucket interrupts the first run. The second run lasts two hours and ends in the new year.
    constant_buckets = {*range(-60, -49), *range(-48, -37), *range(-6, 6)}
    readings = [
        (5 * n, 700 if n // 2 in constant_buckets else 700 + n % 2)
        for n in range(-200, 200)
    ]
    tables = {
        "lokalen": [("r1", "s", 0)],
        "lokalen_sensoren": [("r1", "klimaat", "k")],
        "klimaat": [
            (n, "k", after(minute), None, None, None, co2)
            for n, (minute, co2) in enumerate(readings)
        ],
    }
    report_df = faults.detect_sensor_faults(spark, write_tables(tmp_path, tables))
    actual = rows(
        report_df.selectExpr("year(month_start)", "n_readings", "frozen_from", "fault")
    )
    assert actual == [(2023, 200, None, "unchecked"), (2024, 200, after(-60), "frozen")]
    assert scanned_counts == [len(constant_buckets)]
