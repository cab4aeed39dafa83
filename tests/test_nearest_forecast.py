"""The grid join matches a brute-force distance search anywhere on the globe. All test data is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from sensorgrid import StoredTable
from sensorgrid.plans.forecasts import serve_nearest_forecast
from tests.support.awkward import write_tables
from tests.support.brute_force import BruteForceReference
from tests.support.compare import assert_same_rows, create_df, rows

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def block(
    block_id, latitude, longitude, offset_seconds=0.0, time_zone="UTC", n_steps=4
):
    start = int(NOON.timestamp() + offset_seconds) // 900 * 900
    issued_at = NOON + timedelta(seconds=offset_seconds)
    values = [float(block_id + step) for step in range(n_steps)]
    return (
        block_id,
        None,
        latitude,
        longitude,
        issued_at,
        time_zone,
        start,
        start + 900 * n_steps,
        900,
        values,
        values,
    )


def test_matches_brute_force_for_poles_date_line_cell_edges_ties_and_antipodes(
    spark, tmp_path
):
    rng, locations = random.Random(0), []
    for latitude, longitude in [(90, 0), (0, 180), (0, 0), (51, 4), (-45, -90)]:
        for max_offset in [0, 0.01, 0.3, 5, 60] * 12:
            lat_offset, lon_offset = (
                rng.uniform(-max_offset, max_offset) for _ in range(2)
            )
            offset_seconds = rng.randrange(0, 20 * 3600, 1200) + rng.choice(
                [0, 0, 1e-6]
            )
            locations.append(
                (
                    min(latitude + lat_offset, 90),
                    (longitude + lon_offset + 180) % 360 - 180,
                    offset_seconds,
                )
            )
    locations += [
        (10, 19.9, 1e5),
        (10, 20.1, 1e5 + 1),
        (10, 20, 1e5 + 2),
        (10, 20.1, 1e5 + 3),
        (10, 20.1, 1e5 + 3),
    ]
    locations += [
        (30, 40, 2e5),
        (-30, -139.9, 2e5 + 3600),
        (30, 40, 2e5 + 7200.000001),
        (0, 181, 0),
        (float("nan"), 0, 0),
    ]
    blocks = [
        block(n, *location, "UTC" if n % 17 else None, 6)
        for n, location in enumerate(locations, 20)
    ]
    reference = BruteForceReference(
        write_tables(tmp_path, {"forecast_blocks": blocks + blocks[::9]})
    )
    expected = reference.expected("serve_nearest_forecast")
    assert_same_rows(serve_nearest_forecast(spark, reference.folder), expected)
    assert (
        min(expected["distance_km"].to_pylist()) == 0
        and max(expected["distance_km"].to_pylist()) > 20_000
    )


def test_serves_custom_requests_and_reports_unanswered_ones(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {
            "forecast_blocks": [
                block(1, 0, 0),
                block(20, 0, 3),
                block(3, 60, 0, n_steps=1),
            ]
        },
    )
    request_rows = [
        (1, 0, 1, 5),
        (2, 0, 2, 30),
        (3, 0, 1, 61),
        (4, 91, 0, 5),
        (5, 60, 0, 30),
    ]
    schema = "request_id long, latitude double, longitude double, start_at timestamp"
    requests_df = create_df(
        spark,
        schema,
        [
            (*request, NOON + timedelta(minutes=minutes))
            for *request, minutes in request_rows
        ],
    )
    output_dir = tmp_path / "output"
    result_df = serve_nearest_forecast(
        spark,
        input_dir,
        requests=requests_df,
        horizon_minutes=0,
        every=30,
        output=str(output_dir),
    )
    one_degree_km = pytest.approx(111.195, abs=1e-3)
    actual = rows(
        result_df, "request_id", "source_id", "distance_km", "apparent_temperature"
    )
    assert actual == [(1, 1, one_degree_km, 1.0), (2, 20, one_degree_km, 22.0)]
    unanswered = rows(
        StoredTable(spark, output_dir / "unanswered_requests").read(),
        "request_id",
        "reason",
    )
    assert unanswered == [
        (3, "no_fresh_forecast"),
        (4, "bad_coordinates"),
        (5, "outside_forecast"),
    ]
