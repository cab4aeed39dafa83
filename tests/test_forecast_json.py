"""Tests that JSON ingestion keeps all fields and quarantines bad lines. Responses are synthetic, some malformed."""

import json

from sensorgrid import SensorData, StoredTable
from sensorgrid.sources.forecast_json import land_forecast_responses
from tests.support.compare import rows

RESPONSE = {
    "forecast_id": 1,
    "latitude": 51,
    "longitude": "4.5",
    "issued_at": "2024-03-01T12:00:00Z",
    "site": None,
}


def test_blocks_round_trip_through_json(spark, awkward, tmp_path):
    blocks_df = SensorData.open(spark, awkward.folder).table("forecast_blocks")
    blocks_df.write.json(
        str(tmp_path / "responses"), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    landed_df = land_forecast_responses(spark, str(tmp_path / "responses"))
    assert str(rows(landed_df, *blocks_df.columns)) == str(rows(blocks_df))


def test_preserves_new_fields_and_quarantines_bad_lines(spark, tmp_path):
    drifted_response = RESPONSE | {
        "forecast_id": 2,
        "wind": [1, None, 2.5],
        "model": {"run": 6},
        "tags": ["a"],
    }
    bad_values = [
        {"step_seconds": 900.5},
        {"precipitation": [1, "wet"]},
        {"latitude": {}},
        {"issued_at": "2024-03-01"},
    ]
    bad_lines = {
        json.dumps(RESPONSE | override): "bad_value" for override in bad_values
    }
    bad_lines |= {
        json.dumps(RESPONSE)[:30]: "not_json",
        "[1]": "not_an_object",
        '{"forecast_id": 3}': "missing_key",
    }
    (tmp_path / "responses.json").write_text(
        "\n".join([json.dumps(RESPONSE), " ", json.dumps(drifted_response), *bad_lines])
    )

    blocks_df = land_forecast_responses(
        spark, str(tmp_path / "responses.json"), output=str(tmp_path)
    )
    assert rows(
        blocks_df, "forecast_id", "longitude", "other_variables", "other_fields"
    ) == [
        (1, 4.5, [], []),
        (
            2,
            4.5,
            [("wind", [1.0, None, 2.5])],
            [("model", '{"run":6}'), ("tags", '["a"]')],
        ),
    ]
    assert (
        dict(
            rows(
                StoredTable(spark, tmp_path / "quarantine").read(),
                "line_text",
                "reason",
            )
        )
        == bad_lines
    )
    fields = rows(
        StoredTable(spark, tmp_path / "fields").read(),
        "field_name",
        "json_type",
        "is_declared",
        "n_lines",
    )
    assert {
        ("wind", "array", False, 1),
        ("longitude", "string", True, 2),
        ("site", "null", True, 2),
    } <= set(fields)
