"""Tests for inferring each device's room from its readings alone, and for optimal device-to-room assignment."""

import random
from itertools import product

import numpy as np
from pyspark.sql.functions import col

from sensorgrid import SensorData, StoredTable
from sensorgrid.models.device_rooms import (
    MIN_SCORE,
    infer_device_rooms,
    verify_device_rooms,
)
from sensorgrid.operators.assignment import max_weight_matching
from sensorgrid.operators.signal_join import BlockingConfig, correlate_candidate_pairs
from tests.support.compare import after, create_df, rows


def test_matching_weight_equals_brute_force_optimum(spark):
    rng, edges, max_weights = random.Random(0), [], {}
    for graph in range(150):
        candidate_rooms = [rng.sample(range(5), rng.randint(1, 3)) for _ in range(5)]
        adjacency = [
            {room: rng.randint(1, 8) / 8 for room in rooms} for rooms in candidate_rooms
        ]
        edges += [
            (graph, device, room, weight)
            for device, weights in enumerate(adjacency)
            for room, weight in weights.items()
        ]
        assignments = product(
            *(
                [*weights.items(), (-1 - device, 0)]
                for device, weights in enumerate(adjacency)
            )
        )
        max_weights[graph] = max(
            sum(dict(pairs).values())
            for pairs in assignments
            if len(dict(pairs)) == len(pairs)
        )
    candidates_df = create_df(
        spark, "graph int, device int, room int, weight double", edges
    )
    matching = rows(
        max_weight_matching(
            candidates_df, ["graph", "device"], ["graph", "room"], "weight"
        )
    )
    assert (
        len({edge[:2] for edge in matching})
        == len({edge[::2] for edge in matching})
        == len(matching)
    )
    assert {
        graph: sum(edge[3] for edge in matching if edge[0] == graph)
        for graph in max_weights
    } == max_weights


def test_blocking_matches_noisy_copies_to_originals_with_few_votes(spark):
    rng = np.random.default_rng(0)
    schema = "signal_id long, channel string, ts timestamp_ntz, value double"
    originals = rng.normal(size=(300, 432)) * (rng.random((300, 432)) < 0.1)
    noisy_copies = originals[:20] + rng.normal(0, 0.15, (20, 432))
    probes_df, anchors_df = (
        create_df(
            spark,
            schema,
            [
                (id_offset + n, "c", after(10 * slot), value)
                for (n, slot), value in np.ndenumerate(values)
            ],
        )
        for id_offset, values in ((1000, noisy_copies), (0, originals))
    )
    pairs = rows(
        correlate_candidate_pairs(
            probes_df, anchors_df, BlockingConfig(votes=60, shortlist=2)
        ),
        "probe",
        "anchor",
        "correlation",
    )
    assert len(pairs) <= 2 * 20
    correlations = {
        (probe - 1000, anchor): correlation for probe, anchor, correlation in pairs
    }
    expected = [np.corrcoef(noisy_copies[i], originals[i])[0, 1] for i in range(20)]
    np.testing.assert_allclose([correlations[i, i] for i in range(20)], expected)


def test_most_linked_devices_match_only_their_assigned_room(spark, data_folder):
    verdicts_pdf = (
        verify_device_rooms(spark, data_folder / "sf0.1").toArrow().to_pandas()
    )
    assert verdicts_pdf["bron"].nunique() == 5
    for _, devices in verdicts_pdf.groupby("bron"):
        assert (devices["verdict"] == "confirmed").mean() >= 0.85
        assert (devices["other_score"] >= MIN_SCORE).mean() <= 0.15


def test_recovers_held_out_bridge_rows_and_assigns_one_counter_per_room(
    spark, realistic, tmp_path
):
    data = SensorData.open(spark, realistic.folder)
    held_out = {
        "ks11daa5": "np232",
        "ks163fbc": "bz413",
        "pt_np02": "np232",
        "pt_np03": "np444",
    }
    counters_df = data.table("personentellers")
    # Add a second counter that duplicates a held-out counter's readings, but only on even days.
    duplicate_df = counters_df.where(
        "personenteller_id = 'pt_np02' AND day(tijdstip) % 2 = 0"
    ).replace("pt_np02", "twin")
    bridge_df = data.table("lokalen_sensoren").where(~col("device_id").isin(*held_out))
    modified_data = data.with_tables(
        {
            "lokalen_sensoren": bridge_df,
            "personentellers": counters_df.union(duplicate_df),
        }
    )

    inferred = {
        row.device_id: row
        for row in infer_device_rooms(
            spark, modified_data, output=str(tmp_path)
        ).collect()
    }
    unlinked = {
        row["device_id"]: row["n_readings"]
        for row in realistic.expected("unlinked_devices").to_pylist()
    }
    assert {
        device_id: row.n_readings
        for device_id, row in inferred.items()
        if device_id not in (*held_out, "twin")
    } == unlinked
    assert {
        device_id: inferred[device_id].room for device_id in (*held_out, "twin")
    } == held_out | {"twin": None}
    assert all(
        (row.room is None) == (row.score is None) and 0 < (row.score or 1) <= 1
        for row in inferred.values()
    )
    # These IDs end in their room name, and corridor ("gang") devices have no room. The job uses neither hint.
    assert [
        inferred[device_id].room
        for device_id in ("ks14f1b8_d_np446", "ks18b898_d_bz415")
    ] == ["np446", "bz415"]
    assert not any(
        row.room for device_id, row in inferred.items() if "gang" in device_id
    )
    candidates_df = StoredTable(spark, tmp_path / "candidates").read()
    assert rows(
        candidates_df.where(f"device_id = 'twin' AND score >= {MIN_SCORE}"), "room"
    ) == [("np232",)]
