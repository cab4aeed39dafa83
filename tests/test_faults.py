"""Tests that injected faults are detected and healthy peer devices are not flagged. All readings are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql.functions import expr

from sensorgrid import SensorData
from sensorgrid.models.faults import detect_sensor_faults
from tests.support.awkward import write_tables
from tests.support.compare import rows

# Maps each fault type to the sensor's November reading, given the room's true level. All sensors are healthy in March.
NOVEMBER_FAULTS = {
    "drifting": lambda level, step: level + 300,
    "frozen": lambda level, step: 700,
    "miswired": lambda level, step: 800 + 300 * math.cos(step / 3),
    "implausible": lambda level, step: level if step % 4 else 0,
    "none": lambda level, step: level,
}


def test_classifies_each_fault_type(spark, tmp_path):
    rng, climate_rows, window_rows = random.Random(1), [], []
    for start in (datetime(2023, 3, 6), datetime(2023, 11, 6)):
        for step in range(144):
            ts, level = start + timedelta(minutes=10 * step), 800 + 300 * math.sin(
                step / 9
            )
            for room, apply_fault in NOVEMBER_FAULTS.items():
                values = {
                    "left": level + rng.gauss(0, 5),
                    "right": level + rng.gauss(20, 5),
                    "suspect": apply_fault(level, step) if start.month == 11 else level,
                }
                climate_rows += [
                    (f"{room} {name}", ts, None, None, None, value)
                    for name, value in values.items()
                ]
            is_open = step % 10 < 3
            window_rows.append(
                (
                    "none_1",
                    ts,
                    None,
                    "open" if is_open else "dicht",
                    int(is_open != (start.month == 11)),
                )
            )
    tables = {
        "lokalen": [
            (room, "s", room_order) for room_order, room in enumerate(NOVEMBER_FAULTS)
        ],
        "lokalen_sensoren": [
            (device.split()[0], "klimaat", device)
            for device in {row[0] for row in climate_rows}
        ],
        "klimaat": [(row_id, *row) for row_id, row in enumerate(climate_rows)],
        "ramen": [(row_id, *row) for row_id, row in enumerate(window_rows)],
    }

    report_df = detect_sensor_faults(spark, write_tables(tmp_path, tables))

    injected_faults = [
        (f"{fault} suspect", fault) for fault in NOVEMBER_FAULTS if fault != "none"
    ] + [("none_1", "miswired")]
    assert rows(report_df.where("is_faulty"), "month_start", "device_id", "fault") == [
        (date(2023, 11, 1), *device_fault) for device_fault in sorted(injected_faults)
    ]
    assert report_df.count() == 2 * (3 * len(NOVEMBER_FAULTS) + 1)


def test_detects_injected_faults_in_realistic_devices_without_peers_with_few_false_positives(
    spark, realistic
):
    busiest_counters = realistic.query(
        """SELECT any_value(device_id) FROM room_values WHERE measure_name = 'aantal_personen' GROUP BY room
        HAVING count(DISTINCT device_id) = 1 ORDER BY count(*) FILTER (value > 10) DESC, room LIMIT 2""",
        "room_values",
    )
    sensor, day = realistic.query(
        "SELECT sensor_id, tijdstip::DATE::VARCHAR FROM klimaat WHERE sensor_id IN (SELECT device_id FROM device_rooms)"
        " AND isfinite(co2) GROUP BY ALL ORDER BY count(DISTINCT date_trunc('minute', tijdstip)) DESC, 1, 2 LIMIT 1",
        "device_rooms",
    ).iloc[0]
    (frozen_id, miswired_id), data = busiest_counters.iloc[:, 0], SensorData.open(
        spark, realistic.folder
    )
    count_expr = f"""CASE personenteller_id WHEN '{frozen_id}' THEN 7 WHEN '{miswired_id}' THEN hour(tijdstip) % 3 * 10
        ELSE aantal_personen END"""
    co2_expr = f"if(sensor_id = '{sensor}' AND DATE(tijdstip) = '{day}' AND hour(tijdstip) IN (9, 10, 11), 777, co2)"
    faulty_tables = {
        "personentellers": data.table("personentellers").withColumn(
            "aantal_personen", expr(count_expr)
        ),
        "klimaat": data.table("klimaat").withColumn("co2", expr(co2_expr)),
    }

    report_pdf = detect_sensor_faults(spark, data.with_tables(faulty_tables)).toPandas()

    counters_pdf = report_pdf[report_pdf["measure_name"] == "aantal_personen"]
    # Most months in this dataset contain only a few nighttime hours, during which counters cannot be evaluated.
    full_days_pdf = counters_pdf[counters_pdf["n_compared"] >= 144]
    for device, fault in ((frozen_id, "frozen"), (miswired_id, "miswired")):
        assert (
            full_days_pdf["fault"][full_days_pdf["device_id"] == device] == fault
        ).mean() > 0.5
    assert "none" not in set(
        counters_pdf["fault"][counters_pdf["device_id"] == frozen_id]
    )
    assert (
        counters_pdf["is_faulty"][
            ~counters_pdf["device_id"].isin([frozen_id, miswired_id])
        ].mean()
        < 0.1
    )
    freezes_pdf = report_pdf.query(
        "device_id == @sensor and measure_name == 'co2' and fault == 'frozen'"
    )
    assert datetime.fromisoformat(f"{day} 09:00") in list(freezes_pdf["frozen_from"])
    assert (
        report_pdf["is_faulty"][
            ~report_pdf["device_id"].isin([frozen_id, miswired_id, sensor])
        ].mean()
        < 0.02
    )
    assert set(
        report_pdf["fault"][(report_pdf["n_compared"] < 36) & ~report_pdf["is_faulty"]]
    ) == {"unchecked"}
