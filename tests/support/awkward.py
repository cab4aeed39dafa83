"""Small raw tables that cover edge cases and data quality issues.

All names, IDs and values are synthetic, and the CSV contents are intentionally malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from sensorgrid.sources.catalog import (
    CLIMATE,
    COUNTERS,
    RADIATORS,
    TABLE_SCHEMAS,
    VENTILATION,
    WEATHER,
    WINDOWS,
    Source,
)

NAN, INF = float("nan"), float("inf")
BRUSSELS = ZoneInfo("Europe/Brussels")

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

# Start times of the eight-hour logging periods, which span both DST transitions and three split boundaries.
PERIOD_STARTS = [
    datetime(2023, 3, 25, 22),
    datetime(2023, 3, 31, 19),
    datetime(2023, 10, 28, 22),
    datetime(2023, 12, 31, 20),
    datetime(2024, 1, 31, 21),
]

# a101 is a substring of a1012. The two rooms at site "apart" never report in the same period.
ROOMS = {
    "a101": "north",
    "a1012": "north",
    "B.2+": "north",
    "é12": "north",
    "c300": "south",
    "c301": "south",
    "c302": "south",
    "e500": "apart",
    "e501": "apart",
    "z999": "silent",
}

# For each source, maps device IDs to their raw room names in the bridge table.
DEVICES = {
    CLIMATE: {
        "flood": ["d_a101", " A101 "],
        "k2": ["a101"],
        "k3": ["d_a1012"],
        "k4": ["zaal b.2+ / É12"],
        "k5": ["c300"],
        "no_co2": ["d_c301"],
        "off_beat": ["d_c302"],
        "early": ["e500"],
        "late": ["e501"],
        "k9": ["bx22"],
        "k2_d_a101": [],
        "_k2": [],
        "K2": [],
        None: [],
    },
    RADIATORS: {
        1: ["d_a101"],
        2: ["d_a1012"],
        3: ["B.2+", "é12"],
        4: ["c300", "c301"],
        5: ["c302"],
        6: [],
        None: [],
    },
    VENTILATION: {
        "v1": ["d_a101"],
        "late": ["c300"],
        "v3": ["hall"],
        "k2": [],
        None: [],
    },
    COUNTERS: {
        "p1": ["a1012"],
        "p2": ["b.2+"],
        "p3": ["c300", "c302"],
        "mute": ["c301"],
        "late": ["e501"],
        None: [],
    },
    WINDOWS: dict.fromkeys(
        [
            "A101",
            "d_a101_1",
            "D_A101_1",
            "d_a1012_1",
            "b.2+",
            "d_É12_1",
            "d_c300_12",
            "d_c300_123",
            "c301c300",
        ]
        + ["c302", "d_c-301", "contact_c300_straatzijde", "gang", "", None],
        [],
    ),
    WEATHER: {"north": [], "south": [], "elsewhere": [], None: []},
}

CLIMATE_HEADER = (
    "id,sensor_id,tijdstip,msg_timestamp,temperatuur,relatieve_vochtigheid,co2"
)
LONG_EXPORT = "id,tijdstip\n" + "".join(
    f"{i * 3},2023-05-01 00:00:00\n" for i in range(4, 4500)
)
EXPORTS = [
    (
        "klimaat",
        "2024-02-02 10:00",
        "\N{BYTE ORDER MARK}"
        + "\r\n".join(
            [
                CLIMATE_HEADER,
                "1,k2,2023-03-26 02:30:00,NULL,20.5,na,900",
                "",
                CLIMATE_HEADER,
                '"2","k ""two"", left","2023-03-26 03:00:00","","-1.25","NaN","1e3"',
                "2, k2 ,2023-03-26 03:00:00,5,.5,,",
                '3,k2,2023-03-26 03:00:00,5,"21,5",40,800',
                "4,k2,2023-02-30 03:00:00,5,21,40,800",
                "5,k2,2023-03-26T03:00:00,5,21,40,800",
                "6.0,k2,2023-03-26 03:00:00,5,21,40,800",
                "99999999999999999999,k2,2023-03-26 03:00:00,5,21,40,800",
                "7,k2,2023-03-26 03:00:00,5, 21,40,800",
                "8,k2,2023-03-26 03:00:00,5,21f,40,800",
                "NA,k2,2023-03-26 03:00:00,5,21,40,800",
                ",k2,ERR,5,21,40,800",
                "9,k2,2023-03-26 03:00:00,5,21,40,800,",
                " ",
                '10,k2,2023-03-26 03:00:00,5,21,40,"80',
            ]
        ),
    ),
    (
        "klimaat",
        "2024-02-01 10:00",
        'co2,note,tijdstip,id\n1,"a,b",2023-01-01 00:00:00,1\n2,,2023-01-01 00:00:00,-7\n',
    ),
    (
        "klimaat",
        "2024-02-02 10:00",
        '"id","tijdstip","co2","x","x"\n2,2023-03-26 04:00:00,700,,',
    ),
    ("klimaat", "2024-02-03 00:00", LONG_EXPORT),
    ("klimaat", "2024-02-03 10:00", "ID,tijdstip\n11,2023-03-26 04:00:00"),
    ("klimaat", "2024-02-04 10:00", ""),
    ("ventilatie", "2024-02-04 10:00", None),
    (
        "ventilatie",
        "2024-02-04 11:00",
        f'id,tijdstip,modus\n1,2023-01-01 00:00:00," {"lang, " * 20000}"',
    ),
    (
        "ramen",
        "2024-02-04 10:00",
        "id,tijdstip,raamopen\n1,2023-01-01 00:00:00,1\n2,2023-01-01 00:00:00,300",
    ),
    (
        "weather",
        "2024-02-04 10:00",
        "id,site,tijdstip,precipitation\n"
        + "\n".join(
            f"1,north,2023-01-01 00:00:00,{flag}"
            for flag in ("0", "1", "TRUE", "False", "yes", "2", "nan")
        ),
    ),
    (
        "radiatoren",
        "2024-02-04 10:00",
        "id,radiator_id,tijdstip\n1,+007,2023-01-01 00:00:00",
    ),
    ("personentellers", "2024-02-04 10:00", "id,personenteller_id,tijdstip\n"),
    (
        "lokalen_klimaat",
        "2024-02-04 10:00",
        "sensor_id,lokaal_naam\nk2,a101\nk2,A101\nk2,A101\nk7,\n",
    ),
    ("lokalen_klimaat", "2024-02-05 10:00", "lokaal_naam,sensor_id\nA101,k2"),
    (
        "lokalen_radiatoren",
        "2024-02-04 10:00",
        "lokaal_naam,radiator_id\nd_a101,01\nz999,77\nz999,seven",
    ),
    ("timetable", "2024-02-04 10:00", "b,a\n1,2"),
]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the raw table's schema. Omitted trailing columns are null."""
    columns = TABLE_SCHEMAS[name]
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in columns.items()
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every raw table as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of all raw tables, keyed by table name."""
    rng = random.Random(seed)
    mappings = [
        (name, s, device)
        for s, devices in DEVICES.items()
        for device, names in devices.items()
        for name in names
    ]
    return {source.name: _generate_readings(source, rng) for source in DEVICES} | {
        "lokalen": [
            (room, site, len(ROOMS) - i) for i, (room, site) in enumerate(ROOMS.items())
        ],
        "lokalen_sensoren": [
            (name, source.name, device)
            for name, source, device in mappings
            if source is not RADIATORS
        ]
        + [("z999", "klimaat", "never_reports"), ("a101", "deuren", "k2")],
        "lokalen_radiatoren": [
            (name, device) for name, source, device in mappings if source is RADIATORS
        ],
        "lessons": _generate_lessons(rng),
        "forecast_blocks": _generate_forecasts(rng),
        "csv_exports": [
            (n, table, datetime.fromisoformat(sent_at), text)
            for n, (table, sent_at, text) in enumerate(EXPORTS)
        ],
    }


def _generate_timestamps(device: object, rng: random.Random) -> list[datetime]:
    period_starts = {"early": PERIOD_STARTS[:1], "late": PERIOD_STARTS[2:]}.get(
        device, PERIOD_STARTS
    )
    gap_minutes = (
        [0, 0, 1, 1, 2]
        if device == "flood"
        else [0, 1, 2, 3, 5, 5, 7, 10, 10] * 3 + [30, 31]
    )
    timestamps = []
    for start in period_starts:
        minute = rng.randrange(15)
        while minute < 480:
            timestamps.append(
                start
                + timedelta(
                    minutes=minute, seconds=rng.choice([0, 0, 0, 1, 59.75, 0.000001])
                )
            )
            minute += rng.choice(gap_minutes)
    return [ts for ts in timestamps if device != "off_beat" or ts.minute % 10]


def _generate_value(
    measure: str, dtype: str, device: object, level: float, rng: random.Random
) -> object:
    if dtype == "string":
        return rng.choice(
            ["open", " OPEN ", "dicht", "Dicht", "\topen", 'half, "kier"\nopen', None]
        )
    if dtype == "tinyint":
        return rng.choice([int(level > 0.7)] * 12 + [0, 1, None, 2, -1])
    if dtype == "boolean":
        return rng.choice([level > 0.6, level > 0.6, False, None])
    if (
        device == "mute"
        or (device == "no_co2" and measure == "co2")
        or rng.random() < 0.12
    ):
        return rng.choice([None, None, NAN, INF, -INF])
    low, high = {
        "co2": (600, 1400),
        "temperatuur": (13, 24),
        "delta_t": (-1, 6),
        "aantal_personen": (-3, 9),
    }.get(measure, (-10, 110))
    return round(
        low + (high - low) * (level + rng.gauss(0, 0.1)), 0 if high > 100 else 1
    )


def _generate_readings(source: Source, rng: random.Random) -> list[tuple]:
    rows = []
    for device in DEVICES[source]:
        level, repeats_left, values = 0.5, 0, []
        for ts in _generate_timestamps(device, rng):
            level = min(1.0, max(0.0, level + rng.gauss(0, 0.15)))
            if repeats_left:
                repeats_left -= 1
            else:
                values = [
                    _generate_value(measure, dtype, device, level, rng)
                    for measure, dtype in source.measures.items()
                ]
                repeats_left = rng.choice(
                    [0] * 60 + [3, 12, 12, 150 if device == "flood" else 20]
                )
            epoch = int(ts.replace(tzinfo=BRUSSELS).timestamp())
            msg_timestamp = rng.choice(
                [epoch] * 8
                + [
                    epoch - 60,
                    epoch + 61,
                    epoch - 3600,
                    epoch * 1000,
                    60,
                    -(2**63),
                    None,
                ]
            )
            rows.append((device, ts, msg_timestamp, *values))
    rng.shuffle(rows)
    return [(i + 1, *row) for i, row in enumerate(rows)]


def _generate_lessons(rng: random.Random) -> list[tuple]:
    first, second = PERIOD_STARTS[:2]
    rows = [
        ("a101", None, first, None),
        (None, first, second, "course"),
        ("c300", first, None, "course"),
    ]
    for period_start in PERIOD_STARTS:
        for room_name in [
            "d_a101",
            "A1012",
            "b.2+ en c300",
            "c301",
            "É12",
            "aula",
            "z999",
        ] * 2:
            start = period_start + timedelta(
                minutes=rng.randrange(-60, 720, 5), seconds=rng.choice([0, 0, 0, 30.5])
            )
            duration = timedelta(
                minutes=rng.choice([-30, 0, 3, 60, 60, 95, 120, 120, 4000])
            )
            rows += [(room_name, start, start + duration, "course")] * rng.choice(
                [1, 1, 2]
            )
    return rows


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    time_zones = ["Europe/Brussels"] * 4 + ["Asia/Kathmandu", "America/St_Johns", "UTC"]
    defects = [
        {"zone": None},
        {"zone": "+01:00"},
        {"zone": "unknown"},
        {"step": 0},
        {"step": None},
        {"start": 0},
    ]
    defects += [{"end": None}, {"felt": None}, {"rain": []}, {"rain": [1.0] * 999}]
    rows = []
    for i in range(160):
        issued_at = rng.choice(PERIOD_STARTS).replace(tzinfo=UTC) + timedelta(
            minutes=rng.randrange(-180, 400, 10),
            seconds=rng.choice([0, 0, 0.000001, 437]),
        )
        step, n_steps = rng.choice([900, 900, 900, 60, 420, 3600, 10800]), rng.choice(
            [1, 4, 9, 30]
        )
        start = int(issued_at.timestamp()) // 900 * 900 + rng.choice(
            [0, 0, -1800, 60, 9000]
        )
        values = [
            rng.choice([None, NAN, INF] + [rng.random() * 9] * 20)
            for _ in range(2 * n_steps)
        ]
        apparent_temperature = values[:n_steps]
        precipitation = values[n_steps:]
        block = {
            "zone": rng.choice(time_zones),
            "start": start,
            "end": start + step * n_steps,
            "step": step,
        }
        block |= {"felt": apparent_temperature, "rain": precipitation} | (
            defects[i] if i < len(defects) else {}
        )
        site = rng.choice(["north", "north", "south", None])
        rows += [(i, site, 50.5, 5.25, issued_at, *block.values())] * rng.choice(
            [1, 1, 3]
        )
    return rows
