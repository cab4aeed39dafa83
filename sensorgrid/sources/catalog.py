"""Schemas of the raw tables. Table and column names match the building database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Source:
    """Schema of a readings table: row id, device id, insertion time, device timestamp and measures."""

    name: str
    device: str
    device_type: str
    measures: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """All columns with their SQL types, in table order."""
        timestamp_cols = {"tijdstip": "timestamp_ntz", "msg_timestamp": "bigint"}
        return {
            "id": "bigint",
            self.device: self.device_type,
            **timestamp_cols,
            **self.measures,
        }

    def check_measures(self, names: Sequence[str]) -> None:
        """Raise ValueError if any name is not a numeric or boolean measure of this source."""
        known = [
            name for name, sql_type in self.measures.items() if sql_type != "string"
        ]
        if unknown := [name for name in names if name not in known]:
            raise ValueError(
                f"Unknown measures for {self.name}: {', '.join(unknown)}. Choose from {', '.join(known)}"
            )


def _float_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "float")


CLIMATE = Source(
    "klimaat",
    "sensor_id",
    "string",
    _float_columns("temperatuur relatieve_vochtigheid co2"),
)
RADIATORS = Source(
    "radiatoren",
    "radiator_id",
    "bigint",
    _float_columns(
        "debiet aanvoer_temp retour_temp delta_t vermogen positie_kraan energieteller"
    ),
)
VENTILATION = Source(
    "ventilatie",
    "ventilatie_id",
    "string",
    _float_columns(
        "aanvoersnelheid afvoersnelheid aanvoer_temp afvoer_temp buiten_temp co2 rel_vochtigheid"
    )
    | {"modus": "string", "filtertijd_resterend": "float"},
)
COUNTERS = Source(
    "personentellers",
    "personenteller_id",
    "string",
    _float_columns("aantal_personen temperatuur vochtigheid helderheid"),
)
WINDOWS = Source(
    "ramen", "raam_id", "string", {"raamstand": "string", "raamopen": "tinyint"}
)
WEATHER = Source(
    "weather",
    "site",
    "string",
    _float_columns(
        """wind_speed wind_speed_mean wind_direction wind_direction_mean air_temperature housing_temperature
        dew_point_temperature relative_humidity absolute_humidity absolute_air_pressure relative_air_pressure
        global_radiation brightness_north brightness_east brightness_south brightness_west twilight"""
    )
    | {"precipitation": "boolean"}
    | _float_columns(
        "station_date station_time time_format longitude latitude sun_elevation sun_azimuth height_above_sea"
    ),
)

# Bridge tables map these sources' devices to rooms. Window contacts encode the room in their device id.
BRIDGED_SOURCES = (CLIMATE, RADIATORS, VENTILATION, COUNTERS)
ROOM_SOURCES = (*BRIDGED_SOURCES, WINDOWS)
SOURCES = (*ROOM_SOURCES, WEATHER)

ROOM_LIST = "lokalen"
SENSOR_BRIDGE = "lokalen_sensoren"
RADIATOR_BRIDGE = "lokalen_radiatoren"
LESSONS = "lessons"
FORECAST_BLOCKS = "forecast_blocks"
CSV_EXPORTS = "csv_exports"

FORECAST_VARIABLES = ("apparent_temperature", "precipitation")

TABLE_SCHEMAS = {source.name: source.columns for source in SOURCES} | {
    ROOM_LIST: {"naam": "string", "site": "string", "room_order": "int"},
    SENSOR_BRIDGE: {"lokaal_naam": "string", "bron": "string", "device_id": "string"},
    RADIATOR_BRIDGE: {"lokaal_naam": "string", "radiator_id": "bigint"},
    LESSONS: {
        "lokaal_naam": "string",
        "lesson_start": "timestamp_ntz",
        "lesson_end": "timestamp_ntz",
        "course": "string",
    },
    FORECAST_BLOCKS: {
        "forecast_id": "bigint",
        "site": "string",
        "latitude": "double",
        "longitude": "double",
        "issued_at": "timestamp_ltz",
        "timezone": "string",
        "start_epoch": "bigint",
        "end_epoch": "bigint",
        "step_seconds": "int",
        **dict.fromkeys(FORECAST_VARIABLES, "array<float>"),
    },
    CSV_EXPORTS: {
        "export_id": "bigint",
        "bron": "string",
        "exported_at": "timestamp_ntz",
        "csv_text": "string",
    },
}


def get_source_by_name(name: str) -> Source:
    """Return the source with the given table name."""
    for source in SOURCES:
        if source.name == name:
            return source
    raise ValueError(
        f"Unknown source: {name}. Choose from {', '.join(source.name for source in SOURCES)}"
    )


def get_bridge_export_name(source: Source) -> str:
    """Return the name of a source's standalone bridge table export."""
    return f"{ROOM_LIST}_{source.name}"


def get_bridge_export_columns(source: Source) -> dict[str, str]:
    """Return the column names and SQL types of a source's bridge table export."""
    return {"lokaal_naam": "string", source.device: source.device_type}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
