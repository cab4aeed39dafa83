"""Tests for reading a folder of CSV files and running the main job on it. All file contents are synthetic."""

import gzip

import pytest
from sensorgrid.cli import main
from tests.support.compare import at, rows

DAY = "2023-01-09"
COLUMNS = {
    "id": "bigint",
    "tijdstip": "timestamp_ntz",
    "level": "float",
    "rain": "boolean",
    "absent": "string",
}

# Raw database exports for one site: a bridge table per source, and the weather station's native column names.
EXPORTS = {
    "lokalen_klimaat.csv": "lokaal_naam,sensor_id\nd_g106,k",
    "lokalen_radiatoren.csv": "radiator_id,lokaal_naam\n7,d_g106",
    "lokalen_ventilatie.csv": "lokaal_naam,ventilatie_id\n",
    "lokalen_personentellers.csv": "lokaal_naam,personenteller_id\nd_g106,p",
    "klimaat.csv": "co2,tijdstip,sensor_id,temperatuur,relatieve_vochtigheid\n500,{0},k,20,40\n700,{1},k,22,NULL",
    "radiatoren.csv": "radiator_id,tijdstip,delta_t\n7,{0},4\n7,{1},6",
    "ventilatie.csv": "ventilatie_id,tijdstip,aanvoersnelheid,afvoersnelheid\n",
    "personentellers.csv": "personenteller_id,tijdstip,aantal_personen\np,{0},10\np,{1},20",
    "ramen.csv": "raam_id,tijdstip,raamopen\nd_g106_1,{0},1\nG106,{1},0",
    "roof.csv": "timestamp,rAirTemperature,rHousingTemperature,rGlobalRadiation,rBrightnessEast,bPrecipitation\n"
    "{0},1,2,3,4,False\n{1},3,4,5,6,True",
}


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, text in EXPORTS.items():
        (folder / name).write_text(text.format(f"{DAY} 08:00:00", f"{DAY} 08:20:00"))
    return folder


def run_build_from_csv(exports, output, weather_file="roof.csv"):
    main(
        f"build_from_csv {exports} --output {output} --rooms g106 --file-names weather={weather_file}".split()
    )


def test_fails_fast_on_missing_source_file_or_column(spark, exports, tmp_path):
    with pytest.raises(FileNotFoundError, match="cellar.csv"):
        run_build_from_csv(exports, tmp_path / "output", "cellar.csv")
    (exports / "ramen.csv").write_text("raam_id,tijdstip,raamstand\n")
    with pytest.raises(ValueError, match="ramen.csv lacks the columns raamopen"):
        run_build_from_csv(exports, tmp_path / "output")
    assert not (tmp_path / "output").exists()
