"""Command-line interface with one subcommand per job and the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.jobs import Job, get_all_jobs
from sensorgrid.periods import SEASONS, Period
from sensorgrid.plans.cleaning import Names
from sensorgrid.plans.csv_folder import build_splits_from_csv, room_list
from sensorgrid.plans.feature_tables import Measures
from sensorgrid.sources.catalog import ROOM_LIST, SOURCES, TABLE_SCHEMAS
from sensorgrid.sources.csv_files import CsvOptions, read_sensor_csv
from sensorgrid.sources.forecast_json import land_forecast_responses
from sensorgrid.sources.sinks import write_table


def period(text: str) -> Period:
    """Parse NAME:FIRST_DAY:LAST_DAY."""
    name, first_day, last_day = text.split(":")
    return Period(name, date.fromisoformat(first_day), date.fromisoformat(last_day))


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE."""
    name, value = text.split("=", 1)
    return name, value


_PERIOD_OPTION = {"type": period, "metavar": "NAME:FIRST_DAY:LAST_DAY"}
_ASSIGNMENTS_OPTION = {"type": assignment, "nargs": "+"}

# argparse settings for parameters that cannot be configured from the type of their default value alone.
_OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "help": "where the job stores its tables, and resumes from",
    },
    "publish_to": {
        "metavar": "FOLDER",
        "help": "a fixed path for the splits, as plain Parquet",
    },
    "models": {
        "metavar": "FOLDER",
        "help": "forecast from the models stored here, without fitting",
    },
    "requests": {
        "metavar": "PARQUET",
        "help": "rows of request_id, latitude, longitude and start_at",
    },
    "as_of": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "rooms": {"nargs": "+", "metavar": "ROOM"},
    "measures": {"nargs": "+", "metavar": "MEASURE"},
    "file_names": {**_ASSIGNMENTS_OPTION, "metavar": "TABLE=FILE"},
    "periods": {**_PERIOD_OPTION, "nargs": "+"},
    "validation": {**_PERIOD_OPTION, "nargs": "+"},
    "training": _PERIOD_OPTION,
    "fit_on": _PERIOD_OPTION,
    "first_cutoff": {"type": date.fromisoformat, "metavar": "DATE"},
    "start": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "location": {"type": float, "nargs": 2, "metavar": ("LATITUDE", "LONGITUDE")},
    "widths": {"type": int, "nargs": "+", "metavar": "MINUTES"},
    "per_mille": {"type": int, "nargs": "+"},
    "penalties": {"type": float, "nargs": "+"},
    "source": {"choices": [source.name for source in SOURCES]},
    "trigger_every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch at this interval",
    },
}


def build_from_csv(
    spark: SparkSession,
    tables: str,
    *,
    output: str,
    rooms: Names = None,
    site: str = "main",
    measures: Measures = None,
    periods: Sequence[Period] = SEASONS,
    file_names: Sequence[tuple[str, str]] = (),
    multi_line: bool = False,
    backslash_escapes: bool = False,
) -> DataFrame:
    """Build the feature splits from a folder of CSV exports.

    The room list is read from lokalen.csv in that folder, unless `rooms` lists the rooms of a single `site`.
    """
    constants = {"site": site} if rooms else {}
    options = CsvOptions(
        constants=constants, multi_line=multi_line, backslash_escapes=backslash_escapes
    )
    columns = TABLE_SCHEMAS[ROOM_LIST]
    if rooms:
        room_df = room_list(spark, rooms, site)
    else:
        room_df = read_sensor_csv(
            spark, f"{tables}/{ROOM_LIST}.csv", columns, columns, options
        )
    return build_splits_from_csv(
        spark,
        tables,
        output,
        room_df,
        measures=measures,
        periods=periods,
        file_names=dict(file_names),
        options=options,
    )


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> Callable[[dict], object]:
    """Add the CLI options for a parameter and return a function that reads its value from the parsed arguments."""

    def add_argument(name: str, default: object, spec: dict | None = None) -> None:
        inferred_spec = (
            {"action": "store_true"} if default is False else {"type": type(default)}
        )
        spec = spec or _OPTIONS.get(name, inferred_spec)
        is_required = default is inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, required=is_required, **spec
        )

    name, default = parameter.name, parameter.default
    if parameter.annotation == Measures:
        add_argument(
            name, (), {**_ASSIGNMENTS_OPTION, "metavar": "SOURCE=MEASURE,MEASURE"}
        )
        return lambda args: {source: names.split(",") for source, names in args[name]}
    if is_dataclass(default) and name not in _OPTIONS:
        for field in fields(default):
            add_argument(field.name, getattr(default, field.name))
        return lambda args: replace(
            default, **{field.name: args[field.name] for field in fields(default)}
        )
    add_argument(name, default)
    return lambda args: args[name]


def _add_job_parser(subparsers: argparse._SubParsersAction, job: Job) -> None:
    docstring = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__,
        help=docstring.splitlines()[0].replace("%", "%%"),
        description=docstring,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("tables", metavar="INPUT_FOLDER")
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="store the returned rows here instead of showing a few",
    )
    kwonly_params = [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]
    parser.set_defaults(
        job=job,
        readers={param.name: _add_option(parser, param) for param in kwonly_params},
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the current or a new Spark session."""
    parser = argparse.ArgumentParser(
        prog="sensorgrid", description="Spark jobs for building-sensor data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (build_from_csv, land_forecast_responses, *get_all_jobs().values()):
        _add_job_parser(subparsers, job)
    args = parser.parse_args(argv)
    options = {name: reader(vars(args)) for name, reader in args.readers.items()}

    logging.basicConfig(format="%(message)s")
    logging.getLogger("sensorgrid").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"sensorgrid {args.job.__name__}"
    ).getOrCreate()
    result = args.job(spark, args.tables, **options)
    if args.result:
        write_table(result, args.result)
    else:
        result.show(truncate=False)
