"""Parse CSV exports, stored as one file per table row, into typed records and rejected lines.

Every file has its own header, so columns are resolved by name per file. All export types share the same
expressions in a single pass, and large files are split into batches of lines that are parsed in parallel.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from sensorgrid.sources.catalog import (
    BRIDGED_SOURCES,
    SOURCES,
    get_bridge_export_columns,
    get_bridge_export_name,
)
from sensorgrid.sources.csv_format import (
    BYTE_ORDER_MARK,
    fits_type,
    null_if_missing,
    quotes_close,
    split_fields,
)

READING_SCHEMAS = {source.name: source.columns for source in SOURCES}
BRIDGE_SCHEMAS = {
    get_bridge_export_name(source): get_bridge_export_columns(source)
    for source in BRIDGED_SOURCES
}
EXPORT_SCHEMAS = READING_SCHEMAS | BRIDGE_SCHEMAS

_READING_KEYS = ("id", "tijdstip")
_LINES_PER_BATCH = 2048


def get_declared_columns() -> Column:
    """Return the schema for a row's ``bron`` as an array of (``name``, ``type``, ``is_key``), empty if it is unknown."""
    schemas = {
        export_type: [
            {
                "name": name,
                "type": sql_type,
                "is_key": export_type in BRIDGE_SCHEMAS or name in _READING_KEYS,
            }
            for name, sql_type in columns.items()
        ]
        for export_type, columns in EXPORT_SCHEMAS.items()
    }
    columns_ddl = "array<struct<name: string, type: string, is_key: boolean>>"
    schema_map = from_json(lit(json.dumps(schemas)), f"map<string, {columns_ddl}>")
    return coalesce(try_element_at(schema_map, col("bron")), array())


def split_into_lines(exports: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``lines``, ``header_line`` and ``header`` (the parsed column names)."""
    text = coalesce("csv_text", lit(""))
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    files = _compute_once(exports, "lines", split(text_without_bom, r"\r?\n")).drop(
        "csv_text"
    )
    column_names = when(
        col("header_line") != "", split_fields("header_line")
    ).otherwise(array())
    return _compute_once(
        files.withColumn("header_line", col("lines")[0]), "header", column_names
    )


def is_record(line: Column) -> Column:
    """Return whether a line is a data record, meaning it is neither empty nor identical to the header."""
    return (line != "") & (line != col("header_line"))


def parse_records(exports: DataFrame, export_types: Sequence[str]) -> DataFrame:
    """Parse files of the given export types into one row per record, with its ``line_no`` (the header is line 1).

    Valid records have ``texts``, their fields in schema order. Invalid records have a ``raw_line`` and a
    ``reason``: 'malformed' (an unclosed quote, or a field count that differs from the header), 'bad_value'
    (a field that is invalid for its type) or 'missing_key'.
    """
    lines = _explode_record_lines(exports.filter(col("bron").isin(*export_types)))
    lines = _compute_once(lines, "fields", split_fields("raw_line"))
    lines = _compute_once(
        lines,
        "texts",
        transform("places", lambda index: null_if_missing(get("fields", index))),
    )

    declared_columns = get_declared_columns()
    type_mismatches = zip_with(
        "texts",
        declared_columns,
        lambda text, column: text.isNotNull() & ~fits_type(text, column["type"]),
    )
    missing_keys = zip_with(
        "texts", declared_columns, lambda text, column: text.isNull() & column["is_key"]
    )
    reason = (
        when(
            ~quotes_close("raw_line") | (size("fields") != col("n_fields")), "malformed"
        )
        .when(array_contains(type_mismatches, True), "bad_value")
        .when(array_contains(missing_keys, True), "missing_key")
    )
    is_valid = col("reason").isNull()
    return _compute_once(lines, "reason", reason).select(
        "export_id",
        "exported_at",
        "line_no",
        "reason",
        when(is_valid, col("texts")).alias("texts"),
        when(~is_valid, col("raw_line")).alias("raw_line"),
        "bron",
    )


def cast_valid_records(records: DataFrame, export_type: str) -> DataFrame:
    """Cast the valid records of one export type to its schema and append the lineage columns."""
    cast_exprs = (
        f"TRY_CAST(get(texts, {index}) AS {sql_type}) AS `{name}`"
        for index, (name, sql_type) in enumerate(EXPORT_SCHEMAS[export_type].items())
    )
    valid_records = records.filter(
        (col("bron") == export_type) & col("reason").isNull()
    )
    return valid_records.selectExpr(*cast_exprs, "export_id", "exported_at", "line_no")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reason."""
    rejected = records.filter(col("reason").isNotNull())
    return rejected.select(
        "export_id", "line_no", "bron", "reason", "raw_line", "exported_at"
    )


def _explode_record_lines(exports: DataFrame) -> DataFrame:
    """Return one row per record, with its header's ``n_fields`` and schema column indices in ``places`` (-1 if absent)."""
    metadata_cols = ["export_id", "bron", "exported_at", "n_fields", "places"]
    column_indices = transform(
        get_declared_columns(),
        lambda column: array_position("header", column["name"]) - 1,
    )
    batch_starts = sequence(lit(1), size("lines"), lit(_LINES_PER_BATCH))
    batches = transform(
        batch_starts, lambda start: F.slice("lines", start, _LINES_PER_BATCH)
    )
    return (
        split_into_lines(exports)
        .withColumns(
            {"n_fields": size("header"), "places": column_indices.cast("array<int>")}
        )
        .select(
            *metadata_cols,
            "header_line",
            posexplode(batches).alias("batch_no", "batch"),
        )
        .repartition("export_id", "batch_no")
        .select(
            *metadata_cols,
            "header_line",
            "batch_no",
            posexplode("batch").alias("place", "raw_line"),
        )
        .filter(is_record(col("raw_line")))
        .select(
            *metadata_cols,
            (col("batch_no") * _LINES_PER_BATCH + col("place") + 1).alias("line_no"),
            "raw_line",
        )
    )


def _compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated once. Spark would inline a plain projection into downstream filters and lambdas."""
    return df.withColumn(name, explode(array(expr)))
