"""Ingest weather forecasts from JSON Lines, one response per line, tolerating schema drift in the upstream service.

Responses are parsed as VARIANT, so no schema inference is needed. Declared fields become the columns
of ``forecast_blocks``, and undeclared fields are preserved in additional columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_extract,
    schema_of_variant,
    size,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from sensorgrid.functions.values import finite_or_null
from sensorgrid.runtime import run_concurrently, materialize, resolve_output_folder
from sensorgrid.sources.catalog import (
    FORECAST_BLOCKS,
    FORECAST_VARIABLES,
    TABLE_SCHEMAS,
)
from sensorgrid.sources.forecast_blocks import get_valid_blocks
from sensorgrid.sources.sinks import write_table

_DECLARED_COLUMNS = TABLE_SCHEMAS[FORECAST_BLOCKS]
_REQUIRED_FIELDS = ("forecast_id", "issued_at", "latitude", "longitude")


def parse_responses(lines: DataFrame) -> DataFrame:
    """Parse each JSON line in the ``value`` column into declared columns, undeclared fields and a rejection reason.

    ``other_variables`` maps undeclared numeric arrays by name, ``other_fields`` holds the remaining undeclared fields
    as JSON, and ``field_types`` maps every field to its type. Quoted numbers are accepted as numbers. ``reason`` is
    null, 'not_json', 'not_an_object', 'bad_value' (a declared field does not match its type) or 'missing_key'.
    Blank lines are skipped.
    """
    fields = col("fields")

    def cast_field(field: Column, data_type: str) -> Column:
        value = try_variant_get(field, "$", data_type)
        text = try_variant_get(field, "$", "string")
        if data_type.startswith("array"):
            raw_values = try_variant_get(field, "$", "array<string>")
            return when(
                size(array_compact(value)) == size(array_compact(raw_values)), value
            )
        # A plain cast would truncate decimals and parse timestamps without an offset in the session time zone.
        patterns = {
            "bigint": r"^-?\d+$",
            "int": r"^-?\d+$",
            "timestamp_ltz": r"(Z|[+-]\d\d:\d\d)$",
        }
        return (
            when(text.rlike(patterns[data_type]), value)
            if data_type in patterns
            else value
        )

    typed_cols = {
        name: cast_field(fields[name], data_type)
        for name, data_type in _DECLARED_COLUMNS.items()
    }
    cast_failed = array(
        *(
            col(name).isNull() & fields[name].cast("string").isNotNull()
            for name in _DECLARED_COLUMNS
        )
    )
    undeclared_fields = map_filter(
        fields, lambda name, _: ~name.isin(*_DECLARED_COLUMNS)
    )
    variables = transform_values(
        undeclared_fields, lambda _, field: cast_field(field, "array<float>")
    )
    other_fields = map_filter(
        undeclared_fields, lambda _, field: cast_field(field, "array<float>").isNull()
    )
    reason = (
        when(col("response").isNull(), "not_json")
        .when(fields.isNull(), "not_an_object")
        .when(array_max(cast_failed), "bad_value")
        .when(array_max(array(*map(isnull, _REQUIRED_FIELDS))), "missing_key")
    )
    return (
        lines.filter(col("value").rlike(r"\S"))
        .select("value", try_parse_json("value").alias("response"))
        .withColumn("fields", try_variant_get("response", "$", "map<string, variant>"))
        .withColumns(typed_cols)
        .select(
            *_DECLARED_COLUMNS,
            map_filter(variables, lambda _, values: values.isNotNull()).alias(
                "other_variables"
            ),
            transform_values(other_fields, lambda _, field: to_json(field)).alias(
                "other_fields"
            ),
            transform_values(fields, lambda _, field: _get_json_type(field)).alias(
                "field_types"
            ),
            reason.alias("reason"),
            when(reason.isNotNull(), col("value")).alias("line_text"),
        )
    )


def _get_json_type(field: Column) -> Column:
    type_name = lower(regexp_extract(schema_of_variant(field), "^[A-Z]+", 0))
    return (
        when(type_name.isin("bigint", "decimal", "double"), "number")
        .when(type_name == "void", "null")
        .otherwise(type_name)
    )


def land_forecast_responses(
    spark: SparkSession, responses: str, *, output: str | None = None
) -> DataFrame:
    """Load a directory of JSON Lines into the ``blocks`` table, preserving undeclared fields, and return that table.

    Rejected lines go to ``quarantine`` with their reason. ``fields`` records the response count and first and last
    issue time per field and type, which shows when the schema changed. All three tables are written under `output`.
    """
    output_dir = resolve_output_folder(spark, output, "forecast-responses")
    parsed_df = materialize(parse_responses(spark.read.text(responses)))
    valid_df = parsed_df.filter(col("reason").isNull())
    field_stats_df = (
        valid_df.select(
            "issued_at", explode("field_types").alias("field_name", "json_type")
        )
        .groupBy(
            "field_name",
            "json_type",
            col("field_name").isin(*_DECLARED_COLUMNS).alias("is_declared"),
        )
        .agg(
            count("*").alias("n_lines"),
            F.min("issued_at").alias("first_at"),
            F.max("issued_at").alias("last_at"),
        )
    )
    write_tasks = [
        lambda: write_table(
            valid_df.drop("field_types", "reason", "line_text"), f"{output_dir}/blocks"
        ),
        lambda: write_table(
            parsed_df.dropna(subset="reason").select("reason", "line_text"),
            f"{output_dir}/quarantine",
        ),
        lambda: write_table(field_stats_df, f"{output_dir}/fields"),
    ]
    return run_concurrently(spark, write_tasks)[0]


def explode_variable_steps(blocks: DataFrame) -> DataFrame:
    """Explode valid blocks into one row per block, step and ``variable_name``, including undeclared variables.

    ``value`` is null where the source value is not finite.
    """
    declared_variables = map_from_arrays(
        lit(list(FORECAST_VARIABLES)), array(*FORECAST_VARIABLES)
    )
    variables = explode(map_concat(declared_variables, "other_variables")).alias(
        "variable_name", "entries"
    )
    step_epoch = col("start_epoch") + col("step_no").cast("long") * col("step_seconds")
    value = finite_or_null("entry").alias("value")
    return (
        get_valid_blocks(blocks)
        .select("forecast_id", "start_epoch", "end_epoch", "step_seconds", variables)
        .filter("size(entries) * BIGINT(step_seconds) = end_epoch - start_epoch")
        .select("*", posexplode("entries").alias("step_no", "entry"))
        .select(
            "forecast_id",
            "variable_name",
            "step_no",
            step_epoch.alias("step_epoch"),
            value,
        )
    )
