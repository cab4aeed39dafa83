"""Load CSV exports into typed tables and quarantine invalid records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_sort,
    bool_and,
    col,
    count,
    expr,
    isnan,
    lit,
    size,
    struct,
    when,
)

from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import run_concurrently, materialize, resolve_output_folder
from sensorgrid.sources.catalog import (
    BRIDGED_SOURCES,
    CLIMATE,
    CSV_EXPORTS,
    SOURCES,
    Source,
    get_bridge_export_name,
)
from sensorgrid.sources.csv_exports import (
    BRIDGE_SCHEMAS,
    EXPORT_SCHEMAS,
    READING_SCHEMAS,
    get_declared_columns,
    is_record,
    parse_records,
    get_rejected_records,
    split_into_lines,
    cast_valid_records,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table
from sensorgrid.sources.stored_table import (
    REPARTITION_COLUMNS,
    SlicedTable,
    StoredTable,
)

# Row ids increase over time, so a corrected export affects few id ranges. Ranges map to a fixed number of slices.
_ID_SLICE_EXPR = f"pmod(id DIV {2**22}, 1024)"
# Adjacent rows compress well together, so keep small blocks of consecutive ids in the same file.
_ID_BLOCK_EXPR = "id DIV 256"


def load_sensor_exports(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Load the valid records of all sensor reading exports, regardless of column order and quoting.

    Writes one typed table per source under `output` and the rejected records to ``quarantine``, overwriting any
    previous load. Returns the loaded data in long format, with one row per record and declared measure.
    """
    folder = resolve_output_folder(spark, output, "loaded-exports")
    exports = SensorData.open(spark, tables).table(CSV_EXPORTS)
    records = materialize(parse_records(exports, list(READING_SCHEMAS)), ["bron"])

    def load_source(source: Source) -> DataFrame:
        return _unpivot_measures(
            write_table(
                cast_valid_records(records, source.name), f"{folder}/{source.name}"
            ),
            source,
        )

    write_quarantine = partial(
        write_table, get_rejected_records(records), f"{folder}/quarantine"
    )
    _, *loaded_dfs = run_concurrently(
        spark, [write_quarantine, *(partial(load_source, source) for source in SOURCES)]
    )
    return union_by_name(loaded_dfs)


def _unpivot_measures(typed_records: DataFrame, source: Source) -> DataFrame:
    stack_args = ", ".join(
        (
            f"'{name}', FLOAT(NULL), {name}"
            if dtype == "string"
            else f"'{name}', FLOAT({name}), STRING(NULL)"
        )
        for name, dtype in source.measures.items()
    )
    stack_expr = f"stack({len(source.measures)}, {stack_args}) AS (measure_name, number_value, text_value)"
    return typed_records.selectExpr("*", stack_expr).selectExpr(
        "export_id",
        "line_no",
        "measure_name",
        f"'{source.name}' AS bron",
        "id",
        f"STRING({source.device}) AS device_id",
        "tijdstip",
        "msg_timestamp",
        "number_value",
        "text_value",
    )


def quarantine_export_lines(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Write every invalid export line to ``quarantine`` with its rejection reason, so it can be repaired."""
    records = parse_records(
        SensorData.open(spark, tables).table(CSV_EXPORTS), list(EXPORT_SCHEMAS)
    )
    folder = resolve_output_folder(spark, output, "rejected-lines")
    return write_table(get_rejected_records(records), f"{folder}/quarantine").drop(
        "exported_at"
    )


def audit_export_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect schema drift by reporting missing, extra and reordered columns for each export file."""
    declared_columns = get_declared_columns()["name"]
    header = col("header")

    def format_column_list(names: Column) -> Column:
        return array_join(array_sort(names), ",")

    return split_into_lines(SensorData.open(spark, tables).table(CSV_EXPORTS)).select(
        "export_id",
        "bron",
        size(F.filter("lines", is_record)).cast("long").alias("n_records"),
        format_column_list(array_except(declared_columns, header)).alias(
            "missing_columns"
        ),
        format_column_list(array_except(header, declared_columns)).alias(
            "extra_columns"
        ),
        (
            array_intersect(header, declared_columns)
            != array_intersect(declared_columns, header)
        ).alias("is_reordered"),
    )


def merge_device_map_exports(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Merge the room-device pairs from bridge exports into a stored copy of the bridge tables, without deleting any.

    ``deliveries`` under `output` tracks the source files of each pair, which makes the merge idempotent.
    ``bridges`` has one row per pair, with an ``is_new`` flag and the number of files that contained it.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "bridges")
    records = materialize(parse_records(data.table(CSV_EXPORTS), list(BRIDGE_SCHEMAS)))
    incoming_dfs = (
        cast_valid_records(records, get_bridge_export_name(source)).selectExpr(
            f"'{source.name}' AS bron",
            "lokaal_naam",
            f"STRING({source.device}) AS device_id",
            "export_id",
        )
        for source in BRIDGED_SOURCES
    )
    deliveries = StoredTable(spark, f"{folder}/deliveries")
    existing_dfs = [deliveries.read()] if deliveries.exists else []
    pairs = deliveries.replace(
        union_by_name([data.bridges(), *existing_dfs, *incoming_dfs]).distinct()
    )
    bridges = pairs.groupBy("bron", "lokaal_naam", "device_id").agg(
        bool_and(col("export_id").isNotNull()).alias("is_new"),
        count("export_id").alias("n_files"),
    )
    return write_table(bridges, f"{folder}/bridges")


def upsert_climate_exports(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Upsert overlapping and corrected climate exports into a stored copy of the readings, keyed by row id.

    The record from the latest export replaces the whole row. Each stored row tracks its source record, so the
    upsert is idempotent and independent of file order. The first run creates the copy; later runs rewrite
    only the id ranges affected by their files. ``origin`` is 'kept', 'replaced' or 'inserted'.
    """
    data = SensorData.open(spark, tables)
    target = SlicedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'climate')}/{CLIMATE.name}",
        _ID_SLICE_EXPR,
    )
    records = cast_valid_records(
        parse_records(data.table(CSV_EXPORTS), [CLIMATE.name]), CLIMATE.name
    )
    updates = Lookup.of(
        _get_latest_per_id(records.withColumn("was_stored", lit(False)))
    )
    if target.exists:
        affected_slices = target.slices_of(updates.rows)
        existing_rows = target.read_slices(affected_slices)
    else:
        nan_to_null = {name: when(~isnan(name), col(name)) for name in CLIMATE.measures}
        affected_slices = set()
        existing_rows = data.table(CLIMATE.name).withColumns(
            nan_to_null | {"was_stored": lit(True)}
        )
    target.replace_slices(_upsert_rows(target, existing_rows, updates), affected_slices)

    origin = (
        when(col("export_id").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return target.read().select(*CLIMATE.columns, origin.alias("origin"), "export_id")


def _upsert_rows(
    target: SlicedTable, existing_rows: DataFrame, updates: Lookup
) -> DataFrame:
    """Merge `updates` into `existing_rows` and return the result, repartitioned for writing.

    If the updated ids are small enough to broadcast, unaffected rows bypass the merge. Otherwise, rows are
    repartitioned first, so that the merge and the write share one shuffle and one sort.
    """
    candidates = union_by_name([updates.rows, existing_rows])
    id_block = expr(_ID_BLOCK_EXPR)
    if not updates.fits_broadcast:
        return _get_latest_per_id(
            target.deal(candidates, id_block, sized_like=candidates),
            within=REPARTITION_COLUMNS,
        )
    update_ids = updates.narrowed(lambda df: df.select("id"))
    matched, unmatched = (
        update_ids.attach(existing_rows, ["id"], how)
        for how in ("left_semi", "left_anti")
    )
    merged = union_by_name(
        [_get_latest_per_id(union_by_name([updates.rows, matched])), unmatched]
    )
    return target.deal(merged, id_block, sized_like=candidates)


def _get_latest_per_id(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by id, keeping the latest record.

    Original rows have null export columns and nulls sort first, so any exported record takes precedence.
    """
    order_cols = ["exported_at", "export_id", "line_no"]
    latest_record = F.max(
        struct(*order_cols, *(name for name in CLIMATE.columns if name != "id"))
    )
    deduplicated = df.groupBy(*within, "id").agg(
        latest_record.alias("newest"), F.max("was_stored").alias("was_stored")
    )
    return deduplicated.select("*", "newest.*").select(
        *within, *CLIMATE.columns, *order_cols, "was_stored"
    )
