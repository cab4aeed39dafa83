"""Store each source's cleaned series as a bucketed table, so any combination of sources joins without a shuffle.

Tables are bucketed by both room and timestamp, which avoids skew when one room has a much longer history.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.operators.align import align_sources, join_optional_source
from sensorgrid.operators.entities import expand_site_rows_to_rooms
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.plans.cleaning import RECIPES, Recipe, resample_source
from sensorgrid.runtime import run_concurrently, resolve_output_folder
from sensorgrid.sources.catalog import VENTILATION, WEATHER
from sensorgrid.sources.sensor_data import SensorData, Tables

_JOIN_KEYS = ("room", "ts")
_ALL_SOURCE_NAMES = tuple(source.name for source in RECIPES)


def save_bucketed_table(
    series: DataFrame, table_name: str, path: str, n_buckets: int
) -> None:
    """Create a table in the session catalog with one sorted file per bucket. Fails if the table already exists."""
    writer = (
        series.repartition(n_buckets, *_JOIN_KEYS)
        .write.bucketBy(n_buckets, *_JOIN_KEYS)
        .sortBy(*_JOIN_KEYS)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)


def join_series_tables(
    spark: SparkSession, prefix: str, sources: Sequence[str] = _ALL_SOURCE_NAMES
) -> DataFrame:
    """Inner-join the given sources' tables on room and timestamp. Ventilation is optional for rooms that have none."""
    tables = {
        name: disable_broadcast(spark.table(f"{prefix}_{name}")) for name in sources
    }
    required = [
        df
        for name, df in tables.items()
        if name != VENTILATION.name or len(tables) == 1
    ]
    joined = align_sources(required)
    if len(required) < len(tables):
        joined = join_optional_source(joined, tables[VENTILATION.name])
    return joined.select(
        *_JOIN_KEYS,
        *(
            name
            for df in tables.values()
            for name in df.columns
            if name not in _JOIN_KEYS
        ),
    )


def build_series_warehouse(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    prefix: str = "",
    n_buckets: int = 0,
) -> DataFrame:
    """Write the six cleaned sources as the bucketed tables ``<prefix>_<source>`` and return them joined per room.

    Other combinations of sources can then be joined with `join_series_tables` without shuffling the series.
    Files are written under `output`. Defaults to a unique prefix and one bucket per shuffle partition.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "warehouse")
    prefix = prefix or f"series_{uuid.uuid4().hex}"
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_source_table(recipe: Recipe) -> None:
        series = resample_source(data, recipe).series()
        table_name = f"{prefix}_{recipe.source.name}"
        if recipe.source is WEATHER:
            series = expand_site_rows_to_rooms(series, data.site_rooms())
        save_bucketed_table(
            series.select(*_JOIN_KEYS, *recipe.features),
            table_name,
            f"{folder}/{table_name}",
            n_buckets,
        )

    run_concurrently(
        spark, [partial(write_source_table, recipe) for recipe in RECIPES.values()]
    )
    return join_series_tables(spark, prefix)
