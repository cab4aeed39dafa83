"""Align time series from multiple sources on a common time axis."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sensorgrid.functions.values import first_non_null_name
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.series import (
    ROOM,
    crop_to_window,
    intersect_spans,
    compute_series_extents,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_sources(dfs: Sequence[DataFrame], keys: Sequence[str] = ROOM) -> DataFrame:
    """Inner join the DataFrames on `keys` and ``ts``."""
    return reduce(lambda left, right: left.join(right, [*keys, "ts"]), dfs)


def join_optional_source(
    df: DataFrame, optional_df: DataFrame, keys: Sequence[str] = ROOM
) -> DataFrame:
    """Inner join the series present in `optional_df`; keep all rows of other series, with nulls in its columns."""
    optional_keys = Lookup.of(
        optional_df.select(*keys, lit(True).alias("_equipped")).distinct()
    )
    joined = df.join(
        optional_df.withColumn("_matched", lit(True)), [*keys, "ts"], "left"
    )
    filtered = optional_keys.attach(joined, keys, "left").filter(
        col("_matched") | col("_equipped").isNull()
    )
    return filtered.drop("_matched", "_equipped")


def crop_sources_to_common_window(
    dfs: Sequence[DataFrame],
    keys: Sequence[str] = ROOM,
    within: Sequence[str] = ("site",),
) -> list[DataFrame]:
    """Crop each DataFrame to the time range shared by all series in a group. Site-wide DataFrames may lack `keys`."""
    extents = (
        compute_series_extents(
            df, [*within, *(key for key in keys if key in df.columns)]
        )
        for df in dfs
    )
    window = Lookup.of(intersect_spans(union_by_name(extents), within))
    return [crop_to_window(df, window, within) for df in dfs]


def fill_from_backup(
    primary: DataFrame,
    backup: DataFrame,
    column_mapping: Mapping[str, str],
    keys: Sequence[str] = ROOM,
) -> DataFrame:
    """Fill missing values from a backup sensor, and record the source of each value in ``<column>_origin``.

    `column_mapping` maps each primary column to the backup column that measures the same quantity.
    """
    renamed_backup = backup.select(
        *keys,
        "ts",
        *(
            col(backup_col).alias(f"_{primary_col}")
            for primary_col, backup_col in column_mapping.items()
        ),
    )
    return primary.join(renamed_backup, [*keys, "ts"], "full").select(
        *keys,
        "ts",
        *(coalesce(name, f"_{name}").alias(name) for name in column_mapping),
        *(
            first_non_null_name(primary=col(name), backup=col(f"_{name}")).alias(
                f"{name}_origin"
            )
            for name in column_mapping
        ),
    )
