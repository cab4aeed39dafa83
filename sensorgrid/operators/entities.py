"""Entity resolution: map raw room names and device ids to the canonical rooms in the room list.

`rooms` always has a ``room`` column; its other columns, such as ``site``, are passed through.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    length,
    lit,
    max_by,
    raise_error,
    regexp_extract_all,
    row_number,
    struct,
)

from sensorgrid.functions.values import normalize_id
from sensorgrid.operators.lookup import Lookup, disable_broadcast

# Minimum similarity for an id to match a room.
SIMILARITY_CUTOFF = 0.6


def distinct_names(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, sorted by code point."""
    return df.select(column).dropna().distinct().orderBy(column)


def filter_by_room_substring(
    df: DataFrame, column: str, room_names: Sequence[str]
) -> DataFrame:
    """Keep rows where `column` contains any of a short list of room names (literal, case-insensitive match)."""
    if not room_names:
        return df.filter(lit(False))
    return df.filter(
        normalize_id(column).rlike(
            "|".join(re.escape(name.lower()) for name in room_names)
        )
    )


def filter_rooms_exact(df: DataFrame, column: str, rooms: DataFrame) -> DataFrame:
    """Keep rows where `column` exactly matches a room name."""
    return df.join(rooms.select(col("room").alias(column)), column, "left_semi").select(
        *df.columns
    )


def match_by_containment(
    names: DataFrame, column: str, rooms: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Join each row to every room whose name is a substring of `column`.

    The value is exploded into n-grams for each distinct room name length, and these are equi-joined to the
    rooms, so the cost scales with the length of the value rather than the number of rooms.
    """
    normalize = normalize_id if ignore_case else col
    keyed_rooms = rooms.withColumn("_piece", normalize("room"))
    name_lengths = keyed_rooms.select(collect_set(length("_piece"))).scalar()
    ngram_pattern = format_string("(?s)(?=(.{%d}))", "_length")
    ngrams = names.withColumn("_length", explode(name_lengths)).withColumn(
        "_piece",
        explode(array_distinct(regexp_extract_all(normalize(column), ngram_pattern))),
    )
    return (
        disable_broadcast(ngrams).join(keyed_rooms, "_piece").drop("_piece", "_length")
    )


def match_longest_room(names: DataFrame, column: str, rooms: DataFrame) -> DataFrame:
    """Match each distinct row to the longest room name contained in `column`, and add their ``similarity``.

    Ties go to the room that sorts last, and unmatched rows are dropped. The similarity is the fraction of
    characters in both strings that match.
    """
    longest_room = max_by(struct(*rooms.columns), struct(length("room"), "room"))
    matches = match_by_containment(names, column, rooms)
    best_matches = (
        matches.groupBy(*names.columns)
        .agg(longest_room.alias("best"))
        .select(*names.columns, "best.*")
    )
    return best_matches.withColumn(
        "similarity", 2 * length("room") / (length("room") + length(column))
    )


def match_by_rank(
    names: DataFrame,
    column: str,
    rooms: DataFrame,
    group_keys: Sequence[str] = ("site",),
    strict: bool = True,
) -> DataFrame:
    """Match the i-th distinct name to the i-th room within each group, with both sorted by code point.

    A missing room or an alternative spelling would shift every later pair, so a group with mismatched counts
    raises an error. If `strict` is False, its names are returned with a null ``room`` instead.
    """

    def rank_distinct(
        df: DataFrame, partition_cols: Sequence[str], name_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        rank = row_number().over(window.orderBy(name_col))
        distinct_df = df.select(*partition_cols, name_col).distinct()
        return distinct_df.withColumns(
            {"name_rank": rank, "_count": count("*").over(window)}
        )

    join_keys = [key for key in group_keys if key in rooms.columns]
    pairs = rank_distinct(names, group_keys, column).join(
        rank_distinct(rooms, join_keys, "room"),
        [*join_keys, "name_rank", "_count"],
        "left",
    )
    if strict:
        error_message = concat(
            lit("Names and rooms differ in number; cannot pair "), col(column)
        )
        pairs = pairs.withColumn("room", coalesce("room", raise_error(error_message)))
    return pairs.select(*group_keys, column, "name_rank", "room")


def apply_name_mapping(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace exact matches in `column` with their ``room`` from `mapping`, leaving unmapped values unchanged."""
    replacements = Lookup.of(mapping.select(column, col("room").alias("_replacement")))
    mapped = replacements.attach(df, [column], "left")
    return mapped.withColumn(column, coalesce("_replacement", column)).select(
        *df.columns
    )


def attach_room(
    readings: DataFrame, device_rooms: Lookup, on: str = "device_id"
) -> DataFrame:
    """Join readings to their device's room. Unknown devices are dropped; a device in two rooms yields rows for both."""
    return device_rooms.attach(readings, [on])


def expand_site_rows_to_rooms(site_rows: DataFrame, rooms: Lookup) -> DataFrame:
    """Replicate site-level rows, such as weather data, for every room at the site."""
    return rooms.attach(site_rows, ["site"])


def mark_covered_rooms(rooms: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``has_source`` flag to every room, indicating whether `df` has rows for it."""
    covered_rooms = df.select("room", lit(True).alias("has_source")).distinct()
    return rooms.join(covered_rooms, "room", "left").fillna({"has_source": False})


def order_by_room_list(
    df: DataFrame, rooms: DataFrame, then_by: Sequence[str] = ("ts",)
) -> DataFrame:
    """Sort rows for display by the room list's ``room_order``, then by `then_by` within each room."""
    with_sort_key = Lookup.of(
        rooms.select("room", col("room_order").alias("_place"))
    ).attach(df, ["room"], "left")
    return with_sort_key.orderBy(asc_nulls_last("_place"), "room", *then_by).select(
        *df.columns
    )
