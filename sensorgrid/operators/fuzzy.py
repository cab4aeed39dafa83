"""Fuzzy-match misspelled ids to rooms with a similarity join on the Ratcliff/Obershelp ratio."""

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    pandas_udf,
    struct,
    substr,
)

from sensorgrid.functions.values import normalize_id
from sensorgrid.operators.entities import SIMILARITY_CUTOFF
from sensorgrid.operators.intervals import explode_range
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import repartition_across_cores

# Prevents floating-point error from rounding a whole-number product up to the next integer.
_ROUNDING_TOLERANCE = 1e-9


def _similarity_ratio(rooms: pd.Series, names: pd.Series) -> pd.Series:
    scores = [
        SequenceMatcher(None, room, name, autojunk=False).ratio()
        for room, name in zip(rooms, names)
    ]
    return pd.Series(scores, dtype="float64")


def match_fuzzy(
    names: DataFrame,
    column: str,
    rooms: DataFrame,
    cutoff: float = SIMILARITY_CUTOFF,
    mark_ties: bool = False,
) -> DataFrame:
    """Return the most similar ``room`` and its ``score`` for each distinct name that scores at least `cutoff`.

    Matching is case-insensitive. Ties go to the room that sorts last, and `mark_ties` flags them in ``is_tied``. The
    result is the same as scoring the full cross join, but blocking generates only the pairs that can reach the cutoff.
    Such a pair matches at least ``min_matches`` characters in order, so its first two matching characters occur early
    in both strings and can serve as an equi-join key.
    """
    if not 0 < cutoff <= 1:
        raise ValueError("The cutoff must be above 0 and at most 1")
    normalized_rooms = rooms.select("room", normalize_id("room").alias("_room"))
    max_room_length = normalized_rooms.select(F.max(F.length("_room"))).scalar()
    normalized_names = (
        names.select(column)
        .dropna()
        .distinct()
        .withColumn("_name", normalize_id(column))
    )
    normalized_names = normalized_names.where(
        2 * max_room_length + _ROUNDING_TOLERANCE
        >= cutoff * (max_room_length + F.length("_name"))
    )
    normalized_names = repartition_across_cores(normalized_names, [column])

    min_matches = ceil(
        cutoff * (F.length("_room") + F.length("_name")) / 2 - _ROUNDING_TOLERANCE
    )
    n_shared_chars = F.length("_room") - F.length(expr("translate(_room, _name, '')"))
    candidates = (
        Lookup.of(_generate_blocking_keys(normalized_rooms, "_room", cutoff))
        .attach(
            _generate_blocking_keys(normalized_names, "_name", cutoff), ["_opening"]
        )
        .where(
            (least("_room_reach", "_name_reach") >= min_matches)
            & (n_shared_chars >= min_matches)
        )
        .select(column, "_name", "room", "_room")
        .distinct()
    )
    scored = candidates.withColumn(
        "score", pandas_udf(_similarity_ratio, "double")("_room", "_name")
    )
    last_best = F.max(struct("score", "room"))
    first_best = F.min(struct(-col("score"), "room"))
    tie_cols = (
        [(last_best.room != first_best.room).alias("is_tied")] if mark_ties else []
    )
    best_matches = scored.groupBy(column).agg(
        last_best.room.alias("room"), last_best.score.alias("score"), *tie_cols
    )
    return best_matches.where(col("score") >= cutoff)


def _generate_blocking_keys(df: DataFrame, column: str, cutoff: float) -> DataFrame:
    """Generate a blocking key for each possible start of a match, with an upper bound on the characters matched.

    A key is two characters in order, not necessarily adjacent. Strings short enough to reach the cutoff with
    one matching character, or none, also get single-character keys or the empty key.
    """
    length = F.length(column)
    max_matches_col = f"{column}_reach"
    first_positions = explode_range(df, "_first", lit(1), greatest(length, lit(1)))
    first_char = substr(column, "_first", lit(1))
    two_char_keys = explode_range(
        first_positions, "_second", col("_first") + 1, length
    ).select(
        *df.columns,
        concat(first_char, substr(column, "_second", lit(1))).alias("_opening"),
        (length - col("_second") + 2).alias(max_matches_col),
    )
    one_char_keys = first_positions.select(
        *df.columns, first_char.alias("_opening"), lit(1).alias(max_matches_col)
    )
    max_score = 2 * col(max_matches_col) / (col(max_matches_col) + length)
    return two_char_keys.unionByName(one_char_keys).where(max_score >= cutoff)
