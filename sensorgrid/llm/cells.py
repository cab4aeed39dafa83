"""Cluster candidate shingle sets into *cells* of near duplicates and find the cell pairs that may contain a match.

Pairing cells instead of sets avoids a quadratic number of pairs in large near-duplicate groups. This requires the
sets in a cell to be similar: on templated text, a cell of dissimilar sets that share one signature would match every
other cell. A set therefore stays in a cell only if its parity bitmap is close to the cell's centroid (``centre``),
and two cells are paired only if their centroids are close enough to allow a match. Cell assignment affects only
performance, never the result.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorgrid.llm.parity import (
    PARITY_BITS,
    hamming_distance,
    expected_hamming_distance,
    bitwise_majority,
    unpack_bitmap_words,
)
from sensorgrid.llm.prefix_signatures import PrefixScheme, signature_level
from sensorgrid.llm.words import to_list_array
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.runtime import materialize

_ROUND_BITS = 2
_ROUNDS = 2**_ROUND_BITS
_LANDMARK_SHINGLES = 3
# Approximate similarity to the centroid that a set needs to stay in its cell.
_CLOSE_SIMILARITY = Fraction(3, 5)
# A signature shared by more cells than this is a hot key and is assigned a leader cell.
_MAX_UNCROWDED_CELLS = 8
# Number of sets sampled for the majority vote on each centroid bit.
_CENTROID_SAMPLE_SIZE = 5
# Up to this many sets may share a landmark by chance. A majority vote would mix unrelated sets, so the first set is
# used as the centroid instead.
_SMALL_VOTE_COUNT = 32


def landmarks(
    sizes: np.ndarray, shingles: np.ndarray, is_frequent: np.ndarray
) -> pa.ListArray:
    """Compute locality-sensitive hashes for each set by summing its first few frequent shingles in each hash range.

    Near duplicates agree on most of these hashes. Rare shingles are excluded because any edit could otherwise move a
    near duplicate into its own cell.
    """
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_frequent]
    frequent_shingles = shingles[is_frequent]
    landmark_ids = set_ids * _ROUNDS + (frequent_shingles >> (64 - _ROUND_BITS)).view(
        np.int64
    )
    is_selected = (
        np.arange(len(landmark_ids)) - landmark_ids.searchsorted(landmark_ids)
        < _LANDMARK_SHINGLES
    )
    sums = np.zeros(len(sizes) * _ROUNDS, np.uint64)
    np.add.at(sums, landmark_ids[is_selected], frequent_shingles[is_selected])
    return to_list_array(np.full(len(sizes), _ROUNDS), sums.view(np.int64))


def refine_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` with its ``n_shingles``, final ``cell``, centroid (``centre``) and ``distance`` to it.

    The input provides an initial ``cell``, ``parity`` and ``landmarks``. In each round, sets that are far from their
    centroid are split into new cells by their next landmark. The last round accepts all remaining sets.
    """
    assigned_dfs = []
    for round_index in range(_ROUNDS + 1):
        landmark = get("landmarks", round_index)
        is_close = _is_near_centroid(threshold) if round_index < _ROUNDS else lit(True)
        distances = materialize(
            _with_centroids(sets, landmark).withColumn("is_close", is_close)
        )
        assigned_dfs.append(
            distances.filter("is_close").select(
                "node", "n_shingles", "cell", "centre", "distance"
            )
        )
        sets = (
            distances.filter("NOT is_close")
            .select(sets.columns)
            .withColumn("cell", xxhash64("cell", landmark))
        )
        if sets.isEmpty():
            break
    return reduce(DataFrame.union, assigned_dfs)


def find_candidate_cell_pairs(
    cells: DataFrame, signatures: DataFrame, scheme: PrefixScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the final ``cell`` of each ``node``, and the candidate pairs with ``cell`` < ``other_cell``.

    Candidate cells share a quorum of their nodes' `signatures` and pass a distance filter: by the triangle inequality,
    the distance between two sets is at least the distance between their centroids minus both cell radii. Cells with
    the same leader are merged, so a group spread over many cells does not generate a quadratic number of pairs.
    """
    by_cell = cells.groupBy("cell", "centre")
    extents = materialize(
        by_cell.agg(
            F.max("distance").alias("radius"), F.max("n_shingles").alias("largest")
        )
    )
    # Flat columns keep the join's generated code small enough to be compiled.
    words = {
        f"word{i}": coalesce(word, lit(0))
        for i, word in enumerate(unpack_bitmap_words("centre"))
    }
    postings = signatures.join(disable_broadcast(cells.select("node", "cell")), "node")
    postings = postings.select(
        "cell", explode("signatures").alias("signature")
    ).distinct()
    # Only signatures shared by several cells can produce pairs, so drop the rest before attaching bitmaps.
    shared_signatures = disable_broadcast(
        postings.groupBy("signature").count().filter("count > 1")
    )
    postings = materialize(postings.join(shared_signatures, "signature"))
    hot_postings = materialize(
        postings.filter(col("count") > _MAX_UNCROWDED_CELLS).join(
            disable_broadcast(extents), "cell"
        )
    )
    leaders = materialize(_assign_leaders(hot_postings, scheme))
    # Deduplicate the postings so that a merged cell joins only once per signature.
    index = postings.join(
        disable_broadcast(materialize(_merge_extents(extents, leaders))), "cell"
    )
    index = index.select(
        "signature", col("leader").alias("cell"), "centre", "radius", "largest"
    ).distinct()
    index = materialize(index).withColumns(words).drop("centre")

    other_index = index.withColumnsRenamed(
        {name: f"other_{name}" for name in index.columns if name != "signature"}
    )
    centroid_distance = hamming_distance(
        map(col, words), (col(f"other_{name}") for name in words)
    )
    collisions = index.join(disable_broadcast(other_index), "signature").filter(
        col("cell") < col("other_cell")
    )
    pairs = _filter_candidate_pairs(collisions, centroid_distance, scheme).select(
        "cell", "other_cell"
    )
    return (
        _with_leaders(cells, leaders).select("node", col("leader").alias("cell")),
        pairs,
    )


def _filter_candidate_pairs(
    collisions: DataFrame, centroid_distance: Column, scheme: PrefixScheme
) -> DataFrame:
    """Return the cell pairs that pass the distance filter and share a quorum of signatures, with ``other_radius``."""
    min_distance = centroid_distance - col("radius") - col("other_radius")
    return (
        collisions.filter(
            min_distance
            <= _max_symmetric_difference(scheme.threshold, "largest", "other_largest")
        )
        .groupBy("cell", "other_cell", signature_level(col("signature")).alias("level"))
        .agg(count("*").alias("count"), F.max("other_radius").alias("other_radius"))
        .filter(col("count") >= scheme.quorum(col("level")))
    )


def _assign_leaders(hot_postings: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Assign each ``cell`` the largest-radius ``leader`` that has a similar centroid.

    The leader of a hot signature is its cell with the largest radius. If the chosen leader has a leader of its own,
    that one is used instead. Only one hop is followed, because longer chains would merge dissimilar cells.
    """
    widest = max_by(
        struct("cell", "centre", "radius", "largest"), struct("radius", "cell")
    ).alias("widest")
    leader_cols = (
        col("widest")[name].alias(f"other_{name}")
        for name in ("cell", "centre", "radius", "largest")
    )
    signature_leaders = materialize(
        hot_postings.groupBy("signature").agg(widest).select("signature", *leader_cols)
    )
    collisions = hot_postings.join(disable_broadcast(signature_leaders), "signature")
    distance = hamming_distance(
        unpack_bitmap_words("centre"), unpack_bitmap_words("other_centre")
    )
    similar = collisions.filter(
        distance
        <= _max_symmetric_difference(scheme.threshold, "largest", "other_largest")
    )
    pairs = _filter_candidate_pairs(similar, lit(0), scheme)
    leaders = pairs.groupBy("cell").agg(
        F.max(struct("other_radius", "other_cell"))["other_cell"].alias("leader")
    )
    with_next_leader = leaders.join(leaders.toDF("leader", "next"), "leader", "left")
    return with_next_leader.select("cell", coalesce("next", "leader").alias("leader"))


def _with_leaders(df: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add the ``leader`` of each ``cell``, defaulting to the cell itself."""
    return df.join(leaders, "cell", "left").withColumn(
        "leader", coalesce("leader", "cell")
    )


def _merge_extents(extents: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``leader`` and the merged cell's ``centre``, ``radius`` and ``largest``.

    The merged cell uses the leader's centroid, and its bounds cover all member cells.
    """
    centroids = extents.select(col("cell").alias("leader"), "centre")
    members = _with_leaders(extents, leaders).withColumnRenamed("centre", "own_centre")
    members = members.join(disable_broadcast(centroids), "leader")
    max_distance = col("radius") + hamming_distance(
        unpack_bitmap_words("own_centre"), unpack_bitmap_words("centre")
    )
    bounds = members.groupBy("leader").agg(
        F.max(max_distance).alias("radius"), F.max("largest").alias("largest")
    )
    return members.select("cell", "leader", "centre").join(
        disable_broadcast(bounds), "leader"
    )


def _with_centroids(sets: DataFrame, landmark: Column) -> DataFrame:
    """Add each cell's centroid (``centre``), its ``centre_size``, and each set's Hamming ``distance`` to it.

    The centroid is the bitwise majority of a sample of the sets with the cell's most common landmark, i.e. its largest
    near-duplicate group. The vote cancels out individual edits. A single copy is twice as far from the other copies as
    the original is, so using one as the centroid would push a fixed fraction of the group into separate cells, which
    would then all pair with each other.
    """
    sketch = struct("parity", "n_shingles")
    random_sample = array(
        *(
            min_by(sketch, xxhash64("node", lit(seed)))
            for seed in range(_CENTROID_SAMPLE_SIZE)
        )
    )
    sample = when(count("*") > _SMALL_VOTE_COUNT, random_sample).otherwise(
        array_repeat(min_by(sketch, "node"), _CENTROID_SAMPLE_SIZE)
    )
    by_landmark = sets.groupBy("cell", landmark.alias("landmark"))
    votes = by_landmark.agg(count("*").alias("votes"), sample.alias("drawn"))
    centroids = votes.groupBy("cell").agg(
        max_by("drawn", struct("votes", "landmark")).alias("drawn")
    )
    centroid = bitwise_majority(
        [col("drawn")[i]["parity"] for i in range(_CENTROID_SAMPLE_SIZE)]
    ).alias("centre")
    centroid_size = sort_array("drawn.n_shingles")[_CENTROID_SAMPLE_SIZE // 2].alias(
        "centre_size"
    )
    # Materialize the centroids to get a plain shuffle join, in which AQE can split skewed cells.
    centroids = disable_broadcast(
        materialize(centroids.select("cell", centroid, centroid_size))
    )
    return sets.join(centroids, "cell").withColumn(
        "distance",
        hamming_distance(unpack_bitmap_words("parity"), unpack_bitmap_words("centre")),
    )


def _is_near_centroid(threshold: Fraction) -> Column:
    """Check whether a set is close enough to the centroid to stay in its cell.

    Very large sets always pass: their bitmaps cannot prune any pairs, so separate cells would only add tiles.
    """
    bound = expected_hamming_distance(
        _max_symmetric_difference(
            min(threshold, _CLOSE_SIMILARITY), "n_shingles", "centre_size"
        )
    )
    return (col("distance") <= bound) | (
        3 * _max_symmetric_difference(threshold, "n_shingles", "centre_size")
        > PARITY_BITS
    )


def _max_symmetric_difference(
    similarity: Fraction, size_col: str, other_size_col: str
) -> Column:
    """Return the largest symmetric difference at which two sets of these sizes still reach the Jaccard `similarity`."""
    ratio = (1 - similarity) / (1 + similarity)
    return expr(
        f"({size_col} + {other_size_col}) * {ratio.numerator} DIV {ratio.denominator}"
    )
