"""Verify candidate shingle sets in *tiles* of two blocks, which bounds task memory regardless of group size.

Counting every link between n near-duplicates takes (n / block) squared tiles. Finding their connected component is
cheaper: a few tiles per block connect them, and sets that are already connected need not be compared. Small cells
around the same group are pooled first, so that tiles are close to full rather than holding a single pair of sets.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from sensorgrid.llm.components import connected_components
from sensorgrid.llm.words import to_list_array, map_slices, build_shingle_sets
from sensorgrid.operators.lookup import Lookup, disable_broadcast
from sensorgrid.runtime import materialize

# Fixed overhead, in shingles, added to the weight of each set. This also bounds the number of sets in a block.
_SET_WEIGHT = 256
_MAX_MATRIX_CELLS = 2**21
# A cell pair is *wide* if both cells have more blocks than this. For other pairs, the tile count is linear in size.
_SMALL_BLOCK_COUNT = 8
# A small cell is pooled with others if its partner cells have more sets than this in total.
_SMALL_PARTNER_SET_COUNT = 8


@dataclass(frozen=True)
class Verifier:
    """Finds similarity links among the ``sets`` (``key``, ``node``, ``copies``, ``n_shingles``, ``cell``) of `texts`.

    Sets are compared within their cell and across the cell ``pairs``, where ``cell`` is less than ``other_cell``. The
    result has one row per tile and linked ``node``. ``other`` is the smallest node it is connected to in that tile, and
    ``n_links`` is the number of rows it links to there.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    block_shingles: int

    def all_links(self, sets: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compare all candidates, counting each link exactly once at each endpoint."""
        sets, pairs = self._pooled(sets, pairs)
        blocked_sets = self._in_blocks(sets)
        return self._verified(
            blocked_sets,
            _build_all_tiles(blocked_sets, _add_self_pairs(pairs, blocked_sets)),
        )

    def connecting_links(self, sets: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return links that form the same connected components as `all_links`.

        Here ``n_links`` only indicates that a node has links. Wide pairs are probed with a few tiles per block and then
        regrouped, repeating while each pass at least halves their remaining tile count. Pairs that are still
        disconnected after that are compared exhaustively.
        """
        sets, pairs = self._pooled(sets, pairs)
        blocked_sets = self._in_blocks(sets)
        pairs = _add_self_pairs(pairs, blocked_sets)
        forests = []
        prev_n_wide_tiles = math.inf
        is_wide = least("n_blocks", "other_n_blocks") > _SMALL_BLOCK_COUNT
        verifier = self
        while True:
            pairs = materialize(_with_block_counts(pairs, blocked_sets))
            wide_pairs = pairs.filter(is_wide)
            n_wide_tiles = wide_pairs.select(
                F.sum(col("n_blocks").cast("double") * col("other_n_blocks"))
            ).first()[0]
            if not n_wide_tiles or 2 * n_wide_tiles > prev_n_wide_tiles:
                return reduce(
                    DataFrame.union,
                    forests,
                    verifier._verified(
                        blocked_sets, _build_all_tiles(blocked_sets, pairs)
                    ),
                )
            if not forests:
                verifier = self._with_texts_of(blocked_sets)
            tiles = _build_all_tiles(blocked_sets, pairs.filter(~is_wide)).union(
                _build_probe_tiles(blocked_sets, wide_pairs)
            )
            forests.append(verifier._verified(blocked_sets, tiles))
            blocked_sets, pairs = self._regrouped(
                blocked_sets,
                wide_pairs,
                connected_components(reduce(DataFrame.union, forests)),
            )
            prev_n_wide_tiles = n_wide_tiles

    def _pooled(self, sets: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge small cells that share a *hub* into pools.

        A cell's ``reach`` is the total weight of itself and its partners, and its hub is whichever of those cells has
        the highest reach. Pools inherit the pairs of their cells, so every candidate is still compared exactly once. A
        pool weighs about one block, or twice the average reach of its cells if that is larger, which avoids an
        all-pairs comparison of cells that only have a hub in common.
        """
        pairs = materialize(pairs.distinct())
        sizes = materialize(
            sets.groupBy("cell").agg(
                _weight().alias("weight"), count("*").alias("n_sets")
            )
        )
        partners = pairs.union(pairs.select("other_cell", "cell"))
        stats = partners.join(_with_other_prefix(sizes), "other_cell").groupBy("cell")
        stats = stats.agg(
            F.sum("other_weight").alias("reach"), F.sum("other_n_sets").alias("n_met")
        ).join(sizes, "cell")
        stats = materialize(stats.withColumn("reach", col("reach") + col("weight")))
        poolable = stats.filter(
            (col("weight") < self.block_shingles)
            & (col("n_met") > _SMALL_PARTNER_SET_COUNT)
        )
        if poolable.isEmpty():
            return sets, pairs

        partner_rank = struct(
            col("other_reach").alias("reach"), col("other_cell").alias("cell")
        )
        by_cell = (
            poolable.join(partners, "cell")
            .join(_with_other_prefix(stats), "other_cell")
            .groupBy("cell", "weight", "reach")
        )
        members = by_cell.agg(
            F.max(greatest(struct("reach", "cell"), partner_rank))["cell"].alias("hub")
        )
        n_pools = ceil(
            F.sum("weight") / greatest(2 * avg("reach"), lit(self.block_shingles))
        )
        members = members.join(
            members.groupBy("hub").agg(n_pools.alias("n_pools")), "hub"
        )
        pools = Lookup.of(
            members.select(
                "cell", xxhash64("hub", pmod(F.hash("cell"), "n_pools")).alias("pool")
            )
        )

        def map_to_pools(df: DataFrame, cell_col: str) -> DataFrame:
            joined = pools.narrowed(lambda rows: rows.toDF(cell_col, "pool")).attach(
                df, [cell_col], "left"
            )
            return joined.withColumn(cell_col, coalesce("pool", cell_col)).select(
                df.columns
            )

        cross_pairs = map_to_pools(map_to_pools(pairs, "cell"), "other_cell").filter(
            "cell != other_cell"
        )
        ordered = cross_pairs.selectExpr(
            "least(cell, other_cell) AS cell",
            "greatest(cell, other_cell) AS other_cell",
        )
        return map_to_pools(sets, "cell"), ordered

    def _with_texts_of(self, sets: DataFrame) -> "Verifier":
        """Return a copy with only the texts of `sets`, materialized so that multiple passes scan the corpus once."""
        return replace(
            self,
            texts=materialize(
                Lookup.of(sets.select("key")).attach(self.texts, ["key"], "left_semi")
            ),
        )

    def _in_blocks(self, sets: DataFrame) -> DataFrame:
        """Hash-partition the sets of each cell into ``n_blocks`` blocks, based on the cell's total weight."""
        n_blocks = least(ceil(_weight() / self.block_shingles), count("*"))
        sized = Lookup.of(sets.groupBy("cell").agg(n_blocks.alias("n_blocks"))).attach(
            sets, ["cell"]
        )
        return materialize(
            sized.withColumn("block", pmod(xxhash64("cell", "node"), col("n_blocks")))
        )

    def _regrouped(
        self, blocked_sets: DataFrame, wide_pairs: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split components that fill a block out of each large cell, and pair the parts that are still disconnected."""
        rooted = Lookup.of(roots).attach(
            blocked_sets.filter(col("n_blocks") > _SMALL_BLOCK_COUNT), ["node"], "left"
        )
        rooted = rooted.withColumn("root", coalesce("root", "node")).drop(
            "n_blocks", "block"
        )
        weights = rooted.groupBy("cell", "root").agg(_weight().alias("weight"))
        large = weights.filter(col("weight") >= self.block_shingles).selectExpr(
            "cell", "root", "root AS component"
        )
        split = (
            Lookup.of(large)
            .attach(rooted, ["cell", "root"], "left")
            .withColumnRenamed("cell", "origin")
        )
        regrouped = self._in_blocks(
            split.withColumn("cell", xxhash64("origin", "component"))
        )

        parts = regrouped.select("origin", "cell", "component").distinct()
        pairs = (
            wide_pairs.selectExpr("cell AS origin", "other_cell AS other_origin")
            .join(parts, "origin")
            .join(_with_other_prefix(parts), "other_origin")
            .filter(coalesce(col("component") != col("other_component"), lit(True)))
            .selectExpr(
                "least(cell, other_cell) AS cell",
                "greatest(cell, other_cell) AS other_cell",
            )
        )
        return regrouped.drop("origin", "root", "component"), pairs.distinct()

    def _verified(self, blocked_sets: DataFrame, tiles: DataFrame) -> DataFrame:
        width, threshold = self.width, self.threshold

        @arrow_udf("array<long>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            return map_slices(texts, lambda batch: _build_shingle_lists(batch, width))

        # Materialize so that the generated tile ids stay stable.
        sides = materialize(
            tiles.select("sides", monotonically_increasing_id().alias("tile"))
            .select("tile", posexplode("sides").alias("side", "place"))
            .select("tile", "side", "place.*")
        )
        required = blocked_sets.select("key", "node", "copies", "cell", "block").join(
            sides, ["cell", "block"], "left_semi"
        )
        # Deduplicate the joined rows so that each set is represented once.
        by_set = (
            Lookup.of(required)
            .attach(self.texts, ["key"])
            .groupBy("node", "copies", "cell", "block")
        )
        sets = (
            by_set.agg(first("text").alias("text"))
            .withColumn("shingles", compute_shingles("text"))
            .drop("text")
        )
        return materialize(
            disable_broadcast(sets)
            .join(sides, ["cell", "block"])
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _verify_tile(tile, threshold),
                "node long, other long, n_links long",
            )
        )


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    sizes, shingles = build_shingle_sets(texts, width)
    return to_list_array(sizes, shingles.view(np.int64))


def _weight() -> Column:
    return F.sum(col("n_shingles") + _SET_WEIGHT)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _add_self_pairs(pairs: DataFrame, blocked_sets: DataFrame) -> DataFrame:
    """Add a self-pair for each cell that has more than one set."""
    self_pairs = (
        blocked_sets.groupBy("cell")
        .count()
        .filter(col("count") > 1)
        .selectExpr("cell", "cell AS other_cell")
    )
    return pairs.unionByName(self_pairs).distinct()


def _with_block_counts(pairs: DataFrame, blocked_sets: DataFrame) -> DataFrame:
    block_counts = blocked_sets.select("cell", "n_blocks").distinct()
    return pairs.join(block_counts, "cell").join(
        _with_other_prefix(block_counts), "other_cell"
    )


def _tile_sides() -> Column:
    """Return a tile's two blocks in ascending order, or a single block if it is compared with itself."""
    other_side = struct(
        col("other_cell").alias("cell"), col("other_block").alias("block")
    )
    return array_distinct(sort_array(array(struct("cell", "block"), other_side))).alias(
        "sides"
    )


def _build_all_tiles(blocked_sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair every block of a cell with every block of its partner cell."""
    blocks = blocked_sets.select("cell", "block").distinct()
    tiles = pairs.join(blocks, "cell").join(_with_other_prefix(blocks), "other_cell")
    return tiles.filter("cell < other_cell OR block <= other_block").select(
        _tile_sides()
    )


def _build_probe_tiles(blocked_sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair each block with one block of its partner cell. Tiles within a cell form a binary tree for short paths."""
    forward = pairs.select("cell", "other_cell", "other_n_blocks")
    symmetric = forward.union(pairs.select("other_cell", "cell", "n_blocks"))
    partner_block = expr("IF(cell = other_cell, block DIV 2, block % other_n_blocks)")
    blocks = blocked_sets.select("cell", "block").distinct()
    return (
        symmetric.join(blocks, "cell")
        .withColumn("other_block", partner_block)
        .select(_tile_sides())
        .distinct()
    )


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link sets whose Jaccard similarity meets `threshold`, across the tile's two blocks or within its only block."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    nodes, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    intersections = _compute_intersection_sizes(sizes, sets.flatten().to_numpy())
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    adjacency &= (
        side[:, None] != side if side.any() else ~np.eye(len(sizes), dtype=np.bool_)
    )

    labels, prev_labels = np.arange(len(sizes)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.minimum(labels, np.where(adjacency, labels, len(sizes)).min(axis=1))
        labels = labels[labels]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    n_links = adjacency @ copies
    return pa.table(
        {"node": nodes, "other": min_nodes[labels], "n_links": n_links}
    ).filter(n_links > 0)


def _compute_intersection_sizes(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets.

    The incidence matrix is multiplied by its transpose, one chunk of columns at a time.
    """
    order = shingles.argsort()
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = col_idx.max(initial=-1) + 1
    step = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for first_col in range(0, n_columns, step):
        start, end = col_idx.searchsorted([first_col, first_col + step])
        chunk = np.zeros((len(sizes), min(step, n_columns - first_col)), np.float32)
        chunk[set_idx[start:end], col_idx[start:end] - first_col] = 1
        intersections += (chunk @ chunk.T).astype(np.int64)
    return intersections
