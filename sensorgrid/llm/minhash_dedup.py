"""Cluster near-duplicates with a Hamming join on MinHash signatures, verifying every edge on the full shingle sets.

1. Compute a signature for every document, and deduplicate identical shingle sets into a single *node*.
2. Assign the nodes to the buckets of a `HammingIndex`, and drop singleton buckets.
3. Compare each node with the nearest *leaders* (most central nodes) of its buckets. This step is linear, and connects
   nearly all of a near-duplicate cluster regardless of its size.
4. In buckets that still span several components, compute the distance between all unconnected nodes, and verify the
   pairs within the radius. No pair within the radius is missed, and only this step is superlinear.
   A *parity* bitmap of each set prunes most false candidates, so their texts never have to be compared.

Large buckets are split into blocks of bounded size, and texts are compared in *tiles* of at most two blocks, which
return only a spanning forest of their edges. A bucket's pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from sensorgrid.llm.components import connected_components
from sensorgrid.llm.corpus import KEY_TYPE, document_key
from sensorgrid.llm.hamming_index import HammingIndex
from sensorgrid.llm.parity import build_parity_bitmaps
from sensorgrid.llm.words import (
    to_list_array,
    mix64,
    counts_to_offsets,
    build_shingle_sets,
    iter_text_slices,
    expand_group_indices,
)
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.lookup import Lookup, disable_broadcast
from sensorgrid.runtime import materialize

Sizes = TypeVar("Sizes", Column, np.ndarray)

_NEAREST_LEADERS = 3
_PAIR_BATCH_SIZE = 2**14
_SETS_PER_TASK = 2**13


@dataclass(frozen=True)
class BlockSizes:
    """Target block sizes for one task: `signatures` per bucket block, and `texts` and `shingles` per text block."""

    signatures: int = 512
    texts: int = 128
    shingles: int = 2**18


def find_minhash_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    index: HammingIndex | None = None,
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Texts are split on whitespace, ignoring the case of A-Z. A document's shingle set holds its n-grams of `width`
    words, or the whole text if it is shorter. Two documents match if their signatures are within the radius of `index`
    and their sets have a Jaccard similarity of at least `threshold`. With the default index, fewer than one in a
    million pairs at the threshold fall outside the radius, and far fewer at higher similarities. `blocks` only affects
    how the work is partitioned.

    The component ID is the smallest document ID in the connected component. Null and empty texts match nothing.
    Duplicate rows match each other and get the same result. A component ID is null only if the component has no
    non-null ID. Texts are hashed and compared in full, and other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold is above 0 and at most 1"
        )
    index = index or HammingIndex.for_similarity(threshold)
    texts = docs.select(document_key(), "text")
    # Materialize so that the generated row IDs are stable.
    signatures = materialize(
        _compute_signatures(texts, width, index).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    digest_groups = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("key.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    sets = materialize(
        signatures.drop("digest").join(
            disable_broadcast(digest_groups), "node", "left_semi"
        )
    )
    hamming_join = _HammingJoin(
        index, blocks, width, Fraction(threshold).limit_denominator(10**6)
    )
    return _assign_component_ids(
        signatures, digest_groups, hamming_join.components(sets, texts)
    )


def _compute_signatures(texts: DataFrame, width: int, index: HammingIndex) -> DataFrame:
    """Compute the size, 128-bit digest, MinHash signature and parity bitmap of each document's shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sizes, shingles = build_shingle_sets(batch["text"], width)
            digest_halves = [
                np.diff(
                    counts_to_offsets(hashes.view(np.int64))[counts_to_offsets(sizes)]
                )
                for hashes in (shingles, mix64(shingles))
            ]
            columns = {
                "key": batch["key"],
                "n_shingles": sizes,
                "digest": pa.StructArray.from_arrays(digest_halves, ["low", "high"]),
                "signature": to_list_array(
                    np.full(len(sizes), index.n_chunks),
                    index.sign(sizes, shingles).ravel(),
                ),
                "parity": build_parity_bitmaps(sizes, shingles),
            }
            yield pa.record_batch(columns)

    sketch_schema = "digest struct<low: long, high: long>, signature array<long>, parity array<long>"
    return texts.mapInArrow(
        hash_batches, f"key {KEY_TYPE}, n_shingles long, {sketch_schema}"
    )


def _assign_component_ids(
    signatures: DataFrame, digest_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Label each component with its smallest document ID. Unmatched documents are left out of the lookup tables."""
    node_roots = roots.union(roots.select("root", "root").distinct())
    duplicates = digest_groups.join(
        disable_broadcast(node_roots), "node", "left"
    ).filter("root IS NOT NULL OR copies > 1")
    duplicates = materialize(
        duplicates.select("digest", "first_id", coalesce("root", "node").alias("root"))
    )
    id_by_root = Lookup.of(
        duplicates.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    id_by_digest = Lookup.of(
        id_by_root.attach(duplicates, ["root"]).select("digest", "component_id")
    )
    doc_id = col("key.doc_id")
    component_id = coalesce("component_id", "key.doc_id")
    return id_by_digest.attach(
        signatures.select("key", "n_shingles", "digest"), ["digest"], "left"
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


@dataclass(frozen=True)
class _HammingJoin:
    index: HammingIndex
    blocks: BlockSizes
    width: int
    threshold: Fraction

    def components(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the smallest node reachable through verified edges."""
        members = self._shared_buckets(sets)
        sets = materialize(
            sets.join(
                disable_broadcast(members.select("node").distinct()),
                "node",
                "left_semi",
            )
        )
        # Duplicate rows share a key, so deduplicate to one text per node.
        node_texts = (
            Lookup.of(sets.select("key", "node"))
            .attach(texts, ["key"])
            .select("node", "text")
        )
        texts = materialize(node_texts.dropDuplicates(["node"]))
        sets = sets.drop("key")

        roots = connected_components(
            self._confirmed(
                self._tiles_around_leaders(members, sets.drop("parity")), texts
            )
        )
        cross_edges = self._confirmed(
            self._tiles_across_components(self._contested(members, roots), sets), texts
        )
        return connected_components(cross_edges.union(roots))

    def _shared_buckets(self, sets: DataFrame) -> DataFrame:
        """Return ``node``, ``bucket``, bucket ``size``, ``block`` and ``centrality`` for non-singleton buckets.

        Centrality is the total size of a node's buckets, so an original ranks above its edited copies.
        """
        # Each set expands to over a hundred postings, so partition by row count rather than by bytes.
        postings = self.index.postings(
            sets.select("node", "signature").repartition(
                sets.count() // _SETS_PER_TASK + 1
            )
        )
        bucket_sizes = (
            postings.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        members = _assign_blocks(
            postings,
            bucket_sizes.withColumn("n_blocks", self._signature_blocks("size")),
            "bucket",
        )
        tie_break = pmod(xxhash64("node"), lit(2**20)) / 2**20
        return materialize(
            members.withColumn(
                "centrality", F.sum("size").over(Window.partitionBy("node")) + tie_break
            )
        )

    def _tiles_around_leaders(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Pair each node with its nearest leaders, and build one ``tile`` per leader and block of nodes."""
        leaders = members.groupBy("bucket", "n_blocks").agg(
            max_by("node", "centrality").alias("other_node")
        )
        with_leaders = members.select("bucket", "block", "node").join(
            _explode_blocks(leaders), ["bucket", "block"]
        )
        pairs = (
            with_leaders.filter("node != other_node")
            .select("node", "other_node")
            .distinct()
        )
        pairs = materialize(pairs.join(disable_broadcast(sets), "node"))
        leader_groups = (
            pairs.groupBy("other_node")
            .agg(self._text_blocks())
            .join(_with_other_prefix(sets), "other_node")
        )
        size_cols = ("n_shingles", "other_n_shingles")
        by_distance = Window.partitionBy("node").orderBy("distance", "other_node")
        return (
            _assign_blocks(pairs, leader_groups, "other_node")
            .filter(
                _can_reach_threshold(
                    least(*size_cols), greatest(*size_cols), self.threshold
                )
            )
            .withColumn("distance", self.index.distance("signature", "other_signature"))
            .filter(col("distance") <= self.index.radius)
            .withColumn("rank", row_number().over(by_distance))
            .filter(col("rank") <= _NEAREST_LEADERS)
            .selectExpr(
                "xxhash64(other_node, block) AS tile",
                "explode(array(node, other_node)) AS node",
            )
            .distinct()
        )

    def _contested(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the members of buckets that span several components, each with its ``component``.

        ``is_outsider`` flags the members that are not in their bucket's largest component.
        """
        with_roots = members.join(disable_broadcast(roots), "node", "left")
        labelled = with_roots.select(
            "bucket", "block", "node", coalesce("root", "node").alias("component")
        )
        mixed_buckets = (
            labelled.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                max_by("component", "count").alias("largest"),
                F.sum("count").alias("size"),
                (F.sum("count") - F.max("count")).alias("n_outsiders"),
            )
            .filter(col("n_outsiders") > 0)
            .withColumn("n_blocks", self._signature_blocks("size"))
        )
        # Materialize so that ties for the largest component are broken once for all blocks, even if a task is retried.
        mixed_members = labelled.join(
            _explode_blocks(materialize(mixed_buckets)), ["bucket", "block"]
        )
        return materialize(
            mixed_members.withColumn(
                "is_outsider", col("component") != col("largest")
            ).drop("largest")
        )

    def _tiles_across_components(
        self, mixed_members: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Build tiles that cover all pairs of unconnected nodes within the radius.

        This is a block nested loop join: each ``share`` of a bucket's outsiders (the probe side) is compared with each
        of its blocks (the build side). Nodes with the same largest bucket are co-located by ``place``, so a text is
        replicated to few tiles even if it has many neighbours.
        """
        cell = xxhash64(F.max(struct("size", "bucket", "is_outsider"))).alias("cell")
        cells = materialize(
            mixed_members.groupBy("node")
            .agg(cell)
            .join(disable_broadcast(sets), "node")
        )
        colocated = _assign_blocks(
            cells, cells.groupBy("cell").agg(self._text_blocks()), "cell"
        )
        colocated = colocated.select(
            *sets.columns, xxhash64("cell", "block").alias("place")
        )
        members = mixed_members.join(disable_broadcast(colocated), "node")

        n_shares = self._signature_blocks("n_outsiders")
        member_cols = [*colocated.columns, "component", "is_outsider"]
        probe_side = members.filter("is_outsider").withColumns(
            {
                "block": _explode_range(col("n_blocks")),
                "share": pmod(xxhash64("node"), n_shares),
            }
        )
        build_side = members.withColumn("share", _explode_range(n_shares))
        sides = [
            side.select("bucket", "block", "share", struct(*member_cols).alias(name))
            for name, side in (("seekers", probe_side), ("hosts", build_side))
        ]
        grouped = union_by_name(sides).groupBy("bucket", "block", "share")
        block_pairs = grouped.agg(
            *(collect_list(name).alias(name) for name in ("seekers", "hosts"))
        )
        find_candidates = partial(
            _find_candidate_members, index=self.index, threshold=self.threshold
        )
        return (
            block_pairs.drop("block", "share")
            .mapInArrow(find_candidates, "tile long, node long")
            .distinct()
        )

    def _confirmed(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify exact Jaccard similarity in each tile, and return a spanning forest of ``node``, ``other`` edges."""
        width, threshold = self.width, self.threshold
        by_tile = tiles.join(disable_broadcast(texts), "node").groupBy("tile")
        return materialize(
            by_tile.applyInArrow(
                lambda tile: _find_tile_components(tile, width, threshold),
                "node long, other long",
            )
        )

    def _signature_blocks(self, count_col: str) -> Column:
        return ceil(col(count_col) / self.blocks.signatures)

    def _text_blocks(self) -> Column:
        """Return an aggregate expression for the ``n_blocks`` that a group of sets needs."""
        required_blocks = greatest(
            F.count("*") / self.blocks.texts, F.sum("n_shingles") / self.blocks.shingles
        )
        return ceil(required_blocks).alias("n_blocks")


def _assign_blocks(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join nodes to their group, and hash each into a ``block`` out of the group's ``n_blocks``.

    The few multi-block groups are looked up first, so that the join is salted by block and has no hot key.
    """
    groups = materialize(groups)
    skewed_groups = Lookup.of(
        groups.filter(col("n_blocks") > 1).select(key, "n_blocks")
    )
    block = pmod(xxhash64(key, "node"), coalesce("n_blocks", lit(1)))
    salted = (
        skewed_groups.attach(df, [key], "left")
        .withColumn("block", block)
        .drop("n_blocks")
    )
    return salted.join(_explode_blocks(groups), [key, "block"])


def _explode_blocks(groups: DataFrame) -> DataFrame:
    return disable_broadcast(
        groups.withColumn("block", _explode_range(col("n_blocks")))
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return disable_broadcast(df.toDF(*(f"other_{name}" for name in df.columns)))


def _can_reach_threshold(
    max_intersection: Sizes, min_union: Sizes, threshold: Fraction
) -> Sizes:
    """Check whether two sets can reach the Jaccard threshold, given bounds on their intersection and union sizes."""
    return max_intersection * threshold.denominator >= min_union * threshold.numerator


def _find_candidate_members(
    batches: Iterator[pa.RecordBatch], index: HammingIndex, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the ``tile`` and ``node`` of both ends of each candidate pair of a bucket's ``seekers`` and ``hosts``."""
    for batch in batches:
        (n_probe, probe), (n_build, build) = _flatten_node_fields(
            batch["seekers"]
        ), _flatten_node_fields(batch["hosts"])
        row_idx = np.repeat(np.arange(len(batch)), n_probe)
        buckets = batch["bucket"].to_numpy()
        for probe_idx, build_idx in _iter_range_batches(
            counts_to_offsets(n_build)[row_idx], n_build[row_idx]
        ):
            sizes = probe["n_shingles"][probe_idx], build["n_shingles"][build_idx]
            is_candidate = (
                (probe["component"][probe_idx] != build["component"][build_idx])
                & (
                    (probe["node"][probe_idx] < build["node"][build_idx])
                    | ~build["is_outsider"][build_idx]
                )
                & _can_reach_threshold(
                    np.minimum(*sizes), np.maximum(*sizes), threshold
                )
            )
            probe_idx = probe_idx[is_candidate]
            build_idx = build_idx[is_candidate]
            total_size = probe["n_shingles"][probe_idx] + build["n_shingles"][build_idx]
            parity_distance = np.bitwise_count(
                (probe["parity"][probe_idx] ^ build["parity"][build_idx]).view(
                    np.uint64
                )
            ).sum(1, np.int64)
            may_match = _can_reach_threshold(
                total_size - parity_distance, total_size + parity_distance, threshold
            )
            probe_idx = probe_idx[may_match]
            build_idx = build_idx[may_match]
            signatures = (probe["signature"][probe_idx], build["signature"][build_idx])
            bucket = buckets[row_idx[probe_idx]]
            is_new_pair = (
                index.distances(*signatures) <= index.radius
            ) & index.first_meet_in(bucket, *signatures)
            probe_idx = probe_idx[is_new_pair]
            build_idx = build_idx[is_new_pair]
            tile = probe["place"][probe_idx] + build["place"][build_idx]
            endpoints = {
                "tile": np.tile(tile, 2),
                "node": np.append(probe["node"][probe_idx], build["node"][build_idx]),
            }
            yield from pa.table(endpoints).group_by(
                ["tile", "node"], use_threads=False
            ).aggregate([]).to_batches()


def _flatten_node_fields(
    node_lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the list lengths and one flattened array per node field. Array fields become matrices, a row per node."""

    def field_to_numpy(field: pa.Array) -> np.ndarray:
        if pa.types.is_nested(field.type):
            return field.flatten().to_numpy().reshape(max(len(field), 1), -1)
        return field.to_numpy(zero_copy_only=False)

    nodes = node_lists.flatten()
    return node_lists.value_lengths().to_numpy(), {
        field.name: field_to_numpy(nodes.field(field.name)) for field in nodes.type
    }


def _iter_range_batches(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, position) pairs, and yield them in batches of bounded size."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(lengths) // _PAIR_BATCH_SIZE, prepend=-1, append=-1)
    )
    for batch_start, batch_end in zip(boundaries, boundaries[1:]):
        range_idx, offset = expand_group_indices(lengths[batch_start:batch_end])
        yield batch_start + range_idx, starts[batch_start + range_idx] + offset


def _find_tile_components(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Map each non-root node of a tile to ``other``, the smallest node in its connected component within the tile."""
    sizes, shingles = build_shingle_sets(tile["text"].combine_chunks(), width)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
    offsets = counts_to_offsets(sizes)
    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    in_current_set = np.zeros(len(codes), np.bool_)
    for i in range(1, len(nodes)):
        current_codes = codes[offsets[i] : offsets[i + 1]]
        in_current_set[current_codes] = True
        overlap = np.add.reduceat(
            in_current_set[codes[: offsets[i]]], offsets[:i], dtype=np.int64
        )
        in_current_set[current_codes] = False
        is_match = (
            overlap * threshold.denominator
            >= (sizes[:i] + sizes[i] - overlap) * threshold.numerator
        )
        if is_match.any():
            merged_roots = np.append(roots[:i][is_match], roots[i])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)
