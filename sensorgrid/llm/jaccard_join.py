"""Exact Jaccard self-join on word shingle sets, with near-duplicate groups computed as connected components.

1. Count shingle frequencies and compute the prefix signatures of every set (see `prefix_signatures`).
2. Deduplicate identical sets, and prune sets that share too few signatures with all other sets combined.
3. Assign each remaining set to the *cell* of its most common signature, so that near duplicates land in few cells.
   Sets that are dissimilar to the rest of their cell are reassigned to smaller cells (see `cells`).
4. Pair nearby cells that share a quorum of signatures. Split cells into blocks and verify them (see `verification`).
5. Return only a spanning forest of the links from each task, and merge the forests into connected components.

Document pairs are never materialized as rows, and a task holds at most two blocks regardless of group size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from sensorgrid.llm.cells import find_candidate_cell_pairs, landmarks, refine_cells
from sensorgrid.llm.components import connected_components
from sensorgrid.llm.corpus import KEY_TYPE, document_key, to_keyed_rows
from sensorgrid.llm.parity import build_parity_bitmaps
from sensorgrid.llm.prefix_signatures import (
    PrefixScheme,
    frequency_rank,
    has_frequent_tokens,
    is_frequent,
    signature_level,
)
from sensorgrid.llm.verification import Verifier
from sensorgrid.llm.words import (
    to_list_array,
    mix64,
    counts_to_offsets,
    build_shingle_sets,
    iter_text_slices,
)
from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import materialize

_COUNTING_SLICE_BYTES = 4 * 2**20
_SLOTS_PER_HEAVY_HITTER = 8


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slot_bits: int = 23,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (number of linked rows) for each document.

    Texts are split on whitespace, ignoring ASCII case. Each shingle is `width` consecutive words; a shorter text is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, and the component id
    is the smallest id in the connected component. Null and empty texts have no links. Duplicate rows link to each
    other. A null id is used as the component id only if the component has no other id. Other columns are ignored.

    Frequencies are broadcast in a table of 2 ** `slot_bits` bytes, and each task verifies two blocks of about
    `block_shingles` shingles. Neither setting affects the result. Counting links requires comparing all distinct near
    duplicates of a text pairwise; `find_similarity_components` avoids that cost.
    """
    grouped = _group_similar_documents(
        docs, width, threshold, slot_bits, block_shingles, count_links=True
    )
    return grouped.select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        "n_links",
    )


def find_similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slot_bits: int = 23,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Return the same rows as `find_similarity_groups`, including edge cases, but without ``n_links``.

    Sets already known to be connected are not compared, so the cost of a near-duplicate group is linear in its size
    rather than quadratic.
    """
    grouped = _group_similar_documents(
        docs, width, threshold, slot_bits, block_shingles, count_links=False
    )
    return grouped.select(
        "key.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slot_bits: int = 23,
    block_shingles: int = 2**17,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_similarity_components` group.

    Ties are broken by row hash, and exact duplicates are reduced to one row. Null and empty texts are always kept.
    """
    grouped = _group_similar_documents(
        docs, width, threshold, slot_bits, block_shingles, count_links=False
    ).filter(col("n_links") > 0)
    keep_flags = grouped.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    excluded_keys = Lookup.of(
        keep_flags.filter(~col("stays") | (col("count") > 1)).select("key", "stays")
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = excluded_keys.attach(keyed_rows, ["key"], "left_anti")
    duplicate_keys = excluded_keys.narrowed(lambda df: df.filter("stays"))
    if not duplicate_keys.rows.isEmpty():
        first_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicate_keys.attach(keyed_rows, ["key"], "left_semi")
            .groupBy("key")
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def _group_similar_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    slot_bits: int,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles``, ``n_links`` and ``keeper`` (its group representative's key).

    If `count_links` is false, ``n_links`` only indicates whether the document has any links.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold is above 0 and at most 1"
        )
    scheme = PrefixScheme.of(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(document_key(), "text")
    doc_signatures = _compute_signatures(
        texts, width, scheme, _compute_frequency_ranks(texts, width, slot_bits)
    )
    # Materialize so that the generated row ids are stable.
    doc_signatures = materialize(
        doc_signatures.withColumn("row", monotonically_increasing_id())
    )

    by_digest = doc_signatures.filter(col("n_shingles") > 0).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    members = Lookup.of(digest_counts.filter(col("copies") > 1)).attach(
        doc_signatures, ["digest"], "left"
    )
    members = members.withColumns(
        {"node": coalesce("node", "row"), "copies": coalesce("copies", lit(1))}
    )
    distinct_sets = members.filter(col("node") == col("row"))

    candidates = materialize(_find_candidate_sets(distinct_sets, scheme))
    sketches = distinct_sets.select("node", "n_shingles", "parity", "landmarks")
    cells = refine_cells(
        Lookup.of(candidates.select("node", "cell")).attach(sketches, ["node"]),
        scheme.threshold,
    )
    cells, cell_pairs = find_candidate_cell_pairs(
        cells, candidates.select("node", "signatures"), scheme
    )
    sets_with_cells = Lookup.of(cells).attach(distinct_sets, ["node"])
    verifier = Verifier(texts, width, scheme.threshold, block_shingles)
    verify = verifier.all_links if count_links else verifier.connecting_links
    forests = verify(
        sets_with_cells.select("key", "node", "copies", "n_shingles", "cell"),
        cell_pairs,
    )

    degrees = forests.select("node", "n_links", col("node").alias("root"))
    roots = connected_components(forests).withColumn("n_links", lit(0))
    by_node = degrees.unionByName(roots).groupBy("node")
    linked_nodes = by_node.agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    members = (
        Lookup.of(linked_nodes)
        .attach(members, ["node"], "left")
        .select(
            "key",
            "n_shingles",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        )
    )
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias("keeper")
    representatives = Lookup.of(
        members.filter(col("n_links") > 0).groupBy("root").agg(min_key)
    )
    return representatives.attach(members, ["root"], "left").withColumn(
        "keeper", coalesce("keeper", "key")
    )


def _compute_frequency_ranks(
    texts: DataFrame, width: int, slot_bits: int
) -> np.ndarray:
    """Rank each hash slot by the document frequency of its most frequent shingle, summed over input slices.

    Skipping shingles that occur once in a slice keeps almost all rare ones out of the shuffle and loses no frequent
    ones. Only the top heavy hitters are stored, so at any corpus size most slots stay empty and rare shingles rank low.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _COUNTING_SLICE_BYTES):
            shingles, counts = np.unique(
                build_shingle_sets(batch["text"], width)[1], return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[counts > 1].view(np.int64),
                    "n": counts[counts > 1],
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    slot = shiftrightunsigned("shingle", 64 - slot_bits).cast("int").alias("slot")
    ranked = materialize(
        partial_counts.groupBy("shingle")
        .agg(frequency_rank(F.sum("n")).alias("rank"))
        .select(slot, "rank")
    )
    heavy_hitters = ranked.filter(
        col("rank")
        >= _find_rank_cutoff(ranked, 2**slot_bits // _SLOTS_PER_HEAVY_HITTER)
    )
    slot_ranks = (
        heavy_hitters.groupBy("slot").agg(F.max("rank").alias("rank")).toArrow()
    )
    ranks = np.zeros(2**slot_bits, np.int8)
    ranks[slot_ranks["slot"].to_numpy()] = slot_ranks["rank"].to_numpy()
    return ranks


def _find_rank_cutoff(ranked: DataFrame, capacity: int) -> int:
    """Return the lowest rank reached by at most `capacity` shingles. Ranks are one byte, so the histogram is small."""
    for rank, n_shingles in sorted(
        ranked.groupBy("rank").count().collect(), reverse=True
    ):
        capacity -= n_shingles
        if capacity < 0:
            return rank + 1
    return 0


def _slots(shingles: np.ndarray, n_slots: int) -> np.ndarray:
    return (shingles >> (65 - n_slots.bit_length())).view(np.int64)


def _compute_signatures(
    texts: DataFrame, width: int, scheme: PrefixScheme, ranks: np.ndarray
) -> DataFrame:
    """Compute each document's shingle set size, 128-bit digest, signatures and the sketches used by `cells`."""
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sizes, shingles = build_shingle_sets(batch["text"], width)
            shingle_ranks, offsets = broadcast_ranks.value[
                _slots(shingles, len(broadcast_ranks.value))
            ], counts_to_offsets(sizes)
            signatures = [
                scheme.sign(shingles[start:end], shingle_ranks[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            hash_sums = [
                np.diff(counts_to_offsets(hashes.view(np.int64))[offsets])
                for hashes in (shingles, mix64(shingles))
            ]
            columns = {
                "key": batch["key"],
                "n_shingles": sizes,
                "digest": pa.StructArray.from_arrays(hash_sums, ["low", "high"]),
                "signatures": to_list_array(
                    np.fromiter(map(len, signatures), np.int64),
                    np.concatenate(signatures).view(np.int64),
                ),
                "parity": build_parity_bitmaps(sizes, shingles),
                "landmarks": landmarks(sizes, shingles, is_frequent(shingle_ranks)),
            }
            yield pa.record_batch(columns)

    array_fields = "signatures array<long>, parity array<long>, landmarks array<long>"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"key {KEY_TYPE}, n_shingles long, digest struct<low: long, high: long>, {array_fields}",
    )


def _find_candidate_sets(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the ``node``, ``cell`` and shared ``signatures`` of each set that may match another set."""
    signature = col("signature")
    postings = sets.select("node", explode("signatures").alias("signature"))
    # Most signatures are unique, and one shuffle filters them out. Salt potentially hot signatures to avoid skew.
    salted_key = when(
        has_frequent_tokens(signature), signature.bitwiseXOR(xxhash64("node"))
    ).otherwise(signature)
    postings = materialize(
        postings.withColumn("company", count("*").over(Window.partitionBy(salted_key)))
        .filter((col("company") > 1) | has_frequent_tokens(signature))
        .drop("company")
    )
    # Materialize the counts to get a plain join, in which adaptive query execution can split skewed signatures.
    counts = materialize(postings.groupBy("signature").count().filter(col("count") > 1))
    by_level = (
        postings.join(counts, "signature")
        .groupBy("node", signature_level(signature).alias("level"))
        .agg(
            collect_list(signature).alias("signatures"),
            F.max(struct("count", signature)).alias("commonest"),
        )
        .filter(size("signatures") >= scheme.quorum(col("level")))
    )
    return by_level.groupBy("node").agg(
        F.max("commonest")["signature"].alias("cell"),
        flatten(collect_list("signatures")).alias("signatures"),
    )
