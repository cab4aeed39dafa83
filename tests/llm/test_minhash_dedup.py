"""Tests that the Hamming join finds every pair within its radius and matches brute force. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorgrid.llm import minhash_dedup
from sensorgrid.llm.hamming_index import HammingIndex
from sensorgrid.llm.minhash_dedup import BlockSizes, find_minhash_components
from tests.llm.support import documents, apply_random_edits, random_text
from tests.support.compare import create_df, rows


def brute_force_dedup(texts, threshold_percent):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if components[i] != components[j] and shingles[i]:
            if 100 * len(shingles[i] & shingles[j]) >= threshold_percent * len(
                shingles[i] | shingles[j]
            ):
                low, high = sorted((components[i], components[j]))
                components = [
                    low if component == high else component for component in components
                ]
    return [
        (doc_id, len(shingles[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def make_near_duplicates(seed, n_texts, n_words, max_edits):
    """Return shuffled near-duplicate texts, generated by repeatedly editing a randomly chosen earlier text."""
    rng = random.Random(seed)
    texts = [random_text(seed, n_words)]
    while len(texts) < n_texts:
        texts.append(
            apply_random_edits(rng.choice(texts), rng.randint(1, max_edits), rng)
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "index",
    [HammingIndex(21, 6), HammingIndex(4, 7, 2), HammingIndex(3, 31, 1, bits=1)],
    ids=str,
)
def test_signatures_within_radius_share_bucket_for_any_error_distribution(spark, index):
    rng = np.random.default_rng(0)
    shape = (index.n_chunks, index.chunk_symbols)
    base_symbols = rng.integers(2**index.bits, size=shape)

    def make_signature(errors):
        error_mask = rng.permuted(
            np.arange(index.chunk_symbols) < errors[:, None], axis=1
        )
        symbols = base_symbols ^ error_mask * rng.integers(1, 2**index.bits, size=shape)
        return (
            (symbols << np.arange(index.chunk_symbols) * (index.bits + 1))
            .sum(axis=1)
            .tolist()
        )

    over_limit = np.full(index.n_chunks, index.chunk_errors + 1)
    error_counts = [
        0 * over_limit,
        over_limit,
        *(over_limit - (np.arange(index.n_chunks) == n % shape[0]) for n in range(200)),
    ]
    signatures = list(map(make_signature, error_counts))
    signatures_df = create_df(
        spark, "node long, signature array<long>", list(enumerate(signatures))
    )
    postings = index.postings(signatures_df)
    candidates_df = (
        postings.join(postings.filter("node = 0"), "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    assert rows(candidates_df) == [
        (node,) for node in range(len(error_counts)) if node != 1
    ]
    pairs_df = signatures_df.withColumn(
        "centre", lit(signatures[0]).cast("array<long>")
    )
    distances = rows(pairs_df.select("node", index.distance("signature", "centre")))
    assert [distance for _, distance in distances] == [
        0,
        index.radius + 1,
        *[index.radius] * 200,
    ]
    assert (
        list(enumerate(index.distances(np.array(signatures), np.array(signatures[:1]))))
        == distances
    )


def test_signature_distances_follow_binomial_distribution_used_for_radius():
    index = HammingIndex.for_similarity(0.85)
    n_pairs = 3000
    union = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, 200), dtype=np.uint64
    )
    left, right = (
        index.sign(np.full(n_pairs, 185), hashes.ravel())
        for hashes in (union[:, :185], union[:, 15:])
    )
    distances = (
        (left ^ right)[..., None] >> 9 * np.arange(index.chunk_symbols) & 255 > 0
    ).sum(axis=(1, 2))
    n_symbols = index.n_chunks * index.chunk_symbols
    assert distances.mean() == pytest.approx(0.15 * n_symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.15 * 0.85 * n_symbols, rel=0.1)
    assert distances.max() <= index.radius and index.miss_rate(
        0.85
    ) < 1e-6 < index.miss_rate(0.8)


@pytest.mark.parametrize(
    "n_leaders, blocks",
    [(3, BlockSizes()), (0, BlockSizes(signatures=7, texts=5, shingles=600))],
)
def test_components_match_brute_force_with_or_without_linear_pass(
    spark, monkeypatch, n_leaders, blocks
):
    monkeypatch.setattr(minhash_dedup, "_NEAREST_LEADERS", n_leaders)
    texts = [
        text
        for seed in range(8)
        for text in make_near_duplicates(seed, 4 + 5 * seed, 30 + 25 * seed, 6)
    ]
    texts += [
        f"{random_text(-1, 80)} {random_text(100 + seed, 3 + seed)}"
        for seed in range(25)
    ] + ["", "Two words", "two  WORDS"]
    expected = brute_force_dedup(texts, 85)
    assert (
        rows(
            find_minhash_components(
                documents(spark, texts), threshold=0.85, blocks=blocks
            )
        )
        == expected
    )
    assert 30 < sum(row[3] for row in expected) < len(texts) - 30


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{number}" for number in range(n_words))

    long_text = make_numbered_text("w", 200_000)
    texts = [
        make_numbered_text("a", 104),
        make_numbered_text("a", 89),
        make_numbered_text("b", 104),
        make_numbered_text("b", 88),
    ]
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text} {make_numbered_text('v', 36_000)}",
    ]
    components_df = find_minhash_components(documents(spark, texts), threshold=0.85)
    assert [
        component for _, component in rows(components_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_comparisons_stay_linear_for_large_cluster_and_templated_texts(
    spark, monkeypatch
):
    original_confirmed = minhash_dedup._HammingJoin._confirmed
    tile_counts = []

    def confirmed_spy(join, tiles, texts):
        tile_counts.append(tiles.count())
        return original_confirmed(join, tiles, texts)

    monkeypatch.setattr(minhash_dedup._HammingJoin, "_confirmed", confirmed_spy)
    rng = random.Random(2)
    boilerplate = [random_text(seed, 30) for seed in range(500, 540)]
    texts = make_near_duplicates(7, 2000, 200, 2) + [
        " ".join(rng.sample(boilerplate, 8)) for _ in range(1000)
    ]
    actual = rows(
        find_minhash_components(documents(spark, texts), threshold=0.85),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (doc_id, 0 if doc_id < 2000 else doc_id) for doc_id in range(3000)
    ]
    assert sum(tile_counts) < 3 * len(texts)


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_minhash_components(documents(spark, ["text"]), threshold=0)
    with pytest.raises(ValueError, match="do not fit"):
        HammingIndex(4, 8)
    with pytest.raises(ValueError, match="needs more"):
        HammingIndex.for_similarity(0.01)
