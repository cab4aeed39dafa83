"""Tests that sequence packing preserves every token and uses a near-minimal number of sequences."""

import logging
import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorgrid.llm import packing
from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.island import Island
from sensorgrid.llm.packing import assemble_sequences, pack_pieces
from sensorgrid.llm.reports import packed_documents
from sensorgrid.llm.settings import vocabulary
from sensorgrid.llm.tokenization import ID_TYPE, Encoder, tokenize_pieces
from tests.llm.support import documents, random_text
from tests.support.compare import create_df, rows


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(n_bins):
    """Return triplets of lengths that exactly fill `n_bins` bins of 1,000, a hard case for greedy packing."""
    rng, lengths = random.Random(1), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(spark, name):
    tokenizer_json = Path(vocabulary(spark)).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\u00a0aAÉßΣİ1.!)'\u0301😀", "'s", "<|endoftext|>", "word"]
    )

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        actual = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(texts)).tolist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("corpus", ["odd_corpus", "realistic_corpus"])
def test_packs_every_piece_into_near_minimal_sequence_count(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    tokenizer = Tokenizer.from_file(vocabulary(spark))
    expected = []
    for doc_id, text in rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids.tobytes()))
            )
    packed_df = packed_documents(spark, corpus_dir)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    assert rows(packed_df, *packed_df.columns[:5]) == rows(
        create_df(spark, schema, expected)
    )
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) // 2048 + 2
    )


def test_sequences_round_trip_tokens_of_very_long_text(spark):
    texts = [
        random_text(1, 150_000),
        *(random_text(n, n) for n in range(40)),
        "a " * 511,
        "a " * 512,
    ]
    pieces_df = tokenize_pieces(
        documents(spark, texts), vocabulary(spark), 512, end_id=7
    )
    packed_df = spark.createDataFrame(
        pack_pieces(pieces_df, 512, shard_pieces=10).toArrow()
    )
    sequences = {
        sequence_id: np.frombuffer(ids, ID_TYPE)
        for sequence_id, ids, *_ in rows(assemble_sequences(packed_df))
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    encodings = Tokenizer.from_file(vocabulary(spark)).encode_batch(
        texts, add_special_tokens=False
    )
    assert list(tokens_by_doc.values()) == [
        [*encoding.ids, 7] for encoding in encodings
    ]


def test_crossover_inherits_whole_bins_and_assigns_every_item():
    lengths = np.array(make_triplet_lengths(20))
    island = Island(lengths, 1000, np.random.default_rng(0))
    optimal = np.arange(60) // 3
    greedy = island.best_fit(np.full(60, -1))
    child = island.crossover(greedy, optimal)
    loads = np.bincount(child, lengths)
    assert child.min() == 0 and loads.max() == 1000 and loads.min() > 0
    assert sum(len(set(child[optimal == bin_id])) == 1 for bin_id in range(20)) >= 4


def test_evolution_improves_on_initial_population():
    island = Island(np.array(make_triplet_lengths(100)), 1000, np.random.default_rng(0))
    initial_packing = island.best_fit(np.full(300, -1))
    (best, *_), n_offspring = island.evolve([initial_packing], 45)
    assert (
        island.cost(best)[0] <= island.cost(initial_packing)[0] - 5
        and n_offspring == 45
    )


def test_evolution_stops_at_minimum_bins_unless_consolidating_free_space():
    island = Island(np.array([6, 3, 4, 2]), 10, np.random.default_rng(0))
    initial_packing = np.array([0, 0, 1, 1])
    assert island.evolve([initial_packing], 20)[1] == 0
    (best, *_), n_offspring = island.evolve([initial_packing], 20, gather_room=True)
    assert sorted(np.bincount(best, island.lengths)) == [5, 10] and 0 < n_offspring < 20


def brute_force_min_bins(lengths, capacity, loads=()):
    """Return the minimum bin count by trying each item in every bin it fits, including a new one."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted([*loads[:n], load + lengths[0], *loads[n + 1 :]]))
        for n, load in enumerate([*loads, 0])
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_small_packings_nearly_always_match_brute_force_bin_count():
    excess_bins = []
    for seed in range(150):
        rng = np.random.default_rng(seed)
        island = Island(rng.integers(18, 55, 8), 100, rng)
        (best, *_), _ = island.evolve(island.founders(), 45)
        excess_bins.append(
            island.cost(best)[0] - brute_force_min_bins(island.lengths.tolist(), 100)
        )
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 3


def test_consolidates_free_space_across_shards(spark, caplog):
    lengths = np.random.default_rng(0).integers(1, 400, 4000).tolist()
    with caplog.at_level(logging.INFO, packing.__name__):
        packed_df = pack_pieces(
            create_df(spark, "length long", [(n,) for n in lengths]),
            1000,
            shard_pieces=100,
        )
    assert count_gapless_sequences(packed_df, 1000) == math.ceil(sum(lengths) / 1000)
    assert rows(packed_df, "length") == sorted((n,) for n in lengths)
    first_shard_count, *_, last_shard_count = (
        record.args[-1] for record in caplog.records
    )
    assert (first_shard_count, last_shard_count) == (40, 1)


def test_island_model_beats_best_fit_and_is_deterministic(spark):
    pieces_df = create_df(
        spark,
        "length long, row string, offset string",
        [(n, "kept", "replaced") for n in make_triplet_lengths(100)],
    )
    packed_df = pack_pieces(pieces_df, 1000, islands=3)
    island = Island(np.array(make_triplet_lengths(100)), 1000, np.random.default_rng(0))
    assert (
        count_gapless_sequences(packed_df, 1000)
        <= 103
        < island.cost(island.best_fit(np.full(300, -1)))[0]
    )
    assert packed_df.columns == ["length", "row", "sequence_id", "offset"]
    assert rows(packed_df) == rows(pack_pieces(pieces_df, 1000, islands=3))


def test_crossover_reduces_sequence_count_and_migration_affects_result(
    spark, tmp_path, monkeypatch
):
    # Disable mutation throughout: it yields similar gains and would mask those of crossover and migration.
    class CrossoverOnlyIsland(Island):
        def mutate(self, packing):
            return packing

    class NoOpIsland(CrossoverOnlyIsland):
        def crossover(self, receiver, donor):
            return receiver

    def compute_cost(island_cls, migration_fn):
        monkeypatch.setattr(packing, "Island", island_cls)
        monkeypatch.setattr(packing, "_with_migrants", migration_fn)
        loads = [
            load
            for _, load in rows(
                packed_documents(spark, str(tmp_path))
                .groupBy("sequence_id")
                .sum("length")
            )
        ]
        return len(loads), -sum(load**2 for load in loads)

    texts = [
        "a " * length for length in np.random.default_rng(0).integers(399, 1099, 300)
    ]
    documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    crossover_cost = compute_cost(CrossoverOnlyIsland, packing._with_migrants)
    assert crossover_cost[0] <= compute_cost(NoOpIsland, packing._with_migrants)[0] - 2
    assert crossover_cost != compute_cost(
        CrossoverOnlyIsland, lambda packings, islands: packings
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(create_df(spark, "length long", [(5,), (length,)]), 10)
