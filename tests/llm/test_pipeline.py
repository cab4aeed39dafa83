"""Tests that each stage handles edge-case rows in isolation and that the packed output reflects every stage."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.settings import vocabulary
from sensorgrid.llm.tokenization import ID_TYPE
from sensorgrid.runtime import get_shared_folder
from tests.llm.support import random_text, write_corpus
from tests.support.compare import rows
from tests.support.running import started

STAGES = dict(corpus_pipeline.STAGES)

# IDs of the rows that each stage drops or modifies in the edge-case corpus (`odd_corpus`).
AFFECTED_IDS_BY_STAGE = {
    "language_id": [100, 101, 102, 103, None],
    "near_duplicates": [6, 6, 32, 105, 111, 112, None],
    "decontamination": [9, 104, 105, 106],
    "pseudonyms": [101, 107],
}


@pytest.fixture(scope="module")
def alone(request, spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    with started(
        request, "stage", lambda stage: STAGES[stage](spark, docs, odd_corpus).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("stage", AFFECTED_IDS_BY_STAGE)
def test_stage_affects_only_expected_rows_and_preserves_schema(
    spark, alone, odd_corpus, stage
):
    before = read_table(spark, odd_corpus, "documents").toArrow()
    after = alone[stage].result()
    assert (after.schema.names, after.schema.types) == (
        before.schema.names,
        before.schema.types,
    )
    input_rows, output_rows = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (before, after)
    )
    ambiguous_ids = {104, 105, 109, 110} if stage == "language_id" else set()
    assert Counter(
        row[0]
        for row in (input_rows - output_rows).elements()
        if row[0] not in ambiguous_ids
    ) == Counter(AFFECTED_IDS_BY_STAGE[stage])
    assert (output_rows - input_rows).total() == (
        len(AFFECTED_IDS_BY_STAGE[stage]) if stage == "pseudonyms" else 0
    )


def test_packs_only_documents_that_pass_every_stage(spark, odd_corpus):
    doc_id_counts = Counter(
        doc_id
        for (doc_id,) in rows(
            corpus_pipeline.run(spark, odd_corpus).filter("piece = 0"), "doc_id"
        )
    )
    del doc_id_counts[109], doc_id_counts[110]
    assert doc_id_counts == Counter(
        [-5, None, 3, 107, 108, *(set(range(40)) - {9, 32})]
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_packing_stage_packs_every_token_of_edge_case_rows(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    tokenizer = Tokenizer.from_file(vocabulary(spark))
    remaining_tokens = Counter()
    sequence_lengths = Counter()
    for doc_id, text in rows(docs, "doc_id", "text"):
        remaining_tokens[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    packed_df = STAGES["packing"](spark, docs, odd_corpus)
    for sequence_id, offset, length, doc_id in rows(
        packed_df, "sequence_id", "offset", "length", "doc_id"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
        remaining_tokens[doc_id] -= length
    assert not any(remaining_tokens.values())


def test_store_sequences_handles_very_long_texts_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    long_text = random_text(1, 50_000)
    benchmark_text = random_text(2, 12)
    card_number = "4111 1111 1111 1111"
    texts = [
        f"{long_text} {card_number}",
        f"{long_text} ing",
        f"{random_text(3, 50_000)} {benchmark_text}",
        None,
    ]
    tables = {
        "documents": [(n, text, "en") for n, text in enumerate(texts)],
        "benchmark": [(0, benchmark_text)],
    }
    shared_dir = Path(get_shared_folder(spark))
    tokenizer = Tokenizer.from_file(vocabulary(spark))
    existing_markers = set(shared_dir.glob("*/_SUCCESS"))
    sequences_df = corpus_pipeline.store_sequences(
        spark, write_corpus(tmp_path, tables), str(tmp_path / "sequences")
    )
    assert [
        marker.parent.name.split("-")[0]
        for marker in set(shared_dir.glob("*/_SUCCESS")) - existing_markers
    ] == ["pseudonyms"]

    assert rows(sequences_df.select("doc_ids").distinct()) == [([0],)]
    *full_sequences, last_sequence = sorted(
        (np.frombuffer(ids, ID_TYPE).tolist() for (ids,) in rows(sequences_df, "ids")),
        key=len,
    )[::-1]
    original_ids = [*tokenizer.encode(texts[0], add_special_tokens=False).ids, 0]
    *unchanged_pieces, card_piece = (
        original_ids[start : start + 2048]
        for start in range(0, len(original_ids), 2048)
    )
    assert (
        sorted(full_sequences) == sorted(unchanged_pieces)
        and last_sequence[:10] == card_piece[:10]
        and last_sequence != card_piece
        and last_sequence[-1] == 0
    )
