"""Tests for language identification by known words, with backoff to progressively shorter n-grams."""

import math

import pytest
from pyspark.sql.functions import col, crc32, lit, repeat

from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
    predicted_language,
)
from sensorgrid.llm.reports import document_languages
from tests.llm.support import documents, random_text, add_clashing_columns, write_corpus
from tests.support.compare import create_df, rows

MODEL_SCHEMA = "width int, feature string, lang string, frequency double"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (random_text(seed, 300, lang), lang)
        for seed in range(5)
        for lang in ("en", "de")
    ]
    labelled += [
        ("это просто слова", "ru"),
        ("这是一些汉字", "zh"),
        ("unlabelled", None),
        (None, "fr"),
    ]
    return train_language_model(create_df(spark, "text string, lang string", labelled))


def predict(model, texts):
    predictions_df = documents(model.sparkSession, texts).select(
        "doc_id", predicted_language(model).alias("found")
    )
    return [row[1:] for row in rows(predictions_df, "doc_id", "found.*")]


def test_identifies_language_of_held_out_documents(spark, realistic_corpus):
    predictions_df = document_languages(spark, realistic_corpus).join(
        read_table(spark, realistic_corpus, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").toPandas()
    assert (
        150 < len(held_out) < 250
        and (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98
    )
    assert held_out["score"].between(0, 1).all()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_by_id = dict(
        rows(spark.range(40).select("id", crc32(col("id").cast("string")) % 5 == 0))
    )
    docs = [
        (
            n,
            random_text(n, 50, "de" if is_held_out else "en"),
            "de" if is_held_out else "en",
        )
        for n, is_held_out in held_out_by_id.items()
    ]
    predictions_df = document_languages(
        spark, write_corpus(tmp_path, {"documents": docs})
    )
    assert rows(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (n, is_held_out, "en") for n, is_held_out in held_out_by_id.items()
    ]


def test_frequencies_are_normalised_per_language_and_width(spark):
    model_df = train_language_model(
        create_df(spark, "text string, lang string", [("Ab, ab—b 12", "x"), ("b", "y")])
    )
    frequencies = {row[:3]: row[3] for row in rows(model_df)}
    assert {
        key[1:]: value for key, value in frequencies.items() if key[0] == 0
    } == pytest.approx({("ab", "x"): 2 / 3, ("b", "x"): 1 / 3, ("b", "y"): 1})
    assert (
        frequencies[1, "b", "x"],
        frequencies[2, "b ", "x"],
        frequencies[4, " ab ", "x"],
    ) == pytest.approx((3 / 5, 3 / 8, 1))


def test_word_is_scored_by_longest_known_feature(spark):
    entries = [
        (0, "abcd", "word"),
        (4, "abcd", "four"),
        (3, "bcd", "three"),
        (2, "cd", "two"),
        (1, "d", "one"),
    ]
    model = create_df(spark, MODEL_SCHEMA, [(*entry, 1e-5) for entry in entries])
    predictions = predict(model, ["ABCD", "xabcd", "xbcd", "xcd", "xd", "x"])
    assert [lang for lang, _ in predictions] == [
        "word",
        "four",
        "three",
        "two",
        "one",
        "four",
    ]
    assert [score for _, score in predictions] == pytest.approx(
        [100 / 104] * 5 + [1 / 5]
    )
    assert predict(model, ["abcd xd"]) == [
        ("one", pytest.approx(10 / (2 * math.sqrt(100) + 3)))
    ]


def test_handles_edge_case_and_very_long_texts(model):
    mostly_german_text = (
        f"{random_text(7, 100_000, 'en')} {random_text(8, 900_000, 'de')}"
    )
    predictions = predict(
        model,
        [
            None,
            "",
            "12 — € \u0301",
            "ЭТО словами",
            "汉字",
            mostly_german_text,
            "keitsch" * 50_000,
        ],
    )
    assert predictions[:3] == [("und", 0)] * 3 and [
        lang for lang, _ in predictions[3:]
    ] == ["ru", "zh", "de", "de"]


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    confident_rows = [
        (1, random_text(20, 50, "de")),
        (1, random_text(20, 50, "de")),
        (None, random_text(21, 50)),
    ]
    docs = add_clashing_columns(
        documents(spark, [*confident_rows, (2, None), (3, "42"), (4, "ελληνικά")])
    )
    assert rows(filter_by_language_score(docs, model)) == rows(
        add_clashing_columns(documents(spark, confident_rows))
    )
    assert (
        filter_by_language_score(docs, create_df(spark, MODEL_SCHEMA, [])).count() == 4
    )
    assert predict(create_df(spark, MODEL_SCHEMA, []), ["text"]) == [("und", 0)]


def test_rare_and_long_words_predict_their_training_language(spark):
    common_df = spark.range(120).select(
        repeat(lit("aa "), 100_000).alias("text"), lit("y").alias("lang")
    )
    rare_df = create_df(
        spark,
        "text string, lang string",
        [(f"bcde {'bcde' * 20}", "y"), ("bcdef", "x")],
    )
    assert [
        lang
        for lang, _ in predict(
            train_language_model(common_df.union(rare_df)), ["bcde", "bcde" * 20]
        )
    ] == ["y", "y"]


@pytest.mark.parametrize("broadcast_rows", [0, 1500])
def test_join_scoring_matches_broadcast_scoring(spark, model, broadcast_rows):
    texts = [
        None,
        "",
        "12 — € \u0301",
        "ЭТО словами",
        "汉字",
        "ελληνικά",
        "keitsch" * 500,
        "thsch thsch z",
    ]
    texts += [
        f"{random_text(seed, 40)} {random_text(seed, 10 * seed, 'de')}"
        for seed in range(10)
    ]
    docs = add_clashing_columns(
        documents(
            spark, [*enumerate(texts), (9, texts[9]), (9, texts[17]), (None, texts[10])]
        )
    )
    with pytest.raises(ValueError, match="too large"):
        predicted_language(model, broadcast_rows=10)
    expected = rows(
        docs.select("doc_id", predicted_language(model).alias("found")),
        "doc_id",
        "found.*",
    )
    actual = rows(identify_languages(docs, model, broadcast_rows))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-12
    )
    assert rows(
        filter_by_language_score(docs, model, broadcast_rows=broadcast_rows)
    ) == rows(filter_by_language_score(docs, model))
