"""Test that winnowing finds exactly the word windows shared by documents and benchmark items."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string

from sensorgrid.llm.decontamination import drop_contaminated, find_contamination, winnow
from sensorgrid.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.support import documents, random_text, add_clashing_columns
from tests.support.compare import create_df, rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("window", [1, 4, 10])
def test_hits_match_brute_force_window_comparison(spark, window):
    # A two-word vocabulary produces many hash ties and overlapping hits.
    rng = random.Random(window)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(150)]
    items = [rng.choices("ab", k=size) for size in (*range(14), 30, 30)] + [["a"] * 25]
    expected = []
    for doc_id, words in enumerate(texts):
        hits = {
            (item_id, position)
            for item_id, item in enumerate(items)
            for size in [min(window, len(item))]
            for start in range(len(words))
            if any(
                words[start : start + size] == item[offset : offset + size]
                for offset in range(len(item) - size + 1)
            )
            for position in range(start, start + size)
        }
        expected.append(
            (
                doc_id,
                len(words),
                sorted({hit[1] for hit in hits}),
                sorted({hit[0] for hit in hits}),
            )
        )
    benchmark = create_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    assert (
        rows(
            find_contamination(
                documents(spark, list(map(" ".join, texts))), benchmark, window
            )
        )
        == expected
    )


def test_winnow_selects_fewer_than_half_of_ngrams():
    selected, _ = winnow(
        TokenizedTexts(pa.array([random_text(1, 5000)]), ALPHANUMERIC), 10
    )
    assert 0.35 < len(selected) / 5000 < 0.45


def test_detects_ten_word_overlap_at_end_of_long_text_and_ignores_nine_word_overlap(
    spark,
):
    item = [f"w{i}" for i in range(30)]
    docs = documents(
        spark,
        [f"{random_text(1, 400_000)} {' '.join(item[7:17])}", " ".join(item[7:16])],
    )
    actual = find_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    )
    assert rows(actual) == [
        (0, 400_010, list(range(400_000, 400_010)), [7]),
        (1, 9, [], []),
    ]


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Joining every document to every item would produce ten billion rows per fingerprint of the phrase.
    n_rows = 100_000
    phrase = "which one of the following is the best answer"

    def generate_texts(id_column, template):
        return spark.range(n_rows).select(
            col("id").alias(id_column), format_string(template, "id").alias("text")
        )

    benchmark = generate_texts("item_id", f"q%1$d {phrase} a%1$d")
    docs = generate_texts("doc_id", f"x%1$d {phrase} y%1$d").union(
        documents(spark, [(-1, f"well {phrase} a7")])
    )
    assert rows(find_contamination(docs, benchmark).filter("size(hit_words) > 0")) == [
        (-1, 11, [*range(1, 11)], [7])
    ]

    benchmark = generate_texts("item_id", f"q%1$d {phrase} to this a%1$d")
    docs = generate_texts("doc_id", f"x%1$d {phrase} to this y%1$d").union(
        documents(spark, [(-1, phrase)])
    )
    assert rows(drop_contaminated(docs, benchmark)) == [(-1, phrase)]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    item = random_text(1, 12)
    clean_rows = [(1, "clean"), (2, None), (2, None), (None, "clean")]
    docs = add_clashing_columns(
        documents(spark, [*clean_rows, (1, item), (None, f"before {item}")])
    )
    actual = drop_contaminated(
        docs, add_clashing_columns(create_df(spark, ITEMS_SCHEMA, [(0, item)]))
    )
    assert actual.columns == docs.columns and rows(actual) == rows(
        add_clashing_columns(documents(spark, clean_rows))
    )
    assert drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [])).count() == 6
