"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import create_df

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """key row node host path rule bad group score n_words length piece offset wrapper count digest spans
    kept matches replaced _salt""".split()

SYLLABLES = {
    "en": "th er ing ed wh sh ly ou ea".split(),
    "de": "sch ung ei ß ü keit ver pf z".split(),
}


def random_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random words that resemble the given language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply up to `n_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, or from texts with their index as the ID."""
    values = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", values).repartition(3)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for every name in `CLASHING_COLUMNS`."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables that mix normal rows with nulls in every column, empty and long texts, and duplicate texts, rows and IDs."""
    benchmark_text = random_text(900, 30)
    card_number = "4111 1111 1111 1111"
    texts = [
        (doc_id, random_text(doc_id, 40 + 9 * doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    texts += [
        (100, None, "en"),
        (101, "", "en"),
        (102, " \t\r\n\x0b\x0c", None),
        (103, "123 456 !!!", "de"),
        (104, "One", "en"),
        (105, "ONE", None),
        (
            106,
            f"{random_text(106, 50)}\n{benchmark_text.upper().replace(' ', ', ')}\nAll rights RESERVED; CC-BY cc by",
            "en",
        ),
        (107, f"{random_text(107, 60)} {card_number} {random_text(108, 60)}", "en"),
        (108, "\n".join(random_text(seed, 25) for seed in range(200, 440)), "en"),
        (109, "É é İ ǅ \u00a0 \u2003 \x00 😀 e\u0301 <|endoftext|> # * |", "de"),
        (110, "same line\nsame line\nsame line\r\n\n \n \n" + "again " * 30, "en"),
        (111, texts[30][1], "en"),
        (112, texts[30][1] + " ing", "en"),
        (-5, texts[32][1].upper(), "en"),
        (None, random_text(113, 50), "en"),
        (None, texts[34][1], "en"),
        (None, None, None),
        (3, random_text(114, 70), "en"),
        texts[6],
        texts[6],
    ]

    def render_page(text: str) -> str:
        return f"<nav><a href=/>Home</a></nav><article><p>{text}</article><footer>&copy; nobody</footer>"

    urls = """https://Example.ORG/es/1 http://a.example.org/en/12?x#y https://example.org/en/2 https://example.org
        https://notexample.org/es/ https://org/ http://x.com/de/ http://x.com/DE/ http://x.com/fr/a://b ://com/fr/
        http://x.com:80/de/ http://xcom/de/ http://x.net?a/b http://É.net/é nothing""".split()
    pages = [
        (page_id, url, render_page(texts[page_id][1]))
        for page_id, url in enumerate([*urls, "", None])
    ]
    return {
        "documents": [
            (*row, row[0] and f"s{row[0] % 2}" or None, row[1] and len(row[1]) or None)
            for row in texts
        ],
        "benchmark": [
            (2, benchmark_text),
            (10, benchmark_text),
            (2, benchmark_text),
            (3, None),
            (4, "?!"),
            (5, "one"),
            (None, texts[9][1][:200]),
        ],
        "pages": [
            *pages,
            pages[0],
            (None, None, None),
            (50, urls[0], ""),
            (51, urls[0], None),
        ],
        "labels": [
            *((n, int(n % 5 > 0), int(n == 7)) for n in range(30)),
            (1, 1, 0),
            (31, None, None),
            (None, 0, 1),
        ],
    }


def write_corpus(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as Parquet with `CLASHING_COLUMNS` added. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row)) | dict(zip(CLASHING_COLUMNS, CLASHING_COLUMNS))
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CLASHING_COLUMNS, "string"))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
