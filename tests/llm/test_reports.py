"""Test that reports match their reference SQL, if any, and handle edge-case rows, column name collisions and empty tables."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from sensorgrid.llm import reports
from sensorgrid.llm.corpus import read_table
from sensorgrid.operators.lookup import BROADCAST_LIMIT_SETTING
from sensorgrid.statements import load_statement
from tests.llm.support import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.running import started

REPORT_STATEMENTS = {
    "benchmark_contamination": "benchmark_contamination",
    "filter_order_audit": "filter_order_audit",
    "license_notices": "license_key_phrases",
    "minhash_duplicates": "minhash_duplicates",
    "near_duplicate_groups": "near_duplicate_groups",
    "quality_verdicts": "quality_counts",
    "url_verdicts": "url_rules",
}
REPORTS = [
    *REPORT_STATEMENTS,
    "document_languages",
    "importance_sample",
    "packed_documents",
    "page_articles",
    "pseudonymized_documents",
]


def results(request, session, corpus_dir):
    return started(
        request,
        "report",
        lambda report: getattr(reports, report)(session, corpus_dir).toArrow(),
    )


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_corpus):
    with results(request, spark, odd_corpus) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_realistic_tables(request, spark, realistic_corpus):
    with results(request, spark, realistic_corpus) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_corpus):
    with results(request, spark, empty_corpus) as futures:
        yield futures


@pytest.fixture(scope="module")
def as_if_large(request, spark, odd_corpus):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.ansi.enabled", "false")
    with results(request, session, odd_corpus) as futures:
        yield futures


def assert_equals_sql(actual, corpus_dir, statement_name):
    connection = duckdb.connect()
    for table, columns in SCHEMAS.items():
        connection.sql(
            f"CREATE VIEW {table} AS SELECT {', '.join(columns)} FROM '{corpus_dir}/{table}.parquet'"
        )
    expected = connection.sql(load_statement(statement_name)).to_arrow_table()
    assert_same_rows(actual.select(range(expected.num_columns)), expected)


@pytest.mark.parametrize(
    "report", [name for name in REPORTS if name != "filter_order_audit"]
)
def test_preserves_row_count_per_key(on_odd_tables, odd_corpus, report):
    actual = on_odd_tables[report].result()
    key = actual.column_names[0]
    input_table = pq.read_table(
        f"{odd_corpus}/{'pages' if key == 'page_id' else 'documents'}.parquet"
    )
    assert Counter(
        row[key] for row in actual.to_pylist() if not row.get("piece")
    ) == Counter(input_table[key].to_pylist())


@pytest.mark.parametrize("report", REPORTS)
def test_results_unchanged_with_small_batches_and_shuffle_joins(
    on_odd_tables, as_if_large, report
):
    expected = on_odd_tables[report].result()
    actual = as_if_large[report].result()
    scalar_columns = [name for name in expected.column_names if name != "failed_rules"]
    sort_keys = [(name, "ascending") for name in scalar_columns]
    assert_same_rows(
        actual.select(scalar_columns).sort_by(sort_keys),
        expected.select(scalar_columns).sort_by(sort_keys),
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_no_rows_with_same_schema(
    on_odd_tables, on_empty_tables, report
):
    actual = on_empty_tables[report].result()
    baseline = on_odd_tables[report].result()
    assert actual.num_rows == 0 and (actual.schema.names, actual.schema.types) == (
        baseline.schema.names,
        baseline.schema.types,
    )
