"""Helpers for reading corpus tables, building document keys and filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from sensorgrid.operators.lookup import Lookup

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents with the same id but different text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("key")


def to_valid_utf8(column: str) -> Column:
    """Make a text column safe to decode in Python. Null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in `rejected`, using a left anti join."""
    return (
        Lookup.of(rejected.select("key").distinct())
        .attach(to_keyed_rows(docs), ["key"], "left_anti")
        .select("row.*")
    )
