"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except
the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sensorgrid.llm import settings
from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.decontamination import drop_contaminated
from sensorgrid.llm.jaccard_join import drop_near_duplicates
from sensorgrid.llm.language_id import filter_by_language_score, train_language_model
from sensorgrid.llm.pseudonyms import pseudonymize_text
from sensorgrid.llm.reports import packing_plan, training_sequences
from sensorgrid.runtime import resolve_output_folder, releasing_intermediates
from sensorgrid.sources.filesystem import FileSystem
from sensorgrid.sources.sinks import write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled rows and drop texts that clearly match no language.

    Null and empty texts are dropped too.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id in each cluster.

    Near duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Texts without words, including
    null and empty ones, are never clustered, so those rows are all kept even if duplicated.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, items without words match nothing, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` if present. No rows are dropped; null texts stay null."""
    result = docs.withColumn(
        "text", pseudonymize_text(col("text"), settings.get_pseudonym_secret(spark))
    )
    return (
        result.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else result
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence. A null text counts as one end-of-document token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    return _run_stages(STAGES, spark, sf_dir)


def store_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but overwrite `output` with the token sequences themselves and return them."""
    with releasing_intermediates(spark):
        return write_table(
            training_sequences(_run_stages(STAGES[:-1], spark, sf_dir)), output
        )


def _run_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages in order. After each write, delete the stage's intermediate tables and the previous output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in stages:
        stage_path = resolve_output_folder(spark, None, name)
        with releasing_intermediates(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_path)
        if previous_path:
            FileSystem(spark).remove_own(previous_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
        previous_path = stage_path
    return docs
