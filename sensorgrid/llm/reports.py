"""Reports that run each operator with its production settings on the corpus tables in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``pages`` (page_id,
url, html) and ``labels`` (doc_id, quality, toxic), which holds binary labels for a subset of the documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    floor,
    get,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    substr,
    transform,
    xxhash64,
)

from sensorgrid.llm import settings
from sensorgrid.llm.corpus import read_table
from sensorgrid.llm.decontamination import find_contamination
from sensorgrid.llm.filter_audit import (
    SCREENING_FILTERS,
    audit_filters,
    screen_documents,
)
from sensorgrid.llm.importance import fit_log_ratios, resample
from sensorgrid.llm.jaccard_join import find_similarity_components
from sensorgrid.llm.language_id import identify_languages, train_language_model
from sensorgrid.llm.license_templates import KEY_PHRASES, NOTICES
from sensorgrid.llm.licenses import scan_licenses
from sensorgrid.llm.main_text import extract_main_text
from sensorgrid.llm.minhash_dedup import find_minhash_components
from sensorgrid.llm.packing import assemble_sequences, pack_pieces
from sensorgrid.llm.periodic_runs import find_periodic_runs
from sensorgrid.llm.pseudonyms import pseudonymize
from sensorgrid.llm.quality_rules import evaluate_quality
from sensorgrid.llm.tokenization import tokenize_pieces
from sensorgrid.llm.url_filter import classify_urls
from sensorgrid.operators.lookup import Lookup


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of words covered by benchmark 10-grams, and a hash of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, holding 20% out of training so that accuracy can be measured."""
    docs = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), col("lang").alias("lang_pred"), "score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license key phrase positions, all detected licenses and the best match score."""
    scanned_df = scan_licenses(
        read_table(spark, folder, "documents"), KEY_PHRASES + NOTICES
    )
    phrase_matches = F.filter(
        "matches", lambda match: match["template"] < len(KEY_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_pieces(
        docs, settings.vocabulary(docs.sparkSession), settings.SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        settings.SEQUENCE_LENGTH,
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, each with its token ``ids`` and document start offsets."""
    pieces = tokenize_pieces(
        docs, settings.vocabulary(docs.sparkSession), settings.SEQUENCE_LENGTH
    )
    return assemble_sequences(pack_pieces(pieces, settings.SEQUENCE_LENGTH))


def url_verdicts(
    spark: SparkSession, folder: str, *, articles: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Labels are defined on documents, so a page is labeled only if its article matches the text of a labeled document.
    Pass precomputed `articles` (``url``, ``text``) to avoid extracting them again.
    """
    pages = read_table(spark, folder, "pages")
    articles = extract_main_text(pages) if articles is None else articles
    return classify_urls(
        pages,
        _label_pages(articles, _load_rated_documents(spark, folder)),
        settings.URL_RULES,
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_quality(read_table(spark, folder, "documents"))
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents at 0.9 Jaccard similarity on 3-word shingles."""
    return find_similarity_components(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance-resample documents toward those labeled good and non-toxic, keeping the fraction labeled good."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    sample_fraction = labels.select(
        coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    ).first()[0]
    return resample(
        docs,
        fit_log_ratios(_load_rated_documents(spark, folder).filter(~col("bad")), docs),
        sample_fraction,
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and formats of the PII values replaced."""
    pseudonymized_df = pseudonymize(
        read_table(spark, folder, "documents"), settings.get_pseudonym_secret(spark)
    )
    formats = array_join(sort_array(array_distinct("replaced")), ",")
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        formats.alias("formats"),
    )


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, what the five screening filters (A to E) remove at each step of every filter ordering."""
    screened_df = screen_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    filters = dict(zip("ABCDE", map(col, SCREENING_FILTERS)))
    loss_metrics = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    audit_df = audit_filters(
        screened_df, filters, coalesce("source", lit("")), loss_metrics
    )
    return audit_df.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group and whether it is kept, at 0.85 Jaccard similarity on 5-word shingles."""
    return find_minhash_components(
        read_table(spark, folder, "documents"), width=5, threshold=0.85
    )


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and checksums of all runs and of the collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. Its columns are null without any runs.
    """
    runs, longest = col("runs"), col("longest")
    lines = transform(
        runs,
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return (
        find_periodic_runs(docs, min_words=12)
        .withColumn(
            "longest",
            get(
                runs,
                array_position(runs.length, array_max(runs.length)).cast("int") - 1,
            ),
        )
        .select(
            "doc_id",
            size(runs).cast("long").alias("n_runs"),
            "longest.*",
            floor(1000 * longest.length / longest.period).alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _load_rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``text`` of each labeled document, flagged ``bad`` if any label marks it as low quality or toxic."""
    labels = read_table(spark, folder, "labels").filter(
        col("quality").isNotNull() | (col("toxic") == 1)
    )
    is_bad = bool_or(col("quality").eqNullSafe(0) | col("toxic").eqNullSafe(1)).alias(
        "bad"
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return Lookup.of(labels.groupBy("doc_id").agg(is_bad)).attach(docs, ["doc_id"])


def _label_pages(articles: DataFrame, rated_docs: DataFrame) -> DataFrame:
    """Join articles, with or without their title line, to labeled documents on a whitespace-insensitive text hash."""

    def hash_text(text: Column) -> Column:
        return xxhash64(replace(regexp_replace(text, r"[\t-\r]", ""), lit(" ")))

    text = col("text")
    labels_by_hash = (
        rated_docs.filter(text.rlike(r"\S"))
        .groupBy(hash_text(text).alias("digest"))
        .agg(bool_or("bad").alias("bad"))
    )
    article_hashes = array_distinct(
        array(hash_text(text), hash_text(substr(text, instr(text, "\n") + 1)))
    )
    return Lookup.of(labels_by_hash).attach(
        articles.select("url", explode(article_hashes).alias("digest")), ["digest"]
    )
