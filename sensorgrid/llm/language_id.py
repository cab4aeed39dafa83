"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of
its known character 4-grams, backing off to 3-grams and so on. The score of a text is the mean of its word scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    avg,
    bool_or,
    ceil,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    get,
    inline,
    left,
    length,
    lit,
    log,
    log2,
    max_by,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from sensorgrid.llm.corpus import (
    KEY_TYPE,
    to_valid_utf8,
    document_key,
    exclude_documents,
)
from sensorgrid.llm.shipping import broadcast_with_code
from sensorgrid.llm.words import (
    TokenizedTexts,
    to_list_array,
    byte_class,
    map_slices,
    counts_to_offsets,
    iter_text_slices,
    expand_group_indices,
)
from sensorgrid.operators.lookup import Lookup, disable_broadcast
from sensorgrid.runtime import materialize

UNDETERMINED = "und"
# Maximum number of model rows to broadcast. The remaining rows are joined, which gives the same results.
MAX_BROADCAST_ROWS = 400_000

_WHOLE_WORD_WIDTH = 0
_MAX_NGRAM_WIDTH = 4
# Longer words count as multiple rows towards the broadcast limit.
_CHARS_PER_ROW = 40
# An unseen feature gets a tenth of the lowest frequency among features of its width, capped at this value.
_UNSEEN_FREQUENCY = 1e-7
# Means within this tolerance are tied, so that floating-point summation order cannot change the prediction.
_TIE_TOLERANCE = 1e-9

_LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
# Most work is per distinct word in a slice, so large slices are cheaper. Scoring uses 30x the slice size in memory.
_COUNTING_SLICE_BYTES = 6 * 2**20
_SCORING_SLICE_BYTES = 2 * 2**20


def train_language_model(labelled: DataFrame) -> DataFrame:
    """Train a model on all rows (``text``, ``lang``) with a non-null language.

    The model is a regular DataFrame (``width``, ``feature``, ``lang``, ``frequency``) that can be saved as a table.
    Width 0 denotes whole words. Every observed word and n-gram is included, regardless of frequency or length.
    """
    word_counts = (
        labelled.where(col("lang").isNotNull())
        .select(to_valid_utf8("text"), col("lang").cast("string"))
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = materialize(word_counts)
    word_features = word_counts.select(
        lit(_WHOLE_WORD_WIDTH).alias("width"), col("word").alias("feature"), "lang", "n"
    )
    counts = word_features.unionByName(materialize(_count_ngrams(word_counts)))
    totals = Lookup.of(counts.groupBy("lang", "width").agg(F.sum("n").alias("total")))
    frequency = (col("n") / col("total")).alias("frequency")
    return totals.attach(counts, ["lang", "width"]).select(
        "width", "feature", "lang", frequency
    )


def predicted_language(
    model: DataFrame, text: str = "text", broadcast_rows: int = MAX_BROADCAST_ROWS
) -> Column:
    """Return a struct of the most likely ``lang`` and its ``score`` in [0, 1], the softmax of the mean word scores.

    Ties are broken by language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model is empty. The whole model is broadcast, so one larger than `broadcast_rows` raises a ValueError.
    """
    prepared_model = _Model.of(model)
    if prepared_model.n_rows > broadcast_rows:
        raise ValueError(
            f"A model of {prepared_model.n_rows} rows is too large for every task; use identify_languages"
        )
    return _predict_with_broadcast(prepared_model, text)


def identify_languages(
    docs: DataFrame, model: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``score`` for each row, as described in `predicted_language`.

    If the model exceeds `broadcast_rows`, its most frequent words are broadcast and other words are scored by a join.
    """
    prepared_model = _Model.of(model)
    if prepared_model.n_rows <= broadcast_rows:
        return docs.select(
            document_key(),
            _predict_with_broadcast(prepared_model, "text").alias("found"),
        ).select("key.doc_id", "found.*")
    predictions = _predict_with_join(docs, prepared_model, broadcast_rows)
    return predictions.select(
        explode(array_repeat("key.doc_id", col("copies"))).alias("doc_id"),
        "lang",
        "score",
    )


def filter_by_language_score(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = 0.65,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a score of at least `min_score`.

    Null texts and texts without letters are dropped. An empty model cannot score texts, so all other rows are kept.
    """

    def meets_threshold(score: Column) -> Column:
        return score >= min_score if min_score > 0 else score > 0

    prepared_model = _Model.of(model)
    if not prepared_model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    if prepared_model.n_rows <= broadcast_rows:
        return docs.where(
            meets_threshold(_predict_with_broadcast(prepared_model, "text")["score"])
        )
    return exclude_documents(
        docs,
        _predict_with_join(docs, prepared_model, broadcast_rows).where(
            ~meets_threshold(col("score"))
        ),
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "),
        _LETTER_BYTES,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _COUNTING_SLICE_BYTES):
        for lang in pc.unique(batch["lang"]):
            counts = (
                _tokenize_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
                .strings()
                .value_counts()
            )
            yield pa.record_batch(
                [pa.repeat(lang, len(counts)), *counts.flatten()], ["lang", "word", "n"]
            )


def _explode_longest_ngrams() -> Column:
    """Explode the padded ``word`` into one row per position, with the longest ``gram`` that starts there."""
    padded = concat(lit(" "), "word", lit(" "))
    return explode(
        regexp_extract_all(padded, lit(f"(?=(.{{1,{_MAX_NGRAM_WIDTH}}}))."))
    ).alias("gram")


def _expand_ngram_prefixes(grams: DataFrame) -> DataFrame:
    widths = explode(sequence(lit(1), length("gram")))
    return grams.withColumn("width", widths).withColumn(
        "feature", left("gram", "width")
    )


def _count_ngrams(word_counts: DataFrame) -> DataFrame:
    """Count the longest n-gram at each position of each distinct word, then derive shorter n-grams as prefixes."""
    return (
        word_counts.select("lang", "n", _explode_longest_ngrams())
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .transform(_expand_ngram_prefixes)
        .where(col("feature") != " ")
        .groupBy("width", "feature", "lang")
        .agg(F.sum("n").alias("n"))
    )


@dataclass(frozen=True)
class _Model:
    """A materialized model and its statistics. `sizes` holds the row count per frequency band, highest band first."""

    rows: DataFrame
    languages: list[str]
    unseen: list[float]
    sizes: pd.Series

    @classmethod
    def of(cls, model: DataFrame) -> "_Model":
        rows = materialize(model.withColumn("band", floor(4 * log2("frequency"))))
        size = F.sum(ceil(length("feature") / _CHARS_PER_ROW)).alias("n_rows")
        band_stats = (
            rows.groupBy("width", "lang", "band")
            .agg(size, F.min("frequency").alias("rarest"))
            .toPandas()
        )
        min_frequencies = band_stats.groupby("width")["rarest"].min()
        unseen_frequencies = [
            min(_UNSEEN_FREQUENCY, float(min_frequencies.get(width, 1)) / 10)
            for width in range(_MAX_NGRAM_WIDTH + 1)
        ]
        return cls(
            rows,
            sorted(set(band_stats["lang"])),
            unseen_frequencies,
            band_stats.groupby("band")["n_rows"].sum().iloc[::-1],
        )

    @property
    def n_rows(self) -> int:
        return self.sizes.sum()

    def shared_scorer(self, model_rows: DataFrame) -> Broadcast:
        """Build a `_Scorer` from `model_rows` and broadcast it."""
        return broadcast_with_code(
            model_rows.sparkSession,
            _Scorer.of(model_rows.toArrow(), self.languages, self.unseen),
        )

    def commonest_words(self, n_rows: int) -> DataFrame:
        """Return the rows, in all languages, of the words that appear among the `n_rows` most frequent rows."""
        words = self.rows.where(col("width") == _WHOLE_WORD_WIDTH)
        frequent_words = words.where(
            col("band").isin(self.sizes.index[self.sizes.cumsum() <= n_rows].tolist())
        )
        return words.join(frequent_words.select("feature"), "feature", "left_semi")

    def gains(self, condition: Column) -> DataFrame:
        """Return the log ratios (``gains``), in language order, per ``width`` and ``feature`` matching `condition`."""
        log_ratio = log(col("frequency") / lit(self.unseen)[col("width")])
        log_ratios = array(
            *(
                F.sum(when(col("lang") == lang, log_ratio).otherwise(0.0))
                for lang in self.languages
            )
        )
        return (
            self.rows.where(condition)
            .repartition("feature")
            .groupBy("width", "feature")
            .agg(log_ratios.alias("gains"))
        )


@dataclass(frozen=True)
class _LogRatioTable:
    """Per-language log ratios of observed frequency to unseen-feature frequency, for the features of one width."""

    features: pd.Index
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def mean_per_word(
        self, features: list[str], word_ids: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Add the mean log ratios of each word's known features to `out`, and return a mask of words that had any."""
        feature_ids = self.features.get_indexer(pd.Index(features, dtype=object))
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_known = np.bincount(word_ids, minlength=out.shape[1])
        group_ids, positions = expand_group_indices(
            self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        )
        entry_ids = self.bounds[feature_ids][group_ids] + positions
        word_ids = word_ids[group_ids]
        np.add.at(
            out.reshape(-1),
            self.language[entry_ids] * out.shape[1] + word_ids,
            self.gain[entry_ids] / n_known[word_ids],
        )
        return n_known > 0


@dataclass(frozen=True)
class _Scorer:
    languages: list[str]
    by_width: dict[int, _LogRatioTable]

    @classmethod
    def of(
        cls, model: pa.Table, languages: list[str], unseen_frequencies: list[float]
    ) -> "_Scorer":
        entries = model.sort_by("feature").to_pandas()
        entries["lang"] = pd.Index(languages).get_indexer(entries["lang"])
        by_width = {}
        for width in range(_MAX_NGRAM_WIDTH + 1):
            rows = entries[entries["width"] == width]
            codes, features = pd.factorize(rows["feature"])
            log_ratios = np.log(
                rows["frequency"].to_numpy() / unseen_frequencies[width]
            )
            by_width[width] = _LogRatioTable(
                features,
                counts_to_offsets(np.bincount(codes)),
                rows["lang"].to_numpy(),
                log_ratios,
            )
        return cls(languages, by_width)

    def word_gains(self, words: list[str]) -> np.ndarray:
        """Return a matrix of log ratios with one row per language and one column per word."""
        log_ratios = np.zeros((len(self.languages), len(words)))
        is_known = self.by_width[_WHOLE_WORD_WIDTH].mean_per_word(
            words, np.arange(len(words)), log_ratios
        )
        for width in range(_MAX_NGRAM_WIDTH, 0, -1):
            unknown_ids = np.flatnonzero(~is_known)
            padded = [f" {words[index]} " for index in unknown_ids.tolist()]
            grams = [
                word[start : start + width]
                for word in padded
                for start in range(len(word) - width + 1)
            ]
            n_grams = np.maximum(np.fromiter(map(len, padded), np.int64) - width + 1, 0)
            is_known |= self.by_width[width].mean_per_word(
                grams, np.repeat(unknown_ids, n_grams), log_ratios
            )
        return log_ratios

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize_words(texts)
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        sums = [
            np.bincount(words.text, row[codes], len(texts))
            for row in self.word_gains(encoded.dictionary.tolist())
        ]
        means = np.array(sums) / np.maximum(words.counts, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        best_index = (means >= means.max(axis=0) - _TIE_TOLERANCE).argmax(axis=0)
        lang = pc.if_else(
            has_letter, pa.array(self.languages).take(best_index), UNDETERMINED
        )
        score = pc.if_else(
            has_letter, 1 / np.exp(means - means.max(axis=0)).sum(axis=0), 0.0
        )
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    def sum_known_words(self, texts: pa.Array) -> dict[str, pa.Array]:
        """For each text, sum the log ratios of words known to this scorer and count each distinct unknown word."""
        words = _tokenize_words(texts)
        encoded = words.strings().dictionary_encode()
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)
        log_ratios = np.zeros((len(self.languages), len(vocabulary)))
        is_known = self.by_width[_WHOLE_WORD_WIDTH].mean_per_word(
            vocabulary.tolist(), np.arange(len(vocabulary)), log_ratios
        )
        sums = np.array(
            [np.bincount(words.text, row[codes], len(texts)) for row in log_ratios],
            np.float64,
        )
        unknown_keys, counts = np.unique(
            (words.text * len(vocabulary) + codes)[~is_known[codes]], return_counts=True
        )
        text_ids, unknown_codes = np.divmod(unknown_keys, len(vocabulary))
        unknown_counts = pa.StructArray.from_arrays(
            [vocabulary.take(unknown_codes), pa.array(counts)], ["word", "n"]
        )
        return {
            "has_letter": pc.match_substring_regex(texts, r"\pL"),
            "n_words": pa.array(words.counts),
            "gains": to_list_array(
                np.full(len(texts), len(self.languages)), sums.T.ravel()
            ),
            "others": to_list_array(
                np.bincount(text_ids, minlength=len(texts)), unknown_counts
            ),
        }


def _predict_with_broadcast(model: _Model, text_col: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    broadcast_scorer = model.shared_scorer(model.rows)

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return map_slices(texts, broadcast_scorer.value.predict, _SCORING_SLICE_BYTES)

    return predict_language(to_valid_utf8(text_col))


def _predict_with_join(
    docs: DataFrame, model: _Model, broadcast_rows: int
) -> DataFrame:
    """Return ``copies``, ``lang`` and ``score`` per ``key``. Duplicate rows scale the sums and word counts equally."""
    broadcast_scorer = model.shared_scorer(model.commonest_words(broadcast_rows))

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SCORING_SLICE_BYTES):
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    **broadcast_scorer.value.sum_known_words(batch["text"]),
                }
            )

    schema = "has_letter boolean, n_words long, gains array<double>, others array<struct<word: string, n: long>>"
    keyed_docs = docs.select(document_key(), to_valid_utf8("text"))
    partial_scores = materialize(
        keyed_docs.mapInArrow(sum_common_words, f"key {KEY_TYPE}, {schema}")
    )
    rare_words = partial_scores.select("key", inline("others"))
    rare_words = rare_words.join(
        disable_broadcast(
            _compute_word_log_ratios(rare_words.select("word").distinct(), model)
        ),
        "word",
    )
    means = [
        try_divide(F.sum(col("gains")[i] * col("n")), F.sum("n_words"))
        for i in range(len(model.languages))
    ]
    totals = (
        partial_scores.withColumn("n", lit(1))
        .unionByName(rare_words, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            count("n_words").cast("int").alias("copies"),
            bool_or("has_letter").alias("has_letter"),
            array(*means).alias("means"),
        )
        .withColumn("best", array_max("means"))
    )
    is_best = transform("means", lambda mean: mean >= col("best") - _TIE_TOLERANCE)
    lang = get(lit(model.languages), array_position(is_best, True).cast("int") - 1)
    score = 1 / aggregate(
        "means", lit(0.0), lambda acc, mean: acc + exp(mean - col("best"))
    )
    return totals.select(
        "key",
        "copies",
        when(col("has_letter"), lang).otherwise(UNDETERMINED).alias("lang"),
        when(col("has_letter"), score).otherwise(0.0).alias("score"),
    )


def _compute_word_log_ratios(words: DataFrame, model: _Model) -> DataFrame:
    """Look up each ``word``'s log ratios (``gains``), backing off to the mean of its longest known n-grams, if any."""
    is_word = col("width") == _WHOLE_WORD_WIDTH
    word_log_ratios = model.gains(is_word).select(col("feature").alias("word"), "gains")
    words = materialize(words.join(disable_broadcast(word_log_ratios), "word", "left"))
    grams = _expand_ngram_prefixes(
        words.where(col("gains").isNull())
        .repartition("word")
        .select("word", _explode_longest_ngrams())
    )
    backoff_log_ratios = (
        Lookup.of(model.gains(~is_word))
        .attach(grams, ["width", "feature"])
        .groupBy("word", "width")
        .agg(
            array(*(avg(col("gains")[i]) for i in range(len(model.languages)))).alias(
                "gains"
            )
        )
        .groupBy("word")
        .agg(max_by("gains", "width").alias("gains"))
    )
    return words.where(col("gains").isNotNull()).unionByName(backoff_log_ratios)
