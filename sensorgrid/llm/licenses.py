"""Detect licence notices by diagonal voting, as in sequence database search (Lipman and Pearson, 1985).

Each rolling word k-gram of a document is joined to its positions in the templates. The k-grams of one match share a
diagonal: document position minus template position. An inserted or deleted word shifts the rest of the match to an
adjacent diagonal, so nearby diagonals are merged into bands. Bands with enough votes are verified by edit distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    greatest,
    lag,
    lit,
    posexplode,
    struct,
)

from sensorgrid.llm.corpus import KEY_TYPE, document_key
from sensorgrid.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    iter_text_slices,
)
from sensorgrid.operators.lookup import Lookup

_KGRAM_WIDTH = 3
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
_REPORT_SCHEMA = """doc_id long, n_words long,
    matches array<struct<label: string, template: int, start: long, end: long, score: double>>"""


@dataclass(frozen=True)
class Template:
    """A licence text and its label. A match may have one word edit per five words, unless `exact` is set."""

    label: str
    text: str
    exact: bool = False

    def words(self) -> TokenizedTexts:
        """Tokenize the template text."""
        return _words(pa.array([self.text]))

    def tolerance(self) -> int:
        """Return the maximum number of word insertions, deletions and substitutions allowed in a match."""
        return 0 if self.exact else int(self.words().counts[0] - 1) // 5


def scan_licenses(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``matches``, with matches sorted by start, then template.

    A match has the ``label`` and index of its ``template``, word offsets ``start`` and ``end`` (exclusive), and a
    ``score`` of 1 - edit distance / template length. Words are runs of letters and digits, ignoring ASCII case. Exact
    templates report every occurrence, including overlapping ones; other templates report the best match in each
    diagonal band, with ties going to the earliest. Null and empty texts have no words and no matches. Duplicate rows
    each get a result, and other columns are ignored.
    """
    template_hashes = [template.words().hashes() for template in templates]
    if not templates or not all(map(len, template_hashes)):
        raise ValueError("A scan needs templates, each with at least one word")
    tolerances = [template.tolerance() for template in templates]
    keyed_docs = docs.select(document_key(), "text")
    grams = _explode_document_kgrams(
        keyed_docs,
        sorted({min(_KGRAM_WIDTH, len(hashes)) for hashes in template_hashes}),
    )
    kgram_index = docs.sparkSession.createDataFrame(
        pa.concat_tables(map(_index_template_kgrams, range(len(templates)), templates))
    )
    candidates = _find_candidate_spans(Lookup.of(kgram_index).attach(grams, ["gram"]))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = _words(batch["text"])
            offsets = counts_to_offsets(words.counts)
            matches = [[] for _ in range(batch.num_rows)]
            for row, spans in enumerate(batch["spans"].tolist()):
                for span in spans or ():
                    index = span["template"]
                    span_start = span["start"]
                    span_hashes = words.hashes()[offsets[row] : offsets[row + 1]][
                        span_start : span["end"]
                    ]
                    distance, start, end = find_closest_passage(
                        template_hashes[index], span_hashes
                    )
                    if distance <= tolerances[index]:
                        score = 1 - distance / len(template_hashes[index])
                        matches[row].append(
                            (
                                templates[index].label,
                                index,
                                span_start + start,
                                span_start + end,
                                score,
                            )
                        )
                matches[row].sort(key=lambda match: (match[2], match[1]))
            columns = [
                batch["key"].field("doc_id"),
                words.counts,
                pa.array(matches, pa.list_(_MATCH_TYPE)),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "matches"])

    return (
        Lookup.of(candidates)
        .attach(keyed_docs, ["key"], "left")
        .mapInArrow(verify_candidates, _REPORT_SCHEMA)
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _index_template_kgrams(index: int, template: Template) -> pa.Table:
    """Index a template's k-grams. An edit changes at most k of them, which gives the minimum votes for a match."""
    words = template.words()
    tolerance = template.tolerance()
    size = int(words.counts[0])
    width = min(_KGRAM_WIDTH, size)
    grams = words.grams(width)[: size - width + 1].view(np.int64)
    metadata = {
        "template": index,
        "size": size,
        "tolerance": tolerance,
        "quorum": len(grams) - width * tolerance,
    }
    columns = {
        name: np.full(len(grams), value, np.int32) for name, value in metadata.items()
    }
    return pa.table(
        {
            "gram": grams,
            "template_place": np.arange(len(grams), dtype=np.int32),
            **columns,
        }
    )


def _explode_document_kgrams(keyed_docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per document k-gram. K-grams are passed to Spark as arrays and exploded only in the join stage."""

    def compute_kgrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = _words(batch["text"])
            for width in widths:
                grams = words.grams(width)[words.remaining >= width].view(np.int64)
                grams_by_text = to_list_array(
                    np.maximum(words.counts - width + 1, 0), grams
                )
                yield pa.record_batch({"key": batch["key"], "grams": grams_by_text})

    kgram_arrays = keyed_docs.mapInArrow(
        compute_kgrams, f"key {KEY_TYPE}, grams array<long>"
    )
    return kgram_arrays.select("key", posexplode("grams").alias("place", "gram"))


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return, per document, the word spans whose diagonal band has enough votes to contain a match."""
    template_cols = ["template", "size", "tolerance", "quorum"]
    diagonals = hits.groupBy(
        "key", *template_cols, (col("place") - col("template_place")).alias("diagonal")
    ).count()
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "tolerance"
    )
    bands = (
        diagonals.withColumn("band", count_if(is_band_start).over(diagonal_window))
        .groupBy("key", *template_cols, "band")
        .agg(
            F.sum("count").alias("votes"),
            F.min("diagonal").alias("lowest"),
            F.max("diagonal").alias("highest"),
        )
        .filter(col("votes") >= col("quorum"))
    )
    span = struct(
        "template",
        greatest(col("lowest") - col("tolerance"), lit(0)).alias("start"),
        (col("highest") + col("size") + col("tolerance")).alias("end"),
    )
    return bands.groupBy("key").agg(collect_list(span).alias("spans"))


def find_closest_passage(
    pattern: np.ndarray, words: np.ndarray
) -> tuple[int, int, int]:
    """Return the word edit distance, start and end of the span of `words` that best matches `pattern`."""
    # Each DP cell encodes distance * `edit_cost` + span start, so a single minimum compares distance, then start.
    edit_cost = len(words) + 1
    end_positions = np.arange(edit_cost)
    costs = end_positions.copy()
    insertion_costs = end_positions * edit_cost
    for word in pattern:
        substitution_costs = costs[:-1] + edit_cost * (words != word)
        costs += edit_cost
        np.minimum(costs[1:], substitution_costs, out=costs[1:])
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    return *divmod(int(costs[end]), edit_cost), end
