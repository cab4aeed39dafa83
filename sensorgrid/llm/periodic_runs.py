"""Detect and collapse periodic runs in texts, such as a stuck generator's output or a repeated template line.

In a run of period q, at least q consecutive words equal the word q positions later. It is therefore enough to sample
every q-th word for each q, which gives n log n candidates for n words (a harmonic sum). Each candidate is extended in
both directions with exact longest common extension queries on a run-length grammar (see `recompression`). Texts are
processed within their input partition, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorgrid.llm.recompression import Grammar
from sensorgrid.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    iter_text_slices,
    expand_group_indices,
)

_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_CANDIDATE_BATCH_SIZE = 2**18


def find_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``runs`` (sorted by start, then period) and ``collapsed`` text.

    Words are split on whitespace, indexed from 0, and compared exactly. A run is a maximal repetition with a ``start``,
    a minimal ``period``, and a ``length`` of at least two periods and at least `min_words`. Runs may overlap or nest,
    and periods have no upper limit. The collapsed text joins the words with spaces, dropping those that fall after the
    first period of any run.

    A null or empty text has no runs and collapses to the empty string. Null IDs are preserved, duplicate rows each get
    a result, and other columns are ignored. A task's memory use is proportional to its longest text.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | _build_run_report(TokenizedTexts(batch["text"], NON_SPACE), min_words)
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        process_batches, _RESULT_SCHEMA
    )


def _build_run_report(
    words: TokenizedTexts, min_words: int
) -> dict[str, pa.Array | np.ndarray]:
    strings = words.strings()
    start, end, period = _find_runs(words, strings.dictionary_encode(), min_words)
    runs = pa.StructArray.from_arrays(
        [words.position[start], end - start, period], ["start", "length", "period"]
    )

    repeat_starts, repeat_ends = (
        np.bincount(boundary, minlength=len(strings) + 1)
        for boundary in (start + period, end)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    collapsed = pc.binary_join(
        to_list_array(words.per_text(keep_mask), strings.filter(keep_mask)), " "
    )
    return {
        "n_words": words.counts,
        "runs": to_list_array(words.per_text(start), runs),
        "collapsed": collapsed,
    }


def _find_runs(
    words: TokenizedTexts, encoded_words: pa.DictionaryArray, min_words: int
) -> np.ndarray:
    """Return three rows: each run's start, exclusive end and period. Word indices are global across all texts."""
    # All texts share one grammar. Unique sentinel symbols around each text stop extensions at its boundaries.
    text_offsets = counts_to_offsets(words.counts + 1) + 1
    symbols = np.arange(text_offsets[-1]) + len(encoded_words.dictionary)
    symbols[text_offsets[words.text] + words.position] = (
        encoded_words.indices.to_numpy()
    )
    forward_grammar = Grammar.of(symbols)
    reverse_grammar = forward_grammar.mirrored()

    run_batches = [np.empty((3, 0), np.int64)]
    for position, period in _iter_candidate_batches(
        text_offsets, words.counts, min_words
    ):
        is_repeat = symbols[position] == symbols[position + period]
        position = position[is_repeat]
        period = period[is_repeat]
        start = position - reverse_grammar.common_extension(
            len(symbols) - position, len(symbols) - position - period
        )
        end = (
            position
            + period
            + forward_grammar.common_extension(position, position + period)
        )
        is_run = end - start >= np.maximum(2 * period, min_words)
        run_batches.append(_deduplicate_runs(np.stack([start, end, period])[:, is_run]))

    runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    runs[:2] -= text_offsets.searchsorted(runs[0], "right")
    return runs[:, np.lexsort(runs[[2, 0]])]


def _iter_candidate_batches(
    text_offsets: np.ndarray, n_words: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate positions and periods.

    The sampling stride for a period is the number of repeated words in its shortest valid run.
    """
    text_idx, period = expand_group_indices(n_words // 2)
    period += 1
    stride = np.maximum(period, min_words - period)
    n_positions = (n_words[text_idx] - period) // stride
    first_position = text_offsets[text_idx] + stride - 1
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(n_positions) // _CANDIDATE_BATCH_SIZE)) + 1),
        len(period),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        group_idx, sample_idx = expand_group_indices(n_positions[start:end])
        group_idx += start
        yield first_position[group_idx] + sample_idx * stride[group_idx], period[
            group_idx
        ]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period.

    The same span is found from several positions, and for every multiple of its period that fits twice.
    """
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:2], prepend=-1).any(axis=0)]
