"""Test tokenization and n-gram hashing against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    TokenizedTexts,
    compute_slice_bounds,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é😀 ,\n\u00a0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [
            (NON_SPACE, r"[^\x20\x09-\x0D]+"),
            (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        ]
    ),
)
def test_ngram_hashes_match_only_for_equal_ngrams(texts, tokenizer_case):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], tokenizer_case[0]
    )
    expected = [re.findall(tokenizer_case[1], text or "") for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.strings().tolist() == sum(expected, [])
    for n in (1, 3):
        ngrams = [
            tuple(tokens[start : start + n])
            for tokens in expected
            for start in range(len(tokens))
        ]
        hashes = tokenized.grams(n).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 30, None, "", "x" * 500, "x" * 30, "x" * 30])
    slices = compute_slice_bounds(texts, 50)
    assert (
        len(slices) > 1
        and pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    )
