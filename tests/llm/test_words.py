"""Tests for the operators' shared array helpers, checked against plain Python."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS
from triage_prep.llm import spans
from triage_prep.llm.batches import RaggedArray, iter_text_slices
from triage_prep.llm.words import (
    hash_char_ngrams,
    split_alphabetic_words,
    split_alphanumeric_words,
    split_words_and_punctuation,
)

TEXTS = st.lists(st.text(" \n\t.,!'<sStl1é\u00a0\u2003日", max_size=14), max_size=5)


def listed(words):
    return [
        words.between(*words.offsets[i : i + 2]) for i in range(len(words.offsets) - 1)
    ]


def test_slices_never_split_a_text():
    texts = pa.array(["", "abc", "d" * 50, "", "ef", "gh", ""])
    slices = [text_slice.to_pylist() for text_slice in iter_text_slices(texts, 4)]
    assert slices == [["", "abc"], ["d" * 50], ["", "ef", "gh", ""]]


def test_ragged_array_sums_and_spread_handle_empty_lists():
    ragged = RaggedArray(np.array([2, 0, 2]), np.array([0, 0, 2, 2, 3, 3]))
    assert ragged.sums(np.array([1, 10, 100])).tolist() == [0, 101, 0, 100, 0]
    assert ragged.spread(np.array([1, 2, 3, 4, 5]), 4).tolist() == [2, 0, 6, 0]


def test_word_splitters_return_expected_tokens():
    texts = pa.array(["skipped", "“Été” R2-d2!!", "", "x"])[1:]
    assert listed(split_alphanumeric_words(texts)) == [
        ["été".encode(), b"r2", b"d2"],
        [],
        [b"x"],
    ]
    assert listed(split_alphabetic_words(texts))[0] == ["été".encode(), b"r", b"d"]
    assert listed(split_words_and_punctuation(texts))[0] == [
        "“Été”".encode(),
        b"R2",
        b"-",
        b"d2",
        b"!!",
    ]


def test_word_hash_is_independent_of_position():
    first_hashes = split_alphanumeric_words(pa.array(["one two", "three one"])).hashes()
    second_hashes = split_alphanumeric_words(
        pa.array(["a much longer start, then one"])
    ).hashes()
    assert first_hashes[0] == first_hashes[3] == second_hashes[-1]
    assert len(set(first_hashes)) == 3


def test_char_ngrams_respect_word_boundaries_and_hash_by_content():
    ngrams = hash_char_ngrams(pa.array(["é", "abc", "xabc"], pa.binary()), (3, 4), 24)
    assert ngrams.sizes().tolist() == [1, 5, 7]
    _, abc_hashes, xabc_hashes = (
        set(hashes) for hashes in np.split(ngrams.values, ngrams.offsets[1:-1])
    )
    assert len(abc_hashes & xabc_hashes) == len(["abc", "bc>", "abc>"])


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_split_into_spans_preserves_split_pattern_matches(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    all_spans, offsets = spans.cut(pa.array(texts))
    find_matches = regex.compile(spans.SPLIT_PATTERN).findall
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        text_spans = all_spans[start:stop].to_pylist()
        assert [
            match for span in text_spans for match in find_matches(span.decode())
        ] == find_matches(text)
