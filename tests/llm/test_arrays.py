"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanetrace.llm.arrays import TokenizedTexts, distinct
from tests.llm import brute_force


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_distinct_sorts_hashes_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    first_indices, inverse_indices = distinct(hashes)
    assert first_indices.tolist() == [
        values.index(value) for value in sorted(set(values))
    ]
    assert hashes[first_indices][inverse_indices].tolist() == values


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aA\0É😀 \t\n\x1c") | st.integers(0, 70).map("x".__mul__)
    )
)
def test_tokenizes_each_text_and_hashes_words_consistently(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], fold_case=True
    )
    expected = [brute_force.words(text, fold=True) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    all_words = [word for text_words in expected for word in text_words]
    assert tokenized.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, tokenized.hashes())))
        == len(set(all_words))
        == len(set(tokenized.hashes()))
    )
