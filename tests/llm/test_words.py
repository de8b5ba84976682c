"""Test vectorized text operations against plain Python string handling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from tickloom.llm.arrays import stable_argsort
from tickloom.llm.chunks import chunks
from tickloom.llm.words import (
    to_code_points,
    from_code_points,
    hash_ngrams,
    split_words,
)

PIECE_STRATEGY = st.sampled_from([" ", "\n", "a", "b", "é", "\x00", "😀", "abcdefgh"])
TEXTS_STRATEGY = st.lists(st.none() | st.lists(PIECE_STRATEGY).map("".join))


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    vocabulary, word_ids = words.vocabulary()
    expected_words = [word for text in texts for word in split_on_whitespace(text)]
    assert vocabulary.take(word_ids).to_pylist() == expected_words
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]

    starts, _ = words.windows(ngram_size)
    ngrams = [tuple(expected_words[start : start + ngram_size]) for start in starts]
    hashes = hash_ngrams(words.hashes(), ngram_size)[starts].tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_code_points_round_trip(texts):
    decoded = from_code_points(*to_code_points(pa.array(texts, pa.string())))
    assert decoded.to_pylist() == [f"{text or ''} " for text in texts]


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
@settings(deadline=None)
def test_argsort_is_stable_for_small_and_large_keys(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, np.int64)).tolist() == expected


def test_chunks_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "", "", "", "d"]})
    actual = [
        chunk["text"].to_pylist() for chunk in chunks([batch], max_bytes=4, max_rows=3)
    ]
    assert actual == [["aa", None, "bb"], ["c" * 9], ["", "", ""], ["d"]]
