"""Test the FM-index and contamination detection against brute-force search."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    create_corpus_df,
    documents,
)
from tests.support import collect_sorted_tuples
from tickloom.llm.decontamination import find_contamination, remove_contamination
from tickloom.llm.fm_index import FMIndex, WaveletTree, suffix_array

SYMBOLS_STRATEGY = st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=40)


def extract_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def compute_expected_contamination(text, benchmark_items, window):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        ngram_size = min(len(extract_words(item_text)), window)
        ngrams = set(
            zip(*(extract_words(item_text)[offset:] for offset in range(ngram_size)))
        )
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@given(SYMBOLS_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols, repeats):
    text = [*symbols * repeats, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


@given(SYMBOLS_STRATEGY)
@settings(deadline=None)
def test_wavelet_tree_returns_symbols_and_ranks(symbols):
    tree = WaveletTree(np.array(symbols), 70_001)
    positions = np.arange(len(symbols))
    ranks = [symbols[:pos].count(symbol) for pos, symbol in enumerate(symbols)]
    assert [array.tolist() for array in tree.access(positions)] == [symbols, ranks]
    assert tree.rank(np.array(symbols), positions).tolist() == ranks


@given(SYMBOLS_STRATEGY, st.lists(st.integers(1, 3), min_size=1, max_size=3))
@settings(deadline=None)
def test_index_locates_every_occurrence(symbols, pattern):
    index = FMIndex(np.array(symbols))
    query = np.array([symbol if symbol in symbols else -1 for symbol in pattern])
    (low,), (high,) = index.search(query, np.array([0]), np.array([len(pattern)]))
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 500, "block_bytes": 400}],
    ids=["at once", "in blocks"],
)
def test_contamination_matches_brute_force(spark, sizes):
    rng = Random(2)

    def generate_text(word_limit):
        return "".join(
            rng.choices(["a ", "B,", "É ", "é-", "7\n"], k=rng.randrange(word_limit))
        )

    benchmark_items = [(item_id, generate_text(9) + " a b") for item_id in range(25)]
    benchmark_items += [
        *benchmark_items[:3],
        (99, benchmark_items[4][1]),
        (None, "x"),
        (30, None),
        (31, "..."),
    ]
    texts = [
        *(generate_text(30) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        "a b " * 3000,
        "a",
        "b",
        "b",
    ]
    docs = with_extra_columns(documents(spark, texts), "spans", "N_HIT")
    contamination_df = find_contamination(
        docs, create_corpus_df(spark, "benchmark", benchmark_items), 4, **sizes
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids)
        for row in sorted(contamination_df.collect())
    ]
    assert actual == [
        compute_expected_contamination(text, benchmark_items, 4) for text in texts
    ]


def test_overlapping_hits_are_merged_and_removed(spark):
    benchmark_df = create_corpus_df(spark, "benchmark", [(1, "one two three four")])
    docs = documents(spark, ["Über ONE, two; three four! five", "two three four", None])
    cleaned_df = remove_contamination(find_contamination(docs, benchmark_df, window=3))
    actual = [
        (row.text, list(map(tuple, row.spans))) for row in sorted(cleaned_df.collect())
    ]
    assert actual == [("Über five", [(1, 5)]), ("", [(0, 3)]), (None, [])]


def test_empty_benchmark_yields_no_hits(spark):
    contamination_df = find_contamination(
        documents(spark, ["a b"] * 2), create_corpus_df(spark, "benchmark", [])
    )
    assert collect_sorted_tuples(contamination_df, "n_words", "n_hit") == [(2, 0)] * 2
