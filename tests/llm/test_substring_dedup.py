"""Test that substring deduplication is exact regardless of count-min sketch accuracy."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    create_corpus_df,
    generate_words,
    split_on_whitespace,
    join_words,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from tickloom.llm.substring_dedup import CountMinSketch, remove_repeated_passages
from tickloom.llm.tables import read_corpus


def compute_expected_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(split_on_whitespace(text)):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    hashes = np.random.default_rng(1).integers(0, 2**32, 5000, np.uint32)
    sketch = CountMinSketch(4 * len(hashes))
    for batch in (hashes, hashes[:100], np.repeat(hashes[:1], 1000)):
        sketch.add(batch)
    estimates = sketch.estimate(hashes)
    assert estimates[0] == 255 and estimates[:100].min() >= 2 and estimates.min() == 1
    assert np.mean(estimates[100:] > 1) < 0.03


@pytest.mark.parametrize(
    ("window", "sketch_width"), [(50, 4), (4, 4), (4, 0.01), (1, 4)]
)
def test_result_matches_brute_force(spark, window, sketch_width):
    rng, passage = Random(5), generate_words(0, 70)
    texts = [
        join_words(
            generate_words(seed, 9), passage[seed % 25 :], generate_words(-seed, 3)
        )
        for seed in range(400)
    ]
    texts += [join_words(rng.choices("abcd", k=rng.randrange(12))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        join_words(generate_words(999, 60) * 2),
        join_words(generate_words(998, 30_000)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*rows[:50], (rows[0][0], texts[-1])]

    docs_df = create_corpus_df(spark, "documents", rows)
    result_df = remove_repeated_passages(
        docs_df, window, shard_bytes=50_000, sketch_width=sketch_width
    )
    actual = collect_sorted_tuples(result_df, "doc_id", "n_words", "n_removed", "text")
    tokenized_rows = [(*row[:3], split_on_whitespace(row[3])) for row in actual]
    assert sorted(tokenized_rows) == sorted(compute_expected_dedup(rows, window))


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    rows = [
        (1, "a b"),
        (2, " x\n\na\tb  y a b\n"),
        (3, None),
        (4, "a b"),
        (None, "a b"),
    ]
    docs_df = with_extra_columns(
        create_corpus_df(spark, "documents", rows), "keys", "N_Words"
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 2), "doc_id", "text", "n_words", "keys"
    ) == [
        (None, "a b", 2, "other"),
        (1, "a b", 2, "other"),
        (2, " x\n\ny ", 6, "other"),
        (3, None, 0, "other"),
        (4, "", 2, "other"),
    ]


def test_texts_are_shuffled_only_once(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    corpus_path = write_corpus(tmp_path, documents=[(1, "a b"), (2, "a b")])
    result_df = remove_repeated_passages(
        read_corpus(spark, corpus_path, "documents"), 2
    )
    result_df.collect()
    assert "ReusedExchange [doc_id" in get_physical_plan(result_df)
