"""Test quality metrics against a pure-Python reference, and filtering of unlabelled text."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    generate_words,
    split_on_whitespace,
    join_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples, values
from tickloom.llm.quality import evaluate_quality, learn_log_ratios


def compute_expected_quality(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    fails_rules = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        fails_rules,
        not fails_rules,
    )


def test_metrics_match_brute_force(spark):
    rng = Random(4)
    fragments = ["a ", "b ", "a\n", "😀|\r\n", "\n", "\v", "<é>\f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:5],
        "a " * 50_000,
        join_words(generate_words(1, 40), generate_words(2, 5) * 2),
    ]
    quality_df = evaluate_quality(
        with_extra_columns(documents(spark, texts), "words", "kept", "word"), [0]
    )
    expected = [
        (doc_id, *compute_expected_quality(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(quality_df.drop("log_ratio")) == expected


def test_rejects_low_quality_text_and_keeps_unlabelled_clean_text(spark):
    suffixes = [""] * 6 + ["$$$", " |"]
    texts = [
        join_words(word + suffixes[seed % 8] for word in generate_words(seed, 150))
        for seed in range(200)
    ]
    docs = documents(spark, texts)
    trusted_df = docs.where("doc_id % 8 < 3")
    quality_df = evaluate_quality(
        docs,
        learn_log_ratios(
            with_extra_columns(docs, "label"), trusted_df.union(trusted_df)
        ),
    )

    assert values(quality_df, "kept", ["doc_id"]) == [
        seed % 8 < 6 for seed in range(200)
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(quality_df))


def test_score_is_mean_log_ratio_regardless_of_length(spark):
    docs = documents(
        spark, [join_words(generate_words(1, count)) for count in (10, 1000)]
    )
    for threshold, expected_kept in ((-0.25, True), (-0.24, False)):
        quality_df = evaluate_quality(docs, [-250] * 4, threshold)
        assert (
            collect_sorted_tuples(quality_df, "log_ratio", "kept")
            == [(pytest.approx(-0.25), expected_kept)] * 2
        )


def test_empty_trusted_set_yields_zero_log_ratios(spark):
    assert (
        learn_log_ratios(documents(spark, ["a b", None]), documents(spark, []), 3)
        == [0] * 8
    )
