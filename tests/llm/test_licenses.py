"""Test patience alignment and license detection. All documents are synthetic."""

from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    generate_words,
    join_words,
)
from tickloom.llm.license_texts import common_templates
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.patience import align, longest_increasing_subsequence

WORDS_STRATEGY = st.lists(st.integers(0, 9), max_size=25)
MIT_NOTICE = "Released under the MIT License"


def run_license_scan(spark, texts, **options):
    rows = scan_licenses(
        with_extra_columns(documents(spark, texts), "licenses"), **options
    ).collect()
    return [row.licenses for row in sorted(rows)]


@given(st.permutations(range(7)))
@settings(deadline=None)
def test_longest_increasing_subsequence_matches_brute_force(permutation):
    actual = [
        value
        for _, value in longest_increasing_subsequence(list(enumerate(permutation)))
    ]
    subsequences = (
        list(seq) for size in range(8) for seq in combinations(permutation, size)
    )
    increasing = [seq for seq in subsequences if seq == sorted(seq)]
    assert actual in increasing and len(actual) == max(map(len, increasing))


@given(WORDS_STRATEGY, WORDS_STRATEGY)
@settings(deadline=None)
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )
    assert len(align(left, left)) == len(left)


def test_ambiguous_words_are_aligned_within_gaps():
    left = "x the y cat z the w".split()
    right = "a the b cat c the d".split()
    assert align(left, right) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license(spark):
    names, templates = zip(*common_templates())
    license_texts = [
        template.replace("{", "").replace("}", "").upper() for template in templates
    ]
    actual = run_license_scan(
        spark,
        [
            join_words(generate_words(1, 30), [text], generate_words(2, 30))
            for text in license_texts
        ],
    )
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(name, 1.0)] for name in names
    ]


def test_detects_licenses_from_titles_spdx_tags_and_urls(spark):
    license_by_text = {
        "Apache License\n   Version 2.0, January 2004\n\nTERMS AND CONDITIONS": "Apache-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n(C) 2007": "LGPL-3.0",
        "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}": "GPL-2.0",
        '<a href="https://creativecommons.org/licenses/by-nc-sa/4.0/">': "CC-BY-NC-SA-4.0",
    }
    actual = [
        [match.license for match in matches]
        for matches in run_license_scan(spark, license_by_text)
    ]
    assert actual == [[name] for name in license_by_text.values()]


def test_locates_repeated_notices_in_long_text(spark):
    text = f"Größe 😀 {join_words(generate_words(1, 40_000))} “{MIT_NOTICE}”. {MIT_NOTICE}\nAll rights reserved."
    (matches,) = run_license_scan(spark, [text])
    matched_texts = [text[match.start : match.end] for match in matches]
    assert matched_texts == [MIT_NOTICE, MIT_NOTICE, "All rights reserved"]


def test_coverage_counts_only_words_in_order(spark):
    texts = [
        "a b x d e f y y g h j",
        "a b c d e f g",
        "j i h g f e d c b a",
        "a c d e f g h i j",
    ]
    actual = run_license_scan(
        spark, texts, templates=[("Own", "a {b} c d e f g h i j")]
    )
    assert [list(map(tuple, matches)) for matches in actual] == [
        [("Own", 0.8, 0, 21)],
        [],
        [],
        [],
    ]


def test_no_false_positives_for_edge_cases_or_similar_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Released under the BSD License",
        "She was released from MIT",
    ] * 2
    assert run_license_scan(spark, texts) == [[]] * len(texts)
