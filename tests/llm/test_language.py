"""Test hyperdimensional profile arithmetic and language identification on unseen texts."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    with_extra_columns,
    create_corpus_df,
    documents,
    generate_words,
    join_words,
)
from tests.support import collect_sorted_tuples, values
from tickloom.llm.language import (
    identify_language,
    learn_prototypes,
    generate_letter_vectors,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ab": ["abc", "def", "ghi"],
    "ba": ["cba", "fed", "ihg"],
    "ru": ["да", "нет", "мы"],
}


def compute_expected_profile(text, dimensions):
    """Compute a reference profile by binding each trigram's letter vectors and bundling them."""
    padded_words = [f"\0{word}\0" for word in text.split()]
    trigram_counts = Counter(
        word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
    )
    profile = np.zeros(dimensions)
    for trigram, count in trigram_counts.items():
        first, second, third = generate_letter_vectors(
            np.array([*map(ord, trigram)]), dimensions
        )
        profile += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return profile


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (0, join_words(generate_words(0, 200, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [(1, None, "none"), (2, "123", "digits"), (3, "abc", None)]
    return learn_prototypes(create_corpus_df(spark, "documents", rows * 2))


def test_score_is_cosine_similarity_to_bundled_prototype(spark):
    rows = [(1, "The cat, the hat", "en"), (2, "the end", "en")]
    rows += [(doc_id, text, "twin") for doc_id, text, _ in rows]
    model = learn_prototypes(create_corpus_df(spark, "documents", rows), dimensions=128)
    prototype = compute_expected_profile(
        "the cat the hat", 128
    ) + compute_expected_profile("the end", 128)
    doc_profile = compute_expected_profile("then", 128)
    assert (model.vectors == prototype).all()

    cosine = (
        doc_profile
        @ prototype
        / np.linalg.norm(doc_profile)
        / np.linalg.norm(prototype)
    )
    predictions_df = identify_language(documents(spark, ["THEN!"]), model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [
        ("en", pytest.approx(cosine))
    ]


def test_identifies_language_of_unseen_texts_using_all_words(spark, prototypes):
    langs = [*SYLLABLES] * 40
    texts = [
        join_words(generate_words(seed, 4, SYLLABLES[lang]))
        for seed, lang in enumerate(langs, 1)
    ]
    texts.append(
        join_words(
            generate_words(1, 300, ["abc"]), generate_words(2, 60_000, SYLLABLES["ru"])
        )
    )
    predictions_df = identify_language(
        with_extra_columns(documents(spark, texts), "score"), prototypes
    )
    assert values(predictions_df, "lang_pred", ["doc_id"]) == [*langs, "ru"]


def test_language_is_undetermined_without_letters_or_prototypes(spark, prototypes):
    assert prototypes.languages == [*SYLLABLES]
    no_letters_df = identify_language(
        documents(spark, [None, "", "1 + 2 😀", "\u0301"]), prototypes
    )
    no_model_df = identify_language(
        documents(spark, ["abc"]), learn_prototypes(documents(spark, []))
    )
    assert (
        collect_sorted_tuples(no_letters_df.union(no_model_df), "lang_pred", "score")
        == [("und", 0.0)] * 5
    )


def test_rejects_too_many_languages(spark):
    docs = create_corpus_df(spark, "documents", [(1, "a", "x"), (2, "b", "y")])
    with pytest.raises(ValueError, match="more than 1"):
        learn_prototypes(docs, max_languages=1)
