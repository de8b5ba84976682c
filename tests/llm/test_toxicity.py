"""Test text deobfuscation and toxicity scoring. Insults and obfuscations are synthetic."""

import tracemalloc
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    create_corpus_df,
    documents,
    generate_words,
    join_words,
)
from tests.support import values
from tickloom.llm import deobfuscation
from tickloom.llm.deobfuscation import restore_chunk, restore_text
from tickloom.llm.toxicity import TOXICITY_THRESHOLD, learn_toxicity, score_toxicity

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "1d107 1053r m0r0n 57up1d": "idiot loser moron stupid",
    "1 0 5 3 r": "loser",
    "m о r о n": "moron",
    "good 1053 $5 10:45 good": "good good",
    "$tup!d": "stupid",
    "l.o.s.e.r": "loser",
    "Good m o r o n, good": "good moron good",
    "w 0 r t h l 3 s s": "worthless",
    "STUUUUPIIID!!!": "stupid",
    "iddiot": "idiot",
    "good id iot good": "good idiot good",
    "wor thl ess stup id": "worthless stupid",
    "w0r thl3ss": "worthless",
    "m*ron ídiot mоrоn": "moron idiot moron",
    "lo\u200bser": "loser",
    "good,good 2024 worthless$$$": "good good worthless",
}
RANDOM_MODEL = np.random.default_rng(1).integers(1, 900, 32**4).astype(np.int16)


def example(seed):
    """Generate a sample text, with insults in the middle if `seed` is a multiple of 5."""
    middle_words = Random(seed).sample(INSULTS, 3) if seed % 5 == 0 else ["good"]
    return join_words(
        generate_words(seed, 40), middle_words, generate_words(seed + 10_000, 40)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels = create_corpus_df(
        spark, "labels", [*labels, *labels[:9], (None, 1, 1), (300, 1, None)]
    )
    docs_df = documents(spark, [*map(example, range(300)), None, "", "日本語"])
    return learn_toxicity(with_extra_columns(docs_df, "label", "restored"), labels)


def test_restores_obfuscated_text(spark, model):
    restored_df = restore_text(
        documents(spark, [*OBFUSCATION_CASES, None, "", "?!"]), model.characters
    )
    assert values(restored_df, "restored", ["doc_id"]) == [
        *OBFUSCATION_CASES.values(),
        None,
        "",
        "",
    ]


def test_unobfuscated_words_are_unchanged(model):
    texts = [example(seed) for seed in range(400, 420)] + ["bade" * 50]
    assert restore_chunk(pa.array(texts), model.characters).to_pylist() == texts


def test_word_fragments_are_not_merged_across_documents(model):
    texts = ["good id", "iot good", "stup", None, "", "id"]
    assert restore_chunk(pa.array(texts), model.characters).to_pylist() == texts


def cost_of(path):
    """Return the total noisy-channel and `RANDOM_MODEL` cost of a decoding path."""
    total, context = 0, 0
    for decoded_char, channel_cost in [*path, (" ", 0)]:
        total += channel_cost
        if decoded_char:
            ngram_index = context * 32 + deobfuscation._encode_character(decoded_char)
            total = total + int(RANDOM_MODEL[ngram_index])
            context = ngram_index % 32**3 if decoded_char != " " else 0
    return total


def test_decoding_finds_minimum_cost_path():
    rng = Random(1)
    for word in ("".join(rng.sample("ab1$.*é", 5)) for _ in range(40)):
        best_path = min(
            product(
                *(deobfuscation._get_character_candidates(char, 0) for char in word)
            ),
            key=cost_of,
        )
        expected = " ".join(
            "".join(decoded_char for decoded_char, _ in best_path).split()
        )
        assert restore_chunk(pa.array([word]), RANDOM_MODEL).to_pylist() == [expected]


def test_space_removal_savings_match_full_path_cost_difference():
    def compute_text_cost(text):
        return cost_of((char, 0) for char in text)

    fragments = ["a", "bé", "cde", "fghij", "k lm"]
    padded_fragments = pa.array([f"{fragment} " for fragment in fragments])
    for pair in product(range(len(fragments)), repeat=2):
        left, right = (fragments[index] for index in pair)
        savings = deobfuscation._compute_join_savings(
            padded_fragments, np.array(pair), RANDOM_MODEL
        )
        assert savings.tolist() == [
            compute_text_cost(f"{left} {right}") - compute_text_cost(left + right)
        ]


def test_long_digit_and_symbol_sequence_is_decoded_in_bounded_memory(model):
    noise = "".join(Random(1).choices("0123456789*$", k=40_000))
    tracemalloc.start()
    (restored,) = restore_chunk(
        pa.array([f"{noise} a{noise} 1d10t"]), model.characters
    ).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert restored.endswith("idiot") and peak_bytes < 100e6


def test_classifies_unseen_and_obfuscated_texts(spark, model):
    long_doc_words = generate_words(1, 50_000)
    toxic = [*map(example, range(500, 600, 5)), "1d10t, l o s e r ... stuuupid"]
    toxic += [join_words(long_doc_words, INSULTS), "wor thless, stup id id iot"]
    clean = [
        *map(example, range(501, 600, 5)),
        *EDGE_CASE_TEXTS,
        join_words(long_doc_words),
    ]
    scored_df = score_toxicity(
        with_extra_columns(documents(spark, toxic + clean), "score"), model
    )
    scores = values(scored_df, "score", ["doc_id"])
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert 0 <= min(scores) and max(scores) <= 1


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark):
    near_duplicates = [f"{example(0)} {word}" for word in generate_words(1, 100)]
    labels = [
        (doc_id, 1, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(300)
    ]
    docs_df = documents(spark, [*map(example, range(200)), *near_duplicates])
    model = learn_toxicity(docs_df, create_corpus_df(spark, "labels", labels))
    assert model.lexicon.evidence(
        pa.array([join_words(generate_words(0, 40))])
    ).tolist() == [0]


def test_single_class_labels_produce_neutral_scores(spark):
    docs_df = documents(spark, ["idiot"] * 9)
    model = learn_toxicity(
        docs_df, create_corpus_df(spark, "labels", [(n, 1, 1) for n in range(9)])
    )
    assert values(score_toxicity(docs_df, model), "score", ["doc_id"]) == [0.5] * 9
