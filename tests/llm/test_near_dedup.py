"""Test BagMinHash estimates and near-duplicate clusters against exact weighted Jaccard results."""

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
from tests.llm.overlap import (
    bag,
    compute_exact_clusters,
    find_component_roots,
    compute_jaccard_similarity,
)
from tests.support import collect_sorted_tuples
from tickloom.llm.bag_minhash import build_shingle_bags, signatures, weighted_jaccard
from tickloom.llm.components import connected_components
from tickloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Generate exact, near-threshold and chained duplicates, plus bucket-skewing boilerplate."""
    rng = Random(3)
    boilerplate = generate_words(1, 80)
    texts = [
        join_words(boilerplate, generate_words(seed, 12 + seed % 9))
        for seed in range(100, 140)
    ]
    texts += [
        join_words(apply_random_edits(text.split(), rng, 1)) for text in texts[5:15]
    ]
    texts += [
        join_words(apply_random_edits(generate_words(2, 100), rng, i % 4))
        for i in range(30)
    ]
    chain_words = generate_words(3, 100)
    for _ in range(6):
        texts.append(join_words(chain_words := apply_random_edits(chain_words, rng, 2)))
    texts += [join_words(generate_words(4, 10) * repeats) for repeats in (2, 9, 10)]
    return [*texts, texts[0].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "pair",
    [
        ("a b", "a c"),
        ("a " * 3, "a " * 4),
        ("a " * 700 + "b", "a " * 513 + "b " * 90),
        ("a", "b"),
    ],
    ids=["sets", "within a node", "heavy", "disjoint"],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    exact_similarity = compute_jaccard_similarity(bag(pair[0], 1), bag(pair[1], 1))
    left, right = (build_shingle_bags(pa.array([text]), 1) for text in pair)
    assert weighted_jaccard(left, right).tolist() == [exact_similarity]
    match_rate = np.mean(signatures(left, 8192) == signatures(right, 8192))
    assert match_rate == pytest.approx(exact_similarity, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch(texts):
    batch_signatures = signatures(build_shingle_bags(pa.array(texts), 5), 64)
    for i in (0, 60, len(texts) - 4):
        assert (
            signatures(build_shingle_bags(pa.array([texts[i]]), 5), 64)
            == batch_signatures[i]
        ).all()


def test_connected_components_handles_chain_and_hub_with_large_id(spark):
    chain_nodes = Random(1).sample(range(12), 12)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((999, spoke) for spoke in range(100, 400)),
        (50, 50),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(components_df) == [
        (node, root) for node, root in expected if node != root
    ]


@pytest.mark.parametrize(
    "settings",
    [SimilarityConfig(), SimilarityConfig(bands=8, band_slots=1, crowd=1)],
    ids=["usual", "all crowded"],
)
def test_clusters_match_all_pairs_comparison(spark, texts, settings):
    clusters_df = cluster_near_duplicates(
        with_extra_columns(documents(spark, texts), "class_id"), settings
    )
    assert collect_sorted_tuples(clusters_df) == compute_exact_clusters(
        dict(enumerate(texts))
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(5, "a b"), (3, "A  b"), (3, "A  b"), (None, "a b"), (7, None), (8, None)]
    docs = with_extra_columns(
        create_corpus_df(spark, "documents", rows), "place", "node"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "place") == [
        (doc_id, "other") for doc_id in (None, 3, 7, 8)
    ]
