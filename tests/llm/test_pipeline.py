"""Test the corpus pipeline end to end. All documents and insults are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    generate_words,
    join_words,
    write_corpus,
)
from tests.support import collect_sorted_tuples
from tickloom.llm.bpe import load_vocabulary
from tickloom.llm.queries import CORPUS_VOCABULARY
from tickloom.llm.tables import DOCUMENT_COLUMNS

INSULTS = ["idiot", "stupid", "loser"]


def test_filters_injected_cases_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = dict(
        enumerate(
            [
                *(join_words(generate_words(seed, 120)) for seed in range(60)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    toxic_texts = {
        doc_id: join_words(generate_words(doc_id, 100), INSULTS)
        for doc_id in range(100, 115)
    }
    benchmark_words = generate_words(500, 20)
    unique_words = generate_words(501, 100)
    injected_texts = {
        200: join_words(generate_words(200, 100), ["1d10t", "s t u p i d", "looooser"]),
        201: clean_texts[1],
        202: join_words(generate_words(2, 119), ["changed"]),
        203: join_words(generate_words(3, 60), unique_words),
        204: join_words(generate_words(204, 50), benchmark_words[:12]).upper(),
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            *(clean_texts | toxic_texts | injected_texts).items(),
            (0, clean_texts[0]),
        ],
        labels=[
            (doc_id, 1, int(doc_id in toxic_texts))
            for doc_id in clean_texts | toxic_texts
        ],
        benchmark=[(1, join_words(benchmark_words))],
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    actual = sorted((row.doc_id, row.token_ids) for row in result_df.collect())

    expected_texts = clean_texts | {203: join_words(unique_words)}
    expected_token_ids = (
        load_vocabulary(CORPUS_VOCABULARY)
        .encode(pa.array(expected_texts.values()))
        .to_pylist()
    )
    assert [doc_id for doc_id, _ in actual] == list(expected_texts)
    assert actual == list(zip(expected_texts, expected_token_ids))


def test_stages_handle_empty_input_and_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    docs = with_extra_columns(
        documents(spark, []), "score", "n_hit", "n_removed", "token_ids"
    )
    stage_outputs = [
        stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in stage_outputs[:-1]] == [DOCUMENT_COLUMNS] * 4
    assert not any(df.collect() for df in stage_outputs)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def run_with_filters(first_predicate, second_predicate):
        stages = [
            ("first", lambda spark, docs, sf_dir: docs.filter(first_predicate)),
            ("second", lambda spark, docs, sf_dir: docs.filter(second_predicate)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, output_dir)

    corpus_dir = write_corpus(tmp_path, documents=enumerate("abc"))
    output_dir = f"{tmp_path}/prepared"
    with pytest.raises(SparkRuntimeException, match="lost"):
        run_with_filters("doc_id > 0", "if(doc_id = 2, raise_error('lost'), true)")
    assert collect_sorted_tuples(run_with_filters("false", "doc_id < 2"), "text") == [
        ("b",)
    ]
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", output_dir)
