"""Test corpus queries on sample tables against SQL, Python references or held-out labels."""

import os

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import sha256, write_corpus
from tests.llm.overlap import compute_exact_clusters
from tests.support import assert_same_rows, to_pandas_df, collect_sorted_tuples
from tickloom.llm import queries, queries_sql
from tickloom.llm.tables import CORPUS_SCHEMAS, read_corpus


def join_corpus_table(result_df, corpus_path, table_name):
    return to_pandas_df(
        result_df.join(
            read_corpus(result_df.sparkSession, corpus_path, table_name), "doc_id"
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, archive, query):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{archive}/{name}.parquet").to_view(name)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, archive), expected)


def test_near_duplicates_match_exact_search(spark, archive):
    texts = dict(
        collect_sorted_tuples(
            read_corpus(spark, archive, "documents"), "doc_id", "text"
        )
    )
    actual = collect_sorted_tuples(queries.near_duplicates(spark, archive))
    assert actual == [
        (doc_id, root, doc_id == root) for doc_id, root in compute_exact_clusters(texts)
    ]


def test_token_digests_match_reference_tokenizer(spark, archive):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.CORPUS_VOCABULARY}"
    )
    for row in join_corpus_table(
        queries.token_round_trip(spark, archive), archive, "documents"
    ).itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            sha256(" ".join(map(str, ids))),
        )
        assert row.decoded_sha256 == sha256(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


def test_language_detection_accuracy_on_held_out_documents(spark, archive):
    result_pdf = join_corpus_table(
        queries.languages(spark, archive), archive, "documents"
    ).query("held_out")
    assert (
        result_pdf.lang_pred == result_pdf.lang
    ).mean() >= 0.97 and result_pdf.score.between(0, 1).all()


def test_toxicity_error_rates_on_held_out_documents(spark, archive):
    result_pdf = join_corpus_table(
        queries.toxicity_scores(spark, archive), archive, "labels"
    ).query("held_out")
    positive_rates = result_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.7


def test_quality_verdicts_match_labels(spark, archive):
    result_pdf = join_corpus_table(
        queries.quality_verdicts(spark, archive), archive, "labels"
    )
    pass_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.99


def test_detects_licenses_in_documents_with_notices(spark, archive):
    result_pdf = join_corpus_table(
        queries.document_licenses(spark, archive), archive, "documents"
    )
    has_mit_notice = result_pdf.text.str.contains("Released under the MIT License")
    assert (
        has_mit_notice.any()
        and result_pdf.all_licenses[has_mit_notice].str.contains("MIT").all()
    )
    assert (
        result_pdf.text[result_pdf.n_matches > 0]
        .str.contains("under|rights", case=False)
        .all()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.languages,
        queries.archived_pages,
        queries.quality_verdicts,
        queries.document_licenses,
        queries.token_round_trip,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
