"""Queries that run each operator on a corpus directory and return compact results for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tickloom.llm.bpe import encode, load_vocabulary
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language import identify_language, learn_prototypes
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.near_dedup import cluster_near_duplicates
from tickloom.llm.quality import evaluate_quality, learn_log_ratios
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.tables import in_fold, read_corpus
from tickloom.llm.toxicity import TOXICITY_THRESHOLD, learn_toxicity, score_toxicity
from tickloom.llm.warc import read_warc, resolve_revisits, write_warc
from tickloom.session import new_work_dir

CORPUS_VOCABULARY = "word_bpe_49k.json"


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(_texts(spark, corpus))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = in_fold(2, 4)
    prototypes = learn_prototypes(
        read_corpus(spark, corpus, "documents").filter(~held_out)
    )
    predictions = identify_language(_texts(spark, corpus), prototypes)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    docs = _texts(spark, corpus)
    held_out = in_fold(1, 3)
    model = learn_toxicity(docs, read_corpus(spark, corpus, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark by matched words and items."""
    contamination = find_contamination(
        _texts(spark, corpus), read_corpus(spark, corpus, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write all pages to `output` as WARC, then read them back and return one row per record."""
    output_dir = output or new_work_dir(spark, "warc")
    write_warc(read_corpus(spark, corpus, "pages"), output_dir)
    return resolve_revisits(read_warc(spark, output_dir))


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document; return word counts and a digest of the rest."""
    single_spaced = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    normalized_text = coalesce(trim(single_spaced), lit(""))
    return remove_repeated_passages(_texts(spark, corpus)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute quality metrics and filter flags, using documents labelled as good as the trusted set."""
    docs = _texts(spark, corpus)
    trusted = read_corpus(spark, corpus, "labels").filter("quality = 1")
    return evaluate_quality(docs, learn_log_ratios(docs, trusted))


def document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's best license match (null if none) and all its detected licenses."""
    best_match = get("licenses", 0)
    license_ids = array_sort(array_distinct("licenses.license"))
    return scan_licenses(_texts(spark, corpus)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        best_match["start"].alias("match_start"),
        best_match["end"].alias("match_end"),
        size("licenses").cast("long").alias("n_matches"),
        array_join(license_ids, ",").alias("all_licenses"),
    )


def token_round_trip(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    vocabulary = load_vocabulary(CORPUS_VOCABULARY, tokenizers)
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode(_texts(spark, corpus), vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _texts(spark: SparkSession, corpus: str) -> DataFrame:
    return read_corpus(spark, corpus, "documents").select("doc_id", "text")
