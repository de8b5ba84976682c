"""Training corpus preparation pipeline, from raw documents to token IDs.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains the labels and benchmark tables. All but the last stage return only the `documents`
columns. Null and empty texts pass through every stage, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from tickloom.llm.bpe import encode, load_vocabulary
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.queries import CORPUS_VOCABULARY
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.tables import DOCUMENT_COLUMNS, read_corpus
from tickloom.llm.toxicity import TOXICITY_THRESHOLD, learn_toxicity, score_toxicity
from tickloom.session import build_session, scratch_space, store, new_work_dir
from tickloom.sources.files import Folder

# Records the source corpus of the stage results in an output directory.
_ORIGIN = "origin.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled subset of `docs` and drop documents scored toxic."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = learn_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs, model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .drop("score")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word sequences that appear in an earlier document.

    Recomputes `n_chars` for modified documents and drops those that lose all their words.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Removing only the matching span would leave the surrounding text, which is often the answer.
    """
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return contamination_df.filter("n_hit = 0").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and hash the decoded output so consumers can verify the token IDs."""
    vocabulary = load_vocabulary(CORPUS_VOCABULARY)
    encoded_df = encode(
        docs.select("doc_id", "lang", "source", "text"), vocabulary, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages over `documents`, writing each result as Parquet to `<output>/<stage>`.

    Each stage's output is committed atomically and its intermediate results are cleaned up.
    Rerunning with the same `output` resumes after the last completed stage, so use a new `output`
    if the corpus has changed. It defaults to a new directory under the shared directory.
    """
    output_dir = Folder(spark, output or new_work_dir(spark, "corpus"))
    if not output_dir.exists(_ORIGIN):
        output_dir.create_json(_ORIGIN, sf_dir)
    if (origin := output_dir.read_json(_ORIGIN)) != sf_dir:
        raise ValueError(
            f"{output_dir.path} holds the stages of another corpus, {origin}"
        )

    docs = read_corpus(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if not output_dir.exists(stage_name):
            staging_path = output_dir.reserve("_staging")
            with scratch_space():
                store(stage(spark, docs, sf_dir), output_dir / staging_path)
            output_dir.commit(staging_path, stage_name)
        docs = spark.read.parquet(output_dir / stage_name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Prepare a training corpus, or go on with one whose preparation was interrupted."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="shared folder for the result of each stage")
    args = parser.parse_args(arguments)
    run(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
