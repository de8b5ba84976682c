"""Corpus table schemas, and helpers for reading tables and sampling training rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MAX_LABELS = 200_000


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def enable_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so it can be joined back to its source rows despite key skew.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a
    shuffle, and an aggregate is already partitioned by its key.
    """
    return aggregated_df.hint("rebalance")


def sample_labels(labels: DataFrame, label: Column, max_labels: int) -> DataFrame:
    """Sample `doc_id` and `label` for up to `max_labels` documents by hash, with a broadcast hint.

    Null ids and labels are dropped. A document with several labels gets the maximum.
    """
    valid_labels = labels.select("doc_id", label.alias("label")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return broadcast(doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels))
