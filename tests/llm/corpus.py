"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.tables import CORPUS_SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\x00", "日本語\u00a0😀 İΣ", "y" * 70_000]


def generate_words(
    seed: int, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def join_words(*word_lists: Iterable[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for words in word_lists for word in words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def build_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given DDL schema, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named corpus table."""
    ddl = CORPUS_SCHEMAS[table_name]
    return spark.createDataFrame(build_arrow_table(ddl, rows), ddl).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a `documents` DataFrame with sequential IDs starting at 0."""
    return create_corpus_df(spark, "documents", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one with a dot in its name."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], lit("other")))


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    for table_name, ddl in CORPUS_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(ddl, tables.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)
