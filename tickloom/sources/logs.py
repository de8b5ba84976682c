"""Append-only Parquet logs with exactly-once writes."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickloom.functions.columns import quoted
from tickloom.schemas import LONG, build_schema
from tickloom.session import create_empty_df
from tickloom.sources.files import Folder

OFFSET = "offset"
StartPosition = Literal["earliest", "latest"]

# Session setting for the approximate max input bytes per micro-batch. Remaining files are deferred.
MAX_BATCH_BYTES_KEY = "spark.tickloom.maxBatchBytes"
_DEFAULT_BYTES_PER_CORE = 32 << 20
# Keep row groups small: files split only at row group boundaries, and decoding is CPU-intensive.
_ROW_GROUP_BYTES = 4 << 20


class WriteId(NamedTuple):
    """An idempotency key that lets a sink distinguish a retry from a new write."""

    writer: str
    sequence: int = 0


Sink = Callable[[DataFrame, WriteId], None]


class Log:
    """A single-writer log of typed rows in `<path>/entries`, with one subdirectory per append.

    Each append is staged and then renamed, so it becomes visible to readers atomically. Its
    `OFFSET` column holds the number of earlier appends.
    """

    _ENTRIES = "entries"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._stored_schema = build_schema(schema, **{OFFSET: LONG})

    @property
    def end_offset(self) -> int:
        """The offset of the next append."""
        return self._folder.count(self._ENTRIES)

    def append(
        self, df: DataFrame, write_id: WriteId | None = None, arrival: str | None = None
    ) -> None:
        """Append the log's columns from `df`, unless `write_id` has already been committed.

        Args:
            arrival: Column that gives the arrival order of archived rows. A rate-limited stream
                then reads the files in that order.
        """
        write_id = write_id or WriteId(uuid.uuid4().hex)
        entry_path = f"{self._ENTRIES}/{write_id.writer}-{write_id.sequence:09d}"
        if self._folder.exists(entry_path):
            return
        if arrival:
            df = df.repartitionByRange(arrival)
        staging_path = self._folder.reserve("_staging")
        offset_expr = f"bigint({self.end_offset}) AS {OFFSET}"
        writer = df.selectExpr(*map(quoted, self.schema.names), offset_expr).write
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            self._folder / staging_path
        )
        self._folder.date_by_name(staging_path)
        self._folder.commit(staging_path, entry_path)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not self.end_offset:
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder / self._ENTRIES)

    def stream(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Stream the log. The initial start offset is saved in `checkpoint` and reused on restart."""
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        checkpoint_dir = Folder(self.spark, checkpoint)
        if not checkpoint_dir.exists("start.json"):
            checkpoint_dir.create_json(
                "start.json", {OFFSET: self.end_offset if start == "latest" else 0}
            )
        start_offset = checkpoint_dir.read_json("start.json")[OFFSET]

        self._folder.make(self._ENTRIES)
        reader = _build_rate_limited_reader(self.spark, self._stored_schema)
        stream_df = reader.option("recursiveFileLookup", True).parquet(
            self._folder / self._ENTRIES
        )
        return stream_df.filter(col(OFFSET) >= start_offset)


@dataclass(frozen=True)
class DropFolder:
    """A landing directory into which an external process moves completed Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    def stream(self, checkpoint: str, start: StartPosition = "earliest") -> DataFrame:
        """Stream the directory. Files have no offsets, so the first run reads all existing files."""
        if start != "earliest":
            raise ValueError(
                "a folder of files can only be followed from its earliest file"
            )
        return _build_rate_limited_reader(self.spark, self.schema).parquet(self.path)


def _build_rate_limited_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    default_max_bytes = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, str(default_max_bytes))
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
