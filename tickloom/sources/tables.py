"""Parquet tables with atomic partition overwrites.

Spark's overwrite deletes before it writes: an interrupted job loses the table, and a job can't
overwrite its own input. Instead, each write goes to a new folder under `data/` and is committed by
a small manifest under `versions/` that maps partitions to folders. Readers see the previous
snapshot until the manifest appears.
"""

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id
from pyspark.sql.types import StructType

from tickloom.session import create_empty_df
from tickloom.sources.files import Folder, CommitLog
from tickloom.sources.logs import WriteId

# Name of the single partition in an unpartitioned table.
_DEFAULT_PARTITION = "all"
# Session config for how long a writer retains replaced folders, so that active readers can finish.
RETENTION_SECONDS_KEY = "spark.tickloom.keepReplacedSeconds"
DEFAULT_RETENTION_SECONDS = 24 * 60 * 60


@dataclass
class _TableSnapshot:
    """Table metadata as of one commit.

    Attributes:
        folders: Maps each partition to its data folder.
        written_in: Maps each partition to the version that last wrote it.
        applied: Maps each writer to the sequence number of its last committed write.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    written_in: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def advance(
        self,
        schema: StructType,
        removed: set[str],
        added: dict[str, str],
        write_id: WriteId | None,
    ) -> None:
        """Advance to the next version in place, applying the `removed` and `added` partitions."""
        self.number += 1
        self.schema = schema.toNullable().jsonValue()
        for name in removed & self.folders.keys():
            del self.folders[name], self.written_in[name]
        self.folders.update(added)
        self.written_in.update(dict.fromkeys(added, self.number))
        if write_id:
            self.applied[write_id.writer] = write_id.sequence


class Table:
    """A versioned Parquet table that supports one writer at a time.

    Args:
        partition: Partition expression with path-safe values, such as a date. Changes rewrite
            only the affected partitions.
        sorted_by: Columns to sort each partition by, both within and across its files.
    """

    # Partition name for rows with a null partition value.
    UNKNOWN = "unknown"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._is_partitioned = partition is not None
        partition_col = (
            lit(_DEFAULT_PARTITION) if partition is None else partition.cast("string")
        )
        self.partition = coalesce(partition_col, lit(self.UNKNOWN))
        self._sorted_by = sorted_by
        self._folder = Folder(spark, path)
        self._versions = CommitLog(self._folder)
        self._own_folders: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table doesn't exist yet."""
        return self._versions.count

    def last_applied(self, writer: str) -> int:
        """Return the writer's last committed sequence number, or -1 if it has none."""
        return self._current().applied.get(writer, -1)

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether this write has already been committed."""
        return write_id is not None and write_id.sequence <= self.last_applied(
            write_id.writer
        )

    def partitions(self, written_after: int = 0) -> list[str]:
        """List partition names, optionally only those written after the given version."""
        written_in = self._current().written_in
        return sorted(
            name for name, version in written_in.items() if version > written_after
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in `df`."""
        return [name for (name,) in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, pruning to the given `partitions` before listing files."""
        snapshot = self._current()
        if not snapshot.number:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        schema = StructType.fromJson(snapshot.schema)
        names = (
            snapshot.folders
            if partitions is None
            else snapshot.folders.keys() & partitions
        )
        paths = [
            self._folder / f"{snapshot.folders[name]}/part={name}"
            for name in sorted(names)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List orphaned data folders. They are safe to delete once no reader or writer is active."""
        in_use = set(self._current().folders.values())
        folders = (f"data/{name}" for name in self._folder.names("data"))
        return sorted(
            self._folder / folder for folder in folders if folder not in in_use
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.version:
            if any(
                name.endswith(".parquet") or "=" in name
                for name in self._folder.names(".")
            ):
                raise FileExistsError(
                    f"{self._folder.path} holds files that a table would hide"
                )
            snapshot = _TableSnapshot(number=1, schema=schema.jsonValue())
            self._versions.add(snapshot.number, asdict(snapshot))

    def replace(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        partitions: Iterable[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically overwrite the table, or only the given `partitions`, with `df`.

        Args:
            rebalance: Shuffle the rows into evenly sized files. Otherwise, unless the table is
                sorted, each task writes a file to every partition that it has rows for.
        """
        if self.has_applied(write_id):
            return
        snapshot = self._current()
        folder = self._folder.reserve("data")
        written = self._write(df, folder, rebalance)
        replaced = (
            set(snapshot.folders) | written if partitions is None else set(partitions)
        )
        if unexpected := written - replaced:
            raise ValueError(
                f"rows lie outside the partitions being replaced: {sorted(unexpected)}"
            )

        snapshot.advance(df.schema, replaced, dict.fromkeys(written, folder), write_id)
        self._versions.add(snapshot.number, asdict(snapshot))
        self._own_folders.add(folder)
        self._discard_own_leftovers(snapshot)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        write_id: WriteId | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`.

        `changes_df` is evaluated twice.
        """
        if self.has_applied(write_id):
            return
        affected = self.partitions_of(changes_df)
        existing_df = (
            self.read(affected)
            if self.version
            else create_empty_df(self.spark, changes_df.schema)
        )
        self.replace(merge_fn(existing_df, changes_df), write_id, affected)

    def _current(self) -> _TableSnapshot:
        return _TableSnapshot(**(self._versions.latest() or {}))

    def _write(self, df: DataFrame, folder: str, rebalance: bool) -> set[str]:
        """Write `df` under `folder` and return the names of the partitions written."""
        df = df.withColumn("part", self.partition)
        if rebalance or self._sorted_by:
            df = self._arranged(df)
        df.write.partitionBy("part").parquet(self._folder / folder)
        entries = self._folder.names(folder)
        return {
            name.removeprefix("part=") for name in entries if name.startswith("part=")
        }

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to produce evenly sized files despite partition skew."""
        if not self._sorted_by:
            return df.hint("rebalance", "part") if self._is_partitioned else df
        # Salt the range key with the input partition ID to split large groups of identical rows.
        sort_columns = ["part", *self._sorted_by]
        salted_df = df.withColumn("_input", spark_partition_id())
        repartitioned_df = salted_df.repartitionByRange(*sort_columns, "_input").drop(
            "_input"
        )
        return repartitioned_df.sortWithinPartitions(*sort_columns)

    def _discard_own_leftovers(self, snapshot: _TableSnapshot) -> None:
        """Delete this writer's replaced folders once retention expires, so they don't accumulate."""
        now = time.monotonic()
        replaced = self._own_folders - set(snapshot.folders.values())
        self._own_folders -= replaced
        self._replaced_at.update(dict.fromkeys(replaced, now))
        retention = float(
            self.spark.conf.get(RETENTION_SECONDS_KEY, str(DEFAULT_RETENTION_SECONDS))
        )
        for folder, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at > retention:
                self._folder.discard(folder)
                del self._replaced_at[folder]
