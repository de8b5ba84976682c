"""Merge-on-read tables, whose write cost is proportional to the number of changed rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit
from pyspark.sql.types import StructType

from tickloom.operators.keys import join_null_safe
from tickloom.operators.series import SeriesSpec
from tickloom.schemas import INT, build_schema
from tickloom.sources.logs import WriteId
from tickloom.sources.tables import Table

_BATCH_COLUMN = "_batch"
_RECENT_PREFIX = "recent-"
# Maximum number of start positions (one per series per delta) that a read broadcasts.
MAX_BROADCAST_STARTS = 500_000


class MergeOnReadTable:
    """A `Table` that appends upserts as deltas and merges them with the base rows on read.

    Late rows touch many partitions, and rewriting those on every upsert would soon dominate the
    cost. Instead, deltas are compacted in a single commit once every `settle_every` upserts.

    Args:
        key: Merge key columns. Upserted rows replace all stored rows with the same key.
        partition: Expression for the name of the base partition a row is compacted into.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: Column | None = None,
        settle_every: int = 30,
    ):
        partition_col = lit(None) if partition is None else partition
        self.partition = coalesce(partition_col.cast("string"), lit(Table.UNKNOWN))
        delta_partition = concat(lit(_RECENT_PREFIX), col(_BATCH_COLUMN).cast("string"))
        self._table = Table(spark, path, coalesce(delta_partition, self.partition))
        self._key = list(key)
        self._settle_every = settle_every

    @property
    def version(self) -> int:
        """The number of commits to the table, or 0 if it does not exist yet."""
        return self._table.version

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether `write_id` has already been committed to the table."""
        return self._table.has_applied(write_id)

    def partitions(self, written_after: int = 0) -> list[str]:
        """Return the base partition names, optionally only those written after a given version."""
        names = self._table.partitions(written_after)
        return [name for name in names if not name.startswith(_RECENT_PREFIX)]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the base partitions that the rows of `df` belong to."""
        return [name for (name,) in df.select(self.partition).distinct().collect()]

    def settled(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the base rows of `partitions` (default: all) without applying deltas."""
        names = self.partitions() if partitions is None else partitions
        return self._table.read(names).drop(_BATCH_COLUMN)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all) merged with all deltas, whichever partition they target."""
        delta_partitions = self._recent()
        if not delta_partitions:
            return self.settled(partitions)
        return self._laid_over(
            self._table.read(delta_partitions), self.settled(partitions)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty, readable table if it does not exist."""
        self._table.create(build_schema(schema, **{_BATCH_COLUMN: INT}))

    def replace(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        partitions: Iterable[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table with `df`. To overwrite only some `partitions`, compact it first."""
        base_df = df.withColumn(_BATCH_COLUMN, lit(None).cast(INT))
        self._table.replace(base_df, write_id, partitions, rebalance)

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        vacated: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Upsert `df`, replacing the stored rows with matching keys.

        Args:
            vacated: Partitions that keys move out of. If non-empty, compaction runs immediately.
            rebalance: Shuffle an appended delta into evenly sized files. Compaction always does.
        """
        if self.has_applied(write_id):
            return
        batch_id = self.version + 1
        delta_partitions = self._recent()
        df = df.withColumn(_BATCH_COLUMN, lit(batch_id))
        if batch_id > 1 and (
            vacated or len(delta_partitions) + 1 >= self._settle_every
        ):
            self._merge(
                self._table.read(delta_partitions).unionByName(df), write_id, vacated
            )
        else:
            self._table.replace(
                df, write_id, [f"{_RECENT_PREFIX}{batch_id}"], rebalance
            )

    def settle(self) -> None:
        """Compact all pending deltas into their base partitions."""
        if delta_partitions := self._recent():
            self._merge(self._table.read(delta_partitions), None, ())

    def _recent(self) -> list[str]:
        return [
            name for name in self._table.partitions() if name.startswith(_RECENT_PREFIX)
        ]

    def _merge(
        self, delta_df: DataFrame, write_id: WriteId | None, vacated: Sequence[str]
    ) -> None:
        affected_partitions = {*self.partitions_of(delta_df), *vacated}
        merged_df = self._laid_over(delta_df, self.settled(affected_partitions))
        self.replace(merged_df, write_id, [*affected_partitions, *self._recent()])

    def _laid_over(self, delta_df: DataFrame, base_df: DataFrame) -> DataFrame:
        is_latest = col(_BATCH_COLUMN) == F.max(_BATCH_COLUMN).over(
            Window.partitionBy(*self._key)
        )
        latest_df = delta_df.withColumn("_is_newest", is_latest).filter("_is_newest")
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self._key), self._key, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop(_BATCH_COLUMN, "_is_newest"))


class MergeOnReadSeriesTable(MergeOnReadTable):
    """A `MergeOnReadTable` for series, keyed by row identity, that avoids shuffling rows on read.

    A delta must contain each of its series from some start position to the end, and list every
    partition its rows move out of. It then supersedes exactly the stored rows from that position
    onward, so reads can broadcast one position per series where the full key set would be too large.
    """

    def __init__(
        self, spark: SparkSession, path: str, series: SeriesSpec, partition: Column
    ):
        super().__init__(spark, path, series.identity, partition)
        self._series = series

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all) merged with all deltas, whichever partition they target.

        Above `MAX_BROADCAST_STARTS`, falls back to a shuffle by key, which spreads long series evenly.
        """
        delta_partitions = self._recent()
        if not delta_partitions:
            return self.settled(partitions)
        delta_df = self._table.read(delta_partitions)
        base_df = self.settled(partitions)
        series_key = self._series.key
        position = self._series.place
        starts_df = delta_df.groupBy(*series_key, _BATCH_COLUMN).agg(
            F.min(position).alias("_place")
        )
        if starts_df.count() > MAX_BROADCAST_STARTS:
            return self._laid_over(delta_df, base_df)

        starts_df = starts_df.toDF(*(f"_start_{name}" for name in starts_df.columns))
        is_superseded = [
            *(col(name).eqNullSafe(col(f"_start_{name}")) for name in series_key),
            col(_BATCH_COLUMN) < col(f"_start_{_BATCH_COLUMN}"),
            position >= col("_start__place"),
        ]
        versions_df = base_df.withColumn(_BATCH_COLUMN, lit(0)).unionByName(delta_df)
        return versions_df.join(broadcast(starts_df), is_superseded, "left_anti").drop(
            _BATCH_COLUMN
        )
