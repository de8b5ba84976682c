"""A feature table that supports full builds, incremental upserts and date range rebuilds."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tickloom.functions.clock import DAY, EPOCH, utc_date
from tickloom.operators.features import ALL_FEATURES
from tickloom.operators.indicators import Indicators, add_indicators, build_warm_up_rows
from tickloom.operators.keys import join_null_safe
from tickloom.operators.revisions import (
    FIRST_CHANGE_COL,
    STATUS_COL,
    find_first_changes,
    recompute_features,
    select_rows_to_recompute,
)
from tickloom.operators.series import POINTS, SeriesSpec
from tickloom.session import cached, materialize
from tickloom.sources.logs import WriteId, Sink
from tickloom.sources.revised import MergeOnReadSeriesTable
from tickloom.sources.tables import Table

# Up to this many partitions, scanning a few columns of all of them is cheaper than pruning.
_SMALL_PARTITION_COUNT = 16
# Keep tasks small, since each sorts its rows, with all feature columns, by partition to write them.
_ROWS_PER_TASK = 250_000
# Even a full task would produce small files if it wrote to more partitions than this.
MAX_FILES_PER_TASK = 32


class FeatureTable:
    """A table of `series` rows and their `indicators`, partitioned by the time `period`.

    Updates write only the recomputed rows, which are compacted into their partitions later.

    Args:
        state_only: Store only the EMA indicators, which is all the state later updates need.
            Intended for streaming jobs whose sinks receive the full rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        indicators: Indicators = ALL_FEATURES,
        series: SeriesSpec = POINTS,
        period: Callable[[Column], Column] = utc_date,
        state_only: bool = False,
    ):
        self.indicators = indicators
        self.series = replace(series, task_rows=min(series.task_rows, _ROWS_PER_TASK))
        self.table = MergeOnReadSeriesTable(
            spark, f"{path}/rows", series, period(series.time)
        )
        self._is_daily = period is utc_date
        self._left_out = (
            set(indicators.columns) - set(indicators.ema_columns) if state_only else ()
        )
        self._extents = Table(spark, f"{path}/extents")

    def read(self, with_status: bool = False) -> DataFrame:
        """Read the rows, optionally with the last write's status: `new`, `revisited` or `kept`."""
        df = self.table.read()
        in_latest_write = col("written_in") == self.table.version
        df = df.withColumn(
            STATUS_COL, when(in_latest_write, col(STATUS_COL)).otherwise("kept")
        )
        return (
            df.drop("written_in") if with_status else df.drop("written_in", STATUS_COL)
        )

    def build(self, df: DataFrame) -> None:
        """Overwrite the table with features computed from `df`."""
        features = self._stamped(self._from_scratch(df))
        self.table.replace(features, rebalance=self._needs_rebalance(df))

    def update(
        self,
        changes: DataFrame,
        write_id: WriteId | None = None,
        sink: Sink | None = None,
    ) -> None:
        """Upsert new, late and corrected rows, and recompute only the rows that they can affect.

        All recomputed rows are written to `sink` before the table, so a write that is retried after
        a crash starts from the same table state.
        """
        if self.table.has_applied(write_id):
            return
        with ExitStack() as stack:

            def cache_df(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            if self.table.version:
                features, vacated = self._revision(changes, cache_df)
                write = partial(
                    self.table.upsert, vacated=vacated, rebalance=self.series.bounded
                )
            else:
                features = self._from_scratch(changes)
                write = partial(
                    self.table.replace, rebalance=self._needs_rebalance(changes)
                )
            if sink:
                sink(cache_df(features).drop(STATUS_COL), write_id)
            write(self._stamped(features), write_id)

    def rebuild_days(self, df: DataFrame, start: datetime, end: datetime) -> None:
        """Rebuild only the daily partitions in `[start, end)` from the full history in `df`.

        Earlier rows are used only to warm up the moving averages, and later rows only for labels.
        """
        if not self._is_daily or (start - EPOCH) % DAY or (end - EPOCH) % DAY:
            raise ValueError(
                "a rebuild needs a table stored by day, and a range of whole UTC days"
            )
        indicators = self.indicators
        series = self.series
        time = self.series.time
        context_df = build_warm_up_rows(
            df.filter(time.isNull() | (time < start)), indicators, series=series
        )
        if indicators.lookahead:
            lookahead_df = series.first_rows(
                df.filter(time >= end), indicators.lookahead
            )
            context_df = context_df.unionByName(lookahead_df, allowMissingColumns=True)

        in_range = (time >= start) & (time < end)
        inputs = df.filter(in_range).unionByName(
            materialize(context_df, "range-context"), allowMissingColumns=True
        )
        rebuilt = add_indicators(inputs, indicators, series=series, resume=True).filter(
            in_range
        )
        days = range((start - EPOCH) // DAY, (end - EPOCH) // DAY)
        self.table.settle()
        self.table.replace(
            self._stamped(rebuilt.withColumn(STATUS_COL, lit("new"))),
            partitions=[(EPOCH + day * DAY).date().isoformat() for day in days],
            rebalance=self._needs_rebalance(df.filter(in_range)),
        )

    def _needs_rebalance(self, df: DataFrame) -> bool:
        """Check whether the features of `df` need a shuffle before they are written.

        The features are several times the size of the input. Unless the series are bounded, they
        are computed in tasks already sized by row count, which can write their output directly.
        """
        return (
            self.series.bounded
            or len(self.table.partitions_of(df)) > MAX_FILES_PER_TASK
        )

    def _from_scratch(self, df: DataFrame) -> DataFrame:
        features = add_indicators(df, self.indicators, series=self.series)
        return features.withColumn(STATUS_COL, lit("new"))

    def _revision(
        self, changes: DataFrame, cache_df: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[str]]:
        """Return the recomputed rows and the partitions that corrected rows move out of.

        The stored rows are joined to each series' first change. That side is cached first so Spark
        can tell whether it is small enough to broadcast.
        """
        series, vacated = self.series, []
        positions = changes.select(
            *dict.fromkeys([*series.key, *series.order, *series.identity])
        )
        if series.row_id:
            old_positions = cache_df(self._places_left(positions))
            if vacated := self.table.partitions_of(old_positions):
                positions = positions.unionByName(old_positions)
        first_changes = cache_df(find_first_changes(positions, series))
        stored = self.table.read(self._partitions_needed(first_changes))
        inputs = select_rows_to_recompute(
            stored, changes, first_changes, self.indicators, series
        )
        return (
            recompute_features(
                inputs if series.bounded else cache_df(inputs), self.indicators, series
            ),
            vacated,
        )

    def _places_left(self, positions: DataFrame) -> DataFrame:
        """Return the stored positions of rows whose series key or time has changed.

        New IDs usually exceed all stored IDs, in which case file statistics let Spark skip the data.
        """
        row_id = self.series.row_id
        min_id, max_id = positions.agg(F.min(row_id), F.max(row_id)).first()
        stored = self.table.read().filter(col(row_id).between(min_id, max_id))
        matched = stored.select(*positions.columns).join(positions, row_id, "left_semi")
        return join_null_safe(matched, positions, positions.columns, "left_anti")

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.drop(*self._left_out).withColumn(
            "written_in", lit(self.table.version + 1)
        )

    def _partitions_needed(self, first_changes: DataFrame) -> list[str]:
        """Return partitions with rows from a series' first change on, or context rows before it.

        Pruning the rest keeps the cost of an update from growing with the table's history.
        """
        partitions = self.table.partitions()
        key = self.series.key
        if len(partitions) <= _SMALL_PARTITION_COUNT:
            return partitions if first_changes.count() else []
        stats = join_null_safe(self._current_extents(), first_changes, key)
        preceding_rows = when(
            col("last_place") < col(FIRST_CHANGE_COL), col("rows")
        ).otherwise(0)
        desc_window = Window.partitionBy(*key).orderBy(desc("last_place"))
        intervening_rows = F.sum(preceding_rows).over(desc_window) - preceding_rows
        context_rows = self.indicators.lookback + self.indicators.lookahead
        required = stats.withColumn("_nearer", intervening_rows).filter(
            col("_nearer") <= context_rows
        )
        return [name for (name,) in required.select("partition").distinct().collect()]

    def _current_extents(self) -> DataFrame:
        """Return the row count and last position per series and compacted partition.

        Statistics are refreshed only for partitions that have changed.
        """
        partitions = self.table.partitions()
        if changed := self.table.partitions(
            written_after=self._extents.last_applied("rows")
        ):
            stats = (
                self.table.settled(changed)
                .groupBy(*self.series.key, self.table.partition.alias("partition"))
                .agg(
                    count("*").alias("rows"),
                    F.max(self.series.place).alias("last_place"),
                )
            )
            if unchanged := sorted(set(partitions) - set(changed)):
                unchanged_stats = self._extents.read().filter(
                    col("partition").isin(unchanged)
                )
                stats = stats.unionByName(unchanged_stats)
            self._extents.replace(stats, WriteId("rows", self.table.version))
        return self._extents.read().filter(col("partition").isin(partitions))
