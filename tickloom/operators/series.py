"""Ordered series, and skew-aware windowing for series that are too large for a single task.

A window partitioned by symbol sends all of a symbol's rows to one task. `SeriesSpec.segments`
counts the rows per series and range-partitions large series into consecutive *segments* of similar
size. Windows are partitioned by series and segment, and only a little data crosses segments:
replicated boundary rows for fixed-length frames (`Segments.overlapping`), or one partial aggregate
per segment for running aggregates (`Segments.running`).

Segment boundaries (cuts) use the full sort key, so they can also split rows that share a timestamp.
A row's segment depends only on its own values, so assignment is deterministic across task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.columns import alias_columns, evaluate_once, quoted
from tickloom.operators.keys import join_null_safe

# Internal columns shared by the series operators. None of them appears in a result.
PRICE = "_price"
SEGMENT = "_segment"
BORROWED = "_borrowed"
ROWS_LEFT = "_rows_left"
_ROW = "_row"
_TASK = "_task"

# Session config for rows per segment. If unset, the size adapts to the data within this range.
SEGMENT_ROWS_SETTING = "spark.tickloom.segmentRows"
MIN_SEGMENT_ROWS = 25_000
MAX_SEGMENT_ROWS = 1_000_000
# Segments grow to stay within this many boundaries, which caps every broadcast in this module.
MAX_CUTS = 50_000
# Boundaries are chosen from sampled rows. With this many per segment, sizes vary by about 10%.
_LEAST_SAMPLES = 100
# Rows replicated from adjacent segments increase a segment's size by about this fraction.
_OVERLAP = 0.1


class PartitionSizing(NamedTuple):
    """Whether any series needs splitting, with the target segment size and task count."""

    needs_cuts: bool
    segment_rows: int
    tasks: int


@dataclass(frozen=True)
class SeriesSpec:
    """The partition key and sort order that define a series.

    Attributes:
        key: Columns that identify a series. Null is a valid key value.
        order: The time column, followed by any tie-breakers. Together they must be unique within a
            series. Nulls sort first.
        bounded: Whether every series is known to fit in one task (e.g. one bar per period), so
            counting and splitting can be skipped.
        row_id: A column that identifies a row even if its key or its time is corrected.
        task_rows: Target maximum rows per task. Beyond it, more data adds segments and tasks.
    """

    key: tuple[str, ...] = ("symbol",)
    order: tuple[str, ...] = ("timestamp",)
    bounded: bool = False
    row_id: str | None = None
    task_rows: int = MAX_SEGMENT_ROWS

    @property
    def time(self) -> Column:
        """The time column."""
        return col(self.order[0])

    @property
    def place(self) -> Column:
        """The sort key within a series, as a struct of the `order` columns."""
        return struct(*self.order)

    @property
    def identity(self) -> list[str]:
        """The columns that identify a row across versions."""
        return [self.row_id] if self.row_id else [*self.key, *self.order]

    def last_rows(self, df: DataFrame, count: int) -> DataFrame:
        """Return the last `count` rows per series, with `ROWS_LEFT` as the offset from the end."""
        return self._leading_rows(df, count, desc).withColumnRenamed(_ROW, ROWS_LEFT)

    def first_rows(self, df: DataFrame, count: int) -> DataFrame:
        """Return the first `count` rows per series."""
        return self._leading_rows(df, count, asc).drop(_ROW)

    def measure(self, df: DataFrame, min_rows: int = 1) -> PartitionSizing:
        """Size partitions from per-series row counts. Runs a job that reads only the keys."""
        counts_df = df.groupBy(*self.key).agg(F.count("*").alias("_length"))
        total_rows, max_series_rows = counts_df.selectExpr(
            "nvl(sum(_length), 0)", "nvl(max(_length), 0)"
        ).first()
        spark = df.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        task_rows = min(
            max(math.ceil(total_rows / (2 * parallelism)), MIN_SEGMENT_ROWS),
            self.task_rows,
        )
        target_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(task_rows)))
        segment_rows = max(
            target_rows, min_rows, _LEAST_SAMPLES, math.ceil(total_rows / MAX_CUTS)
        )
        num_tasks = max(
            parallelism, math.ceil(total_rows / max(segment_rows, task_rows))
        )
        # Splitting takes extra passes, which only pay off for series longer than two segments.
        return PartitionSizing(
            max_series_rows > 2 * segment_rows, segment_rows, num_tasks
        )

    def segments(self, df: DataFrame, before: int = 0, after: int = 0) -> "Segments":
        """Measure the series in `df` and split oversized ones into segments.

        Args:
            before: Number of overlap rows each segment needs from the previous segment.
            after: Number of overlap rows each segment needs from the next segment.
        """
        if self.bounded:
            return Segments(self)
        needs_split, segment_rows, num_tasks = self.measure(
            df, min_rows=2 * (before + after + 1)
        )
        if not needs_split:
            return Segments(self, num_tasks)
        boundaries_df = self._cuts(df, segment_rows, before, after)
        # Collect the boundaries (at most `MAX_CUTS`) to keep them stable across stages and retries.
        boundaries_table = boundaries_df.toArrow()
        max_boundaries = max(map(len, boundaries_table["_cuts"]), default=0)
        collected_df = df.sparkSession.createDataFrame(
            boundaries_table, boundaries_df.schema
        )
        return Segments(self, num_tasks, collected_df, max_boundaries)

    def _leading_rows(
        self, df: DataFrame, count: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so no task receives a whole series.
        window = Window.partitionBy(*self.key).orderBy(*map(direction, self.order))
        ranked_df = df.withColumn(_ROW, row_number().over(window))
        return ranked_df.filter(col(_ROW) <= count).withColumn(_ROW, col(_ROW) - 1)

    def _cuts(
        self, df: DataFrame, segment_rows: int, before: int, after: int
    ) -> DataFrame:
        """Compute the segment boundaries and their overlap ranges for each large series.

        Samples are actual rows, so at least n rows lie between a boundary and the nth sample from
        it. This identifies the rows to replicate without sorting the full series.
        """
        min_samples = max(_LEAST_SAMPLES, math.ceil((before + after) / _OVERLAP))
        rows_per_sample = max(segment_rows // min_samples, 1)
        columns = [*self.key, *self.order]
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        boundary_exprs = {
            "_cuts": self.place,
            "_copied_from": lag(self.place, before).over(window),
            "_copied_until": lead(self.place, after).over(window),
        }
        return (
            df.select(*columns)
            .filter(pmod(xxhash64(*columns), lit(rows_per_sample)) == 0)
            .distinct()
            .withColumns({**boundary_exprs, _ROW: row_number().over(window) - 1})
            .filter(
                f"{_ROW} > 0 AND {_ROW} % {math.ceil(segment_rows / rows_per_sample)} = 0"
            )
            .groupBy(*self.key)
            .agg(sort_array(collect_list(struct(*boundary_exprs))).alias("_sorted"))
            .select(*self.key, *(f"_sorted.{name}" for name in boundary_exprs))
        )


@dataclass(frozen=True)
class Running:
    """A running aggregate of `value` over all preceding, or all following, rows in a series.

    Attributes:
        aggregate: Aggregates values over an ordered window frame.
        summarize: Computes a partial aggregate from unordered values and their sort keys.
        combine: Merges the result within a segment with the result from the other segments.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    later: bool = False

    @classmethod
    def greatest(cls, value: Column) -> "Running":
        """Build an aggregate for the maximum preceding value."""
        return cls(value, F.max, lambda values, _: F.max(values), F.greatest)

    @classmethod
    def latest(cls, value: Column) -> "Running":
        """Build an aggregate for the last non-null preceding value."""
        return cls(
            value,
            lambda values: last(values, ignorenulls=True),
            lambda values, place: max_by(values, when(values.isNotNull(), place)),
            coalesce,
        )

    @classmethod
    def total(cls, value: Column, later: bool = False) -> "Running":
        """Build a sum of preceding values, or following ones if `later`; null if there are none."""
        return cls(
            value,
            F.sum,
            lambda values, _: F.sum(values),
            lambda local_sum, other_sum: coalesce(
                local_sum + other_sum, local_sum, other_sum
            ),
            later,
        )

    def over(self, partition: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate expression within a single window partition."""
        # Spark only evaluates a frame incrementally if it grows at its end, so reverse the sort
        # order to aggregate following rows.
        direction = desc if self.later else asc
        window = Window.partitionBy(*partition).orderBy(*map(direction, order))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class Segments:
    """A partitioning of series into segments, numbered from 0 in the `SEGMENT` column.

    Attributes:
        tasks: Number of tasks for the window stage. None lets Spark decide.
        cuts: Segment boundaries, one row per split series and at most `MAX_CUTS` boundaries overall.
        most_cuts: Maximum number of boundaries in any one series.
    """

    series: SeriesSpec
    tasks: int | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @property
    def is_split(self) -> bool:
        """Whether any series has more than one segment."""
        return self.most_cuts > 0

    @property
    def key(self) -> list[str]:
        """The columns that identify a segment."""
        return [*self.series.key, SEGMENT] if self.is_split else list(self.series.key)

    @property
    def partition(self) -> list[str]:
        """The window partition columns that avoid another shuffle after `spread`."""
        return [*self.key, _TASK] if self.is_split else self.key

    @property
    def window(self) -> str:
        """The SQL window specification for one segment's ordered rows."""
        partition = ", ".join(map(quoted, self.partition))
        order = ", ".join(map(quoted, self.series.order))
        return f"PARTITION BY {partition} ORDER BY {order}"

    def assign(
        self, df: DataFrame, cut_series_only: bool = False, place: Column | None = None
    ) -> DataFrame:
        """Add the `SEGMENT` column based on each row's sort key, or on `place` if given."""
        if not self.is_split:
            return df.withColumn(SEGMENT, lit(0))
        place = self.series.place if place is None else place
        assigned_df = self._located(df, place, "inner" if cut_series_only else "left")
        return assigned_df.select(
            *map(quoted, df.columns), evaluate_once(col(SEGMENT)).alias(SEGMENT)
        )

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Assign segments and replicate boundary rows to adjacent ones, flagged as `BORROWED`.

        Requires at least one split series.
        """
        next_segment = f"if(_place >= get(_copied_from, {SEGMENT}), {SEGMENT} + 1, -1)"
        previous_segment = (
            f"if(_place >= get(_copied_until, {SEGMENT} - 1), -1, {SEGMENT} - 1)"
        )
        target_segments = f"posexplode(array({SEGMENT}, {next_segment}, {previous_segment})) AS (_copy, _taker)"
        columns = list(map(quoted, df.columns))
        return (
            self._located(df, self.series.place, "left")
            .selectExpr(*columns, target_segments)
            .filter("_taker >= 0")
            .selectExpr(*columns, f"_taker AS {SEGMENT}", f"_copy > 0 AS {BORROWED}")
        )

    def at_first_copies(self) -> "Segments":
        """Return a copy with each boundary moved back to the start of its overlap range."""
        return replace(self, cuts=self.cuts.withColumn("_cuts", col("_copied_from")))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition assigned rows once for all subsequent windows.

        A series' segments are distributed round-robin, since hashing them would skew the tasks.
        """
        if not self.is_split:
            return df.repartition(self.tasks, *self.key) if self.tasks else df
        partition_id = pmod(
            F.hash(*self.series.key).cast("long") + col(SEGMENT), lit(self.tasks)
        )
        return df.withColumn(_TASK, partition_id.cast("int")).repartitionById(
            self.tasks, _TASK
        )

    def running(self, df: DataFrame, aggregates: Mapping[str, Running]) -> DataFrame:
        """Add a column for each running aggregate over the whole series.

        `df` is shuffled once. If any series is split, it is also scanned for partial aggregates.
        """
        order = self.series.order
        local_exprs = {
            name: agg.over(self.partition, order) for name, agg in aggregates.items()
        }
        result_df = self.spread(self.assign(df)).withColumns(local_exprs)
        if self.is_split:
            cross_segment_df = broadcast(self._other_segments(df, aggregates))
            combined_exprs = {
                name: agg.combine(col(name), col(f"_beyond_{name}"))
                for name, agg in aggregates.items()
            }
            result_df = join_null_safe(
                result_df, cross_segment_df, self.key, "left"
            ).withColumns(combined_exprs)
        return result_df.select(*df.columns, *aggregates)

    def _located(self, df: DataFrame, place: Column, how: str) -> DataFrame:
        """Join rows to their series' boundaries and find each row's `SEGMENT` by binary search."""
        df = join_null_safe(df, broadcast(self.cuts), self.series.key, how)
        df = df.withColumns({"_place": place, SEGMENT: lit(0)})
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            reaches_boundary = f"get(_cuts, {SEGMENT} + {step - 1}) <= _place"
            df = df.withColumn(
                SEGMENT, expr(f"{SEGMENT} + if({reaches_boundary}, {step}, 0)")
            )
        return df

    def _other_segments(
        self, df: DataFrame, aggregates: Mapping[str, Running]
    ) -> DataFrame:
        """For each segment of a split series, aggregate the preceding (or following) segments."""
        partial_aggs = {
            name: agg.summarize(agg.value, self.series.place)
            for name, agg in aggregates.items()
        }
        cross_segment_exprs = {
            f"_beyond_{name}": replace(agg, value=col(name)).over(
                self.series.key, [SEGMENT]
            )
            for name, agg in aggregates.items()
        }
        assigned_df = self.assign(df, cut_series_only=True)
        return (
            assigned_df.groupBy(*self.key)
            .agg(*alias_columns(partial_aggs))
            .select(*self.key, *alias_columns(cross_segment_exprs))
        )


POINTS = SeriesSpec(order=("timestamp", "point_id"), row_id="point_id")
BARS = SeriesSpec(order=("window_start",), bounded=True)
