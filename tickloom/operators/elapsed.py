"""Moving averages over spans of time, for series with gaps or uneven steps.

A sliding range frame is summed anew for every row, which is quadratic in a dense series, and a
difference of running totals lets one wild price spoil all later rows. Here time is divided into
*cycles*, whose length divides every span. A span is the end of one cycle, some whole cycles and the
start of the row's own. Totals restart in each cycle, so no price outside a span enters its sum.

A long series can't be cut by time, because a span may reach over any number of such segments. It is
cut by *phase*: the offset of a row within its cycle. A span starts and ends at the same phase, so
both its edges lie in the row's own segment, and of the others it needs only totals per cycle.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.clock import DAY, HOUR, micros, period_number
from tickloom.functions.columns import alias_columns, quoted
from tickloom.functions.formulas import finite_or_null
from tickloom.operators.series import BORROWED, SEGMENT, Running, Segments, SeriesSpec
from tickloom.session import materialize

# What the standard periods in rows stand for when bars are four hours long and none is missing.
STANDARD_SPANS = {
    "sma_12h": 12 * HOUR,
    "sma_24h": 24 * HOUR,
    "sma_48h": 48 * HOUR,
    "sma_4d": 4 * DAY,
    "sma_12d": 12 * DAY,
}

_SUM_COLUMNS = ("_total", "_prices")
# A task holds its rows in three sorts at once, so it gets far fewer than for other windows.
_ROWS_PER_TASK = 100_000


def add_time_based_sma(
    rows: DataFrame,
    spans: Mapping[str, timedelta] = STANDARD_SPANS,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add, under each name, the mean of the series' prices in `(time - span, time]`.

    Rows of equal time count for each other. A row without a time gets nulls and counts for no row.
    """
    cycle = timedelta(microseconds=math.gcd(*map(micros, spans.values())))
    tick = unix_micros(series.time)
    cycle_of_tick = period_number(timestamp_micros("_tick"), cycle)
    counted = when(tick.isNotNull(), expr(finite_or_null(quoted(price))))
    timed = rows.withColumn("_tick", tick).withColumns(
        {
            "_cycle": cycle_of_tick,
            "_phase": pmod(tick, lit(micros(cycle))),
            "_total": counted,
            "_prices": when(counted.isNotNull(), lit(1).cast("long")),
            BORROWED: lit(False),
        }
    )
    lengths = {name: span // cycle for name, span in spans.items()}
    task_rows = min(series.task_rows, _ROWS_PER_TASK)
    segments = replace(
        series, order=("_phase", *series.order), task_rows=task_rows
    ).segments(timed)
    if segments.is_split:
        timed = _add_cross_segment_rows(
            timed, segments, cycle, reach=max(lengths.values())
        )
        timed = timed.withColumn("_cycle", cycle_of_tick)
    whole_cycles = _build_cycle_carry_rows(
        timed, segments, cycle, set(lengths.values())
    )
    timed = segments.spread(timed.unionByName(whole_cycles, allowMissingColumns=True))

    in_cycle = Window.partitionBy(*segments.partition, "_cycle")
    edges = {
        "_start": _window_sums(in_cycle.orderBy("_tick")),
        "_end": _window_sums(in_cycle.orderBy(desc("_tick"))),
    }
    backwards = Window.partitionBy(*segments.partition).orderBy(desc("_tick"))

    # These columns are the widest, so rows get them only after the last sort.
    per_span = {"_whole": last("_whole", ignorenulls=True).over(backwards)}
    for length in lengths.values():
        in_span = backwards.rangeBetween(
            Window.unboundedPreceding, length * micros(cycle) - 1
        )
        per_span[f"_earliest_{length}"] = last(struct("_cycle", "_end")).over(in_span)

    def mean(length: int) -> Column:
        earliest = col(f"_earliest_{length}")
        end = when(earliest["_cycle"] == col("_cycle") - length, earliest["_end"])
        parts = (end, col("_whole")[str(length)], col("_start"))
        sums = (
            sum(coalesce(part[name], lit(0)) for part in parts) for name in _SUM_COLUMNS
        )
        return try_divide(*sums)

    means = {name: mean(length) for name, length in lengths.items()}
    result = timed.withColumns(edges).withColumns(per_span).withColumns(means)
    return result.filter(~col(BORROWED)).select(*rows.columns, *spans)


def _window_sums(window: WindowSpec) -> Column:
    return struct(
        *alias_columns({name: F.sum(name).over(window) for name in _SUM_COLUMNS})
    )


def _build_cycle_carry_rows(
    timed: DataFrame, segments: Segments, cycle: timedelta, lengths: Collection[int]
) -> DataFrame:
    """A `BORROWED` row at the end of each cycle, with each span's sums of the cycles before."""
    totals = timed.groupBy(*segments.key, "_cycle").agg(
        *alias_columns({n: F.sum(n) for n in _SUM_COLUMNS})
    )
    by_cycle = Window.partitionBy(*segments.key).orderBy("_cycle")
    nothing = struct(*alias_columns(dict.fromkeys(_SUM_COLUMNS, lit(0))))
    whole = {
        str(length): (
            _window_sums(by_cycle.rangeBetween(1 - length, -1))
            if length > 1
            else nothing
        )
        for length in lengths
    }
    return totals.select(
        *segments.key,
        "_cycle",
        ((col("_cycle") + 1) * micros(cycle) - 1).alias("_tick"),
        struct(*alias_columns(whole)).alias("_whole"),
        lit(True).alias(BORROWED),
    )


def _add_cross_segment_rows(
    timed: DataFrame, segments: Segments, cycle: timedelta, reach: int
) -> DataFrame:
    """Assign segments, and add `BORROWED` rows that stand for the prices in the other segments."""
    series = segments.series
    sums = alias_columns({name: F.sum(name) for name in _SUM_COLUMNS})

    # A cut can divide the rows of one instant. Their prices are all booked in the first segment.
    no_ties = [lit(None).cast(timed.schema[name].dataType) for name in series.order[2:]]
    instant = struct(
        *series.order[:2], *alias_columns(dict(zip(series.order[2:], no_ties)))
    )
    homed = segments.assign(timed, place=instant).withColumnRenamed(SEGMENT, "_home")
    is_away = col("_home") != col(SEGMENT)
    own = segments.assign(homed).withColumns(
        {n: when(~is_away, col(n)) for n in _SUM_COLUMNS}
    )

    cells = materialize(
        segments.assign(homed, cut_series_only=True)
        .groupBy(
            *segments.key, "_home", "_cycle", when(is_away, col("_tick")).alias("_tick")
        )
        .agg(*sums),
        "cells",
    )
    booked = cells.withColumn(SEGMENT, col("_home"))
    reached = explode(sequence(col("_cycle") - reach, "_cycle")).alias("_cycle")
    totals = (
        booked.unionByName(
            cells.select(*segments.key, reached), allowMissingColumns=True
        )
        .groupBy(*segments.key, "_cycle")
        .agg(*sums)
    )

    def stand_ins(later: bool) -> DataFrame:
        """Earlier phases count from the start of their cycle, later ones from its end."""
        others = {
            name: Running.total(col(name), later).over(
                [*series.key, "_cycle"], [SEGMENT]
            )
            for name in _SUM_COLUMNS
        }
        tick = (col("_cycle") + int(later)) * micros(cycle)
        return totals.select(*segments.key, tick.alias("_tick"), *alias_columns(others))

    moved = booked.dropna(subset="_tick").select(*segments.key, "_tick", *_SUM_COLUMNS)
    borrowed = moved.union(stand_ins(later=False)).union(stand_ins(later=True))
    return own.unionByName(
        borrowed.withColumn(BORROWED, lit(True)), allowMissingColumns=True
    )
