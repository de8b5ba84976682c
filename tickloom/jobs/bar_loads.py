"""An incrementally loaded bar table that accepts arbitrarily late trades.

A load covers the trades received in one UTC week. The latest week may be incomplete, so its partial
aggregates are staged in pending partitions by arrival date, which a later run can overwrite. They
are merged into the bars once a later week starts, and that week's trades are never read again.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, trunc

from tickloom.functions.clock import DAY, MINUTE, WEEK, utc_date
from tickloom.functions.columns import alias_columns
from tickloom.operators.bars import (
    BAR_KEY,
    merge_bar_sums_exprs,
    aggregate_bar_sums,
    add_mean_price,
)
from tickloom.operators.keys import join_null_safe
from tickloom.schemas import BAR_SCHEMA, BAR_SUMS_SCHEMA, DATE, LONG, build_schema
from tickloom.sources.logs import WriteId
from tickloom.sources.tables import Table

# `arrived_on` is null for merged bars and set for pending partial aggregates.
_STORED_BAR_SCHEMA = build_schema(
    BAR_SUMS_SCHEMA, loads=LONG, last_load=DATE, arrived_on=DATE
)
_PENDING_PREFIX = "arrived-"
_WRITER_ID = "weeks"
_BAR_COLUMNS = ("symbol", "window_start", "window_end")


class IncrementalBarStore:
    """Bars partitioned by day, stored as sums and counts so late trades merge incrementally."""

    def __init__(self, spark: SparkSession, path: str, length: timedelta = MINUTE):
        if DAY % length:
            raise ValueError(f"bars of {length} don't fit into a day")
        self.length = length
        pending_partition = concat(
            lit(_PENDING_PREFIX), col("arrived_on").cast("string")
        )
        bar_day = utc_date(col("window_start")).cast("string")
        self.table = Table(spark, path, partition=coalesce(pending_partition, bar_day))
        self.table.create(_STORED_BAR_SCHEMA)

    def apply_weekly(self, trades: DataFrame) -> None:
        """Load trades received after the last merged week, then merge all but the latest week.

        For each arrival date it covers, `trades` must contain all of that day's trades so far.
        """
        if (last_merged := self.table.last_applied(_WRITER_ID)) > 0:
            start = datetime.fromordinal(last_merged).replace(tzinfo=UTC) + WEEK
            trades = trades.filter(col("received_at") >= start)
        incoming = trades.withColumn("arrived_on", utc_date(col("received_at")))
        partitions = [
            f"{_PENDING_PREFIX}{day}"
            for (day,) in incoming.select("arrived_on").distinct().collect()
        ]
        sums = aggregate_bar_sums(incoming, self.length, by=["arrived_on"]).withColumns(
            {"loads": lit(1).cast(LONG), "last_load": trunc("arrived_on", "week")}
        )
        self.table.replace(
            sums.select(*_STORED_BAR_SCHEMA.names), partitions=partitions
        )

        for week_start, pending in list(self._waiting_weeks().items())[:-1]:
            load = self._loads(pending)
            affected = self.table.partitions_of(load)
            merged = self._add_up(self.table.read(affected), load)
            self.table.replace(
                merged, WriteId(_WRITER_ID, week_start.toordinal()), affected + pending
            )

    def read(self) -> DataFrame:
        """Read all bars, including pending loads, with `trades`, `loads` and `last_load`."""
        pending = [name for names in self._waiting_weeks().values() for name in names]
        stored = self.table.read({*self.table.partitions()} - {*pending})
        loads = self._loads(pending)
        matched, unmatched = (
            join_null_safe(stored, loads.select(*BAR_KEY), BAR_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        bars = add_mean_price(unmatched.unionByName(self._add_up(matched, loads)))
        return bars.select(*BAR_SCHEMA.names, "trades", "loads", "last_load")

    def _waiting_weeks(self) -> dict[date, list[str]]:
        """Group pending partitions by week start date (Monday), oldest first."""
        weeks = defaultdict(list)
        for name in self.table.partitions():
            if name.startswith(_PENDING_PREFIX):
                day = date.fromisoformat(name.removeprefix(_PENDING_PREFIX))
                weeks[day - day.weekday() * DAY].append(name)
        return weeks

    def _loads(self, pending_partitions: Sequence[str]) -> DataFrame:
        """Aggregate the given pending partitions to one row per bar and week."""
        grouped = self.table.read(pending_partitions).groupBy(
            *_BAR_COLUMNS, "loads", "last_load"
        )
        return grouped.agg(*alias_columns(merge_bar_sums_exprs())).withColumn(
            "arrived_on", lit(None).cast(DATE)
        )

    @staticmethod
    def _add_up(stored: DataFrame, loads: DataFrame) -> DataFrame:
        agg_exprs = {
            **merge_bar_sums_exprs(),
            "loads": F.sum("loads"),
            "last_load": F.max("last_load"),
        }
        return (
            stored.unionByName(loads)
            .groupBy(*_BAR_COLUMNS, "arrived_on")
            .agg(*alias_columns(agg_exprs))
        )
