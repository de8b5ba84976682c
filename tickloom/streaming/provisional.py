"""Provisional indicators for open bars: one row per trade that arrives before its bar closes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, window

from tickloom.functions.clock import MINUTE, format_interval, add_duration
from tickloom.functions.columns import alias_columns
from tickloom.operators.bars import (
    BAR_KEY,
    merge_bar_sums_exprs,
    aggregate_bar_sums,
    add_mean_price,
)
from tickloom.operators.indicators import Indicators, ShiftSpec, add_indicators
from tickloom.operators.keys import join_null_safe
from tickloom.operators.readings import add_provisional_indicators
from tickloom.operators.series import BARS
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_SUMS_SCHEMA,
    DOUBLE,
    LONG,
    TIMESTAMP,
    build_schema,
)
from tickloom.session import cached
from tickloom.sources.logs import WriteId, Sink
from tickloom.sources.messages import ALLOWED_DELAY, is_on_time
from tickloom.sources.revised import MergeOnReadTable
from tickloom.streaming.features import FINAL_FEATURES
from tickloom.streaming.runtime import Job, StreamSettings, fan_out
from tickloom.streaming.trades import read_delivered_trades

# `version` is the bar's running trade count; `appended_at` is the append time of its latest trade.
_BAR_VERSION_SCHEMA = build_schema(BAR_SCHEMA, version=LONG, appended_at=TIMESTAMP)
PROVISIONAL_ROW_SCHEMA = build_schema(_BAR_VERSION_SCHEMA, FINAL_FEATURES.schema)
_ARRIVAL_ORDER_COLUMNS = (
    "appended_at",
    "log_partition",
    "log_offset",
    "timestamp",
    "price",
    "quantity",
)


def start_provisional_features(
    trades: StreamSettings,
    sinks: Sequence[Sink],
    length: timedelta = MINUTE,
    delay: timedelta = ALLOWED_DELAY,
    indicators: Indicators = FINAL_FEATURES,
) -> Job:
    """Start a job that writes a bar snapshot with indicators to all `sinks` for each on-time trade.

    The bars match those of `start_closed_bars`. In broker time, an on-time trade always arrives
    while its bar is open; late trades are excluded. Each row reflects its own bar up to and
    including that trade, and the symbol's earlier bars as of the end of the micro-batch. State holds
    only each symbol's open bars and most recent closed bars.
    """
    ema_columns = indicators.ema_columns
    state_table = MergeOnReadTable(
        trades.spark, f"{trades.checkpoint}/open-bars", ["symbol"]
    )
    state_table.create(
        build_schema(BAR_SUMS_SCHEMA, **dict.fromkeys(ema_columns, DOUBLE))
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        if state_table.has_applied(write_id):
            return
        broker_times_df = batch_df.groupBy("symbol").agg(
            F.max("appended_at").alias("_clock")
        )
        state_df = join_null_safe(
            state_table.read(), broker_times_df, ["symbol"], "left_semi"
        )
        sums_df = (
            state_df.unionByName(
                aggregate_bar_sums(batch_df, length), allowMissingColumns=True
            )
            .groupBy(*BAR_KEY, "window_end")
            .agg(
                *alias_columns(
                    merge_bar_sums_exprs() | {name: F.max(name) for name in ema_columns}
                )
            )
        )
        is_closed = add_duration(col("window_end"), delay) <= col("_clock")
        bars_df = add_indicators(
            join_null_safe(
                add_mean_price(sums_df), broker_times_df, ["symbol"]
            ).withColumn("_is_closed", is_closed),
            Indicators(ema=tuple(indicators.ema_periods)),
            series=BARS,
            shifted={"_is_old": ShiftSpec(indicators.is_old.offset, "_is_closed")},
            resume=True,
        )
        with cached(bars_df):
            provisional_df = add_provisional_indicators(
                _versions(batch_df, state_df, length), bars_df, indicators
            )
            with cached(provisional_df):
                fan_out(sinks)(provisional_df, write_id)
            # EMAs are final only for closed bars; those of open bars are recomputed.
            final_emas = {
                name: when(col("_is_closed"), col(name)) for name in ema_columns
            }
            new_state_df = bars_df.filter("_is_old IS NOT TRUE").select(
                *BAR_SUMS_SCHEMA.names, *alias_columns(final_emas)
            )
            state_table.upsert(new_state_df, write_id)

    on_time_df = read_delivered_trades(trades).filter(is_on_time(delay))
    return Job(trades.run("provisional", on_time_df, "append", process_batch))


def _versions(batch_df: DataFrame, state_df: DataFrame, length: timedelta) -> DataFrame:
    """Compute running bar aggregates as of each trade. Sums from earlier batches sort first."""
    trades_df = batch_df.withColumn(
        "_bar", window("timestamp", format_interval(length))
    ).selectExpr(
        "symbol",
        *_ARRIVAL_ORDER_COLUMNS,
        "_bar.start AS window_start",
        "_bar.end AS window_end",
        "price AS price_sum",
        "nvl2(price, 1L, 0L) AS prices",
        "quantity AS volume",
        "1L AS trades",
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy(*_ARRIVAL_ORDER_COLUMNS)
    running_window = bar_window.rowsBetween(Window.unboundedPreceding, 0)
    running_df = (
        trades_df.unionByName(
            state_df.select(*BAR_SUMS_SCHEMA.names), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg.over(running_window)
                for name, agg in merge_bar_sums_exprs().items()
            }
        )
        .dropna(subset="appended_at")
    )
    return (
        add_mean_price(running_df)
        .withColumnRenamed("trades", "version")
        .select(*_BAR_VERSION_SCHEMA.names)
    )
