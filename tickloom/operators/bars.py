"""Bars: trades aggregated by symbol and time window.

Windows are aligned to midnight UTC, with an inclusive start and an exclusive end. Trades with a
null timestamp are excluded. Every aggregate uses map-side partial aggregation, so high-volume
symbols don't skew the shuffle.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from tickloom.functions.clock import (
    FOUR_HOURS,
    HOUR,
    MINUTE,
    from_epoch_ms,
    format_interval,
    to_millis,
)
from tickloom.functions.columns import alias_columns
from tickloom.operators.keys import get_latest_per_key
from tickloom.schemas import BAR_SCHEMA, CANDLE_SCHEMA, TIMESTAMP

BAR_KEY = ("symbol", "window_start")
_SLOTS_PER_BLOCK = 4096


def trade_time(trades: DataFrame) -> Column:
    """Return the trades' `timestamp` column, converted from epoch milliseconds if necessary."""
    timestamp = col("timestamp")
    return (
        timestamp
        if trades.schema["timestamp"].dataType == TIMESTAMP
        else from_epoch_ms(timestamp)
    )


def _aggregate_by_window(
    df: DataFrame, window: Column, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    start = col("window.start")
    end = col("window.end")
    return (
        df.groupBy("symbol", window, *by)
        .agg(*alias_columns(aggregates))
        .select(
            "symbol",
            start.alias("window_start"),
            end.alias("window_end"),
            *aggregates,
            *by,
        )
    )


def aggregate_bars(
    trades: DataFrame, window: Column, **extra_aggregates: Column
) -> DataFrame:
    """Compute the unweighted mean `price`, total `volume` and any `extra_aggregates` per window."""
    return _aggregate_by_window(
        trades, window, price=avg("price"), volume=F.sum("quantity"), **extra_aggregates
    )


def build_trade_bars(
    trades: DataFrame, duration: timedelta = MINUTE, slide: timedelta | None = None
) -> DataFrame:
    """Compute the unweighted mean `price` and total `volume` per window, in batch or streaming.

    If `slide` is set, windows start at that interval and may overlap.
    """
    slide = slide or duration
    window_args = (format_interval(duration), format_interval(slide))
    if slide == duration or trades.isStreaming:
        return aggregate_bars(trades, F.window(trade_time(trades), *window_args))

    # Pre-aggregate into short panes to avoid duplicating each trade across overlapping windows.
    pane_duration = timedelta(
        milliseconds=math.gcd(to_millis(duration), to_millis(slide))
    )
    sums_df = _aggregate_by_window(
        aggregate_bar_sums(trades, pane_duration),
        F.window("window_start", *window_args),
        **merge_bar_sums_exprs(),
    )
    return add_mean_price(sums_df).select(*BAR_SCHEMA.names)


def aggregate_bar_sums(
    trades: DataFrame, duration: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trades into `BAR_SUMS_SCHEMA` rows, also grouping by any columns in `by`."""
    return _aggregate_by_window(
        trades,
        F.window(trade_time(trades), format_interval(duration)),
        by,
        price_sum=F.sum("price"),
        prices=count("price"),
        volume=F.sum("quantity"),
        trades=count("*"),
    )


def merge_bar_sums_exprs() -> dict[str, Column]:
    """Return the aggregate expressions that merge rows from `aggregate_bar_sums`."""
    return {name: F.sum(name) for name in ("price_sum", "prices", "volume", "trades")}


def add_mean_price(sums_df: DataFrame) -> DataFrame:
    """Add the mean `price` to rows from `aggregate_bar_sums`."""
    return sums_df.withColumn("price", try_divide("price_sum", "prices"))


def build_trade_candles(
    trades: DataFrame, duration: timedelta = FOUR_HOURS
) -> DataFrame:
    """Build OHLCV candles in the exchange's schema from trades with a time, price and quantity."""
    price = col("price")
    quantity = col("quantity")
    sort_key = struct("timestamp", "trade_id", "price")

    def sum_taker_buys(amount: Column) -> Column:
        return F.sum(when(~col("is_buyer_maker"), amount).otherwise(0.0))

    candles = _aggregate_by_window(
        trades.filter(price.isNotNull() & quantity.isNotNull()),
        F.window(trade_time(trades), format_interval(duration)),
        open=F.min(sort_key)["price"],
        high=F.max(price),
        low=F.min(price),
        close=F.max(sort_key)["price"],
        volume=F.sum(quantity),
        quote_asset_volume=F.sum(price * quantity),
        number_of_trades=count("*").cast("int"),
        taker_buy_base_asset_volume=sum_taker_buys(quantity),
        taker_buy_quote_asset_volume=sum_taker_buys(price * quantity),
    )
    interval = f"{duration // MINUTE}m" if duration % HOUR else f"{duration // HOUR}h"
    return candles.withColumns(
        {
            "open_time": unix_millis("window_start"),
            "close_time": unix_millis("window_end") - 1,
            "interval": lit(interval),
        }
    ).select(*CANDLE_SCHEMA.names)


def fill_gaps(bars: DataFrame, duration: timedelta) -> DataFrame:
    """Add a bar, marked `is_filled`, for each empty window between two of a symbol's bars.

    Filled bars have zero volume and a forward-filled price, so row-based periods cover fixed time
    spans. Long gaps are split into blocks and repartitioned across tasks.
    """
    step_ms = to_millis(duration)
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")
    cumulative_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    start_ms = unix_millis("window_start")
    slot_ms = col("_slot")
    spans_df = bars.withColumns(
        {
            "_last_slot": coalesce(
                lead(start_ms).over(symbol_window) - step_ms, start_ms
            ),
            "_known_price": last("price", ignorenulls=True).over(cumulative_window),
        }
    )
    block_ms = _SLOTS_PER_BLOCK * step_ms
    last_slot_ms = col("_last_slot")
    extra_blocks_df = (
        spans_df.filter(last_slot_ms >= start_ms + block_ms)
        .withColumn(
            "_block",
            explode(sequence(start_ms + block_ms, last_slot_ms, lit(block_ms))),
        )
        .repartition(
            bars.sparkSession.sparkContext.defaultParallelism, "symbol", "_block"
        )
    )
    blocks_df = spans_df.withColumn("_block", start_ms).union(extra_blocks_df)

    is_filled = slot_ms > start_ms
    slots = sequence(
        "_block", least(col("_block") + block_ms - step_ms, last_slot_ms), lit(step_ms)
    )
    return blocks_df.withColumn("_slot", explode(slots)).select(
        "symbol",
        timestamp_millis(slot_ms).alias("window_start"),
        timestamp_millis(slot_ms + step_ms).alias("window_end"),
        when(is_filled, col("_known_price")).otherwise(col("price")).alias("price"),
        when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )


def merge_history_with_bars(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Merge candle prices and live bars into one series, labeled by `source`.

    A candle takes precedence over a bar with the same symbol and timestamp.
    """
    columns = ["symbol", "timestamp", "price", "volume"]
    live_df = bars.withColumnRenamed("window_start", "timestamp")
    combined_df = history.select(*columns, lit(True).alias("_is_candle")).unionByName(
        live_df.select(*columns, lit(False).alias("_is_candle"))
    )
    source = when(col("_is_candle"), "candle").otherwise("live").alias("source")
    return get_latest_per_key(
        combined_df, ["symbol", "timestamp"], ["_is_candle"]
    ).select(*columns, source)
