"""Queries that aggregate archived trades into bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import FOUR_HOURS, HOUR, MINUTE
from tickloom.jobs.bar_loads import IncrementalBarStore
from tickloom.operators.bars import (
    merge_history_with_bars,
    fill_gaps,
    build_trade_bars,
    build_trade_candles,
)
from tickloom.operators.candles import get_closing_prices
from tickloom.plans.inputs import read_stored_candles
from tickloom.session import new_work_dir
from tickloom.sources.archive import read_archive
from tickloom.sources.messages import decode_trades


def bars_1m(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the mean price and total volume per symbol for each minute with trades.

    Includes all trades with a timestamp, even late arrivals and duplicates. The mean is not
    volume-weighted.
    """
    return build_trade_bars(read_archive(spark, archive, "trades"), MINUTE)


def bars_4h(spark: SparkSession, archive: str) -> DataFrame:
    """Build bars as in `bars_1m`, using the four-hour windows of exchange candles and forecasts."""
    return build_trade_bars(read_archive(spark, archive, "trades"), FOUR_HOURS)


def bars_sliding(spark: SparkSession, archive: str) -> DataFrame:
    """Build four-hour bars with a one-hour slide, to track a period before its own bar closes.

    Each trade falls into four windows. Bars starting on a four-hour boundary match `bars_4h`.
    """
    return build_trade_bars(
        read_archive(spark, archive, "trades"), FOUR_HOURS, slide=HOUR
    )


def bars_ohlcv(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate trades into four-hour OHLCV candles with the exchange's candle schema.

    These can substitute for missing exchange candles. Trades with a null timestamp, price or
    quantity are excluded. For the open and close, timestamp ties are broken by trade ID, then price.
    """
    return build_trade_candles(read_archive(spark, archive, "trades"))


def bars_gap_filled(spark: SparkSession, archive: str) -> DataFrame:
    """Build gap-filled four-hour bars, so that row offsets correspond to fixed time intervals.

    Gaps are filled between each symbol's first and last bar. Inserted bars have `is_filled` set,
    zero volume and a forward-filled price.
    """
    return fill_gaps(bars_4h(spark, archive), FOUR_HOURS)


def bars_late_trade_merge(
    spark: SparkSession, archive: str, output: str = ""
) -> DataFrame:
    """Build a table of one-minute bars incrementally, with one load per trade arrival week.

    Late trades are merged into existing bars without rereading earlier loads, so final prices and
    volumes match `bars_1m`. Weeks fully loaded into `output` are skipped; the latest week may still
    receive new trades.
    """
    bar_store = IncrementalBarStore(spark, output or new_work_dir(spark, "loaded-bars"))
    bar_store.apply_weekly(read_archive(spark, archive, "trades"))
    return bar_store.read()


def history_live_series(spark: SparkSession, archive: str) -> DataFrame:
    """Merge historical candles and live trade bars into one four-hour series per symbol.

    Closed candles take precedence where both exist, since the exchange has complete trade data.
    `source` identifies each row's origin.
    """
    trades = decode_trades(read_archive(spark, archive, "trade_messages"))
    history = get_closing_prices(read_stored_candles(spark, archive))
    return merge_history_with_bars(history, build_trade_bars(trades, FOUR_HOURS))
