"""Operators for the candle history, where overlapping backfills leave many versions of a candle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros

from tickloom.functions.clock import FOUR_HOURS, from_epoch_ms, to_millis
from tickloom.operators.indicators import Indicators, ShiftSpec, add_indicators
from tickloom.operators.keys import get_latest_per_key
from tickloom.operators.series import SeriesSpec

CANDLE_MS = to_millis(FOUR_HOURS)
CANDLE_KEY = ("symbol", "open_time")
CANDLE_VERSION = ("fetched_at", "record_id")
PAGE_VERSION = ("fetched_at", "page_id", "position")


def is_closed() -> Column:
    """Return whether a candle had closed by the time it was fetched. Never null."""
    closed = col("close_time").cast("decimal(19, 0)") * 1000 < unix_micros("fetched_at")
    return coalesce(closed, lit(False))


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Return the latest fetched version of each candle, with a `versions` count and `is_closed`."""
    latest_df = get_latest_per_key(
        candles, CANDLE_KEY, CANDLE_VERSION, versions=count("*")
    )
    return latest_df.withColumn("is_closed", is_closed())


def get_closed_candles(candles: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of each candle whose latest version is closed."""
    projected_df = candles.select(*CANDLE_KEY, *CANDLE_VERSION, "close_time", *columns)
    return (
        get_latest_candles(projected_df)
        .filter("is_closed")
        .select(*CANDLE_KEY, *columns)
    )


def get_closing_prices(candles: DataFrame) -> DataFrame:
    """Return closed candles as a series of `symbol`, `timestamp`, closing `price` and `volume`."""
    return get_closed_candles(candles, "close", "volume").select(
        "symbol",
        from_epoch_ms(col("open_time")).alias("timestamp"),
        col("close").alias("price"),
        "volume",
    )


def compute_candle_indicators(
    candles: DataFrame, indicators: Indicators, **shifted: ShiftSpec
) -> DataFrame:
    """Add the `indicators` and any `shifted` columns to the output of `get_closing_prices`.

    Unless a symbol has too many rows for one task, deduplication and series ordering share a
    single shuffle.
    """
    sizing = SeriesSpec().measure(candles)
    if not sizing.needs_cuts:
        candles = candles.repartition(sizing.tasks, "symbol")
    series = SeriesSpec(bounded=not sizing.needs_cuts)
    return add_indicators(
        get_closing_prices(candles), indicators, series=series, shifted=shifted
    )


def deduplicate_page_candles(page_candles: DataFrame) -> DataFrame:
    """Keep the latest fetched candle per key across overlapping pages, with its `PAGE_VERSION`."""
    return get_latest_per_key(page_candles, CANDLE_KEY, PAGE_VERSION)
