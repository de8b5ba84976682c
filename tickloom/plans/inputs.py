"""Shared readers for the archive tables used by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.trades import get_tracked_symbols
from tickloom.sources.archive import read_archive

Periods = tuple[int, ...]


def price_points(spark: SparkSession, archive: str, *extra_columns: str) -> DataFrame:
    """Read sampled prices: `point_id`, `symbol`, `timestamp`, `price` and any `extra_columns`."""
    points = read_archive(spark, archive, "price_points")
    return points.select("point_id", "symbol", "timestamp", "price", *extra_columns)


def read_stored_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Read the candle history, including every version fetched by a backfill."""
    return read_archive(spark, archive, "candles")


def read_tracked_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """Read the watchlist and return its normalized symbols."""
    return get_tracked_symbols(read_archive(spark, archive, "watchlist"))
