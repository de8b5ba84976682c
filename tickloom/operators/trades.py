"""Trade filtering and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from tickloom.functions.symbols import normalize_symbol, to_exchange_symbol
from tickloom.schemas import ARCHIVED_TRADE_SCHEMA

# Columns that should match across duplicates of a trade, in tie-breaking order.
_TRADE_VALUE_COLUMNS = ("timestamp", "price", "quantity", "is_buyer_maker")


def get_tracked_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct, normalized, non-empty symbols of a manually maintained watchlist."""
    symbols = watchlist.select(normalize_symbol(col("symbol")).alias("symbol"))
    return symbols.filter(col("symbol") != "").distinct()


def filter_tracked_symbols(
    df: DataFrame, tracked_symbols: DataFrame | None
) -> DataFrame:
    """Keep rows whose symbol has an exact match in `tracked_symbols`, or all rows if it is None."""
    if tracked_symbols is None:
        return df
    return df.join(tracked_symbols, "symbol", "left_semi").select(*df.columns)


def filter_trades_by_watchlist(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter trades to watchlist symbols, ignoring case and surrounding spaces.

    The result includes both the normalized `symbol` and the exchange-format `request_symbol`.
    """
    symbol = col("symbol")
    normalized_trades = trades.withColumn("symbol", normalize_symbol(symbol))
    other_columns = [name for name in trades.columns if name != "symbol"]
    return filter_tracked_symbols(
        normalized_trades, get_tracked_symbols(watchlist)
    ).select(symbol, to_exchange_symbol(symbol).alias("request_symbol"), *other_columns)


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate trades by symbol and trade ID, keeping the earliest received record.

    Adds a `deliveries` count and a `conflicting` flag for duplicates whose values differ. Rows with
    a null in either key column can't be matched and are all retained.
    """
    has_key = col("symbol").isNotNull() & col("trade_id").isNotNull()
    nulls_last_keys = [
        key
        for name in _TRADE_VALUE_COLUMNS
        for key in (isnull(name).alias(f"_no_{name}"), name)
    ]
    values = struct(*_TRADE_VALUE_COLUMNS)
    deduplicated_trades = (
        trades.filter(has_key)
        .groupBy("trade_id", "symbol")
        .agg(
            F.min(struct("received_at", *nulls_last_keys)).alias("_first"),
            count("*").alias("deliveries"),
            (F.min(values) < F.max(values)).alias("conflicting"),
        )
        .select("*", "_first.*")
        .select(*ARCHIVED_TRADE_SCHEMA.names, "deliveries", "conflicting")
    )
    null_key_trades = trades.filter(~has_key).select(
        *ARCHIVED_TRADE_SCHEMA.names,
        lit(1).alias("deliveries"),
        lit(False).alias("conflicting"),
    )
    return deduplicated_trades.unionByName(null_key_trades)
