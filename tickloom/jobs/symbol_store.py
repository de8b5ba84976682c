"""Trade storage bucketed by symbol for efficient single-symbol reads."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32

from tickloom.sources.tables import Table

_NUM_BUCKETS = 32


class SymbolStore:
    """Trades bucketed by a hash of the symbol and sorted by symbol and timestamp.

    Reading a symbol lists one bucket directory and uses Parquet statistics to skip other symbols.
    High-volume symbols span consecutive files, while low-volume ones share a file. Partitioning by
    symbol would create small files for the long tail and conflate null and empty symbols.
    """

    def __init__(self, spark: SparkSession, path: str):
        bucket = crc32("symbol") % _NUM_BUCKETS
        self.table = Table(spark, path, bucket, sorted_by=("symbol", "timestamp"))

    def replace(self, trades: DataFrame) -> None:
        """Overwrite the store with `trades`, preserving all columns."""
        self.table.replace(trades)

    def read_symbol(self, symbol: str | None) -> DataFrame:
        """Read one symbol's trades, scanning only its bucket."""
        if symbol is None:
            return self.table.read([Table.UNKNOWN])
        bucket = zlib.crc32(symbol.encode()) % _NUM_BUCKETS
        return self.table.read([str(bucket)]).filter(col("symbol") == symbol)

    def inventory(self) -> DataFrame:
        """Return the trade count, volume, and first and last timestamp for each symbol."""
        by_symbol = self.table.read().groupBy("symbol")
        return by_symbol.agg(
            count("*").alias("trades"),
            F.sum("quantity").alias("volume"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
