"""Readers for archived exchange data: a directory with one Parquet table per record type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources.tables import Table

ARCHIVE_SCHEMAS = {
    "trades": schemas.ARCHIVED_TRADE_SCHEMA,
    "trade_messages": schemas.ARCHIVED_MESSAGE_SCHEMA,
    "feed_frames": schemas.FEED_FRAME_SCHEMA,
    "price_points": schemas.PRICE_POINT_SCHEMA,
    "candles": schemas.STORED_CANDLE_SCHEMA,
    "candle_pages": schemas.CANDLE_PAGE_SCHEMA,
    "watchlist": schemas.WATCHLIST_ENTRY_SCHEMA,
}


def read_archive(spark: SparkSession, archive_dir: str, table_name: str) -> DataFrame:
    """Read `<archive_dir>/<table_name>.parquet` with its declared schema."""
    return read_records(
        spark, f"{archive_dir}/{table_name}.parquet", ARCHIVE_SCHEMAS[table_name]
    )


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, a Parquet directory, or a `Table` maintained by one of the jobs."""
    table = Table(spark, path)
    if table.version:
        return table.read().select(*schema.names)
    return spark.read.schema(schema).parquet(path)
