"""Schemas of the records that the library reads and publishes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Timestamps of type LONG are Unix epoch milliseconds.
TRADE_SCHEMA = build_schema(
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    timestamp=LONG,
    trade_id=LONG,
    is_buyer_maker=BOOLEAN,
)
ARCHIVED_TRADE_SCHEMA = build_schema(TRADE_SCHEMA, received_at=TIMESTAMP)
TIMESTAMPED_TRADE_SCHEMA = build_schema(
    symbol=STRING,
    trade_id=LONG,
    timestamp=TIMESTAMP,
    price=DOUBLE,
    quantity=DOUBLE,
    is_buyer_maker=BOOLEAN,
)

# Numeric candle fields, in the order the exchange returns them in a page.
CANDLE_VALUES_SCHEMA = build_schema(
    open_time=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    close_time=LONG,
    quote_asset_volume=DOUBLE,
    number_of_trades=INT,
    taker_buy_base_asset_volume=DOUBLE,
    taker_buy_quote_asset_volume=DOUBLE,
)
CANDLE_SCHEMA = build_schema(
    build_schema(symbol=STRING), CANDLE_VALUES_SCHEMA, interval=STRING
)
STORED_CANDLE_SCHEMA = build_schema(
    build_schema(record_id=LONG), CANDLE_SCHEMA, fetched_at=TIMESTAMP
)
CANDLE_PAGE_SCHEMA = build_schema(
    page_id=LONG,
    symbol=STRING,
    start_time=LONG,
    end_time=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

FEED_FRAME_SCHEMA = build_schema(
    frame_id=LONG, connection_id=LONG, received_at=TIMESTAMP, payload=STRING
)

MESSAGE_SCHEMA = build_schema(key=BINARY, value=BINARY, appended_at=TIMESTAMP)
ARCHIVED_MESSAGE_SCHEMA = build_schema(
    build_schema(log_offset=LONG, log_partition=INT), MESSAGE_SCHEMA
)

BAR_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    price=DOUBLE,
    volume=DOUBLE,
)
# Partial aggregates of a bar, which can be merged by summing.
BAR_SUMS_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    price_sum=DOUBLE,
    prices=LONG,
    volume=DOUBLE,
    trades=LONG,
)
PRICE_POINT_SCHEMA = build_schema(
    point_id=LONG,
    symbol=STRING,
    timestamp=TIMESTAMP,
    price=DOUBLE,
    volume=DOUBLE,
    received_at=TIMESTAMP,
)
FORECAST_SCHEMA = build_schema(
    symbol=STRING,
    timestamp=TIMESTAMP,
    forecast_for=TIMESTAMP,
    price=DOUBLE,
    is_scored=BOOLEAN,
    predicted_pct_change=DOUBLE,
    predicted_price=DOUBLE,
)
WATCHLIST_ENTRY_SCHEMA = build_schema(symbol=STRING, added_at=TIMESTAMP)
