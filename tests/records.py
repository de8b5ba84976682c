"""Test record builders. All symbols, prices and malformed payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.clock import FOUR_HOURS, epoch_ms, utc
from tickloom.sources.archive import ARCHIVE_SCHEMAS

NOON = utc(2024, 4, 2, 12)
# Sentinel value that omits a field from the serialized JSON.
ABSENT = object()

_ID_COLUMNS = ("log_offset", "frame_id", "point_id", "record_id", "page_id")


def build_archive_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an archive table in Arrow. IDs increment from 0 and missing fields are null."""
    rows = [
        {**dict.fromkeys(_ID_COLUMNS, index), **row}
        for index, row in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(ARCHIVE_SCHEMAS[table_name]))


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Return the result of `build_archive_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        build_archive_table(table_name, records), ARCHIVE_SCHEMAS[table_name]
    )


def write_archive(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every archive table to Parquet, leaving unspecified tables empty."""
    for name in ARCHIVE_SCHEMAS:
        pq.write_table(
            build_archive_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def as_json(fields: Mapping) -> str:
    """Serialize `fields` to a JSON object, omitting those set to `ABSENT`."""
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def trade(symbol: str | None = "aaa", time: datetime | None = NOON, **fields) -> dict:
    """Build a `trades` row."""
    defaults = {"price": 10.0, "quantity": 1.0, "trade_id": 1, "is_buyer_maker": False}
    timestamps = {"timestamp": time and epoch_ms(time), "received_at": time or NOON}
    return {"symbol": symbol, **defaults, **timestamps, **fields}


def make_trade_message(
    symbol: str | None = "aaa",
    time: datetime = NOON,
    late: timedelta = timedelta(0),
    **fields,
) -> dict:
    """Build a `trade_messages` row containing a JSON-encoded trade."""
    value = as_json(trade(symbol, time, **fields, received_at=ABSENT)).encode()
    return make_raw_message(
        value, time + late, key=None if symbol is None else symbol.encode()
    )


def make_raw_message(
    value: bytes | None, time: datetime = NOON, key: bytes | None = b"aaa"
) -> dict:
    """Build a `trade_messages` row with an arbitrary value."""
    return {
        "log_partition": len(key or b"") % 2,
        "key": key,
        "value": value,
        "appended_at": time,
    }


def event(time: datetime = NOON, **keys) -> str:
    """Build the JSON payload of a trade frame."""
    defaults = {
        "e": "trade",
        "E": "x",
        "s": "AAA",
        "p": "10.5",
        "q": "2",
        "t": 7,
        "m": True,
        "M": 0,
    }
    return as_json({**defaults, "T": epoch_ms(time), **keys})


def frame(payload: str | None, time: datetime = NOON) -> dict:
    """Build a `feed_frames` row."""
    return {"connection_id": time.day, "received_at": time, "payload": payload}


def make_price_point(
    symbol: str | None, time: datetime | None, price: float | None, **fields
) -> dict:
    """Build a `price_points` row."""
    defaults = {"volume": 1.0, "received_at": time or utc(2024, 1, 1)}
    return {"symbol": symbol, "timestamp": time, "price": price, **defaults, **fields}


def candle(symbol: str, start: datetime, price: float = 10.0, **fields) -> dict:
    """Build a `candles` row. The candle is closed unless overridden by `fields`."""
    return {
        "symbol": symbol,
        "open_time": epoch_ms(start),
        "open": price,
        "high": price * 1.5,
        "low": price / 2,
        "close": price,
        "volume": 8.0,
        "close_time": epoch_ms(start + FOUR_HOURS) - 1,
        "quote_asset_volume": 8 * price,
        "number_of_trades": 3,
        "taker_buy_base_asset_volume": 2.0,
        "taker_buy_quote_asset_volume": 2 * price,
        "interval": "4h",
        "fetched_at": start + FOUR_HOURS,
        **fields,
    }


def make_page_candle(start: datetime, price: float = 10.0) -> list:
    """Build a `candle` in the array format used by API response pages."""
    numeric_values = list(candle("", start, price).values())[1:12]
    return [
        *(
            str(value) if isinstance(value, float) else value
            for value in numeric_values
        ),
        "0",
    ]


def page(
    body: list | dict | str | None, symbol: str = "AAA", fetched_at: datetime = NOON
) -> dict:
    """Build a `candle_pages` row."""
    text = json.dumps(body) if isinstance(body, list | dict) else body
    request = {"symbol": symbol, "start_time": 5, "end_time": epoch_ms(fetched_at)}
    return {**request, "fetched_at": fetched_at, "http_status": 200, "body": text}
