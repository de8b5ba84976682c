"""Decoding of trade topic messages, which come from external producers and may be malformed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from tickloom.functions.clock import MINUTE, from_epoch_ms, micros
from tickloom.functions.strict_json import with_parsed_json
from tickloom.schemas import TRADE_SCHEMA

ALLOWED_DELAY = 10 * MINUTE


def decode_trades(messages_df: DataFrame) -> DataFrame:
    """Add `message_key` and the six trade fields, converting `timestamp` from epoch milliseconds.

    No messages are dropped. Missing or mistyped fields are null, and all six are null if the value
    is not a single UTF-8 JSON object. Supports batch and streaming DataFrames.
    """
    key_expr = "make_valid_utf8(string(key)) AS message_key"
    return (
        with_parsed_json(
            messages_df, "_trade", "try_validate_utf8(string(value))", TRADE_SCHEMA
        )
        .selectExpr("* EXCEPT (_trade)", key_expr, "_trade.*")
        .withColumn("timestamp", from_epoch_ms(col("timestamp")))
    )


def is_on_time(max_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether a decoded trade reached the broker within `max_delay`; null without a timestamp.

    Unlike a watermark, this depends only on the message and not on micro-batch boundaries.
    """
    return unix_micros("appended_at") - micros(max_delay) <= unix_micros("timestamp")
