"""Streaming reads, watermarking and deduplication for the trade topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    timestamp_micros,
    when,
)

from tickloom.functions.clock import MILLISECOND, format_interval, utc
from tickloom.schemas import (
    INT,
    LONG,
    TIMESTAMPED_TRADE_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from tickloom.sources.logs import OFFSET, Sink
from tickloom.sources.messages import ALLOWED_DELAY, decode_trades, is_on_time
from tickloom.streaming.runtime import Job, StreamSettings

DELIVERED_TRADE_SCHEMA = build_schema(
    TIMESTAMPED_TRADE_SCHEMA, appended_at=TIMESTAMP, log_partition=INT, log_offset=LONG
)

_MAX_TIMESTAMP = utc(9999, 1, 1)


def read_on_time_trades(
    settings: StreamSettings,
    delay: timedelta,
    identified: bool = False,
    seen_until: int | None = None,
) -> DataFrame:
    """Read trades that reached the broker within `delay`, with a watermark that never drops them.

    A single future-dated trade would advance a plain event-time watermark past all later trades.
    To prevent this, a second watermark tracks broker append time, and Spark uses the minimum.

    Args:
        identified: Drop trades with a null symbol or trade ID, and keep the watermark strictly
            before any upcoming trade, as required by operators that keep per-trade state.
        seen_until: The maximum trade timestamp from previous runs, in microseconds.
    """
    messages = settings.read()
    is_valid = is_on_time(delay)
    watermark_delay = delay
    if identified:
        is_valid &= col("symbol").isNotNull() & col("trade_id").isNotNull()
        watermark_delay += MILLISECOND
    on_time_trades = _filter_with_watermark(
        decode_trades(messages), is_valid, watermark_delay, seen_until
    )

    broker_time = col("appended_at")
    if settings.ends_at:
        broker_time = when(broker_time < settings.ends_at, broker_time).otherwise(
            _MAX_TIMESTAMP
        )
    # The filter drops every row, so this branch only contributes its watermark.
    broker_watermark = (
        messages.select("appended_at", broker_time.alias("timestamp"))
        .withWatermark("timestamp", format_interval(watermark_delay))
        .filter("timestamp < appended_at")
        .select("timestamp")
    )
    return on_time_trades.select(*TIMESTAMPED_TRADE_SCHEMA.names).unionByName(
        broker_watermark, allowMissingColumns=True
    )


def _filter_with_watermark(
    trades: DataFrame,
    is_valid: Column,
    watermark_delay: timedelta,
    seen_until: int | None,
) -> DataFrame:
    """Filter to valid trades and apply a watermark based on their event times and `seen_until`."""
    if seen_until is None:
        return trades.filter(is_valid).withWatermark(
            "timestamp", format_interval(watermark_delay)
        )
    # Seed the watermark with one sentinel row per message at `seen_until`. The filter that removes
    # them references the event-time column so the optimizer cannot push it below the watermark.
    sentinel_time = col("_reminder")
    timestamp_overrides = array(lit(None), timestamp_micros(lit(seen_until)))
    return (
        trades.withColumn("_reminder", explode(timestamp_overrides))
        .filter(is_valid | sentinel_time.isNotNull())
        .withColumn("timestamp", coalesce(sentinel_time, "timestamp"))
        .withWatermark("timestamp", format_interval(watermark_delay))
        .filter(~col("timestamp").eqNullSafe(sentinel_time))
    )


def read_delivered_trades(settings: StreamSettings) -> DataFrame:
    """Read all messages as `DELIVERED_TRADE_SCHEMA`, preserving recorded partitions and offsets."""
    trades = decode_trades(settings.read())
    position_defaults = {"log_partition": lit(0), "log_offset": col(OFFSET)}
    missing_columns = {
        name: value
        for name, value in position_defaults.items()
        if name not in trades.columns
    }
    return trades.withColumns(missing_columns).select(*DELIVERED_TRADE_SCHEMA.names)


def late_trades(settings: StreamSettings, delay: timedelta) -> DataFrame:
    """Return the trades that took longer than `delay` to reach the broker."""
    return read_delivered_trades(settings).filter(~is_on_time(delay))


def start_trade_dedup(
    settings: StreamSettings, sink: Sink, delay: timedelta = ALLOWED_DELAY
) -> Job:
    """Start deduplicating on-time trades, evicting state once no duplicate can arrive on time."""
    on_time_trades = read_on_time_trades(settings, delay, identified=True)
    deduplicated_trades = on_time_trades.dropDuplicates(
        ["symbol", "trade_id", "timestamp"]
    )
    return Job(settings.run("trade-dedup", deduplicated_trades, "append", sink))
