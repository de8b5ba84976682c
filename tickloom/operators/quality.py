"""Data quality checks on the feed, topics and candle history, ahead of downstream processing."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    struct,
    try_add,
    try_divide,
    unix_micros,
    unix_millis,
    when,
    window,
)

from tickloom.functions.clock import from_epoch_ms, format_interval, micros, utc_date
from tickloom.operators.bars import BAR_KEY, aggregate_bars
from tickloom.operators.candles import CANDLE_MS, get_closed_candles
from tickloom.operators.keys import join_null_safe
from tickloom.operators.series import Running, SeriesSpec
from tickloom.schemas import STORED_CANDLE_SCHEMA
from tickloom.session import materialize


def count_frames_by_kind(classified_frames: DataFrame) -> DataFrame:
    """Count frames per connection and kind, with the first and last receive times."""
    return classified_frames.groupBy("connection_id", "kind").agg(
        count("*").alias("frames"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def count_rejections_by_field(rejected_frames: DataFrame) -> DataFrame:
    """Count rejected trade frames per UTC day and invalid field, with the first frame ID."""
    received_date = utc_date(col("received_at")).alias("received_date")
    return rejected_frames.groupBy(received_date, "bad_field").agg(
        count("*").alias("frames"), F.min("frame_id").alias("first_frame_id")
    )


def audit_partitions(decoded_messages: DataFrame) -> DataFrame:
    """Report load and malformed, mis-keyed and out-of-order messages per trade topic partition.

    A message is out of order if an earlier one with the same partition and symbol has a later
    trade time.
    """
    symbol = col("symbol")
    event_time = col("timestamp")
    metadata_df = materialize(
        decoded_messages.select(
            "log_partition",
            "log_offset",
            symbol,
            event_time,
            coalesce(octet_length("value"), lit(0)).alias("_bytes"),
            (symbol.isNotNull() & ~col("key").eqNullSafe(symbol.cast("binary"))).alias(
                "_wrong"
            ),
        ),
        "topic-facts",
    )
    segments = SeriesSpec(("log_partition", "symbol"), ("log_offset",)).segments(
        metadata_df
    )
    running_max_df = segments.running(
        metadata_df, {"_latest": Running.greatest(event_time)}
    )
    return running_max_df.groupBy("log_partition").agg(
        count("*").alias("messages"),
        F.sum("_bytes").alias("value_bytes"),
        count_if(event_time.isNull()).alias("untimed"),
        count_if("_wrong").alias("wrong_keys"),
        count_if(symbol.isNotNull() & (col("_latest") > event_time)).alias(
            "out_of_order"
        ),
    )


def audit_pages(page_elements: DataFrame) -> DataFrame:
    """Report each backfill page's outcome, accepted and skipped counts, and next start time."""
    is_candle = col("is_candle")
    last_open_time = max_by("open_time", when(is_candle, col("position")))
    next_start = coalesce(try_add(last_open_time, lit(1)), "start_time")
    return (
        page_elements.groupBy(
            "page_id", "symbol", "outcome", "error_code", "start_time"
        )
        .agg(
            count_if(is_candle).alias("accepted"),
            (count("position") - count_if(is_candle)).alias("skipped"),
            when(col("outcome") != "end", next_start).alias("next_start"),
        )
        .drop("start_time")
    )


def find_rule_violations(candles: DataFrame) -> DataFrame:
    """Return one row per stored candle and violated rule. Null comparisons are not violations."""
    volume = col("volume")
    quote_volume = col("quote_asset_volume")
    taker_volume = col("taker_buy_base_asset_volume")
    taker_quote_volume = col("taker_buy_quote_asset_volume")
    min_amount = least(
        "number_of_trades", volume, quote_volume, taker_volume, taker_quote_volume
    )
    duration_ms = col("close_time").cast("decimal(20, 0)") - col("open_time") + 1
    rules = {
        "missing_value": reduce(or_, map(isnull, STORED_CANDLE_SCHEMA.names)),
        "not_positive": least("open", "high", "low", "close") <= 0,
        "price_order": (col("high") < greatest("open", "close", "low"))
        | (col("low") > least("open", "close")),
        "negative_amount": min_amount < 0,
        "taker_excess": (taker_volume > volume) | (taker_quote_volume > quote_volume),
        "off_grid": col("open_time") % CANDLE_MS != 0,
        "wrong_length": duration_ms != CANDLE_MS,
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        candles.filter(reduce(or_, rules.values()))
        .select("record_id", explode(violations).alias("rule"), "symbol", "open_time")
        .dropna(subset="rule")
    )


def reconcile_bars_with_candles(
    bars: DataFrame, candles: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile bars of captured trades with the exchange's closed candles for the same time range.

    `status` reports which side is missing, or whether the bar's mean price is within the candle's
    range. `volume_share` is the fraction of the candle's volume that was captured.
    """
    bars = materialize(bars, "bars")
    start_ms = unix_millis("window_start")
    min_start_ms, max_start_ms = bars.agg(F.min(start_ms), F.max(start_ms)).first()
    candles_in_range = candles.filter(
        col("open_time").between(min_start_ms, max_start_ms)
    )
    closed_candles = get_closed_candles(
        candles_in_range, "high", "low", "close", "volume"
    ).select(
        "symbol",
        from_epoch_ms(col("open_time")).alias("window_start"),
        struct("high", "low", "close", "volume").alias("candle"),
    )
    price, candle = col("price"), col("candle")
    distance_outside_range = greatest(candle["low"] - price, price - candle["high"])
    status = (
        when(candle.isNull(), "no_candle")
        .when(col("window_end").isNull(), "no_trades")
        .when(
            price.isNull() | candle["low"].isNull() | candle["high"].isNull(), "unknown"
        )
        .when(distance_outside_range > F.abs(price) * tolerance, "outside")
        .otherwise("inside")
    )
    return bars.join(closed_candles, ["symbol", "window_start"], "full").select(
        "symbol",
        "window_start",
        status.alias("status"),
        price.alias("bar_price"),
        candle["close"].alias("candle_close"),
        try_divide("volume", candle["volume"]).alias("volume_share"),
    )


def audit_late_trades(
    late_trades: DataFrame,
    on_time_trades: DataFrame,
    published_bars: DataFrame,
    bar_duration: timedelta,
    watermark_delay: timedelta,
) -> DataFrame:
    """Compare published values with those recomputed from all trades, for bars with late trades.

    An unpublished bar is `missed` once an on-time trade is at least `watermark_delay` past its end.
    """
    columns = ["symbol", "timestamp", "price", "quantity"]
    trades = late_trades.select(*columns, lit(True).alias("is_late"))
    trades = trades.union(on_time_trades.select(*columns, lit(False)))
    latest_on_time = F.max(when(~col("is_late"), col("timestamp")))
    bar_window = window("timestamp", format_interval(bar_duration))
    full_bars = aggregate_bars(
        trades, bar_window, late_trades=count_if("is_late"), latest=latest_on_time
    )
    full_bars = materialize(full_bars, "full-bars")
    (max_event_time_us,) = full_bars.agg(unix_micros(F.max("latest"))).first()

    published_values = published_bars.select(
        *BAR_KEY, struct("price", "volume").alias("sent")
    )
    is_closed = unix_micros("window_end") + micros(watermark_delay) <= lit(
        max_event_time_us
    ).cast("long")
    status = when(col("sent").isNotNull(), "published").when(is_closed, "missed")
    return join_null_safe(
        full_bars.filter("late_trades > 0"), published_values, BAR_KEY, "left"
    ).select(
        *BAR_KEY,
        status.otherwise("open").alias("status"),
        "late_trades",
        col("sent.price").alias("published_price"),
        col("sent.volume").alias("published_volume"),
        col("price").alias("full_price"),
        col("volume").alias("full_volume"),
    )
