"""Streaming bar aggregation over the trade topic, in update or append mode."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tickloom.functions.clock import MINUTE, format_interval, utc_date
from tickloom.operators.bars import BAR_KEY, aggregate_bars, build_trade_bars
from tickloom.schemas import BAR_SCHEMA
from tickloom.sources.logs import WriteId, Sink
from tickloom.sources.messages import ALLOWED_DELAY, decode_trades
from tickloom.sources.revised import MergeOnReadTable
from tickloom.streaming.runtime import Job, StreamSettings, fan_out
from tickloom.streaming.trades import late_trades, read_on_time_trades

_CLOSED_BARS_QUERY_NAME = "closed-bars"


class BarTable(MergeOnReadTable):
    """The latest version of each bar, partitioned by date. Use `deliver` as the sink."""

    def __init__(self, spark: SparkSession, path: str, settle_every: int = 30):
        super().__init__(
            spark, path, BAR_KEY, utc_date(col("window_start")), settle_every
        )
        self.create(BAR_SCHEMA)

    def deliver(self, bars_df: DataFrame, write_id: WriteId) -> None:
        """Upsert a batch of bars."""
        self.upsert(bars_df, write_id)


def start_bar_updates(
    trades: StreamSettings,
    sinks: Sequence[Sink],
    length: timedelta = MINUTE,
    slide: timedelta | None = None,
) -> Job:
    """Start a job that writes new and updated bars to all `sinks` after each micro-batch.

    There is no watermark, so late trades are never dropped and the state holds three values per bar
    indefinitely. Run this stream in a session configured with `STREAMING_SETTINGS`.
    """
    bars_df = build_trade_bars(decode_trades(trades.read()), length, slide)
    return Job(trades.run("revised-bars", bars_df, "update", fan_out(sinks)))


def start_closed_bars(
    trades: StreamSettings,
    sinks: Sequence[Sink],
    length: timedelta = MINUTE,
    delay: timedelta = ALLOWED_DELAY,
    late: Sink | None = None,
) -> Job:
    """Start a job that writes each closed bar to all `sinks` once and evicts it from state.

    A bar closes when the stream is `delay` past its end. Trades that took longer than `delay` to
    reach the broker are excluded from all bars and routed to `late`.
    """

    def write_closed_bars(closed_df: DataFrame, write_id: WriteId) -> None:
        fan_out(sinks)(closed_df.drop("latest_trade"), write_id)

    on_time_df = read_on_time_trades(
        trades, delay, seen_until=_get_max_processed_timestamp(trades)
    )
    window = F.window("timestamp", format_interval(length))
    bars_df = aggregate_bars(
        on_time_df, window, latest_trade=F.max(unix_micros("timestamp"))
    )
    queries = [
        trades.run(_CLOSED_BARS_QUERY_NAME, bars_df, "append", write_closed_bars)
    ]
    if late:
        queries.append(
            trades.run("late-trades", late_trades(trades, delay), "append", late)
        )
    return Job(*queries)


def _get_max_processed_timestamp(trades: StreamSettings) -> int | None:
    """Return the maximum on-time trade timestamp from previous runs, in microseconds.

    The checkpoint stores only the minimum of the two watermarks. The latest trade's bar is still
    open, however, so its timestamp can be recovered from the state store.
    """
    state_df = trades.state_of(_CLOSED_BARS_QUERY_NAME)
    return None if state_df is None else state_df.agg(F.max("value.max")).first()[0]
