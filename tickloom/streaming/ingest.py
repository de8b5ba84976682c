"""Ingestion jobs that parse raw exchange data into typed messages and then into clean records."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tickloom.jobs.backfill import backfill_candles, parse_candle_messages
from tickloom.operators.candles import CANDLE_KEY, CANDLE_VERSION
from tickloom.operators.keys import get_latest_per_key
from tickloom.operators.trades import filter_tracked_symbols
from tickloom.schemas import CANDLE_SCHEMA, STORED_CANDLE_SCHEMA, TRADE_SCHEMA
from tickloom.sources.feed import (
    REJECTED_FRAME_SCHEMA,
    get_accepted_trades,
    classify_frames,
    get_rejected_frames,
)
from tickloom.sources.logs import WriteId, Log
from tickloom.sources.pages import REJECTED_PAGE_PART_SCHEMA
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic, decode, encode
from tickloom.streaming.runtime import Job, StreamSettings


def start_feed(
    frames: StreamSettings,
    topic: Topic,
    quarantine: Log,
    tracked_df: DataFrame | None = None,
) -> Job:
    """Start a job that publishes accepted frames as typed trades and quarantines rejected ones.

    When replaying a finished recording, a folder topic uses each frame's `received_at` as the
    trade's `appended_at`.
    """
    extra_columns = {"appended_at": col("received_at")} if frames.ends_at else {}

    def route_frames(batch_df: DataFrame, write_id: WriteId) -> None:
        trades_df = filter_tracked_symbols(
            get_accepted_trades(batch_df, "received_at"), tracked_df
        )
        topic.publish(encode(trades_df, TRADE_SCHEMA.names, **extra_columns), write_id)
        quarantine.append(get_rejected_frames(batch_df), write_id)

    # Only quarantined frames need the raw payload, so null out the rest to avoid caching them.
    rejected_payload = when(col("kind") == "rejected", col("payload"))
    classified_df = classify_frames(frames.read()).withColumn(
        "payload", rejected_payload
    )
    return Job(frames.run("feed", classified_df, "append", route_frames))


@dataclass(frozen=True)
class Ingest:
    """The ingestion entry point: backfill historical data, then consume the live feed.

    Attributes:
        quarantine: The folder for rejected pages and frames.
        tracked: The symbols to publish, as returned by `get_tracked_symbols`. Defaults to all.
    """

    frames: StreamSettings
    trade_topic: Topic
    history_topic: Topic
    quarantine: str
    tracked: DataFrame | None = None

    def backfill(self, pages_df: DataFrame, end: datetime, months: int = 3) -> None:
        """Backfill the history topic from `pages_df`."""
        page_quarantine = Log(
            self.frames.spark, f"{self.quarantine}/pages", REJECTED_PAGE_PART_SCHEMA
        )
        backfill_candles(
            pages_df, self.history_topic, page_quarantine, end, months, self.tracked
        )

    def start(
        self,
        pages_df: DataFrame | None,
        end: datetime,
        months: int = 3,
        backfill: bool = True,
    ) -> Job:
        """Backfill the history topic from `pages_df` if `backfill` is set, then start the feed."""
        if backfill:
            self.backfill(pages_df, end, months)
        frame_quarantine = Log(
            self.frames.spark, f"{self.quarantine}/frames", REJECTED_FRAME_SCHEMA
        )
        return start_feed(self.frames, self.trade_topic, frame_quarantine, self.tracked)

    def report(self) -> DataFrame:
        """Return the message count and first and last timestamps per topic and tracked symbol."""

        def summarize_topic(
            topic_name: str, records_df: DataFrame, time_col: str
        ) -> DataFrame:
            summary_df = records_df.groupBy("symbol").agg(
                count("*").alias("messages"),
                F.min(time_col).alias("first_time"),
                F.max(time_col).alias("last_time"),
            )
            if self.tracked is not None:
                summary_df = self.tracked.join(summary_df, "symbol", "left").fillna(
                    {"messages": 0}
                )
            return summary_df.select(lit(topic_name).alias("topic"), "*")

        history_df = summarize_topic(
            "history", decode(self.history_topic.read(), CANDLE_SCHEMA), "open_time"
        )
        trades_df = summarize_topic(
            "trades", decode(self.trade_topic.read(), TRADE_SCHEMA), "timestamp"
        )
        return history_df.union(trades_df)


def start_candle_upsert(candles: StreamSettings, table: Table) -> Job:
    """Start a job that upserts each candle's latest version, regardless of arrival order.

    The source must contain typed rows matching `STORED_CANDLE_SCHEMA`.
    """
    return _start_upsert(candles, candles.read(), table)


def start_history_consumer(history: StreamSettings, table: Table) -> Job:
    """Start a job like `start_candle_upsert` that parses candles from the history topic."""
    return _start_upsert(history, parse_candle_messages(history.read()), table)


def _start_upsert(stream: StreamSettings, candles_df: DataFrame, table: Table) -> Job:
    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing_df.unionByName(updates_df), CANDLE_KEY, CANDLE_VERSION
        )

    def upsert_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        table.merge(batch_df, merge_latest, write_id)

    table.create(STORED_CANDLE_SCHEMA)
    return Job(
        stream.run(
            "candle-upsert",
            candles_df.select(*STORED_CANDLE_SCHEMA.names),
            "append",
            upsert_batch,
        )
    )
