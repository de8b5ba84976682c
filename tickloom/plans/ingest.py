"""Queries that parse, clean and store raw exchange frames, pages and messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import utc
from tickloom.jobs.backfill import CandleHistory, backfill_candles
from tickloom.jobs.symbol_store import SymbolStore
from tickloom.operators.candles import (
    CANDLE_KEY,
    get_latest_candles,
    deduplicate_page_candles,
)
from tickloom.operators.trades import deduplicate_trades, filter_trades_by_watchlist
from tickloom.plans.inputs import read_tracked_symbols
from tickloom.schemas import CANDLE_SCHEMA, TRADE_SCHEMA
from tickloom.session import ensure_min_partitions, new_work_dir
from tickloom.sources.archive import read_archive
from tickloom.sources.feed import (
    REJECTED_FRAME_SCHEMA,
    get_accepted_trades,
    classify_frames,
)
from tickloom.sources.logs import Log
from tickloom.sources.messages import decode_trades
from tickloom.sources.pages import (
    REJECTED_PAGE_PART_SCHEMA,
    extract_candles,
    page_elements,
)
from tickloom.sources.topics import FolderTopic, decode, encode, read_latest_records
from tickloom.streaming.ingest import Ingest, start_feed
from tickloom.streaming.replay import Replay

BACKFILL_END = utc(2024, 4, 17)


def feed_to_trade_topic(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Replay the recorded feed through live ingestion with one restart, and return the trade topic.

    Returns one row per accepted frame, including late and duplicate trades. Trade frames with an
    invalid field are quarantined, so a bad frame neither stops the stream nor is silently dropped.
    """
    replay = Replay(read_archive(spark, archive, "feed_frames"), "received_at")
    topic = replay.topic("trades")
    quarantine = replay.log("quarantine", REJECTED_FRAME_SCHEMA)
    replay.play_with_restart(
        replay.slices(batches), lambda: start_feed(replay.stream, topic, quarantine)
    )
    return decode(topic.read(), TRADE_SCHEMA).select("message_key", *TRADE_SCHEMA.names)


def candle_backfill_to_topic(
    spark: SparkSession,
    archive: str,
    output: str = "",
    end: datetime = BACKFILL_END,
    months: int = 3,
) -> DataFrame:
    """Backfill the history topic with candles from the fetched pages, three months by default.

    Returns the latest fetched version per symbol and `open_time`, closed or not, for the `months`
    30-day periods up to `end`. Malformed pages and elements are quarantined.
    """
    output_dir = output or new_work_dir(spark, "backfill")
    topic = FolderTopic(spark, f"{output_dir}/history")
    quarantine = Log(spark, f"{output_dir}/quarantine", REJECTED_PAGE_PART_SCHEMA)
    backfill_candles(
        read_archive(spark, archive, "candle_pages"), topic, quarantine, end, months
    )
    return read_latest_records(topic, CANDLE_SCHEMA, CANDLE_KEY)


def ingest_backfill_then_live(
    spark: SparkSession, archive: str, batches: int = 2, backfill: bool = True
) -> DataFrame:
    """Run a backfill followed by live ingestion, and summarize the published messages.

    Returns one row per topic and watchlist symbol, so symbols with no data appear with 0 messages.
    The backfill completes before the first live trade is published.
    """
    replay = Replay(read_archive(spark, archive, "feed_frames"), "received_at")
    pipeline = Ingest(
        frames=replay.stream,
        trade_topic=replay.topic("trades"),
        history_topic=replay.topic("history"),
        quarantine=f"{replay.folder}/quarantine",
        tracked=read_tracked_symbols(spark, archive),
    )
    pages = read_archive(spark, archive, "candle_pages")
    replay.play(
        replay.slices(batches),
        lambda: pipeline.start(pages, BACKFILL_END, backfill=backfill),
    )
    return pipeline.report()


def candle_history_upsert(
    spark: SparkSession, archive: str, output: str = ""
) -> DataFrame:
    """Upsert refetched candles into the stored history and return it with each row's outcome.

    New candles are `inserted`. Candles fetched later than their stored version are `updated`, or
    `confirmed` if their values are unchanged. All others are `kept`. If `output` has no history
    yet, it is initialized from the archived candles.
    """
    history = CandleHistory(spark, output or new_work_dir(spark, "candle-history"))
    if not history.table.version:
        history.store(candles_dedup(spark, archive))
    history.merge(deduplicate_page_candles(candle_pages_decode(spark, archive)))
    return history.read()


def feed_trades_decode(spark: SparkSession, archive: str) -> DataFrame:
    """Decode valid trades from the recorded feed into the trade archive schema, ready to append.

    Returns one row per frame that live ingestion would accept, with the symbol lowercased.
    """
    frames = classify_frames(read_archive(spark, archive, "feed_frames"))
    return get_accepted_trades(frames, "received_at")


def trade_messages_parse(spark: SparkSession, archive: str) -> DataFrame:
    """Parse trade topic messages into typed rows, with nulls for malformed fields and messages.

    No messages are dropped, and each row can be traced to its partition and offset. All streams
    start with this decoding step.
    """
    messages = read_archive(spark, archive, "trade_messages")
    decoded = decode_trades(ensure_min_partitions(messages, "log_offset"))
    return decoded.select(
        "log_partition", "log_offset", "message_key", *TRADE_SCHEMA.names
    )


def candle_pages_decode(spark: SparkSession, archive: str) -> DataFrame:
    """Decode valid candles from the backfill pages into typed rows.

    Returns one row per page and `position`, so a candle fetched by several runs appears once per
    run. Only the response body is checked: a truncated one yields no rows, whatever its HTTP status.
    """
    pages = read_archive(spark, archive, "candle_pages")
    return extract_candles(page_elements(ensure_min_partitions(pages, "page_id")))


def candles_dedup(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest version of each stored candle, with its version count and closed flag.

    Each backfill restart refetches the same candles. The most recently fetched record is kept in
    full, with ties broken by the highest `record_id`.
    """
    return get_latest_candles(read_archive(spark, archive, "candles"))


def trades_dedup(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate archived trades, keeping the first delivery and flagging conflicting duplicates.

    Duplicates inflate volumes, and `conflicting` ones indicate a faulty producer. The deduplication
    key is symbol and trade ID; rows missing either are all retained.
    """
    return deduplicate_trades(read_archive(spark, archive, "trades"))


def trades_watchlist_filter(spark: SparkSession, archive: str) -> DataFrame:
    """Filter archived trades to the symbols on the watchlist.

    The watchlist is maintained manually, so case and surrounding spaces are ignored on both sides
    of the join. `symbol` is normalized, and `request_symbol` uses the exchange's format.
    """
    watchlist = read_archive(spark, archive, "watchlist")
    return filter_trades_by_watchlist(read_archive(spark, archive, "trades"), watchlist)


def trades_encode_messages(
    spark: SparkSession, archive: str, output: str = ""
) -> DataFrame:
    """Publish archived trades as keyed JSON messages and read them back with their decoded fields.

    This feeds archived trades to the live jobs. Each row becomes one message with no loss of
    precision; null fields are omitted. Each run appends to the topic.
    """
    topic = FolderTopic(spark, output or new_work_dir(spark, "trade-messages"))
    topic.publish(
        encode(read_archive(spark, archive, "trades").select(*TRADE_SCHEMA.names))
    )
    return decode(topic.read(), TRADE_SCHEMA).select(
        "message_key", "message_value", *TRADE_SCHEMA.names
    )


def trades_write_by_symbol(
    spark: SparkSession, archive: str, output: str = ""
) -> DataFrame:
    """Write archived trades to a store organized by symbol and time, and summarize its contents.

    Returns one row per symbol, computed from the written files. The layout lets
    `SymbolStore.read_symbol` read one symbol without scanning the others.
    """
    store = SymbolStore(spark, output or new_work_dir(spark, "trades-by-symbol"))
    store.replace(read_archive(spark, archive, "trades"))
    return store.inventory()
