"""Data quality audits for the feed, topics, trade archive and candle history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import FOUR_HOURS, utc
from tickloom.operators import gaps, profiles, quality
from tickloom.operators.bars import build_trade_bars
from tickloom.plans.inputs import read_tracked_symbols
from tickloom.sources.archive import read_archive
from tickloom.sources.feed import classify_frames, get_rejected_frames
from tickloom.sources.messages import ALLOWED_DELAY, decode_trades
from tickloom.sources.pages import PAGE_SIZE, page_elements

# The three months of history that should be complete.
HISTORY_START = utc(2024, 1, 2)
HISTORY_END = utc(2024, 4, 1)


def feed_frame_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count accepted, rejected, other-event, control, empty and malformed frames per connection.

    Every frame is counted under exactly one `kind`, so the counts sum to the total recorded.
    """
    return quality.count_frames_by_kind(
        classify_frames(read_archive(spark, archive, "feed_frames"))
    )


def feed_reject_reasons(spark: SparkSession, archive: str) -> DataFrame:
    """Count rejected trade frames by day and reason to detect schema drift in the exchange feed.

    Returns one row per day and first invalid field, with a sample frame ID.
    """
    frames = classify_frames(read_archive(spark, archive, "feed_frames"))
    return quality.count_rejections_by_field(get_rejected_frames(frames))


def trade_topic_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report load, malformed messages, key mismatches and out-of-order trades per topic partition.

    A mismatched key spreads a symbol's trades across partitions, which breaks their ordering.
    """
    return quality.audit_partitions(
        decode_trades(read_archive(spark, archive, "trade_messages"))
    )


def candle_page_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each backfill response and determine where pagination should resume.

    `next_start` is just after the page's last valid candle. It is the page's own start time if the
    request must be retried, and null at the end of the history.
    """
    return quality.audit_pages(
        page_elements(read_archive(spark, archive, "candle_pages"))
    )


def candle_validation(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per stored candle and validation rule that it violates.

    The rules cover missing values, non-positive or inconsistent OHLC prices, invalid volumes, and
    timestamps not aligned to four-hour intervals. Every version of a candle is checked.
    """
    return quality.find_rule_violations(read_archive(spark, archive, "candles"))


def candle_history_gaps(
    spark: SparkSession,
    archive: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Find ranges of missing or unclosed candles that need to be backfilled.

    Returns one row per symbol and contiguous range of four-hour intervals from `start` until `end`.
    A watchlist symbol with no candles has a single gap covering the whole range.
    """
    candles = read_archive(spark, archive, "candles")
    return gaps.find_history_gaps(
        candles, read_tracked_symbols(spark, archive), start, end
    )


def backfill_requests(
    spark: SparkSession,
    archive: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build the page requests needed to fill gaps in the history without a full reload.

    Returns one row per request, with its time range and the number of candles it should add.
    """
    return gaps.build_page_requests(
        candle_history_gaps(spark, archive, start, end), start, page_size
    )


def trade_id_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find ranges of trade IDs missing from the archive, typically caused by a reconnect.

    The exchange assigns consecutive trade IDs per symbol. `time_before` and `time_after` are the
    timestamps of the trades on either side of a gap.
    """
    return gaps.find_trade_id_gaps(read_archive(spark, archive, "trades"))


def bars_candle_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile bars built from captured trades against the exchange's candles.

    Returns one row per symbol and four-hour window present in either source. A low `volume_share`
    indicates missing trades; a mean price `outside` the candle's range indicates incorrect trades.
    """
    bars = build_trade_bars(read_archive(spark, archive, "trades"), FOUR_HOURS)
    return quality.reconcile_bars_with_candles(
        bars, read_archive(spark, archive, "candles")
    )


def trade_quantiles_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily price and trade size quantiles per symbol, which are robust to outliers.

    Quantiles are approximated with sketches: each is an observed value within 0.1% rank error.
    """
    return profiles.compute_daily_quantiles(read_archive(spark, archive, "trades"))


def trade_delay_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily quantiles of trade arrival delay to help tune the streams' allowed lateness.

    Delays are in milliseconds. The counts and the maximum are exact, and the quantiles have a rank
    error of at most 0.01%.
    """
    return profiles.compute_delay_quantiles(
        read_archive(spark, archive, "trades"), ALLOWED_DELAY
    )


def distinct_trades_estimate(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily record counts and approximate distinct counts of trades and symbols.

    Excess records are duplicate deliveries, which inflate bar volume. The row with a null date is
    the total across all days. The estimates have a standard error of about 0.6%.
    """
    return profiles.estimate_distinct_counts(read_archive(spark, archive, "trades"))
