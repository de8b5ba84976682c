"""Queries that build feature tables from price points, trades, candles and recorded frames."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from tickloom.functions.clock import FOUR_HOURS, utc, utc_month, utc_week
from tickloom.jobs.feature_table import FeatureTable
from tickloom.jobs.recovery import publish_recorded_features
from tickloom.models.examples import build_training_examples
from tickloom.operators.asof import as_of_join
from tickloom.operators.bars import BAR_KEY, build_trade_bars
from tickloom.operators.candles import CANDLE_MS, compute_candle_indicators
from tickloom.operators.features import (
    ALL_FEATURES,
    BAR_FEATURES,
    add_all_features,
    compute_latest_features,
    model_input_columns,
)
from tickloom.operators.indicators import Indicators
from tickloom.operators.series import BARS, POINTS
from tickloom.plans.inputs import price_points, read_stored_candles
from tickloom.schemas import TRADE_SCHEMA
from tickloom.session import new_work_dir
from tickloom.sources.archive import read_archive
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic, read_latest_records
from tickloom.streaming.features import FEATURE_ROW_SCHEMA


def all_features(spark: SparkSession, archive: str) -> DataFrame:
    """Add all 33 calendar, indicator and label columns to each price point.

    Computes the `indicators` queries in a single pass, using the periods in `ALL_FEATURES`. Only
    the three `target_` columns depend on future points.
    """
    return add_all_features(price_points(spark, archive, "volume"), series=POINTS)


def candle_features(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the standard features from each symbol's closing prices, one row per closed candle.

    Uses the latest version of each candle, and only if it had closed by the time it was fetched.
    Missing candles are not gap-filled.
    """
    return compute_candle_indicators(read_stored_candles(spark, archive), ALL_FEATURES)


def latest_feature_vector(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 28 model features at each symbol's latest point, as used for inference.

    Features that can't be computed yet are null.
    """
    latest = compute_latest_features(
        price_points(spark, archive, "volume"), series=POINTS
    )
    return latest.select("symbol", "point_id", "timestamp", *model_input_columns())


def trade_features_4h(spark: SparkSession, archive: str, output: str = "") -> DataFrame:
    """Write a table of four-hour bars from the trade archive, with all indicators and labels.

    The table is partitioned by week and overwritten on each run. Labels use the symbol's next bar,
    regardless of the time gap.
    """
    path = output or new_work_dir(spark, "bar-features")
    table = FeatureTable(spark, path, BAR_FEATURES, BARS, period=utc_week)
    table.build(build_trade_bars(read_archive(spark, archive, "trades"), FOUR_HOURS))
    return table.read()


def candle_training_set(
    spark: SparkSession, archive: str, output: str = ""
) -> DataFrame:
    """Write the training table: 28 features per candle, labeled with the next percent change.

    Rows with a null label are dropped; rows with null features are retained. The table is
    partitioned by month and overwritten on each run.
    """
    path = output or new_work_dir(spark, "training-set")
    table = Table(spark, path, partition=utc_month(col("timestamp")))
    table.replace(
        build_training_examples(read_stored_candles(spark, archive)).drop("due_at")
    )
    return table.read()


def feed_replay_to_features(
    spark: SparkSession, archive: str, output: str = ""
) -> DataFrame:
    """Rebuild feature messages from the recorded feed in one batch, e.g. after an outage.

    Produces one message per symbol and minute, matching the final message that the live ingest and
    feature streams would have emitted. Only messages missing from `output` are published.
    """
    topic = FolderTopic(spark, output or new_work_dir(spark, "recovered-features"))
    publish_recorded_features(read_archive(spark, archive, "feed_frames"), topic)
    return read_latest_records(topic, FEATURE_ROW_SCHEMA, BAR_KEY).drop("message_key")


def features_incremental_update(
    spark: SparkSession,
    archive: str,
    output: str = "",
    cutoff: datetime = utc(2024, 3, 25),
) -> DataFrame:
    """Build a feature table from points received before `cutoff`, then update it with the rest.

    The rows match `all_features`. `status` is `new` for inserted points, `revisited` for existing
    points recomputed because they come after or immediately before a new one, and `kept`
    otherwise.
    """
    table = FeatureTable(
        spark, output or new_work_dir(spark, "features"), period=utc_week
    )
    points = price_points(spark, archive, "volume", "received_at")
    is_before_cutoff = col("received_at") < cutoff
    table.build(points.filter(is_before_cutoff).drop("received_at"))
    table.update(points.filter(~is_before_cutoff).drop("received_at"))
    return table.read(with_status=True)


def features_range_rebuild(
    spark: SparkSession,
    archive: str,
    output: str = "",
    start: datetime = utc(2024, 3, 1),
    end: datetime = utc(2024, 3, 8),
) -> DataFrame:
    """Rebuild a feature table for the days in [`start`, `end`), using earlier points for warm-up.

    Repairs a corrupted range without modifying other days in `output`. The rows match
    `all_features`: moving averages don't reset, and the last labels use points beyond the range.
    """
    table = FeatureTable(spark, output or new_work_dir(spark, "features"))
    table.rebuild_days(price_points(spark, archive, "volume"), start, end)
    return table.read().filter((col("timestamp") >= start) & (col("timestamp") < end))


def trades_with_known_features(spark: SparkSession, archive: str) -> DataFrame:
    """As-of join each trade to the indicators of the latest candle closed at trade time.

    The candle containing the trade is never used, which avoids look-ahead bias in backtests. The
    added columns are null if no candle had closed yet.
    """
    indicators = Indicators(
        ema=(24,), rsi=14, macd=ALL_FEATURES.macd, bollinger=ALL_FEATURES.bollinger
    )
    features = compute_candle_indicators(
        read_stored_candles(spark, archive), indicators
    ).select(
        "symbol",
        col("timestamp").alias("candle_time"),
        col("price").alias("candle_price"),
        *("ema_24", "rsi_14", "macd_histogram", "bb_upper_24", "bb_lower_24"),
    )
    trades = read_archive(spark, archive, "trades")
    return as_of_join(
        trades.select(*TRADE_SCHEMA.names),
        features,
        event_time=col("timestamp"),
        known_from=unix_millis("candle_time") + CANDLE_MS,
        period=CANDLE_MS,
    )
