"""Streaming jobs run by replaying the recorded topics in `batches` steps.

Each query runs its job until the replay ends and returns the final contents of the job's sink.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.functions.clock import FOUR_HOURS, HOUR, MINUTE, utc
from tickloom.jobs.backfill import candle_table
from tickloom.models.examples import build_complete_examples, is_due_before
from tickloom.models.forecast import RETURN_MODEL_CONFIG
from tickloom.models.outcomes import daily_accuracy, evaluate_forecasts
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.candles import get_closing_prices
from tickloom.operators.keys import get_latest_per_key
from tickloom.operators.quality import audit_late_trades
from tickloom.plans.forecasts import TEST_START
from tickloom.plans.ingest import BACKFILL_END
from tickloom.plans.inputs import read_stored_candles
from tickloom.schemas import (
    BAR_SCHEMA,
    FORECAST_SCHEMA,
    TIMESTAMPED_TRADE_SCHEMA,
    build_schema,
)
from tickloom.session import materialize, new_work_dir
from tickloom.sources.archive import read_archive
from tickloom.sources.feed import get_accepted_trades, classify_frames
from tickloom.sources.logs import OFFSET
from tickloom.sources.messages import ALLOWED_DELAY, decode_trades, is_on_time
from tickloom.sources.tables import Table
from tickloom.sources.topics import decode, read_latest_records, create_topic_sink
from tickloom.streaming.bars import BarTable, start_closed_bars, start_bar_updates
from tickloom.streaming.features import (
    BAR_LABELS,
    FEATURE_ROW_SCHEMA,
    INDICATOR_ROW_SCHEMA,
    MODEL_INPUT_ROW_SCHEMA,
    start_final_features,
    start_live_features,
    start_model_inputs,
)
from tickloom.streaming.forecasts import DETAILED_FORECAST_SCHEMA, start_forecasts
from tickloom.streaming.ingest import Ingest, start_candle_upsert
from tickloom.streaming.provisional import (
    PROVISIONAL_ROW_SCHEMA,
    start_provisional_features,
)
from tickloom.streaming.replay import Replay, get_time_range
from tickloom.streaming.system import ForecastPipeline
from tickloom.streaming.trades import DELIVERED_TRADE_SCHEMA, start_trade_dedup

# Cutover time from historical candles to live bars.
HANDOVER = utc(2024, 4, 1)


def _create_trade_topic_replay(spark: SparkSession, archive: str) -> Replay:
    return Replay(read_archive(spark, archive, "trade_messages"), "appended_at")


def stream_bars_update(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Maintain a table of one-minute bars, updating each bar as its trades arrive.

    Late trades are never dropped, so the final table equals a batch aggregate of the whole topic.
    """
    replay = _create_trade_topic_replay(spark, archive)
    bar_table = BarTable(spark, f"{replay.folder}/bars")
    replay.play(
        replay.slices(batches),
        lambda: start_bar_updates(replay.stream, [bar_table.deliver]),
    )
    return bar_table.read()


def stream_bars_sliding(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Maintain bars as in `stream_bars_update`, using four-hour windows that slide by one hour.

    The whole table, including open bars, can be read after every batch.
    """
    replay = _create_trade_topic_replay(spark, archive)
    bar_table = BarTable(spark, f"{replay.folder}/bars")
    replay.play(
        replay.slices(batches),
        lambda: start_bar_updates(
            replay.stream, [bar_table.deliver], FOUR_HOURS, slide=HOUR
        ),
    )
    return bar_table.read()


def stream_bars_closed(
    spark: SparkSession,
    archive: str,
    batches: int = 2,
    minutes: int = 1,
    delay_minutes: int = 10,
) -> DataFrame:
    """Append each finalized bar once, routing trades over `delay_minutes` late to a separate log.

    A bar is final once broker time and an on-time trade for any symbol are both `delay_minutes`
    past its end. This supports consumers that can't handle updates and keeps the state small.
    """
    replay = _create_trade_topic_replay(spark, archive)
    bar_log = replay.log("bars", BAR_SCHEMA)
    late_log = replay.log("late", DELIVERED_TRADE_SCHEMA)
    duration = minutes * MINUTE
    delay = delay_minutes * MINUTE
    replay.play(
        replay.slices(batches),
        lambda: start_closed_bars(
            replay.stream, [bar_log.append], duration, delay, late_log.append
        ),
    )
    return bar_log.read().drop(OFFSET)


def stream_two_sinks(spark: SparkSession, archive: str, batches: int = 2) -> DataFrame:
    """Stream four-hour bars to a topic and a debug log, and return the latest versions from each.

    `sink` identifies where a row was read. Both sinks receive every batch under the same batch ID,
    so they stay consistent even after a crash between the two writes.
    """
    replay = _create_trade_topic_replay(spark, archive)
    topic = replay.topic("bars")
    debug_log = replay.log("debug", BAR_SCHEMA)
    replay.play(
        replay.slices(batches),
        lambda: start_bar_updates(
            replay.stream, [create_topic_sink(topic), debug_log.append], FOUR_HOURS
        ),
    )
    topic_bars = read_latest_records(topic, BAR_SCHEMA, BAR_KEY).select(
        lit("topic").alias("sink"), *BAR_SCHEMA.names
    )
    debug_bars = get_latest_per_key(debug_log.read(), BAR_KEY, [OFFSET]).select(
        lit("debug"), *BAR_SCHEMA.names
    )
    return topic_bars.union(debug_bars)


def stream_from_latest(
    spark: SparkSession,
    archive: str,
    started: datetime = utc(2024, 4, 5),
    stopped: datetime = utc(2024, 4, 10),
) -> DataFrame:
    """Stream bars from the latest offset, then stop and resume without data loss.

    The stream starts at `started` and stops at `stopped`. On restart, the checkpoint overrides the
    starting offset, so every message from `started` onward is counted exactly once.
    """
    replay = _create_trade_topic_replay(spark, archive)
    bar_table = BarTable(spark, f"{replay.folder}/bars")
    before_start, while_running, after_stop = replay.slices_at([started, stopped])
    for backlog, live_slices in ((before_start, [while_running]), (after_stop, [])):
        replay.send(backlog)
        replay.play(
            live_slices, lambda: start_bar_updates(replay.stream, [bar_table.deliver])
        )
    return bar_table.read()


def stream_trade_dedup(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Deduplicate on-time live trades across redeliveries and a restart.

    The deduplication key is symbol, trade ID and timestamp. Messages that lack a key field or
    arrive over ten minutes late are dropped.
    """
    replay = _create_trade_topic_replay(spark, archive)
    trade_log = replay.log("trades", TIMESTAMPED_TRADE_SCHEMA)
    replay.play_with_restart(
        replay.slices(batches),
        lambda: start_trade_dedup(replay.stream, trade_log.append),
    )
    return trade_log.read().drop(OFFSET)


def stream_candle_upsert(
    spark: SparkSession, archive: str, batches: int = 3
) -> DataFrame:
    """Upsert a stream of candle versions into a table that keeps the latest version of each.

    Versions are ordered by fetch time, so a late-arriving stale version never overwrites a newer
    one.
    """
    replay = Replay(read_archive(spark, archive, "candles"), "fetched_at")
    table = candle_table(spark, f"{replay.folder}/candles")
    replay.play_with_restart(
        replay.slices(batches), lambda: start_candle_upsert(replay.stream, table)
    )
    return table.read()


def live_feature_stream(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Return the latest feature message per one-minute bar, with all indicators and labels.

    A row is written to the topic and a debug log as soon as its bar has a trade, and re-emitted
    whenever later trades can change it. The final result equals a batch run over all trades.
    """
    replay = _create_trade_topic_replay(spark, archive)
    topic = replay.topic("features")
    debug_log = replay.log("debug", FEATURE_ROW_SCHEMA)
    sinks = [create_topic_sink(topic, in_order_of="window_start"), debug_log.append]
    replay.play(
        replay.slices(batches), lambda: start_live_features(replay.stream, sinks)
    )
    return read_latest_records(topic, FEATURE_ROW_SCHEMA, BAR_KEY).drop("message_key")


def stream_provisional_features(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Emit provisional indicators for each open one-minute bar after each of its trades.

    Returns one row per on-time trade, numbered by `version` within its bar. This shows how much
    provisional values differ from the final values of `live_feature_restart`.
    """
    replay = _create_trade_topic_replay(spark, archive)
    log = replay.log("provisional", PROVISIONAL_ROW_SCHEMA)
    replay.play(
        replay.slices(batches),
        lambda: start_provisional_features(replay.stream, [log.append]),
    )
    return log.read().drop(OFFSET)


def live_feature_restart(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Publish final indicators exactly once per closed one-minute bar across a restart.

    The bars match those of `stream_bars_closed`. Moving average state is preserved across the
    restart. Labels are omitted because they would require updating published rows.
    """
    replay = _create_trade_topic_replay(spark, archive)
    topic = replay.topic("features")
    sinks = [create_topic_sink(topic, in_order_of="window_start")]
    replay.play_with_restart(
        replay.slices(batches), lambda: start_final_features(replay.stream, sinks)
    )
    return decode(topic.read(), INDICATOR_ROW_SCHEMA).select(
        *INDICATOR_ROW_SCHEMA.names
    )


def late_trade_audit(spark: SparkSession, archive: str, batches: int = 2) -> DataFrame:
    """Measure the impact of late trades excluded from the final-feature stream.

    Returns one row per symbol and minute with late trades. Its bar was `published` without them,
    `missed` as it had no on-time trades, or is still `open`. `full_` columns cover all its trades.
    """
    replay = _create_trade_topic_replay(spark, archive)
    topic = replay.topic("features")
    late_log = replay.log("late", DELIVERED_TRADE_SCHEMA)
    sinks = [create_topic_sink(topic, in_order_of="window_start")]
    replay.play(
        replay.slices(batches),
        lambda: start_final_features(replay.stream, sinks, late=late_log.append),
    )
    on_time_trades = decode_trades(replay.stream.source.read()).filter(is_on_time())
    published_bars = decode(topic.read(), BAR_SCHEMA)
    return audit_late_trades(
        late_log.read(), on_time_trades, published_bars, MINUTE, ALLOWED_DELAY
    )


def stream_targets(spark: SparkSession, archive: str, batches: int = 2) -> DataFrame:
    """Emit the label for each live four-hour bar as soon as the symbol's next bar closes.

    These labels are the ground truth for evaluating live forecasts. A symbol's last closed bar has
    no label yet and produces no row.
    """
    replay = _create_trade_topic_replay(spark, archive)
    label_log = replay.log("labels", build_schema(BAR_SCHEMA, BAR_LABELS.schema))
    replay.play(
        replay.slices(batches),
        lambda: start_final_features(
            replay.stream, [label_log.append], FOUR_HOURS, indicators=BAR_LABELS
        ),
    )
    return label_log.read().select(
        "symbol", "window_start", "price", *BAR_LABELS.columns
    )


def stream_features_warm_start(
    spark: SparkSession, archive: str, batches: int = 2, handover: datetime = HANDOVER
) -> DataFrame:
    """Compute model inputs for each live four-hour bar, warm-starting from the candle history.

    Returns one row per closed bar from `handover` onward. With a cold start, the 72-bar averages
    would be inaccurate for at least twelve days.
    """
    replay = _create_trade_topic_replay(spark, archive)
    model_input_log = replay.log("inputs", MODEL_INPUT_ROW_SCHEMA)
    history = get_closing_prices(read_stored_candles(spark, archive))
    replay.play(
        replay.slices(batches),
        lambda: start_model_inputs(
            replay.stream, [model_input_log.append], history, handover
        ),
    )
    return model_input_log.read().drop(OFFSET)


def stream_forecasts(
    spark: SparkSession,
    archive: str,
    batches: int = 2,
    handover: datetime = HANDOVER,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Score each closed live four-hour bar with a saved model and return the published predictions.

    Uses the same model as `return_forecast_model` and the same inputs as
    `stream_features_warm_start`. A bar with a null input is published with `is_scored` false.
    """
    replay = _create_trade_topic_replay(spark, archive)
    topic = replay.topic("predictions")
    model_path = f"{replay.folder}/model"
    candles = read_stored_candles(spark, archive)
    history = get_closing_prices(candles)
    model = RETURN_MODEL_CONFIG.fit(
        build_complete_examples(candles).filter(is_due_before(test_start))
    )
    model.save(spark, model_path)
    replay.play(
        replay.slices(batches),
        lambda: start_forecasts(replay.stream, topic, model_path, history, handover),
    )
    return decode(topic.read(), FORECAST_SCHEMA).select(*FORECAST_SCHEMA.names)


def live_forecast_accuracy(
    spark: SparkSession, archive: str, output: str = "", batches: int = 2
) -> DataFrame:
    """Join each published forecast with its outcome and the daily error metrics and hit rate.

    Forecasts are read from the topic written by `stream_forecasts`. The daily metrics are also
    written to `output`, one row per date.
    """
    evaluated = materialize(
        evaluate_forecasts(stream_forecasts(spark, archive, batches)), "judged"
    )
    metrics_table = Table(spark, output or new_work_dir(spark, "daily-accuracy"))
    metrics_table.replace(daily_accuracy(evaluated))
    daily_metrics = metrics_table.read()
    return evaluated.join(daily_metrics, "forecast_date").select(
        *evaluated.columns, *daily_metrics.columns[1:]
    )


def exchange_to_forecasts(
    spark: SparkSession,
    archive: str,
    batches: int = 2,
    end: datetime = BACKFILL_END,
    months: int = 3,
) -> DataFrame:
    """Run the end-to-end pipeline from raw pages and frames to predictions, with one restart.

    The pages backfill the history topic up to `end`, and a model is trained on its closed candles.
    The frames populate the trade topic, and each closed four-hour bar from `end` onward is
    published with its 28 inputs and its forecast.
    """
    frames = read_archive(spark, archive, "feed_frames")
    replay = Replay(frames, "received_at")
    # The trade topic ends with the last accepted frame, which may not be the last frame.
    accepted_trades = get_accepted_trades(classify_frames(frames), "received_at")
    _, last_trade_time = get_time_range(accepted_trades, "received_at")
    ingest = Ingest(
        frames=replace(replay.stream, ends_at=last_trade_time),
        trade_topic=replay.topic("trades"),
        history_topic=replay.topic("history"),
        quarantine=f"{replay.folder}/quarantine",
    )
    pipeline = ForecastPipeline(
        ingest, replay.topic("predictions"), f"{replay.folder}/model"
    )
    pages = read_archive(spark, archive, "candle_pages")
    replay.play_with_restart(
        replay.slices(batches), lambda: pipeline.start(pages, end, months)
    )
    return decode(pipeline.predictions.read(), DETAILED_FORECAST_SCHEMA).select(
        *DETAILED_FORECAST_SCHEMA.names
    )
