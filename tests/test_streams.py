"""Tests for streaming micro-batch output, late data handling, restarts and failure recovery."""

import time
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.records import (
    NOON,
    candle,
    event,
    frame,
    make_trade_message,
    make_price_point,
    table,
    write_archive,
)
from tests.support import (
    as_arrow,
    assert_same_rows,
    count_written_rows,
    run_sql,
    get_reference_sql,
    collect_sorted_tuples,
)
from tickloom.functions.clock import DAY, HOUR, MILLISECOND, MINUTE
from tickloom.jobs.backfill import candle_table
from tickloom.models.examples import TERMS
from tickloom.models.forecast import RETURN_MODEL_CONFIG, LinearModel
from tickloom.operators.bars import BAR_KEY, build_trade_bars
from tickloom.operators.features import BAR_FEATURES
from tickloom.operators.indicators import add_indicators
from tickloom.operators.keys import join_null_safe, get_latest_per_key
from tickloom.operators.series import BARS
from tickloom.plans import ingest, streams, streams_sql
from tickloom.schemas import (
    ARCHIVED_MESSAGE_SCHEMA,
    BAR_SCHEMA,
    FEED_FRAME_SCHEMA,
    FORECAST_SCHEMA,
    STORED_CANDLE_SCHEMA,
)
from tickloom.sources.archive import read_archive
from tickloom.sources.feed import REJECTED_FRAME_SCHEMA
from tickloom.sources.logs import MAX_BATCH_BYTES_KEY, OFFSET, Log
from tickloom.sources.messages import decode_trades, is_on_time
from tickloom.sources.topics import FolderTopic, decode
from tickloom.streaming.bars import BarTable, start_closed_bars, start_bar_updates
from tickloom.streaming.features import (
    BAR_LABELS,
    FEATURE_ROW_SCHEMA,
    FINAL_FEATURES,
    INDICATOR_ROW_SCHEMA,
    start_final_features,
    start_live_features,
    start_model_inputs,
)
from tickloom.streaming.forecasts import start_forecasts
from tickloom.streaming.ingest import start_candle_upsert, start_feed
from tickloom.streaming.replay import Replay
from tickloom.streaming.runtime import StreamSettings
from tickloom.streaming.trades import start_trade_dedup


class RecordingSink:
    """A test sink that records the selected columns of each non-empty micro-batch."""

    def __init__(self, *columns):
        self.columns, self.batches = columns, []

    def __call__(self, df, write_id):
        if batch := collect_sorted_tuples(df, *self.columns):
            self.batches.append(batch)


@pytest.fixture
def trades(spark, tmp_path):
    """Return settings for a stream that reads an initially empty trade topic."""
    topic = Log(spark, f"{tmp_path}/topic", ARCHIVED_MESSAGE_SCHEMA)
    return StreamSettings(topic, f"{tmp_path}/checkpoint")


def at(minute, price=10.0, **fields):
    return make_trade_message("aaa", NOON + minute * MINUTE, price=price, **fields)


def send(settings, job, *messages):
    settings.source.append(table(settings.spark, "trade_messages", messages))
    job.catch_up()


def state_of(job):
    progress_reports = [
        report for report in job.queries[0].recentProgress if report.stateOperators
    ]
    return progress_reports[-1].stateOperators[0]


def assert_matches_batch(log, settings):
    """Assert that the latest version of each logged row matches a batch run over all trades."""
    latest_df = get_latest_per_key(log.read(), BAR_KEY, [OFFSET]).drop(OFFSET)
    bars_df = build_trade_bars(decode_trades(settings.source.read()))
    expected_df = add_indicators(bars_df, BAR_FEATURES, series=BARS).select(
        *log.schema.names
    )
    assert_same_rows(latest_df, expected_df.join(latest_df, list(BAR_KEY), "left_semi"))


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_bars_closed,
        streams.live_feature_stream,
        streams.live_feature_restart,
    ],
)
def test_results_are_independent_of_batch_boundaries(spark, odd_archive, query):
    expected = run_sql(odd_archive, get_reference_sql(query))
    assert_same_rows(query(spark, odd_archive, batches=5), expected)


def test_only_new_and_updated_bars_are_emitted(trades):
    sink = RecordingSink("window_start", "price")
    with start_bar_updates(trades, [sink]) as job:
        send(trades, job, at(0, 1.0), at(1, 2.0))
        send(trades, job, at(0, 3.0, late=9 * DAY))
    assert sink.batches == [[(NOON, 1.0), (NOON + MINUTE, 2.0)], [(NOON, 2.0)]]


def test_state_partition_count_is_scoped_to_the_stream(spark, trades):
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with start_bar_updates(replace(trades, state_partitions=3), []) as job:
        send(trades, job, at(0))
        assert state_of(job).numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions


def test_bar_table_is_up_to_date_after_every_batch(spark, tmp_path, trades):
    bar_table = BarTable(spark, f"{tmp_path}/bars", settle_every=2)
    with start_bar_updates(trades, [bar_table.deliver, bar_table.deliver]) as job:
        for i in range(5):
            send(
                trades,
                job,
                at(0, float(i)),
                make_trade_message(None, NOON + i % 3 * DAY),
            )
            assert_same_rows(
                bar_table.read(), build_trade_bars(decode_trades(trades.source.read()))
            )


def test_closed_bar_is_emitted_once_and_evicted_from_state(trades):
    sink = RecordingSink("window_start", "price")
    late_sink = RecordingSink("price")
    with start_closed_bars(trades, [sink], late=late_sink) as job:
        send(trades, job, at(0, 1.0), at(10))
        send(
            trades,
            job,
            at(0, 3.0, late=10 * MINUTE),
            at(0, 9.0, late=10 * MINUTE + MILLISECOND),
        )
        assert sink.batches == []
        send(trades, job, at(11))
        assert state_of(job).numRowsTotal == 2
    assert (sink.batches, late_sink.batches) == ([[(NOON, 2.0)]], [[(9.0,)]])


def test_future_dated_trade_does_not_drop_other_trades(trades):
    sink = RecordingSink("window_start", "price")
    with start_closed_bars(trades, [sink]) as job:
        send(
            trades,
            job,
            at(0, 1.0),
            make_trade_message("bbb", NOON + 900 * DAY, late=-900 * DAY),
        )
        send(trades, job, at(0, 2.0))
        send(trades, job, at(0, 6.0), at(11))
    assert sink.batches == [[(NOON, 3.0)]]


def test_end_of_replay_closes_bars_by_event_time_only(spark, tmp_path):
    archive = write_archive(tmp_path, trade_messages=[at(60, late=-HOUR), at(1), at(2)])
    closed_bars_df = streams.stream_bars_closed(spark, archive)
    assert collect_sorted_tuples(closed_bars_df, "window_start") == [
        (NOON + MINUTE,),
        (NOON + 2 * MINUTE,),
    ]


def test_dedup_state_survives_restart_and_then_expires(trades):
    sink = RecordingSink("trade_id")
    with start_trade_dedup(trades, sink) as job:
        send(trades, job, at(0, trade_id=1), at(10, trade_id=2))
    with start_trade_dedup(trades, sink) as job:
        send(
            trades,
            job,
            *(at(0, trade_id=trade_id, late=10 * MINUTE) for trade_id in (1, 3)),
        )
        send(trades, job, at(30, trade_id=4))
        assert state_of(job).numRowsTotal == 1
    assert sink.batches == [[(1,), (2,)], [(3,)], [(4,)]]


def test_dedup_emits_one_record_per_trade(spark, any_archive):
    records_by_key = defaultdict(list)
    for row in as_arrow(
        run_sql(any_archive, streams_sql.ON_TIME_TRADES_SQL)
    ).to_pylist():
        records_by_key[row["symbol"], row["trade_id"], row["timestamp"]].append(row)

    for row in as_arrow(
        streams.stream_trade_dedup(spark, any_archive, batches=3)
    ).to_pylist():
        assert row in records_by_key.pop(
            (row["symbol"], row["trade_id"], row["timestamp"])
        )
    assert not records_by_key


def test_label_is_deferred_until_next_bar_across_restart(trades):
    sink = RecordingSink("window_start", "target_pct_change_1")
    with start_final_features(trades, [sink], indicators=BAR_LABELS) as job:
        send(trades, job, at(0, 10.0), at(20, 15.0))
        assert sink.batches == []
    with start_final_features(trades, [sink], indicators=BAR_LABELS) as job:
        send(trades, job, make_trade_message("bbb", NOON + HOUR))
    assert sink.batches == [[(NOON, 50.0)]]


def test_restart_does_not_reapply_history(spark, trades):
    history_df = table(
        spark, "price_points", [make_price_point("aaa", NOON - DAY, 1.0)]
    )
    sink = RecordingSink("sma_72")
    for messages in ([at(0, 3.0), at(300, 8.0)], [at(600)]):
        with start_model_inputs(trades, [sink], history_df, handover=NOON) as job:
            send(trades, job, *messages)
    assert sink.batches == [[(2.0,)], [(4.0,)]]


@pytest.mark.parametrize(
    ("start_job", "row", "messages_sent"),
    [
        (start_live_features, FEATURE_ROW_SCHEMA, 6),
        (start_final_features, INDICATOR_ROW_SCHEMA, 4),
    ],
    ids=["revised", "final"],
)
def test_writes_are_exactly_once_after_failure_between_sinks(
    spark, tmp_path, trades, start_job, row, messages_sent
):
    def failing_sink(df, write_id):
        raise ConnectionError("sink is down")

    first_log, second_log = (
        Log(spark, f"{tmp_path}/{name}", row) for name in ("first", "second")
    )
    with start_job(trades, [first_log.append, second_log.append]) as job:
        send(trades, job, at(0, 1.0), at(20, 4.0), at(40, 2.0))
    with start_job(trades, [first_log.append, failing_sink]) as job:
        with pytest.raises(StreamingQueryException, match="sink is down"):
            send(trades, job, at(60, 7.0), at(80, 5.0))
    with start_job(trades, [first_log.append, second_log.append]) as job:
        job.catch_up()

    assert_same_rows(first_log.read(), second_log.read())
    assert first_log.read().count() == messages_sent
    assert_matches_batch(first_log, trades)


def test_cached_blocks_lost_during_a_batch_are_recomputed(spark, tmp_path, trades):
    def clear_cache(df, write_id):
        spark.catalog.clearCache()

    log = Log(spark, f"{tmp_path}/features", FEATURE_ROW_SCHEMA)
    with start_live_features(trades, [clear_cache, log.append]) as job:
        send(trades, job, at(0, 1.0), at(1, 4.0))
        send(trades, job, at(1, 7.0), at(2, 5.0))
    assert collect_sorted_tuples(log.read(), OFFSET, "volume") == [
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 1),
        (1, 2),
    ]
    assert_matches_batch(log, trades)


def test_rejected_frames_are_quarantined_with_raw_payload(spark, tmp_path):
    settings = StreamSettings(
        Log(spark, f"{tmp_path}/feed", FEED_FRAME_SCHEMA), f"{tmp_path}/checkpoint"
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = Log(spark, f"{tmp_path}/quarantine", REJECTED_FRAME_SCHEMA)
    payloads = [event(), event(p="n/a"), event(e="ping")]
    with start_feed(settings, topic, quarantine) as job:
        settings.source.append(table(spark, "feed_frames", map(frame, payloads)))
        job.catch_up()

    assert collect_sorted_tuples(topic.read(), "key") == [(b"aaa",)]
    rejected_rows = collect_sorted_tuples(
        quarantine.read(), "frame_id", "bad_field", "payload"
    )
    assert rejected_rows == [(1, "price", payloads[1])]


def test_backfill_can_be_skipped(spark, odd_archive):
    report_df = ingest.ingest_backfill_then_live(spark, odd_archive, backfill=False)
    assert collect_sorted_tuples(
        report_df.filter("messages > 0").select("topic").distinct()
    ) == [("trades",)]


def test_provisional_features_include_each_version_of_an_open_bar(spark, tmp_path):
    messages = [
        at(0, 2.0),
        at(29, 4.0),
        at(29, 8.0, late=2 * MINUTE),
        at(60, 1.0),
        at(60, None),
    ]
    archive = write_archive(
        tmp_path, trade_messages=[*messages, at(0, 99.0, late=11 * MINUTE)]
    )
    provisional_df = streams.stream_provisional_features(spark, archive, batches=4)
    assert collect_sorted_tuples(
        provisional_df, "window_start", "version", "price", "sma_3"
    ) == [
        (NOON, 1, 2.0, 2.0),
        (NOON + 29 * MINUTE, 1, 4.0, 3.0),
        (NOON + 29 * MINUTE, 2, 6.0, 4.0),
        (NOON + HOUR, 1, 1.0, 3.0),
        (NOON + HOUR, 2, 1.0, 3.0),
    ]


def test_each_on_time_trade_emits_a_version_and_latest_matches_final(
    spark, any_archive
):
    provisional_df = streams.stream_provisional_features(spark, any_archive)
    trades_df = decode_trades(read_archive(spark, any_archive, "trade_messages"))
    assert provisional_df.count() == trades_df.filter(is_on_time()).count()

    # A bar's latest version is final unless a trade for an earlier bar arrived after it.
    max_appended_at = F.max("appended_at").over(
        Window.partitionBy("symbol").orderBy("window_start")
    )
    latest_df = get_latest_per_key(provisional_df, BAR_KEY, ["version"]).withColumn(
        "all_arrived", max_appended_at
    )
    finalized_df = latest_df.filter("appended_at = all_arrived").select(
        *INDICATOR_ROW_SCHEMA.names
    )
    bars_df = build_trade_bars(trades_df.filter(is_on_time()))
    expected_df = add_indicators(bars_df, FINAL_FEATURES, series=BARS)
    assert_same_rows(latest_df.select(*BAR_SCHEMA.names), bars_df)
    assert_same_rows(
        finalized_df, join_null_safe(expected_df, finalized_df, BAR_KEY, "left_semi")
    )


@pytest.mark.parametrize("stop_after", [1, 2])
def test_future_dated_trade_state_survives_restart(trades, stop_after):
    messages = [at(60, late=-HOUR), at(1), at(2)]
    sink = RecordingSink("window_start")
    trades = replace(trades, ends_at=NOON + 2 * MINUTE)
    for batch in (messages[:stop_after], messages[stop_after:]):
        with start_final_features(trades, [sink]) as job:
            send(trades, job, *batch)
    assert sink.batches == [[(NOON + MINUTE,), (NOON + 2 * MINUTE,)]]


def test_rate_limiting_does_not_change_results(spark, odd_archive, setting):
    setting(MAX_BATCH_BYTES_KEY, "1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    replay = Replay(read_archive(spark, odd_archive, "trade_messages"), "appended_at")
    bar_log = replay.log("bars", BAR_SCHEMA)
    replay.play(
        replay.slices(1), lambda: start_closed_bars(replay.stream, [bar_log.append])
    )

    assert bar_log.end_offset >= 4
    assert_same_rows(
        bar_log.read().drop(OFFSET),
        run_sql(odd_archive, streams_sql.STREAM_BARS_CLOSED),
    )


def test_incremental_batch_writes_only_changed_rows(trades):
    idle_symbol_messages = [make_trade_message(f"idle {i}") for i in range(50)]
    with start_live_features(trades, []) as job:
        send(trades, job, *idle_symbol_messages, *(at(minute) for minute in range(100)))
        send(trades, job, at(100))
    assert count_written_rows(f"{trades.checkpoint}/features") == 150 + 2


def test_stale_candle_does_not_overwrite_newer_version(spark, tmp_path):
    source = Log(spark, f"{tmp_path}/versions", STORED_CANDLE_SCHEMA)
    target_table = candle_table(spark, f"{tmp_path}/candles")
    with start_candle_upsert(
        StreamSettings(source, f"{tmp_path}/checkpoint"), target_table
    ) as job:
        for price, fetched_at in ((20.0, NOON + DAY), (10.0, NOON + HOUR)):
            version = candle("aaa", NOON, price, fetched_at=fetched_at)
            source.append(table(spark, "candles", [version]))
            job.catch_up()
    assert collect_sorted_tuples(target_table.read(), "close") == [(20.0,)]


def test_forecasts_and_late_trades_are_emitted_once_across_restart(
    spark, tmp_path, trades
):
    LinearModel(RETURN_MODEL_CONFIG, 1, [0.5] + [0.0] * len(TERMS)).save(
        spark, f"{tmp_path}/model"
    )
    price_points = [
        make_price_point("aaa", NOON - i * DAY, float(i)) for i in range(1, 20)
    ]
    history_df = table(spark, "price_points", price_points)
    topic = FolderTopic(spark, f"{tmp_path}/forecasts")
    late_sink = RecordingSink("log_partition", "log_offset")
    for messages in ([at(0), at(300), at(0, late=5 * HOUR)], [at(600)]):
        with start_forecasts(
            trades, topic, f"{tmp_path}/model", history_df, NOON, late_sink
        ) as job:
            send(trades, job, *messages)

    published = collect_sorted_tuples(
        decode(topic.read(), FORECAST_SCHEMA), "timestamp", "predicted_pct_change"
    )
    assert published == [(NOON, 0.5), (NOON + 4 * HOUR, 0.5)]
    assert late_sink.batches == [[(1, 2)]]


def test_stop_waits_for_in_flight_batch_unless_forced(trades):
    def slow_sink(df, write_id):
        batch_started.set()
        time.sleep(2)

    for forced, expected_commits in ((True, 0), (False, 1)):
        batch_started = Event()
        job = start_bar_updates(trades, [slow_sink])
        if forced:
            trades.source.append(table(trades.spark, "trade_messages", [at(0)]))
        assert batch_started.wait(60)
        job.stop(lambda: forced)
        assert (
            len(list(Path(trades.checkpoint).glob("revised-bars/commits/0")))
            == expected_commits
        )
