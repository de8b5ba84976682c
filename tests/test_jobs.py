"""Tests for stateful batch jobs: idempotency, resuming and preserving unaffected data."""

from random import Random
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from tests.records import (
    NOON,
    make_page_candle,
    event,
    frame,
    page,
    make_price_point,
    table,
    trade,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    count_written_rows,
    run_sql,
    get_reference_sql,
    collect_sorted_tuples,
)
from tickloom.functions.clock import DAY, HOUR, MINUTE, WEEK, utc
from tickloom.jobs.backfill import backfill_candles, parse_candle_messages
from tickloom.jobs.bar_loads import IncrementalBarStore
from tickloom.jobs.feature_table import FeatureTable
from tickloom.jobs.recovery import publish_recorded_features
from tickloom.jobs.symbol_store import SymbolStore
from tickloom.operators.bars import build_trade_bars
from tickloom.operators.candles import get_closing_prices
from tickloom.operators.features import add_all_features
from tickloom.operators.series import POINTS
from tickloom.plans import bars, features, ingest
from tickloom.schemas import BAR_SCHEMA
from tickloom.sources.archive import read_archive
from tickloom.sources.logs import Log
from tickloom.sources.pages import REJECTED_PAGE_PART_SCHEMA
from tickloom.sources.topics import FolderTopic, decode

START = utc(2024, 3, 1)


@pytest.fixture
def points(spark):
    """Return three weeks of prices for a dense series (four points per hour) and a sparse one."""
    rng = Random(11)
    dense = [
        make_price_point("busy", START + step * HOUR / 4, rng.uniform(5, 9))
        for step in range(2016)
    ]
    sparse = [
        make_price_point(None, START + day * DAY, day + 1.0) for day in (0, 1, 20)
    ]
    return table(spark, "price_points", sparse + dense).drop("received_at")


@pytest.mark.parametrize(
    "query",
    [
        bars.bars_late_trade_merge,
        features.trade_features_4h,
        features.candle_training_set,
        features.features_range_rebuild,
    ],
)
def test_job_is_idempotent(spark, odd_archive, tmp_path, query):
    query(spark, odd_archive, str(tmp_path))
    rerun_df = query(spark, odd_archive, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(odd_archive, get_reference_sql(query)))


def test_backfill_publish_and_quarantine_are_idempotent(spark, odd_archive, tmp_path):
    for _ in range(2):
        candles = ingest.candle_backfill_to_topic(spark, odd_archive, str(tmp_path))
    quarantine = Log(spark, f"{tmp_path}/quarantine", REJECTED_PAGE_PART_SCHEMA).read()

    assert FolderTopic(spark, f"{tmp_path}/history").read().count() == candles.count()
    assert collect_sorted_tuples(quarantine.groupBy("reason").count()) == [
        ("bad_element", 8),
        ("error", 2),
        ("unreadable", 5),
    ]


def test_recovery_is_idempotent(spark, odd_archive, tmp_path):
    for _ in range(2):
        features_df = features.feed_replay_to_features(
            spark, odd_archive, str(tmp_path)
        )
    assert FolderTopic(spark, str(tmp_path)).read().count() == features_df.count()


def test_candle_upsert_is_idempotent(spark, odd_archive, tmp_path):
    first_df, rerun_df = (
        ingest.candle_history_upsert(spark, odd_archive, str(tmp_path)) for _ in "12"
    )
    outcomes = [
        outcome
        for (outcome,) in collect_sorted_tuples(first_df.select("outcome").distinct())
    ]
    assert outcomes == ["confirmed", "inserted", "kept", "updated"]
    assert_same_rows(rerun_df, first_df.withColumn("outcome", lit("kept")))


def test_recovery_publishes_only_new_or_changed_bars(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    events = [event(NOON + minute * MINUTE) for minute in range(3)]
    for recording in (events[:2], [event(NOON + DAY, s="BBB")] * 2, events):
        publish_recorded_features(
            table(spark, "feed_frames", map(frame, recording)), topic
        )

    # The second bar is republished because its label depends on the third bar.
    assert collect_sorted_tuples(
        decode(topic.read(), BAR_SCHEMA), "offset", "symbol", "window_start"
    ) == [
        (0, "aaa", NOON),
        (0, "aaa", NOON + MINUTE),
        (1, "bbb", NOON + DAY),
        (2, "aaa", NOON + MINUTE),
        (2, "aaa", NOON + 2 * MINUTE),
    ]


def test_history_topic_resolves_candle_versions_by_fetch_time(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/history")
    quarantine = Log(spark, f"{tmp_path}/quarantine", REJECTED_PAGE_PART_SCHEMA)
    open_candle_page = page([make_page_candle(NOON, 10.0)], fetched_at=NOON + MINUTE)
    closed_candle_page = page([make_page_candle(NOON, 20.0)], fetched_at=NOON + DAY)
    for fetched_page, expected in (
        (open_candle_page, []),
        (closed_candle_page, [(20.0,)]),
        (open_candle_page, [(20.0,)]),
    ):
        backfill_candles(
            table(spark, "candle_pages", [fetched_page]), topic, quarantine, NOON + WEEK
        )
        assert (
            collect_sorted_tuples(
                get_closing_prices(parse_candle_messages(topic.read())), "price"
            )
            == expected
        )
    assert topic.read().count() == 2


def test_resumed_load_skips_completed_weeks(spark, tmp_path):
    on_time_trade = trade(price=1.0)
    late_trade = trade(price=4.0, received_at=NOON + WEEK)
    IncrementalBarStore(spark, str(tmp_path)).apply_weekly(
        table(spark, "trades", [on_time_trade, on_time_trade, late_trade])
    )

    resumed_store = IncrementalBarStore(spark, str(tmp_path))
    resumed_store.apply_weekly(table(spark, "trades", [trade(price=1e6), late_trade]))
    assert collect_sorted_tuples(
        resumed_store.read(), "price", "volume", "trades", "loads"
    ) == [(2.0, 3.0, 3, 2)]


def test_incrementally_loaded_week_matches_full_aggregation(spark, tmp_path):
    trades = [
        trade(price=1.0),
        trade(price=2.0),
        trade(price=6.0, received_at=NOON + DAY),
    ]
    trades += [trade(time=NOON + DAY), trade(time=NOON + WEEK)]
    store = IncrementalBarStore(spark, str(tmp_path))
    for start, end in ((0, 1), (0, 4), (4, 5)):
        store.apply_weekly(table(spark, "trades", trades[start:end]))
        loaded_bars = store.read().filter("loads = 1").select(*BAR_SCHEMA.names)
        assert_same_rows(
            loaded_bars, build_trade_bars(table(spark, "trades", trades[:end]))
        )


def test_symbol_store_replaces_trades_and_writes_sorted_files(
    spark, odd_archive, tmp_path
):
    store = SymbolStore(spark, str(tmp_path))
    trades = read_archive(spark, odd_archive, "trades")
    store.replace(table(spark, "trades", [trade("replaced")]))
    inventory = ingest.trades_write_by_symbol(spark, odd_archive, str(tmp_path))

    assert_same_rows(store.table.read(), trades, tolerance=0)
    all_files = store.table.read().inputFiles()
    for symbol, count in collect_sorted_tuples(inventory, "symbol", "trades"):
        symbol_df = store.read_symbol(symbol)
        assert symbol_df.count() == count and len(symbol_df.inputFiles()) < len(
            all_files
        )
    for file_uri in all_files:
        arrow_table = pq.ParquetFile(urlsplit(file_uri).path).read(
            ["symbol", "timestamp"]
        )
        sort_keys = [(column, "ascending") for column in arrow_table.column_names]
        assert arrow_table == arrow_table.sort_by(sort_keys, null_placement="at_start")


def test_updates_match_full_build_and_rewrite_only_affected_partitions(
    spark, tmp_path, points
):
    feature_table = FeatureTable(spark, str(tmp_path))
    is_new = col("timestamp") >= START + 20 * DAY
    is_late = col("timestamp") == START + 18 * DAY
    corrected = points.withColumn("price", when(is_late, 50.0).otherwise(col("price")))

    feature_table.build(points.filter(~is_new & ~is_late))
    for changes in (
        points.filter(is_new | is_late),
        points.filter(is_new),
        corrected.filter(is_late),
    ):
        feature_table.update(changes)

    assert_same_rows(feature_table.read(), add_all_features(corrected, series=POINTS))
    assert feature_table.table.partitions(written_after=1) == []
    feature_table.table.settle()
    assert_same_rows(feature_table.read(), add_all_features(corrected, series=POINTS))
    rewritten_partitions = feature_table.table.partitions(written_after=1)
    assert rewritten_partitions == [
        "2024-03-02",
        *(f"2024-03-{day}" for day in range(18, 22)),
    ]


def test_update_writes_only_changed_rows(spark, tmp_path, points):
    feature_table = FeatureTable(spark, str(tmp_path))
    is_new = col("point_id") >= 2016
    feature_table.build(points.filter(~is_new))
    feature_table.update(points.filter(is_new))
    assert count_written_rows(tmp_path / "rows") == 2016 + 3 + 1


def test_feature_table_reads_and_writes_do_not_shuffle_features(
    spark, tmp_path, points, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        if "sma_3" in writer._df.columns:
            write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    feature_table = FeatureTable(spark, str(tmp_path))
    is_new = col("point_id") >= 2016
    feature_table.build(points.filter(~is_new))
    feature_table.update(points.filter(is_new))

    read_plan = get_physical_plan(feature_table.read())
    assert "SortMergeJoin" not in read_plan and "Window" not in read_plan
    assert ["REBALANCE" in plan for plan in write_plans] == [False, False]


def test_build_spanning_many_days_writes_one_file_per_day(spark, tmp_path):
    daily_points = [
        make_price_point(symbol, START + day * DAY, 1.0)
        for symbol in "abcdef"
        for day in range(40)
    ]
    feature_table = FeatureTable(spark, str(tmp_path))
    feature_table.build(table(spark, "price_points", daily_points))
    assert len(feature_table.read().inputFiles()) == 40


def test_upsert_with_changed_timestamp_or_symbol_does_not_duplicate_point(
    spark, tmp_path, points
):
    new_keys = {
        100: ("busy", START + 19 * DAY),
        2000: ("busy", START + HOUR),
        1: ("other", START),
    }
    corrections = [
        make_price_point(*key, 7.0, point_id=point_id)
        for point_id, key in new_keys.items()
    ]
    corrections = table(spark, "price_points", corrections).drop("received_at")
    feature_table = FeatureTable(spark, str(tmp_path))
    feature_table.build(points)
    feature_table.update(corrections)

    corrected = points.filter(~col("point_id").isin(*new_keys)).union(corrections)
    assert_same_rows(feature_table.read(), add_all_features(corrected, series=POINTS))


def test_rebuild_days_overwrites_only_requested_range(spark, tmp_path, points):
    feature_table = FeatureTable(spark, str(tmp_path))
    start = START + DAY
    end = START + 3 * DAY
    in_range = (col("timestamp") >= start) & (col("timestamp") < end)
    feature_table.build(points.withColumn("price", lit(1.0)))
    unaffected_df = feature_table.read().filter(~in_range)

    feature_table.rebuild_days(points, start, end)
    rebuilt_df = add_all_features(points, series=POINTS).filter(in_range)
    assert_same_rows(feature_table.read(), unaffected_df.union(rebuilt_df))
    with pytest.raises(ValueError, match="whole UTC days"):
        feature_table.rebuild_days(points, start, end + HOUR)
