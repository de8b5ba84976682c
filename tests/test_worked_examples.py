"""Tests that compare reports on small inputs with hand-calculated results."""

from functools import partial

import pytest
from pytest import approx

from tests.records import (
    NOON,
    candle,
    event,
    frame,
    make_trade_message,
    make_price_point,
    trade,
    write_archive,
)
from tests.support import collect_sorted_tuples
from tickloom.functions.clock import DAY, FOUR_HOURS, MINUTE, epoch_ms
from tickloom.plans import bars, indicators, ingest, quality, research


@pytest.fixture
def archive_of(tmp_path):
    return partial(write_archive, tmp_path)


def get_candle_open_time(index):
    return NOON + index * FOUR_HOURS


def make_candles(symbol, prices):
    return [
        candle(symbol, get_candle_open_time(i), float(price))
        for i, price in enumerate(prices)
    ]


def points(prices):
    return [
        make_price_point("aaa", get_candle_open_time(i), price)
        for i, price in enumerate(prices)
    ]


def test_aggregates_trades_into_ohlcv_candle(spark, archive_of):
    trades = [
        trade(price=3.0, trade_id=2, quantity=2.0),
        trade(price=5.0, trade_id=1, is_buyer_maker=True),
        trade(time=NOON + MINUTE, price=4.0, is_buyer_maker=None),
        trade(price=99.0, quantity=None),
    ]
    start = epoch_ms(NOON)
    end = epoch_ms(get_candle_open_time(1)) - 1
    assert collect_sorted_tuples(bars.bars_ohlcv(spark, archive_of(trades=trades))) == [
        ("aaa", start, 5.0, 5.0, 3.0, 4.0, 4.0, end, 15.0, 3, 2.0, 6.0, "4h")
    ]


def test_forward_fills_price_across_gaps_of_any_length(spark, archive_of):
    trades = [
        trade(price=2.0),
        trade(time=get_candle_open_time(2), price=None),
        trade(time=get_candle_open_time(9000), price=7.0),
    ]
    filled_df = bars.bars_gap_filled(spark, archive_of(trades=trades))
    observed_bars = {
        0: (2.0, 1.0, False),
        2: (None, 1.0, False),
        9000: (7.0, 1.0, False),
    }
    assert collect_sorted_tuples(
        filled_df, "window_start", "price", "volume", "is_filled"
    ) == [
        (get_candle_open_time(i), *observed_bars.get(i, (2.0, 0.0, True)))
        for i in range(9001)
    ]


def test_dedup_keeps_first_received_trade_and_flags_conflicts(spark, archive_of):
    trades = [
        trade(price=2.0),
        trade(price=1.0, received_at=NOON + DAY),
        *[trade(trade_id=2)] * 3,
    ]
    deduplicated_df = ingest.trades_dedup(
        spark, archive_of(trades=trades + [trade(trade_id=None)] * 2)
    )
    assert collect_sorted_tuples(
        deduplicated_df, "trade_id", "price", "deliveries", "conflicting"
    ) == [
        *[(None, 10.0, 1, False)] * 2,
        (1, 2.0, 2, True),
        (2, 10.0, 3, False),
    ]


def test_initial_macd_side_is_not_a_crossover(spark, archive_of):
    archive = archive_of(price_points=points([10.0] * 30 + [11.0, 1.0, 100.0]))
    crossovers_df = indicators.macd_crossovers(spark, archive)
    assert collect_sorted_tuples(crossovers_df, "point_id", "side") == [
        (31, "bearish"),
        (32, "bullish"),
    ]


def test_breakout_run_ends_at_row_with_null_side(spark, archive_of):
    archive = archive_of(price_points=points([10.0] * 20 + [20.0, 30.0, None, -50.0]))
    runs_df = indicators.bollinger_breakout_runs(spark, archive)
    assert collect_sorted_tuples(
        runs_df, "first_point_id", "side", "end_time", "points", "extreme_price"
    ) == [
        (20, "above", get_candle_open_time(21), 2, 30.0),
        (23, "below", get_candle_open_time(23), 1, -50.0),
    ]


def test_top_five_movers_break_ties_by_symbol(spark, archive_of):
    last_prices = {
        "a": 11,
        "b": 12,
        "c": 12,
        "d": 14,
        "e": 15,
        "f": 16,
        "flat": 10,
        "down": 5,
    }
    candles = [
        row
        for symbol, price in last_prices.items()
        for row in make_candles(symbol, [10] * 6 + [price])
    ]
    movers_df = research.top_movers(spark, archive_of(candles=candles))
    gainers = [("gainer", rank, symbol) for rank, symbol in enumerate("fedbc", 1)]
    assert collect_sorted_tuples(movers_df, "side", "place", "symbol") == [
        *gainers,
        ("loser", 1, "down"),
    ]


def test_forward_returns_by_rsi_zone(spark, archive_of):
    archive = archive_of(candles=make_candles("aaa", [10] * 15 + [5, 10, 11]))
    assert collect_sorted_tuples(
        research.rsi_zone_outcomes(spark, archive).drop("symbol")
    ) == [
        ("neutral", 1, approx(10), 1.0),
        ("overbought", 1, -50.0, 0.0),
        ("oversold", 1, 100.0, 1.0),
    ]


def test_returns_are_aggregated_by_weekday_and_hour(spark, archive_of):
    archive = archive_of(
        candles=make_candles("aaa", [10, 20, 10]) + make_candles("bbb", [10, 10])
    )
    assert collect_sorted_tuples(research.calendar_return_profile(spark, archive)) == [
        (3, 12, 2, 2, 50.0, approx(5000**0.5), 0.5),
        (3, 16, 1, 1, -50.0, None, 0.0),
    ]


def test_baseline_forecast_errors_for_last_price_and_sma(spark, archive_of):
    errors_df = research.baseline_forecast_errors(
        spark, archive_of(candles=make_candles("a", [10, 20, 10]))
    )
    assert errors_df.count() == 11
    assert collect_sorted_tuples(
        errors_df.filter("predictor IN ('price', 'sma_3')").drop("symbol")
    ) == [
        ("price", 2, -25.0, 75.0, approx(6250**0.5)),
        ("sma_3", 2, -37.5, 62.5, approx(5312.5**0.5)),
    ]


def test_correlations_use_pairwise_complete_rows(spark, archive_of):
    result_df = research.feature_correlations(
        spark, archive_of(candles=make_candles("a", [1, 3, 2, 9]))
    )
    stats_by_pair = {
        (left, right): stats for left, right, *stats in collect_sorted_tuples(result_df)
    }
    assert stats_by_pair["price", "sma_3"] == [3, approx(0.75**0.5)]
    assert stats_by_pair["momentum_1", "price"] == [2, approx(1)]
    assert (stats_by_pair["price", "volume"], stats_by_pair["momentum_3", "price"]) == (
        [3, None],
        [0, None],
    )


def test_negative_return_correlation_with_watchlist_symbol(spark, archive_of):
    candles = (
        make_candles("led", [1, 2] * 16)
        + make_candles("own", [4, 1] * 16)
        + make_candles("new", [1, 2] * 15)
    )
    archive = archive_of(
        candles=candles + make_candles("flat", [1] * 31), watchlist=[{"symbol": " LED"}]
    )
    assert collect_sorted_tuples(
        research.watchlist_return_correlation(spark, archive)
    ) == [
        ("led", "flat", 30, None, 0.0),
        ("led", "own", 31, approx(-1), approx(-375 / 150)),
    ]


def test_candle_validation_reports_each_violated_rule(spark, archive_of):
    invalid_fields_by_rule = {
        "missing_value": {"close": None},
        "not_positive": {"low": 0.0},
        "price_order": {"high": 9.0},
        "negative_amount": {"number_of_trades": -1},
        "taker_excess": {"volume": 1.0},
        "wrong_length": {"close_time": 0},
    }
    candles = [
        candle("aaa", NOON, **fields) for fields in invalid_fields_by_rule.values()
    ]
    archive = archive_of(
        candles=[*candles, candle("aaa", NOON + MINUTE), candle("aaa", NOON)]
    )
    violations_df = quality.candle_validation(spark, archive)
    assert collect_sorted_tuples(violations_df, "record_id", "rule") == list(
        enumerate([*invalid_fields_by_rule, "off_grid"])
    )


def test_reconciles_bars_with_candles(spark, archive_of):
    prices = {0: 15.0, 1: 16.0, 3: None}
    trades = [
        trade(time=get_candle_open_time(i), price=price) for i, price in prices.items()
    ]
    archive = archive_of(
        trades=[*trades, trade("bbb")], candles=make_candles("aaa", [10] * 5)
    )
    reconciled_df = quality.bars_candle_reconciliation(spark, archive)
    assert [row[2:] for row in collect_sorted_tuples(reconciled_df)] == [
        ("inside", 15.0, 10.0, 1 / 8),
        ("outside", 16.0, 10.0, 1 / 8),
        ("no_trades", None, 10.0, None),
        ("unknown", None, 10.0, 1 / 8),
        ("no_candle", 10.0, None, None),
    ]


def test_audit_counts_malformed_miskeyed_and_out_of_order_messages(spark, archive_of):
    messages = [
        make_trade_message(time=NOON + MINUTE),
        make_trade_message(),
        make_trade_message("bbb"),
        make_trade_message(timestamp=None),
    ]
    messages.append({**make_trade_message(time=NOON + MINUTE), "key": b"bbb"})
    total_bytes = sum(len(message["value"]) for message in messages)
    audit_df = quality.trade_topic_audit(spark, archive_of(trade_messages=messages))
    assert collect_sorted_tuples(audit_df) == [(1, 5, total_bytes, 1, 1, 1)]


def test_rejections_by_day_and_first_bad_field(spark, archive_of):
    frames = [frame(event()), frame(event(p="x")), frame(event(p="x", q="x"))]
    archive = archive_of(feed_frames=[*frames, frame(event(q="x"), NOON + DAY)])
    assert collect_sorted_tuples(quality.feed_reject_reasons(spark, archive)) == [
        (NOON.date(), "price", 2, 1),
        ((NOON + DAY).date(), "quantity", 1, 3),
    ]


def test_momentum_skew_between_bars_and_candle_closes(spark, archive_of):
    trades = [
        trade(time=get_candle_open_time(i), price=price)
        for i, price in enumerate([10.0, 15.0, 15.0])
    ]
    archive = archive_of(trades=trades, candles=make_candles("aaa", [10, 20, 10]))
    skew_df = research.live_input_skew(spark, archive).filter("feature = 'momentum_1'")
    assert collect_sorted_tuples(skew_df) == [
        ("momentum_1", 2, 0.0, 50.0, approx(11250**0.5), approx(1250**0.5))
    ]
