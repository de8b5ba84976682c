"""End-to-end forecast tests: publishing from raw input, evaluation and backtesting."""

import numpy as np
import pytest

from tests.records import NOON, make_page_candle, event, frame, page, write_archive
from tests.support import to_pandas_df, collect_sorted_tuples, values
from tickloom.functions.clock import FOUR_HOURS, HOUR, MINUTE
from tickloom.models.outcomes import backtest, daily_accuracy, evaluate_forecasts
from tickloom.plans import forecasts, streams
from tickloom.schemas import FORECAST_SCHEMA
from tickloom.sources.tables import Table


def bar(index):
    return NOON + index * FOUR_HOURS


def test_forecast_is_evaluated_only_against_its_target_bar(spark):
    prices = {
        0: (100.0, 4.0),
        1: (110.0, 1.0),
        2: (110.0 + 1e-11, -1.0),
        4: (50.0, None),
    }
    rows = [
        (
            None,
            bar(index),
            bar(index + 1),
            price,
            predicted_change is not None,
            predicted_change,
            None,
        )
        for index, (price, predicted_change) in prices.items()
    ]
    evaluated_df = evaluate_forecasts(spark.createDataFrame(rows, FORECAST_SCHEMA))

    assert collect_sorted_tuples(
        evaluated_df, "forecast_for", "actual_pct_change", "error", "is_hit"
    ) == [
        (bar(1), 10.0, -6.0, True),
        (bar(2), 0.0, 1.0, False),
        (bar(3), None, None, None),
    ]
    assert collect_sorted_tuples(daily_accuracy(evaluated_df)) == [
        (bar(1).date(), 2, 3.5, pytest.approx(18.5**0.5), 0.5),
        (bar(3).date(), 0, None, None, None),
    ]


def test_accuracy_report_has_one_row_per_date(spark, odd_archive, tmp_path):
    pdf = to_pandas_df(
        streams.live_forecast_accuracy(spark, odd_archive, str(tmp_path))
    )
    abs_errors_by_date = pdf.error.abs().groupby(pdf.forecast_date)
    assert (
        pdf.error.notna().any()
        and (pdf.day_judged == abs_errors_by_date.transform("count")).all()
    )
    np.testing.assert_allclose(pdf.day_mae, abs_errors_by_date.transform("mean"))
    assert Table(spark, str(tmp_path)).read().count() == pdf.forecast_date.nunique()


def test_backtest_charges_fee_on_each_position_change(spark):
    steps = [(50.0, 1.0), (-50.0, 2.0), (100.0, None), (-100.0, -1.0)]
    rows = [("aaa", bar(index), *step) for index, step in enumerate(steps)]
    schema = "symbol string, timestamp timestamp, target_pct_change_1 double"
    backtest_df = backtest(
        spark.createDataFrame(rows, f"{schema}, predicted_pct_change double"), 0.1
    )

    expected = {
        "position": [1, 1, 0, 0],
        "equity": [1.35, 0.675, 0.6075, 0.6075],
        "drawdown": [0, 0.5, 0.55, 0.55],
        "hold_equity": [1.35, 0.675, 1.35, 0],
    }
    for name, expected_values in expected.items():
        assert values(backtest_df, name, order=["timestamp"]) == pytest.approx(
            expected_values
        )


def test_backtest_keys_match_walk_forward_forecasts(spark, odd_archive):
    backtest_df = forecasts.forecast_backtest(spark, odd_archive)
    predictions = forecasts.walk_forward_forecasts(spark, odd_archive)
    key_cols = ("symbol", "timestamp", "fold_start")
    assert (
        collect_sorted_tuples(backtest_df, *key_cols)
        == collect_sorted_tuples(predictions, *key_cols)
        != []
    )


def test_end_to_end_pipeline_publishes_one_forecast_per_closed_bar(spark, tmp_path):
    history = [make_page_candle(bar(-step), 10.0 + step % 3) for step in range(2, 42)]
    open_candle_page = page(
        [make_page_candle(bar(-1), 1e6)], fetched_at=bar(-1) + MINUTE
    )
    frames = [
        frame(event(bar(n), s=symbol), bar(n))
        for n in range(4)
        for symbol in ("AAA", "NEW")
    ]
    frames.append(frame(event(bar(0), p="999"), bar(0) + HOUR))
    archive = write_archive(
        tmp_path, candle_pages=[page(history), open_candle_page], feed_frames=frames
    )
    published = streams.exchange_to_forecasts(spark, archive, end=NOON)

    # Of the 40 closed candles, the first 12 have incomplete features and the last has no label.
    is_scored = published.predicted_pct_change.isNotNull().alias("is_scored")
    assert collect_sorted_tuples(
        published.select("symbol", "forecast_for", "sma_3", "train_rows", is_scored)
    ) == [
        ("aaa", bar(1), pytest.approx((10 + 12 + 10.5) / 3), 27, True),
        ("aaa", bar(2), pytest.approx((12 + 10.5 + 10.5) / 3), 27, True),
        ("new", bar(1), 10.5, 27, False),
        ("new", bar(2), 10.5, 27, False),
    ]
