"""Tests that approximate profiles match exact results within their error bounds."""

import numpy as np
import pytest

from tests.records import NOON, trade, write_archive
from tests.support import run_sql, collect_sorted_tuples
from tickloom.operators.profiles import estimate_distinct_counts
from tickloom.plans import features_sql, quality, research


def join_expected_rows(result_df, expected, *key_cols):
    """Pair result rows with expected rows on `key_cols`. Both sides must have the same keys."""
    actual_rows = result_df.collect()
    expected_by_key = {
        tuple(row[name] for name in key_cols): row for row in expected.to_pylist()
    }
    assert len(actual_rows) == len(expected_by_key)
    return [
        (row, expected_by_key.pop(tuple(row[name] for name in key_cols)))
        for row in actual_rows
    ]


def assert_quantiles(quantiles, values, rank_error, noise=0.0):
    """Assert that each quantile occurs in `values` and is within `rank_error` of its target rank.

    `quantiles` maps probabilities to estimates. `noise` is the floating-point tolerance.
    """
    values = np.array([value for value in values if value is not None])
    if not len(values):
        assert set(quantiles.values()) == {None}
        return
    assert list(quantiles.values()) == sorted(quantiles.values())
    for prob, quantile in quantiles.items():
        matches = np.isclose(values, quantile, rtol=noise, atol=noise)
        min_rank = np.mean((values < quantile) & ~matches)
        assert (
            matches.any()
            and min_rank - rank_error <= prob <= min_rank + matches.mean() + rank_error
        )


def test_daily_quantiles(spark, any_archive):
    exact_sql = """
    SELECT symbol, epoch_ms(timestamp)::DATE AS trade_date,
        list(price) AS prices, list(quantity) AS quantities
    FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL
    """
    result_df = quality.trade_quantiles_daily(spark, any_archive)
    for row, expected in join_expected_rows(
        result_df, run_sql(any_archive, exact_sql), "symbol", "trade_date"
    ):
        price_quantiles = {0.05: row.price_p05, 0.5: row.price_p50, 0.95: row.price_p95}
        assert row.trades == len(expected["prices"])
        assert_quantiles(price_quantiles, expected["prices"], 0.01)
        assert_quantiles(
            {0.5: row.quantity_p50, 0.99: row.quantity_p99},
            expected["quantities"],
            0.01,
        )


def test_delay_quantiles(spark, any_archive):
    exact_sql = """
    SELECT epoch_ms(epoch_ms(received_at))::DATE AS received_date,
        list(epoch_us(received_at) // 1000 - timestamp) AS delays
    FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL
    """
    result_df = quality.trade_delay_quantiles(spark, any_archive)
    for row, expected in join_expected_rows(
        result_df, run_sql(any_archive, exact_sql), "received_date"
    ):
        delays = expected["delays"]
        late_count = sum(delay > 600_000 for delay in delays)
        assert (row.trades, row.late_trades, row.max_delay) == (
            len(delays),
            late_count,
            max(delays),
        )
        delay_quantiles = {0.5: row.delay_p50, 0.95: row.delay_p95, 0.99: row.delay_p99}
        assert_quantiles(delay_quantiles, delays, 0.001)


def test_distinct_estimates(spark, any_archive):
    exact_sql = """
    SELECT epoch_ms(timestamp)::DATE AS trade_date, count(*) AS deliveries,
        count(DISTINCT (symbol, trade_id)) AS trades, count(DISTINCT symbol) AS symbols
    FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ROLLUP (trade_date)
    """
    result_df = quality.distinct_trades_estimate(spark, any_archive)
    for row, expected in join_expected_rows(
        result_df, run_sql(any_archive, exact_sql), "trade_date"
    ):
        expected_counts = pytest.approx(
            (expected["trades"], expected["symbols"]), rel=0.03, abs=2
        )
        assert row.deliveries == expected["deliveries"]
        assert (row.distinct_trades, row.active_symbols) == expected_counts


def test_distinct_estimates_are_accurate_at_high_cardinality(spark):
    trades_df = spark.range(600_000).selectExpr(
        "string(id % 1000) AS symbol", "id div 2000 AS trade_id", "0L AS timestamp"
    )
    totals_df = (
        estimate_distinct_counts(trades_df)
        .filter("trade_date IS NULL")
        .drop("trade_date")
    )
    assert collect_sorted_tuples(totals_df) == [
        pytest.approx((600_000, 300_000, 1000), rel=0.03)
    ]


def test_day_without_prices_has_null_price_quantiles(spark, tmp_path):
    archive = write_archive(
        tmp_path, trades=[trade(None, NOON, price=None, quantity=0.0)]
    )
    result_df = quality.trade_quantiles_daily(spark, archive)
    assert collect_sorted_tuples(result_df) == [
        (None, NOON.date(), 1, None, None, None, 0.0, 0.0)
    ]


def test_monthly_distributions(spark, any_archive):
    exact_sql = f"""
    SELECT feature, date_trunc('month', timestamp)::DATE AS month_start, list(value) AS cells
    FROM (SELECT timestamp, COLUMNS(* EXCLUDE (symbol, timestamp, target_pct_change_1))::DOUBLE
          FROM ({features_sql.CANDLE_TRAINING_SET}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (timestamp))))
    GROUP BY ALL
    """
    result_df = research.feature_distribution_profile(spark, any_archive)
    for row, expected in join_expected_rows(
        result_df, run_sql(any_archive, exact_sql), "feature", "month_start"
    ):
        values = expected["cells"]
        assert (row.missing, row.present) == (
            values.count(None),
            len(values) - values.count(None),
        )
        assert_quantiles(
            {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, values, 0.01, noise=1e-9
        )
