"""Tests for indicators using worked examples, reference implementations and invariants."""

from dataclasses import replace
from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.brute_force import compute_expected_indicators
from tests.records import NOON, make_price_point, table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
    values,
)
from tickloom.functions.clock import HOUR, MINUTE
from tickloom.operators import features
from tickloom.operators.elapsed import add_time_based_sma
from tickloom.operators.exponential import Macd, smooth_exponentially
from tickloom.operators.features import ALL_FEATURES
from tickloom.operators.indicators import (
    BollingerBands,
    Indicators,
    add_indicators,
    build_warm_up_rows,
)
from tickloom.operators.series import POINTS, SeriesSpec
from tickloom.plans.features import all_features
from tickloom.plans.indicators import sma, time_features

UNUSUAL_PERIODS = Indicators(
    sma=(1, 2, 7, 37, 250),
    ema=(1, 2, 130),
    bollinger=BollingerBands(43, 1.5),
    rsi=1,
    macd=Macd(5, 11, 1),
    volatility=2,
    momentum=(40,),
    horizon=9,
)


def create_price_series(spark, prices):
    points = [
        make_price_point("aaa", NOON + step * HOUR, price)
        for step, price in enumerate(prices)
    ]
    return table(spark, "price_points", points)


def generate_random_walk(rng, min_length):
    """Generate a random walk with zeros, constant runs and long runs of null prices."""
    prices, level = [], 100.0
    while len(prices) < min_length:
        level *= rng.lognormvariate(0, 0.05)
        runs = ([level], [None], [0.0], [level] * 30, [None] * 90)
        prices += rng.choices(runs, weights=(200, 10, 3, 1, 1))[0]
    return prices


def test_indicators_match_worked_example(spark):
    prices = [10.0, 11.0, 12.0, 11.0, 13.0, 13.0, 12.0, 14.0]
    indicators = Indicators(
        sma=(3,), ema=(3,), bollinger=BollingerBands(3), rsi=3, momentum=(1,), horizon=1
    )
    result = (
        add_indicators(create_price_series(spark, prices), indicators)
        .toArrow()
        .sort_by("point_id")
    )
    expected = {
        "sma_3": [10, 10.5, 11, 11.3333, 12, 12.3333, 12.6667, 13],
        "ema_3": [10, 10.5, 11, 11, 12, 12.5, 12.25, 13.125],
        "bb_upper_3": [None, 11.9142, 13, 12.4880, 14, 14.6427, 13.8214, 15],
        "rsi_3": [100, 100, 100, 66.6667, 75, 66.6667, 66.6667, 66.6667],
        "momentum_1": [None, 10, 9.0909, -8.3333, 18.1818, 0, -7.6923, 16.6667],
        "target_price_1": [*prices[1:], None],
        "target_direction_1": [1, 1, 0, 1, 0, 0, 1, 0],
    }
    for name, expected_values in expected.items():
        assert result[name].to_pylist() == pytest.approx(
            expected_values, abs=1e-4
        ), name


@pytest.mark.parametrize(
    "wanted", [ALL_FEATURES, UNUSUAL_PERIODS], ids=["standard", "unusual"]
)
def test_indicators_match_reference_implementation(spark, any_segments, wanted):
    rng = Random(3)
    series = {
        "busy": generate_random_walk(rng, 2500),
        None: [None] * 700 + generate_random_walk(rng, 600),
        "halted": [5.0, 6.0, *[None] * 1200, 9.0, 8.0],
        "": [-1.0, 2.0, -3.0],
        "single": [4.0],
    }
    # Hundreds of points share each timestamp, so IDs break ties and segment boundaries split tied rows.
    points = [
        make_price_point(symbol, NOON + step // 400 * HOUR if step > 5 else None, price)
        for symbol, prices in series.items()
        for step, price in enumerate(prices)
    ]
    df = table(spark, "price_points", points).orderBy(xxhash64("point_id"))
    result = add_indicators(df, wanted, series=POINTS).toArrow().sort_by("point_id")

    assert result.column_names == df.columns + wanted.columns
    expected = [
        compute_expected_indicators(prices, wanted) for prices in series.values()
    ]
    for name in replace(wanted, calendar=False).columns:
        expected_values = [value for columns in expected for value in columns[name]]
        assert result[name].null_count == expected_values.count(None), name
        actual = result[name].to_numpy()
        np.testing.assert_allclose(
            actual, np.array(expected_values, float), 1e-11, 1e-10, err_msg=name
        )


def test_constant_series_has_no_floating_point_drift(spark, any_segments):
    result = features.add_all_features(create_price_series(spark, [0.1] * 700)).filter(
        "point_id > 0"
    )
    level_cols = [
        name for name in result.columns if name.startswith(("sma", "ema", "bb"))
    ]
    change_cols = [
        "macd_line",
        "macd_signal",
        "macd_histogram",
        "volatility_6",
        "momentum_1",
    ]
    expected = (*[0.1] * len(level_cols), *[0.0] * len(change_cols), 100.0)
    assert set(collect_sorted_tuples(result, *level_cols, *change_cols, "rsi_14")) == {
        expected
    }


def test_resuming_from_warm_up_matches_full_computation(spark, any_segments):
    df = create_price_series(spark, generate_random_walk(Random(5), 1500))
    is_new = col("point_id") >= 800
    warm_up_df = build_warm_up_rows(df.filter(~is_new), ALL_FEATURES)
    incremental_df = warm_up_df.unionByName(df.filter(is_new), allowMissingColumns=True)

    assert warm_up_df.count() == ALL_FEATURES.lookback + ALL_FEATURES.lookahead
    assert_same_rows(
        add_indicators(incremental_df, ALL_FEATURES, resume=True).filter(is_new),
        add_indicators(df, ALL_FEATURES).filter(is_new),
    )


def test_features_support_custom_series_spec_and_price_column(spark):
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    multipliers = {"x": 2, "y": 4}
    records = [
        (venue, 1, day, day.day * multipliers[venue])
        for venue in multipliers
        for day in days
    ]
    df = spark.createDataFrame(
        records, "venue string, pair int, day date, `last price` int"
    )
    result = features.add_all_features(
        df, "last price", SeriesSpec(("venue", "pair"), ("day",))
    )
    assert values(result, "sma_3", ["venue", "day"]) == [2, 3, 4, 4, 6, 8]
    assert values(result, "is_weekend", ["venue", "day"]) == [0, 1, 1] * 2


def test_timestamp_ntz_is_treated_as_utc(spark):
    df = spark.createDataFrame(
        [(datetime(1969, 12, 31, 23, 30),)], "timestamp timestamp_ntz"
    )
    assert collect_sorted_tuples(features.add_calendar(df).drop("timestamp")) == [
        (23, 4, 31, 12, 0)
    ]


def test_add_all_features_overwrites_existing_feature_columns(spark):
    features_df = features.add_all_features(create_price_series(spark, [1.0, 3.0, 2.0]))
    assert_same_rows(
        features.add_all_features(features_df.withColumn("ema_3", lit(99.0))),
        features_df,
    )


def test_nan_and_infinity_are_treated_as_null(spark):
    df = create_price_series(spark, [2.0, float("nan"), float("inf"), 4.0])
    result = add_indicators(df, Indicators(sma=(3,), ema=(3,)))
    assert values(result, "sma_3") == [2, 2, 2, 4]
    assert values(result, "ema_3") == [2, 2, 2, 3]


def test_tolerance_ignores_rounding_error_and_strict_direction_is_null_when_unknown(
    spark,
):
    indicators = Indicators(rsi=3, horizon=1, tolerance=1e-12, strict_direction=True)
    result = add_indicators(
        create_price_series(spark, [0.3, 0.1 + 0.2, 0.3, 0.4]), indicators
    )
    assert values(result, "rsi_3") == [100] * 4
    assert values(result, "target_direction_1") == [0, 0, 1, None]


@pytest.mark.parametrize("periods", [{"sma": (0,)}, {"rsi": -1}, {"horizon": -1}])
def test_invalid_periods_raise_value_error(periods):
    with pytest.raises(ValueError, match="at least 1"):
        Indicators(**periods)


def test_time_based_sma_retains_precision_after_large_prices(spark, any_segments):
    prices = [1e9 + 0.1] * 400 + [1e-6] * 400
    points = [
        make_price_point("aaa", NOON + step // 2 * MINUTE, price)
        for step, price in enumerate(prices)
    ]
    df = table(spark, "price_points", points)
    means = values(add_time_based_sma(df, {"mean": HOUR}, series=POINTS), "mean")
    assert means[-200:] == pytest.approx([1e-6] * 200, rel=1e-12, abs=0)


def test_time_based_sma_is_unaffected_by_outlier_outside_window(spark, any_segments):
    points = [
        make_price_point("aaa", NOON + step * 7 * MINUTE, step % 5 + 0.1)
        for step in range(600)
    ]
    points[300]["price"] = 1e18
    durations = {"short": HOUR, "long": 3 * HOUR}
    result = add_time_based_sma(
        table(spark, "price_points", points), durations, series=POINTS
    )
    for name, window_size in {"short": 9, "long": 26}.items():
        windows = (points[max(end - window_size, 0) : end] for end in range(1, 601))
        expected = [np.mean([point["price"] for point in window]) for window in windows]
        assert values(result, name) == pytest.approx(expected, rel=1e-12)


def test_time_based_sma_bounds_partition_size_on_large_input(spark):
    df = spark.range(3_000_000).selectExpr(
        "id AS point_id",
        "if(id % 10 = 0, 'busy', string(id % 1999)) AS symbol",
        "timestamp_millis(id * 100) AS timestamp",
        "1D AS price",
    )
    partition_counts = (
        add_time_based_sma(df, series=POINTS).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 3_000_000 and max(sizes) < 250_000


def test_time_based_sma_window_bounds_have_microsecond_precision(spark):
    hour_us = 3_600_000_000
    times_us = [
        hours * hour_us + offset for hours in range(-2, 4) for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(
        enumerate(times_us), "point_id long, tick long"
    ).selectExpr(
        "point_id",
        "'aaa' AS symbol",
        "timestamp_micros(tick) AS timestamp",
        "point_id AS price",
    )
    result = add_time_based_sma(df, {"short": HOUR, "long": 3 * HOUR}, series=POINTS)
    for name, duration_us in {"short": hour_us, "long": 3 * hour_us}.items():
        windows = (
            [n for n, ts in enumerate(times_us) if end - duration_us < ts <= end]
            for end in times_us
        )
        assert values(result, name) == [np.mean(window) for window in windows]


@given(
    st.lists(
        st.tuples(st.none() | st.floats(-1e6, 1e6), st.floats(0.01, 1), st.booleans())
    )
)
def test_vectorised_smoothing_matches_recurrence(steps):
    level = 7.0
    position = 1
    expected = []
    positions = []
    for target, gain, is_series_start in steps:
        level, position = (np.nan, 1) if is_series_start else (level, position + 1)
        if target is not None:
            level = target if np.isnan(level) else level + gain * (target - level)
        expected.append(level)
        positions.append(position)
    targets, gains = (
        np.array([step[field] for step in steps], float) for field in (0, 1)
    )
    levels = smooth_exponentially(targets, gains, np.array(positions, int), carried=7.0)
    np.testing.assert_allclose(levels, expected, atol=1e-8)


def test_all_features_share_one_shuffle_and_one_sort(spark, archive):
    plan = get_physical_plan(all_features(spark, archive))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("EvalPython")) == (
        1,
        1,
        1,
    )


def test_sma_avoids_python_udfs_and_time_features_avoid_shuffles(spark, archive):
    plan = get_physical_plan(sma(spark, archive))
    assert "Python" not in plan and "volume" not in plan
    assert "Exchange" not in get_physical_plan(time_features(spark, archive))
