"""Analyses of how indicators relate to the next price.

Each takes the stored candles and computes only the indicators it needs, over closed candles.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    inline,
    row_number,
    stddev_samp,
    unix_micros,
    when,
)

from tickloom.functions.clock import micros
from tickloom.functions.formulas import percent_of
from tickloom.operators.candles import compute_candle_indicators, get_closing_prices
from tickloom.operators.features import AVERAGE_PERIODS, BAR_FEATURES, MODEL_TARGET
from tickloom.operators.indicators import Indicators, ShiftSpec, add_indicators
from tickloom.operators.series import BARS

OVERSOLD, OVERBOUGHT = 30, 70
# Round indicators before comparing them so that floating-point error can't affect the result.
_DECIMALS = 6


def summarize_outcomes_by_rsi_zone(candles: DataFrame, period: int = 14) -> DataFrame:
    """Summarize the next price change per symbol and RSI zone, excluding RSI warm-up rows."""
    indicators = Indicators(rsi=period, horizon=1)
    features_df = compute_candle_indicators(
        candles, indicators, is_warm=ShiftSpec(-period)
    )
    rsi = F.round(f"rsi_{period}", _DECIMALS)
    zone = when(rsi < OVERSOLD, "oversold").when(rsi > OVERBOUGHT, "overbought")
    return (
        features_df.filter(col("is_warm") & col(MODEL_TARGET).isNotNull())
        .groupBy("symbol", zone.otherwise("neutral").alias("zone"))
        .agg(
            count("*").alias("candles"),
            avg(MODEL_TARGET).alias("mean_change"),
            avg("target_direction_1").alias("up_share"),
        )
    )


def summarize_outcomes_by_calendar(candles: DataFrame) -> DataFrame:
    """Summarize the next price change per UTC weekday and hour, across all symbols."""
    labelled_df = compute_candle_indicators(
        candles, Indicators(calendar=True, horizon=1)
    )
    return (
        labelled_df.dropna(subset=MODEL_TARGET)
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            count("*").alias("candles"),
            count_distinct("symbol").alias("symbols"),
            avg(MODEL_TARGET).alias("mean_change"),
            stddev_samp(MODEL_TARGET).alias("stddev_change"),
            avg("target_direction_1").alias("up_share"),
        )
    )


def compute_baseline_errors(candles: DataFrame) -> DataFrame:
    """Compute percentage errors of the last-price and moving-average forecasts per symbol."""
    indicators = Indicators(sma=AVERAGE_PERIODS, ema=AVERAGE_PERIODS, horizon=1)

    def build_metrics_sql(predictor: str) -> str:
        error = percent_of(f"{predictor} - target_price_1", "price")
        return (
            f"struct('{predictor}' AS predictor, count(*) AS forecasts, avg({error}) AS bias, "
            f"avg(abs({error})) AS mae, sqrt(avg({error} * {error})) AS rmse)"
        )

    predictors = ["price", *indicators.without_labels().columns]
    return (
        compute_candle_indicators(candles, indicators)
        .dropna(subset=MODEL_TARGET)
        .groupBy("symbol")
        .agg(
            array(*(expr(build_metrics_sql(name)) for name in predictors)).alias(
                "_errors"
            )
        )
        .select("symbol", inline("_errors"))
    )


def rank_top_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank top gainers and losers by six-row momentum per timestamp, with RSI and volatility."""
    features_df = compute_candle_indicators(
        candles, Indicators(rsi=14, volatility=6, momentum=(6,))
    )
    momentum = F.round("momentum_6", _DECIMALS)
    rank_window = Window.partitionBy("timestamp", "side").orderBy(
        F.abs(momentum).desc(), "symbol"
    )
    output_columns = ["symbol", "price", "momentum_6", "rsi_14", "volatility_pct_6"]
    return (
        features_df.filter(momentum != 0)
        .withColumn("side", when(momentum > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("timestamp", "side", "place", *output_columns)
    )


def compute_step_returns(candles: DataFrame, step: timedelta) -> DataFrame:
    """Compute the percent `change` for rows whose previous row is exactly one `step` earlier."""
    features_df = compute_candle_indicators(
        candles, Indicators(momentum=(1,)), since=ShiftSpec(-1, "timestamp")
    )
    is_one_step = unix_micros("timestamp") - unix_micros("since") == micros(step)
    return (
        features_df.filter(is_one_step)
        .dropna(subset="momentum_1")
        .select("symbol", "timestamp", col("momentum_1").alias("change"))
    )


def compute_bar_input_skew(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Measure training-serving skew between candles and bars for each dimensionless model input.

    Models train on closing prices but score live bars, whose prices are means of captured trades.
    Both versions are computed over the timestamps where a symbol has a bar and a closed candle.
    """
    indicators = Indicators(
        rsi=14,
        volatility=6,
        momentum=BAR_FEATURES.momentum,
        tolerance=BAR_FEATURES.tolerance,
    )
    feature_names = [name for name in indicators.columns if name != "volatility_6"]
    closing_prices = get_closing_prices(candles).selectExpr(
        "symbol", "timestamp AS window_start", "price AS close"
    )
    joined_df = closing_prices.join(bars, ["symbol", "window_start"])
    candle_features = add_indicators(joined_df, indicators, "close", BARS)
    renamed_df = candle_features.withColumnsRenamed(
        {name: f"candle_{name}" for name in feature_names}
    )
    stack_args = ", ".join(f"'{name}', candle_{name}, {name}" for name in feature_names)
    return (
        add_indicators(renamed_df, indicators, "price", BARS)
        .selectExpr(
            f"stack({len(feature_names)}, {stack_args}) AS (feature, candle, bar)"
        )
        .dropna()
        .groupBy("feature")
        .agg(
            count("*").alias("pairs"),
            expr("avg(bar - candle)").alias("bias"),
            expr("avg(abs(bar - candle))").alias("mean_distance"),
            stddev_samp("candle").alias("candle_stddev"),
            stddev_samp("bar").alias("bar_stddev"),
        )
    )
