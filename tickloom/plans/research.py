"""Exploratory analyses of the candle history to guide feature selection."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import FOUR_HOURS
from tickloom.models.examples import build_training_examples
from tickloom.operators import research
from tickloom.operators.bars import build_trade_bars
from tickloom.operators.correlation import (
    compute_column_correlations,
    correlate_with_tracked_symbols,
)
from tickloom.operators.exponential import Macd
from tickloom.operators.features import MODEL_INPUTS, MODEL_TARGET
from tickloom.operators.profiles import compute_monthly_distributions
from tickloom.operators.tuning import search_periods
from tickloom.plans.inputs import Periods, read_stored_candles, read_tracked_symbols
from tickloom.sources.archive import read_archive


def rsi_zone_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize next-candle returns by symbol and RSI zone to test if extremes are predictive.

    RSI below 30 is `oversold` and above 70 `overbought`. Excludes each symbol's first 14 candles.
    """
    return research.summarize_outcomes_by_rsi_zone(read_stored_candles(spark, archive))


def calendar_return_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize next-candle returns by UTC weekday and hour to check for weekly seasonality.

    All symbols are pooled, and candles are weighted equally.
    """
    return research.summarize_outcomes_by_calendar(read_stored_candles(spark, archive))


def baseline_forecast_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate the last price and each moving average as baseline forecasts of the next close.

    Returns one row per symbol and `predictor`, with bias, mean absolute error and RMSE in
    percentage points.
    """
    return research.compute_baseline_errors(read_stored_candles(spark, archive))


def top_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top five gainers and losers by six-candle return at each candle timestamp.

    Ties are broken by symbol. RSI and volatility are included for context.
    """
    return research.rank_top_movers(read_stored_candles(spark, archive))


def feature_correlations(spark: SparkSession, archive: str) -> DataFrame:
    """Compute pairwise correlations of model inputs and target to find useful or redundant inputs.

    Returns one row per pair of the 29 numeric training columns, using rows where both are non-null.
    """
    examples = build_training_examples(read_stored_candles(spark, archive))
    return compute_column_correlations(examples, [*MODEL_INPUTS, MODEL_TARGET])


def feature_distribution_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each model input's monthly distribution to detect drift that requires retraining.

    The counts are exact, and the quantiles have a rank error of at most 0.1%.
    """
    return compute_monthly_distributions(
        build_training_examples(read_stored_candles(spark, archive)), MODEL_INPUTS
    )


def watchlist_return_correlation(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's four-hour return correlation and beta against each watchlist symbol.

    Returns spanning a history gap are excluded, and a pair needs at least 30 shared timestamps.
    """
    returns = research.compute_step_returns(
        read_stored_candles(spark, archive), FOUR_HOURS
    )
    return correlate_with_tracked_symbols(
        returns, read_tracked_symbols(spark, archive), min_pairs=30
    )


def indicator_period_search(
    spark: SparkSession,
    archive: str,
    periods: Periods = (3, 5, 6, 9, 12, 14, 20, 24, 26, 72),
    macd: Periods = (3, 9, 4, 12, 26, 9),
    deviations: float = 2.0,
    horizon: int = 1,
) -> DataFrame:
    """Find the period at which each indicator correlates most strongly with the forward return.

    Returns one row per indicator and setting, with its correlation across all symbols, excluding
    each symbol's first 72 candles. `macd` is a flat sequence of (fast, slow, signal) periods.
    """
    if len(macd) % 3:
        raise ValueError("each MACD setting needs three periods")
    macd_configs = [Macd(*macd[start : start + 3]) for start in range(0, len(macd), 3)]
    return search_periods(
        read_stored_candles(spark, archive), periods, macd_configs, deviations, horizon
    )


def live_input_skew(spark: SparkSession, archive: str) -> DataFrame:
    """Measure training-serving skew between features from candle closes and from mean-price bars.

    Returns one row per unitless feature. Large differences suggest that a model will perform worse
    in production than in offline evaluation.
    """
    bars = build_trade_bars(read_archive(spark, archive, "trades"), FOUR_HOURS)
    return research.compute_bar_input_skew(read_stored_candles(spark, archive), bars)
