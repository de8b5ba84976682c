"""Queries for individual indicators and derived signals over the sampled price series.

Indicators add columns to every point, including duplicates. Series are partitioned by exact symbol
and ordered by timestamp (nulls first), then `point_id`. The periods mentioned in these docstrings
are defaults.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import features, signals
from tickloom.operators.elapsed import add_time_based_sma
from tickloom.operators.exponential import Macd
from tickloom.operators.features import AVERAGE_PERIODS
from tickloom.operators.indicators import BollingerBands
from tickloom.operators.series import POINTS
from tickloom.plans.inputs import Periods, price_points


def sma(
    spark: SparkSession, archive: str, periods: Periods = AVERAGE_PERIODS
) -> DataFrame:
    """Compute simple moving averages over each symbol's last 3, 6, 12, 24 and 72 points."""
    return features.add_sma(price_points(spark, archive), periods, series=POINTS)


def ema(
    spark: SparkSession, archive: str, periods: Periods = AVERAGE_PERIODS
) -> DataFrame:
    """Compute exponential moving averages of 3, 6, 12, 24 and 72 points, seeded with the SMA.

    The previous average is carried forward when the price is missing.
    """
    return features.add_ema(price_points(spark, archive), periods, series=POINTS)


def bollinger_bands(
    spark: SparkSession, archive: str, period: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands: the 20-point rolling mean plus and minus two standard deviations.

    Uses the sample standard deviation, so the outer bands are null until there are two prices.
    """
    bands = BollingerBands(period, deviations)
    return features.add_bollinger_bands(
        price_points(spark, archive), bands, series=POINTS
    )


def rsi(spark: SparkSession, archive: str, period: int = 14) -> DataFrame:
    """Compute the relative strength index over 14 points.

    RSI is gains as a percentage of total absolute price changes, or 100 if there are no losses.
    """
    return features.add_rsi(price_points(spark, archive), period, series=POINTS)


def macd(
    spark: SparkSession, archive: str, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD trend indicator: the 12-point EMA minus the 26-point EMA.

    `macd_signal` is the 9-point simple moving average of the MACD line, and `macd_histogram` is the
    line minus the signal.
    """
    return features.add_macd(
        price_points(spark, archive), Macd(fast, slow, signal), series=POINTS
    )


def volatility(spark: SparkSession, archive: str, period: int = 5) -> DataFrame:
    """Compute the five-point rolling standard deviation, absolute and as a percentage of price."""
    return features.add_volatility(price_points(spark, archive), period, series=POINTS)


def momentum(
    spark: SparkSession, archive: str, periods: Periods = (1, 3, 6)
) -> DataFrame:
    """Compute percent price changes at lags of 1, 3 and 6 points.

    The change is null if either price is missing or the lagged price is 0.
    """
    return features.add_momentum(price_points(spark, archive), periods, series=POINTS)


def prediction_targets(
    spark: SparkSession, archive: str, horizon: int = 1
) -> DataFrame:
    """Label each point with the next price, the percent change to it and its direction.

    The direction is 1 for an increase and 0 otherwise, including at the end of a series.
    """
    return features.add_targets(price_points(spark, archive), horizon, series=POINTS)


def time_features(spark: SparkSession, archive: str) -> DataFrame:
    """Extract each point's UTC hour, weekday, day, month and weekend flag.

    Weekdays run from 1 for Sunday to 7 for Saturday.
    """
    return features.add_calendar(price_points(spark, archive).drop("price"))


def sma_by_elapsed_time(spark: SparkSession, archive: str) -> DataFrame:
    """Compute moving averages over the last 12, 24 and 48 hours and the last 4 and 12 days.

    Use instead of `sma` for irregularly spaced points, where row-based windows have no fixed
    duration. Points with the same timestamp are included in each other's windows.
    """
    return add_time_based_sma(price_points(spark, archive), series=POINTS)


def macd_crossovers(spark: SparkSession, archive: str) -> DataFrame:
    """Find the points where a symbol's MACD line crosses its signal line.

    `side` is `bullish` for a cross above the signal and `bearish` for a cross below. The initial
    side of a series does not count as a crossover.
    """
    return signals.find_macd_crossovers(price_points(spark, archive))


def bollinger_breakout_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs of consecutive points that are all above, or all below, their Bollinger bands.

    Returns one row per run with its first point, start and end times, length and extreme price.
    """
    return signals.find_breakout_runs(price_points(spark, archive))
