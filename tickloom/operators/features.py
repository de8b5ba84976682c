"""The standard feature set, the model inputs, and a convenience wrapper for each indicator.

To add several indicators, a single `add_indicators` call is cheaper than chaining these wrappers.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickloom.operators.exponential import Macd
from tickloom.operators.indicators import (
    BollingerBands,
    Indicators,
    ShiftSpec,
    add_indicators,
    build_warm_up_rows,
)
from tickloom.operators.series import SeriesSpec
from tickloom.schemas import DOUBLE, INT, build_schema

# In four-hour bars: 12 hours, and 1, 2, 4 and 12 days.
AVERAGE_PERIODS = (3, 6, 12, 24, 72)

# The 33 standard columns, with periods chosen for four-hour bars.
ALL_FEATURES = Indicators(
    calendar=True,
    sma=(3, 6, 9, 12, 24, 72),
    ema=(3, 6, 9, 12, 24, 72),
    bollinger=BollingerBands(24, 2),
    rsi=14,
    macd=Macd(3, 9, 4),
    volatility=6,
    momentum=(1, 3, 6, 12),
    horizon=1,
)
# Bar prices are means of trade prices, so their floating-point error depends on summation order.
BAR_FEATURES = replace(ALL_FEATURES, tolerance=1e-12)

# The forecast models' 28 inputs in their declared order, followed by the target column.
MODEL_INPUTS = (
    "price",
    "volume",
    "sma_3",
    "sma_6",
    "sma_12",
    "sma_24",
    "sma_72",
    "ema_3",
    "ema_6",
    "ema_12",
    "ema_24",
    "ema_72",
    "rsi_14",
    "bb_upper",
    "bb_lower",
    "bb_middle",
    "macd",
    "macd_signal",
    "macd_hist",
    "volatility_6",
    "volatility_pct_6",
    "momentum_1",
    "momentum_3",
    "momentum_6",
    "momentum_12",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
)
MODEL_TARGET = "target_pct_change_1"
CALENDAR_INPUTS = MODEL_INPUTS[-3:]
MODEL_INPUT_SCHEMA = build_schema(
    **{name: INT if name in CALENDAR_INPUTS else DOUBLE for name in MODEL_INPUTS}
)

# Maps model inputs to feature columns where the names differ.
_INPUT_TO_FEATURE = {
    "bb_upper": "bb_upper_24",
    "bb_lower": "bb_lower_24",
    "bb_middle": "bb_middle_24",
    "macd": "macd_line",
    "macd_hist": "macd_histogram",
}


def model_input_columns() -> list[Column]:
    """Return expressions that select `MODEL_INPUTS` from price, volume and the standard features."""
    return [
        expr(f"{_INPUT_TO_FEATURE.get(name, name)} AS {name}") for name in MODEL_INPUTS
    ]


def add_all_features(
    df: DataFrame, price: str = "price", series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Add the 33 standard calendar, indicator and label columns."""
    return add_indicators(df, ALL_FEATURES, price, series)


def compute_latest_features(
    df: DataFrame, price: str = "price", series: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Return the latest row of each series with the standard indicators.

    Only the EMAs are computed over the full history.
    """
    indicators = ALL_FEATURES.without_labels()
    features_df = add_indicators(
        build_warm_up_rows(df, indicators, price, series),
        indicators,
        price,
        replace(series, bounded=True),
        shifted={"_has_next": ShiftSpec(1)},
        resume=True,
    )
    return features_df.filter("NOT _has_next").drop("_has_next")


def add_sma(
    df: DataFrame,
    periods: Sequence[int] = AVERAGE_PERIODS,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add `sma_n`: the mean of the prices in the last n rows."""
    return add_indicators(df, Indicators(sma=tuple(periods)), price, series)


def add_ema(
    df: DataFrame,
    periods: Sequence[int] = AVERAGE_PERIODS,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add `ema_n`: the cumulative mean for the first n rows, then an EMA with alpha = 2/(n+1)."""
    return add_indicators(df, Indicators(ema=tuple(periods)), price, series)


def add_bollinger_bands(
    df: DataFrame,
    bands: BollingerBands = BollingerBands(),
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add `bb_middle_n`, `bb_upper_n` and `bb_lower_n`. The outer bands need at least two prices."""
    return add_indicators(df, Indicators(bollinger=bands), price, series)


def add_rsi(
    df: DataFrame,
    period: int = 14,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add `rsi_n`, ranging from 0 to 100. It is 100 when the last n rows contain no losses."""
    return add_indicators(df, Indicators(rsi=period), price, series)


def add_macd(
    df: DataFrame,
    periods: Macd = Macd(),
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add both EMAs, `macd_line`, its simple moving average `macd_signal`, and `macd_histogram`."""
    return add_indicators(df, Indicators(macd=periods), price, series)


def add_volatility(
    df: DataFrame,
    period: int = 5,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add `volatility_n` (sample standard deviation) and `volatility_pct_n` (as a percent of price)."""
    return add_indicators(df, Indicators(volatility=period), price, series)


def add_momentum(
    df: DataFrame,
    periods: Sequence[int] = (1, 3, 6),
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add `momentum_k`: the percent change from k rows earlier."""
    return add_indicators(df, Indicators(momentum=tuple(periods)), price, series)


def add_targets(
    df: DataFrame,
    horizon: int = 1,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Add the price `horizon` rows ahead, the percent change to it, and a direction flag (1 if up)."""
    return add_indicators(df, Indicators(horizon=horizon), price, series)


def add_calendar(df: DataFrame, time: str = "timestamp") -> DataFrame:
    """Add the UTC hour, weekday (1 is Sunday), day, month and weekend flag without a shuffle."""
    return add_indicators(
        df, Indicators(calendar=True), series=SeriesSpec(order=(time,))
    )
