"""Provisional indicator values for each price update of an open bar.

Preceding bars are aggregated once per bar. Each provisional value is then a row-level expression
of that state and the current price, so a bar with a million trades needs no window over them.
"""

from pyspark.sql import DataFrame

from tickloom.functions import formulas
from tickloom.functions.columns import alias_sql_expressions, with_sql_columns
from tickloom.operators import rolling
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.exponential import smoothing_factor
from tickloom.operators.indicators import Indicators
from tickloom.operators.keys import join_null_safe
from tickloom.operators.series import BARS, PRICE, Segments


def add_provisional_indicators(
    bar_versions: DataFrame, bars: DataFrame, indicators: Indicators
) -> DataFrame:
    """Add `indicators` to each version of a bar, evaluated at that version's `price`.

    `bars` holds the bar series and must include the `ema_columns`. Labels are not supported
    because they depend on future bars.
    """
    if indicators.lookahead:
        raise ValueError("an open bar has no labels")
    df = join_null_safe(bar_versions, _summaries(bars, indicators), BAR_KEY)
    df = with_sql_columns(df, {PRICE: formulas.finite_or_null("price")})
    df = with_sql_columns(
        df, {f"_mean_{n}": _sma_sql(n) for n in _get_mean_periods(indicators)}
    )
    df = with_sql_columns(df, {f"ema_{n}": _ema_sql(n) for n in indicators.ema_periods})
    return with_sql_columns(df, _provisional_indicator_exprs(indicators)).select(
        *bar_versions.columns, *indicators.columns
    )


def _get_mean_periods(indicators: Indicators) -> list[int]:
    """Return the periods that need a rolling mean, including EMAs, which are seeded with one."""
    bollinger_period = indicators.bollinger.period if indicators.bollinger else None
    return sorted(
        {
            *indicators.sma,
            *indicators.ema_periods,
            bollinger_period,
            indicators.volatility,
        }
        - {None}
    )


def _summaries(bars: DataFrame, indicators: Indicators) -> DataFrame:
    """Compute the state that each bar's indicators need from the preceding bars."""
    window = Segments(BARS).window

    def lag(expr: str, offset: int = 1) -> str:
        return f"lag({expr}, {offset}) OVER ({window})"

    def aggregate_preceding(agg_expr: str, period: int) -> str:
        frame = f"{window} ROWS BETWEEN {period - 1} PRECEDING AND 1 PRECEDING"
        return f"nvl({agg_expr} OVER ({frame}), 0)" if period > 1 else "0D"

    current_price = formulas.finite_or_null("price")
    df = with_sql_columns(bars, {PRICE: lag(current_price)})
    df = rolling.add_moments(
        df, window, {n - 1 for n in _get_mean_periods(indicators) if n > 1}
    )
    state_exprs = {"_position": f"row_number() OVER ({window})", "_previous": PRICE}
    for n in _get_mean_periods(indicators):
        moments = rolling.moments(n - 1) if n > 1 else ("0D", "double(NULL)", "0D")
        state_exprs.update(
            zip((f"_count_{n}", f"_centre_{n}", f"_squares_{n}"), moments)
        )
    state_exprs.update(
        {f"_average_{n}": lag(f"ema_{n}") for n in indicators.ema_periods}
    )
    state_exprs.update(
        {f"_earlier_{n}": lag(current_price, n) for n in indicators.momentum}
    )
    if period := indicators.rsi:
        price_change = formulas.price_change(PRICE, current_price, indicators.tolerance)
        state_exprs["_gains"] = aggregate_preceding(
            f"sum(greatest({price_change}, 0D))", period
        )
        state_exprs["_losses"] = aggregate_preceding(
            f"sum(greatest(-{price_change}, 0D))", period
        )
    if macd := indicators.macd:
        macd_line = f"ema_{macd.fast} - ema_{macd.slow}"
        state_exprs["_line_sum"] = aggregate_preceding(f"sum({macd_line})", macd.signal)
        state_exprs["_lines"] = aggregate_preceding(f"count({macd_line})", macd.signal)
    return df.selectExpr(*BAR_KEY, *alias_sql_expressions(state_exprs))


def _sma_sql(n: int) -> str:
    updated_mean = f"_centre_{n} + ({PRICE} - _centre_{n}) / (_count_{n} + 1)"
    return f"coalesce({updated_mean}, _centre_{n}, {PRICE})"


def _stddev_sql(n: int) -> str:
    sum_of_squares = (
        f"_squares_{n} + nvl(({PRICE} - _centre_{n}) * ({PRICE} - _mean_{n}), 0D)"
    )
    degrees_of_freedom = f"(_count_{n} - nvl2({PRICE}, 0, 1))"
    return f"if({degrees_of_freedom} > 0, sqrt(({sum_of_squares}) / {degrees_of_freedom}), NULL)"


def _ema_sql(n: int) -> str:
    updated_ema = f"_average_{n} + {smoothing_factor(n)!r}D * ({PRICE} - _average_{n})"
    return f"if(_position <= {n}, _mean_{n}, coalesce({updated_ema}, _average_{n}, {PRICE}))"


def _provisional_indicator_exprs(indicators: Indicators) -> dict[str, str]:
    exprs = formulas.calendar_fields("window_start") if indicators.calendar else {}
    exprs.update({f"sma_{n}": f"_mean_{n}" for n in indicators.sma})
    for n in indicators.momentum:
        exprs[f"momentum_{n}"] = formulas.momentum(PRICE, f"_earlier_{n}")
    if indicators.bollinger:
        n, num_stddevs = indicators.bollinger
        exprs[f"bb_middle_{n}"] = f"_mean_{n}"
        exprs[f"bb_upper_{n}"] = f"_mean_{n} + {_stddev_sql(n)} * {num_stddevs}D"
        exprs[f"bb_lower_{n}"] = f"_mean_{n} - {_stddev_sql(n)} * {num_stddevs}D"
    if n := indicators.volatility:
        exprs[f"volatility_{n}"] = _stddev_sql(n)
        exprs[f"volatility_pct_{n}"] = formulas.percent_of(_stddev_sql(n), PRICE)
    if n := indicators.rsi:
        price_change = formulas.price_change("_previous", PRICE, indicators.tolerance)
        gains = f"_gains + greatest({price_change}, 0D)"
        losses = f"_losses + greatest(-{price_change}, 0D)"
        exprs[f"rsi_{n}"] = formulas.relative_strength_index(gains, losses)
    if macd := indicators.macd:
        macd_line = f"(ema_{macd.fast} - ema_{macd.slow})"
        signal = f"((_line_sum + {macd_line}) / (_lines + 1))"
        exprs.update(
            macd_line=macd_line,
            macd_signal=signal,
            macd_histogram=f"{macd_line} - {signal}",
        )
    return exprs
