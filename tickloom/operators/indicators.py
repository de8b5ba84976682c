"""Technical indicators and labels over price series.

`Indicators` specifies a set of columns, and `add_indicators` computes them with one shuffle and
one sort. Batch jobs, incremental updates and streams all use it, so each indicator has a single
definition.

Periods are measured in rows, not time. Rows at the start of a series use partial windows. A row
with a null price occupies a position in the window frame but is ignored by its aggregates.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.functions import formulas
from tickloom.functions.columns import quoted, with_sql_columns
from tickloom.operators import exponential, rolling
from tickloom.operators.exponential import Macd
from tickloom.operators.series import BORROWED, PRICE, Segments, SeriesSpec
from tickloom.schemas import DOUBLE, INT, TIMESTAMP, build_schema


class BollingerBands(NamedTuple):
    """The window size in rows, and the bands' distance from the mean in sample standard deviations."""

    period: int = 20
    deviations: float = 2.0


class ShiftSpec(NamedTuple):
    """A lead of `offset` rows, or a lag if the offset is negative.

    Attributes:
        column: The input column to shift. If None, the result is whether the offset row exists.
    """

    offset: int
    column: str | None = None

    def over(self, window: str) -> str:
        """Return the SQL expression for this shift over `window`."""
        if self.column is None:
            return f"lead(true, {self.offset}, false) OVER ({window})"
        return f"lead({quoted(self.column)}, {self.offset}) OVER ({window})"


@dataclass(frozen=True)
class Indicators:
    """A set of calendar, indicator and label columns to compute.

    Attributes:
        calendar: Whether to add the hour, weekday, day, month and weekend flag, in UTC.
        sma: Periods of simple moving averages.
        ema: Periods of exponential moving averages, each seeded with the mean of its first rows.
        bollinger: Bollinger Bands: the mean price plus and minus a multiple of the standard deviation.
        rsi: Period of the relative strength index, based on simple averages of gains and losses.
        macd: MACD periods. Adds the line, signal and histogram, along with both EMAs.
        volatility: Period of the sample standard deviation, also added as a percentage of the price.
        momentum: Lags, in rows, for percent changes.
        horizon: How many rows ahead the labels look: price, percent change and direction.
        strict_direction: Whether the direction is null instead of 0 when the change is null.
        tolerance: Relative tolerance within which prices are treated as equal for RSI and direction.
    """

    calendar: bool = False
    sma: tuple[int, ...] = ()
    ema: tuple[int, ...] = ()
    bollinger: BollingerBands | None = None
    rsi: int | None = None
    macd: Macd | None = None
    volatility: int | None = None
    momentum: tuple[int, ...] = ()
    horizon: int | None = None
    strict_direction: bool = False
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if any(period < 1 for period in self._periods) or (self.horizon or 0) < 0:
            raise ValueError(
                f"periods must be at least 1, and labels must look ahead: {self}"
            )

    @property
    def _periods(self) -> list[int]:
        optional_periods = (
            self.bollinger.period if self.bollinger else None,
            self.rsi,
            self.volatility,
        )
        configured_periods = [
            period for period in optional_periods if period is not None
        ]
        return [
            *self.sma,
            *self.ema,
            *(self.macd or ()),
            *self.momentum,
            *configured_periods,
        ]

    @property
    def ema_periods(self) -> list[int]:
        """All EMA periods, including those used by the MACD."""
        return sorted(
            {*self.ema, *((self.macd.fast, self.macd.slow) if self.macd else ())}
        )

    @property
    def ema_columns(self) -> list[str]:
        """Names of the EMA columns, which summarize a series' full history."""
        return [f"ema_{period}" for period in self.ema_periods]

    @property
    def lookback(self) -> int:
        """The number of preceding rows sufficient to compute a row, given their `ema_columns`."""
        return max(self._periods, default=0)

    @property
    def lookahead(self) -> int:
        """The number of following rows that a row depends on."""
        return self.horizon or 0

    @property
    def is_old(self) -> ShiftSpec:
        """A shift that flags rows too old to be needed by the latest row or any future row."""
        return ShiftSpec(self.lookback + max(self.lookahead, 1))

    @property
    def columns(self) -> list[str]:
        """Names of the added columns, in order."""
        names = list(formulas.CALENDAR_COLUMNS) if self.calendar else []
        names += [f"sma_{period}" for period in self.sma] + self.ema_columns
        if self.bollinger:
            names += [
                f"bb_{band}_{self.bollinger.period}"
                for band in ("middle", "upper", "lower")
            ]
        if self.rsi:
            names.append(f"rsi_{self.rsi}")
        if self.macd:
            names += ["macd_line", "macd_signal", "macd_histogram"]
        if self.volatility:
            names += [
                f"volatility_{self.volatility}",
                f"volatility_pct_{self.volatility}",
            ]
        names += [f"momentum_{period}" for period in self.momentum]
        if self.horizon:
            labels = ("price", "pct_change", "direction")
            names += [f"target_{label}_{self.horizon}" for label in labels]
        return list(dict.fromkeys(names))

    @property
    def schema(self) -> StructType:
        """Names and types of the added columns."""
        int_columns = {*formulas.CALENDAR_COLUMNS, f"target_direction_{self.horizon}"}
        return build_schema(
            **{name: INT if name in int_columns else DOUBLE for name in self.columns}
        )

    def without_labels(self) -> "Indicators":
        """Return a copy without the label columns, which depend on future rows."""
        return replace(self, horizon=None)


def add_indicators(
    df: DataFrame,
    indicators: Indicators,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
    *,
    shifted: Mapping[str, ShiftSpec] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Add the columns of `indicators` to every row, replacing columns of the same names.

    Unless the series are `bounded`, this call computes their sizes, so `df` is read more than once.
    Materialize it first if it is expensive to compute.

    Args:
        price: The numeric input column. NaN and infinities are treated as missing.
        series: The series key and sort order. Long series are split across several tasks.
        shifted: Additional lead or lag columns, keyed by output name.
        resume: Whether to resume the EMAs from existing values. Each series may begin with rows
            whose `ema_columns` are already populated, such as those from `build_warm_up_rows`.
    """
    shifted = shifted or {}
    offsets = [shift.offset for shift in shifted.values()]
    lookback = max([indicators.lookback, *(-offset for offset in offsets)])
    lookahead = max([indicators.lookahead, *offsets])
    output_columns = [*indicators.columns, *shifted]
    passthrough_columns = [
        quoted(name) for name in df.columns if name not in output_columns
    ]
    calendar = _calendar_exprs(df, series.order[0]) if indicators.calendar else {}

    if lookback or lookahead or shifted:
        seed_columns = indicators.ema_columns if resume else []
        df = df.selectExpr(
            *passthrough_columns,
            *seed_columns,
            f"{formulas.finite_or_null(quoted(price))} AS {PRICE}",
        )
        segments = series.segments(df, lookback, lookahead)
        df = _partition_by_segment(df, segments, indicators.ema_periods)
        df = _add_window_indicators(df, segments, indicators, shifted)
        if segments.is_split:
            df = df.filter(f"NOT {BORROWED}")
    output_exprs = (
        f"{calendar.get(name, quoted(name))} AS {quoted(name)}"
        for name in output_columns
    )
    return df.selectExpr(*passthrough_columns, *output_exprs)


def build_warm_up_rows(
    history_df: DataFrame,
    indicators: Indicators,
    price: str = "price",
    series: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Return the trailing rows of each series needed by `indicators`, with their `ema_columns`.

    These are sufficient to compute the latest row and, with `resume`, any subsequent rows.
    """
    ema_indicators = Indicators(ema=tuple(indicators.ema_periods))
    shifted = {"_is_old": indicators.is_old}
    ema_df = add_indicators(history_df, ema_indicators, price, series, shifted=shifted)
    return ema_df.filter("NOT _is_old").drop("_is_old")


def _calendar_exprs(df: DataFrame, time: str) -> dict[str, str]:
    """Build SQL for the calendar columns. Dates and timezone-naive timestamps are treated as UTC."""
    timestamp = quoted(time)
    if df.schema[time].dataType != TIMESTAMP:
        diff_args = f"TIMESTAMP_NTZ '1970-01-01', {timestamp}::timestamp_ntz"
        timestamp = f"timestamp_micros(timestampdiff(MICROSECOND, {diff_args}))"
    return formulas.calendar_fields(timestamp)


def _partition_by_segment(
    df: DataFrame, segments: Segments, ema_periods: list[int]
) -> DataFrame:
    """Repartition by segment, adding the overlap rows and EMA seed rows that each segment needs."""
    if not segments.is_split:
        return segments.spread(df)
    segmented_df = segments.overlapping(df)
    if ema_periods:
        seeds_df = exponential.build_seed_rows(df, segments, ema_periods)
        segmented_df = segmented_df.unionByName(seeds_df, allowMissingColumns=True)
    return segments.spread(segmented_df)


def _add_window_indicators(
    df: DataFrame,
    segments: Segments,
    indicators: Indicators,
    shifted: Mapping[str, ShiftSpec],
) -> DataFrame:
    """Apply the window functions, which share a single sort, and then the EMA scan."""
    window = segments.window
    bands = indicators.bollinger
    shift_exprs = {name: shift.over(window) for name, shift in shifted.items()}
    df = with_sql_columns(
        df, {**_price_comparison_exprs(window, indicators), **shift_exprs}
    )
    periods = {
        *indicators.sma,
        bands.period if bands else None,
        indicators.volatility,
    } - {None}
    df = rolling.add_moments(df, window, periods)
    df = with_sql_columns(df, _rolling_stat_exprs(window, indicators))
    if indicators.ema_periods:
        df = exponential.scan(df, segments, indicators.ema_periods, indicators.macd)
    histogram = {"macd_histogram": "macd_line - macd_signal"} if indicators.macd else {}
    return with_sql_columns(df, {**histogram, **_label_exprs(indicators)})


def _price_comparison_exprs(window: str, indicators: Indicators) -> dict[str, str]:
    """Build SQL for the lag and lead columns: momentum, RSI gains and losses, and the target price."""

    def lag_price(offset: int) -> str:
        return f"lag({PRICE}, {offset}) OVER ({window})"

    exprs = {
        f"momentum_{n}": formulas.momentum(PRICE, lag_price(n))
        for n in indicators.momentum
    }
    if indicators.rsi:
        change = formulas.price_change(lag_price(1), PRICE, indicators.tolerance)
        exprs.update(_gain=f"greatest({change}, 0D)", _loss=f"greatest(-{change}, 0D)")
    if horizon := indicators.horizon:
        exprs[f"target_price_{horizon}"] = ShiftSpec(horizon, PRICE).over(window)
    return exprs


def _rolling_stat_exprs(window: str, indicators: Indicators) -> dict[str, str]:
    """Build SQL for the rolling statistics: SMAs, Bollinger Bands, volatility and RSI."""
    exprs = {f"sma_{period}": rolling.mean(period) for period in indicators.sma}
    if indicators.bollinger:
        period, deviations = indicators.bollinger
        middle = rolling.mean(period)
        width = f"{rolling.stddev(period)} * {deviations}D"
        exprs[f"bb_middle_{period}"] = middle
        exprs[f"bb_upper_{period}"] = f"{middle} + {width}"
        exprs[f"bb_lower_{period}"] = f"{middle} - {width}"
    if period := indicators.volatility:
        exprs[f"volatility_{period}"] = rolling.stddev(period)
        exprs[f"volatility_pct_{period}"] = formulas.percent_of(
            rolling.stddev(period), PRICE
        )
    if period := indicators.rsi:
        over_clause = f"OVER ({window} ROWS {period - 1} PRECEDING)"
        gains = f"sum(_gain) {over_clause}"
        losses = f"sum(_loss) {over_clause}"
        exprs[f"rsi_{period}"] = formulas.relative_strength_index(gains, losses)
    return exprs


def _label_exprs(indicators: Indicators) -> dict[str, str]:
    """Build SQL for the percent change to the target price and its direction."""
    if not (horizon := indicators.horizon):
        return {}
    target = f"target_price_{horizon}"
    pct_change = formulas.percent_of(f"{target} - {PRICE}", PRICE)
    thresholded_change = formulas.percent_of(
        formulas.price_change(PRICE, target, indicators.tolerance), PRICE
    )
    direction = formulas.flag(f"{thresholded_change} > 0")
    if indicators.strict_direction:
        direction = f"if({pct_change} IS NULL, NULL, {direction})"
    return {
        f"target_pct_change_{horizon}": pct_change,
        f"target_direction_{horizon}": direction,
    }
