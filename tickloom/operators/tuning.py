"""Grid search over indicator periods, scored by correlation with the forward return."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode_outer, row_number

from tickloom.functions import formulas
from tickloom.functions.columns import with_sql_columns
from tickloom.operators import rolling
from tickloom.operators.candles import compute_candle_indicators
from tickloom.operators.correlation import pearson
from tickloom.operators.exponential import Macd
from tickloom.operators.indicators import Indicators, ShiftSpec
from tickloom.operators.series import PRICE, Segments, SeriesSpec
from tickloom.schemas import INT, STRING, build_schema
from tickloom.session import create_small_df

_TRIAL_SCHEMA = build_schema(trial=INT, indicator=STRING, setting=STRING)
_WINDOW = Segments(SeriesSpec()).window


def search_periods(
    candles: DataFrame,
    periods: Sequence[int],
    macd_configs: Sequence[Macd],
    deviations: float = 2.0,
    horizon: int = 1,
    warm_up_rows: int = 72,
) -> DataFrame:
    """Correlate each indicator setting with the percent change `horizon` rows ahead.

    Indicators in price units are normalized by price so that all symbols can be pooled. The first
    `warm_up_rows` of each symbol are excluded. `is_best` flags each indicator's highest absolute
    correlation, rounded to six decimals, with ties going to the setting listed first. Windows are
    shared across all settings.
    """
    periods = tuple(dict.fromkeys(periods))
    ema_periods = (
        *periods,
        *(period for macd in macd_configs for period in (macd.fast, macd.slow)),
    )
    indicators = Indicators(ema=ema_periods, momentum=periods, horizon=horizon)
    df = compute_candle_indicators(candles, indicators, _before=ShiftSpec(-1, "price"))
    price_change = formulas.price_change("_before", "price")
    df = with_sql_columns(
        df, {PRICE: formulas.finite_or_null("price"), "_move": price_change}
    )

    signals = _signals(periods, macd_configs, deviations)
    column_exprs = {
        "_signals": f"array({', '.join(signals.values())})",
        "_is_warm": f"row_number() OVER ({_WINDOW}) > {warm_up_rows}",
    }
    target = col(f"target_pct_change_{horizon}")
    correlations = (
        with_sql_columns(rolling.add_moments(df, _WINDOW, periods), column_exprs)
        .filter("_is_warm")
        .select(target, posexplode_outer("_signals").alias("trial", "signal"))
        .dropna()
        .groupBy("trial")
        .agg(
            count("*").alias("pairs"),
            pearson(col("signal"), target).alias("correlation"),
        )
    )

    trials = [
        dict(zip(_TRIAL_SCHEMA.names, (index, *trial)))
        for index, trial in enumerate(signals)
    ]
    abs_corr = F.round(F.abs("correlation"), 6)
    rank = row_number().over(
        Window.partitionBy("indicator").orderBy(abs_corr.desc(), "trial")
    )
    return (
        create_small_df(candles.sparkSession, trials, _TRIAL_SCHEMA)
        .join(correlations, "trial", "left")
        .fillna({"pairs": 0})
        .withColumn("is_best", (rank == 1) & abs_corr.isNotNull())
        .drop("trial")
    )


def _signals(
    periods: Sequence[int], macd_configs: Sequence[Macd], deviations: float
) -> dict[tuple[str, str], str]:
    """Build a SQL expression for each (indicator, setting) pair."""

    def trailing_window(aggregate: str, num_rows: int) -> str:
        return f"{aggregate} OVER ({_WINDOW} ROWS {num_rows - 1} PRECEDING)"

    def normalize_by_price(expr: str) -> str:
        return f"try_divide({expr}, {PRICE})"

    signals = {}
    for n in periods:
        mean, stddev = rolling.mean(n), rolling.stddev(n)
        gains, losses = (
            trailing_window(f"sum(greatest({sign}_move, 0D))", n) for sign in "+-"
        )
        indicator_exprs = {
            "sma": normalize_by_price(mean),
            "ema": normalize_by_price(f"ema_{n}"),
            "bollinger_bands": normalize_by_price(f"{mean} + {stddev} * {deviations}D"),
            "volatility": formulas.percent_of(stddev, PRICE),
            "rsi": formulas.relative_strength_index(gains, losses),
            "momentum": f"momentum_{n}",
        }
        signals.update({(name, str(n)): sql for name, sql in indicator_exprs.items()})
    for macd in macd_configs:
        macd_line = f"(ema_{macd.fast} - ema_{macd.slow})"
        histogram = f"{macd_line} - {trailing_window(f'avg{macd_line}', macd.signal)}"
        signals["macd", ",".join(map(str, macd))] = normalize_by_price(histogram)
    return signals
