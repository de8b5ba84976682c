"""DuckDB reference SQL for the exact (non-approximate) queries in `research`."""

from tickloom.plans import inputs_sql as sql
from tickloom.plans.bars_sql import BARS_4H
from tickloom.plans.features_sql import CANDLE_FEATURES, CANDLE_TRAINING_SET

RSI_ZONE_OUTCOMES = f"""
SELECT symbol,
    CASE WHEN round(rsi_14, 6) < 30 THEN 'oversold' WHEN round(rsi_14, 6) > 70 THEN 'overbought'
        ELSE 'neutral' END AS zone,
    count(*) AS candles, avg(target_pct_change_1) AS mean_change,
    avg(target_direction_1) AS up_share
FROM (FROM ({CANDLE_FEATURES})
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp) > 14)
WHERE target_pct_change_1 IS NOT NULL
GROUP BY ALL
"""

CALENDAR_RETURN_PROFILE = f"""
SELECT day_of_week, hour_of_day, count(*) AS candles, count(DISTINCT symbol) AS symbols,
    avg(target_pct_change_1) AS mean_change, stddev_samp(target_pct_change_1) AS stddev_change,
    avg(target_direction_1) AS up_share
FROM ({CANDLE_FEATURES}) WHERE target_pct_change_1 IS NOT NULL
GROUP BY day_of_week, hour_of_day
"""

BASELINE_FORECAST_ERRORS = f"""
SELECT symbol, predictor, count(*) AS forecasts,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT symbol, (COLUMNS('^(price|[se]ma_(3|6|12|24|72))$') - target_price_1) / price * 100
    FROM ({CANDLE_FEATURES}) WHERE target_pct_change_1 IS NOT NULL)
UNPIVOT (miss FOR predictor IN (COLUMNS(* EXCLUDE (symbol))))
GROUP BY symbol, predictor
"""

TOP_MOVERS = f"""
SELECT timestamp, if(score > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY timestamp, side ORDER BY abs(score) DESC, symbol)::INT AS place,
    symbol, price, momentum_6, rsi_14, volatility_pct_6
FROM (SELECT *, round(momentum_6, 6) AS score FROM ({CANDLE_FEATURES}))
WHERE score <> 0
QUALIFY place <= 5
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    FROM (SELECT symbol, timestamp, COLUMNS(* EXCLUDE (symbol, timestamp))::DOUBLE
          FROM ({CANDLE_TRAINING_SET}))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (symbol, timestamp)))))
SELECT column_a, column_b, count(x) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT a.name AS column_a, b.name AS column_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (symbol, timestamp) WHERE a.name < b.name)
GROUP BY column_a, column_b
"""

WATCHLIST_RETURN_CORRELATION = f"""
WITH changes AS (
    SELECT symbol, timestamp, momentum_1 AS change FROM ({CANDLE_FEATURES})
    QUALIFY change IS NOT NULL AND timestamp - INTERVAL 4 HOUR
        = lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp))
SELECT t.symbol AS tracked_symbol, o.symbol, count(*) AS pairs,
    if(min(t.change) < max(t.change) AND min(o.change) < max(o.change),
       corr(o.change, t.change), NULL) AS correlation,
    if(min(t.change) < max(t.change), regr_slope(o.change, t.change), NULL) AS beta
FROM changes t JOIN changes o ON o.timestamp = t.timestamp AND o.symbol <> t.symbol
WHERE t.symbol IN ({sql.TRACKED_SYMBOLS})
GROUP BY t.symbol, o.symbol
HAVING count(*) >= 30
"""


def _unitless_inputs_query(table_alias: str) -> str:
    prices_query = f"""
    SELECT c.symbol, timestamp, {table_alias}.price FROM ({sql.CANDLE_PRICES}) c
    JOIN ({BARS_4H}) b ON b.symbol = c.symbol AND window_start = timestamp
    """
    return f"""(
    FROM (
        SELECT * EXCLUDE (volatility_6) FROM (
            SELECT symbol, timestamp, {sql.rsi_column(14, 1e-12)}, {sql.volatility_columns(6)},
                {sql.momentum_columns((1, 3, 6, 12))}
            FROM {sql.with_row_numbers(prices_query, "timestamp")}))
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, timestamp)))))
    """


LIVE_INPUT_SKEW = f"""
SELECT feature, count(*) AS pairs, avg(bar.value - candle.value) AS bias,
    avg(abs(bar.value - candle.value)) AS mean_distance,
    stddev_samp(candle.value) AS candle_stddev, stddev_samp(bar.value) AS bar_stddev
FROM {_unitless_inputs_query("c")} candle
JOIN {_unitless_inputs_query("b")} bar USING (symbol, timestamp, feature)
GROUP BY feature
"""

_CANDIDATE_PERIODS = (3, 5, 6, 9, 12, 14, 20, 24, 26, 72)
_SIGNALS = [
    (indicator, str(n), columns, signal)
    for n in _CANDIDATE_PERIODS
    for indicator, columns, signal in (
        ("sma", sql.sma_columns((n,)), f"sma_{n} / nullif(price, 0)"),
        ("ema", f"ema_{n}", f"ema_{n} / nullif(price, 0)"),
        ("bollinger_bands", sql.band_columns(n), f"bb_upper_{n} / nullif(price, 0)"),
        ("volatility", sql.volatility_columns(n), f"volatility_pct_{n}"),
        ("rsi", sql.rsi_column(n), f"rsi_{n}"),
        ("momentum", sql.momentum_columns((n,)), f"momentum_{n}"),
    )
] + [
    ("macd", "3,9,4", sql.macd_columns(3, 9, 4), "macd_histogram / nullif(price, 0)"),
    (
        "macd",
        "12,26,9",
        sql.macd_columns(12, 26, 9),
        "macd_histogram / nullif(price, 0)",
    ),
]
_TRIALS = " UNION ALL ".join(
    f"""SELECT {trial_index} AS listed, '{indicator}' AS indicator, '{setting}' AS setting,
        count(*) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (SELECT {signal} AS x, (after - price) / nullif(price, 0) * 100 AS y
          FROM (SELECT place, price, after, {columns} FROM averaged) WHERE place > 72)
    WHERE x IS NOT NULL AND y IS NOT NULL"""
    for trial_index, (indicator, setting, columns, signal) in enumerate(_SIGNALS)
)
INDICATOR_PERIOD_SEARCH = f"""
WITH averaged AS MATERIALIZED
    {sql.with_emas(sql.with_row_numbers(sql.CANDLE_PRICES, "timestamp"), _CANDIDATE_PERIODS)}
SELECT * EXCLUDE (listed), correlation IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY indicator ORDER BY round(abs(correlation), 6) DESC NULLS LAST, listed) AS is_best
FROM ({_TRIALS})
"""
