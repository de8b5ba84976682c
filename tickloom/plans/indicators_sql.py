"""DuckDB SQL equivalents of the queries in `indicators`."""

from tickloom.plans import inputs_sql as sql

_POINT_COLUMNS = "point_id, symbol, timestamp, price"
_SERIES = sql.with_row_numbers(sql.POINTS)

SMA = f"SELECT {_POINT_COLUMNS}, {sql.sma_columns((3, 6, 12, 24, 72))} FROM {_SERIES}"

EMA = f"""
SELECT {_POINT_COLUMNS}, COLUMNS('^ema_') FROM {sql.with_emas(_SERIES, (3, 6, 12, 24, 72))}
"""

BOLLINGER_BANDS = f"SELECT {_POINT_COLUMNS}, {sql.band_columns(20)} FROM {_SERIES}"

RSI = f"SELECT {_POINT_COLUMNS}, {sql.rsi_column(14)} FROM {_SERIES}"

MACD = f"""
SELECT {_POINT_COLUMNS}, ema_12, ema_26, {sql.macd_columns(12, 26, 9)}
FROM {sql.with_emas(_SERIES, (12, 26))}
"""

VOLATILITY = f"SELECT {_POINT_COLUMNS}, {sql.volatility_columns(5)} FROM {_SERIES}"

MOMENTUM = f"SELECT {_POINT_COLUMNS}, {sql.momentum_columns((1, 3, 6))} FROM {_SERIES}"

PREDICTION_TARGETS = f"SELECT {_POINT_COLUMNS}, {sql.label_columns()} FROM {_SERIES}"

TIME_FEATURES = f"""
SELECT point_id, symbol, timestamp, {sql.calendar_columns("timestamp")} FROM ({sql.POINTS})
"""

_TIME_BASED_SMA_COLUMNS = ", ".join(
    f"""avg(if(timestamp IS NULL, NULL, price)) OVER (
        PARTITION BY symbol ORDER BY epoch_us(timestamp)
        RANGE {hours * 3_600_000_000 - 1} PRECEDING) AS sma_{name}"""
    for name, hours in {"12h": 12, "24h": 24, "48h": 48, "4d": 96, "12d": 288}.items()
)
SMA_BY_ELAPSED_TIME = (
    f"SELECT {_POINT_COLUMNS}, {_TIME_BASED_SMA_COLUMNS} FROM ({sql.POINTS})"
)

MACD_CROSSOVERS = f"""
SELECT {_POINT_COLUMNS}, if(macd_histogram > 0, 'bullish', 'bearish') AS side, macd_line, macd_signal
FROM ({MACD})
WHERE abs(macd_histogram) > 1e-9 * abs(ema_26)
QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY timestamp NULLS FIRST, point_id)
"""

BOLLINGER_BREAKOUT_RUNS = f"""
SELECT first(point_id ORDER BY place) AS first_point_id, symbol, side,
    first(timestamp ORDER BY place) AS start_time, last(timestamp ORDER BY place) AS end_time,
    count(*) AS points, if(side = 'above', max(price), min(price)) AS extreme_price
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, side ORDER BY place) AS run
    FROM (
        SELECT *, CASE WHEN price - bb_upper_20 > 1e-9 * abs(bb_middle_20) THEN 'above'
            WHEN bb_lower_20 - price > 1e-9 * abs(bb_middle_20) THEN 'below' END AS side
        FROM {sql.with_row_numbers(BOLLINGER_BANDS)}))
WHERE side IS NOT NULL
GROUP BY symbol, side, run
"""
