"""Batch DuckDB SQL equivalents of the final results of the queries in `streams`."""

from tickloom.plans import inputs_sql as sql
from tickloom.plans.inputs_sql import DECODED_MESSAGES, FOUR_HOURS_MS, MINUTE_MS

_ON_TIME_TRADES = f"FROM ({DECODED_MESSAGES}) WHERE appended_us <= (timestamp + {10 * MINUTE_MS}) * 1000"


def _closed_bars_query(window_ms: int) -> str:
    return f"""
    SELECT * FROM ({sql.bars_query(_ON_TIME_TRADES, window_ms)})
    WHERE window_end + INTERVAL 10 MINUTE <= (SELECT epoch_ms(max(timestamp)) FROM ({_ON_TIME_TRADES}))
    """


STREAM_BARS_UPDATE = sql.bars_query(DECODED_MESSAGES, MINUTE_MS)

STREAM_BARS_SLIDING = sql.bars_query(DECODED_MESSAGES, FOUR_HOURS_MS, 60 * MINUTE_MS)

STREAM_BARS_CLOSED = _closed_bars_query(MINUTE_MS)

STREAM_TWO_SINKS = f"""
SELECT unnest(['topic', 'debug']) AS sink, * FROM ({sql.bars_query(DECODED_MESSAGES, FOUR_HOURS_MS)})
"""

STREAM_FROM_LATEST = sql.bars_query(
    f"FROM ({DECODED_MESSAGES}) WHERE appended_us >= epoch_us(TIMESTAMP '2024-04-05')",
    MINUTE_MS,
)

STREAM_CANDLE_UPSERT = (
    f"SELECT * EXCLUDE (versions, is_closed) FROM ({sql.LATEST_CANDLES})"
)

LIVE_FEATURE_STREAM = sql.bar_features_query(STREAM_BARS_UPDATE)

LIVE_FEATURE_RESTART = f"""
SELECT * EXCLUDE (target_price_1, target_pct_change_1, target_direction_1)
FROM ({sql.bar_features_query(STREAM_BARS_CLOSED)})
"""

_LATE_MINUTES = f"""
SELECT symbol, date_trunc('minute', epoch_ms(timestamp)) AS window_start, count(*) AS late_trades
FROM ({DECODED_MESSAGES}) WHERE appended_us > (timestamp + {10 * MINUTE_MS}) * 1000 GROUP BY ALL
"""
LATE_TRADE_AUDIT = f"""
SELECT late.symbol, late.window_start,
    CASE WHEN sent.window_start IS NOT NULL THEN 'published'
        WHEN whole.window_end + INTERVAL 10 MINUTE
            <= (SELECT epoch_ms(max(timestamp)) FROM ({_ON_TIME_TRADES})) THEN 'missed'
        ELSE 'open' END AS status,
    late_trades, sent.price AS published_price, sent.volume AS published_volume,
    whole.price AS full_price, whole.volume AS full_volume
FROM ({_LATE_MINUTES}) late
JOIN ({STREAM_BARS_UPDATE}) whole
    ON whole.symbol IS NOT DISTINCT FROM late.symbol AND whole.window_start = late.window_start
LEFT JOIN ({STREAM_BARS_CLOSED}) sent
    ON sent.symbol IS NOT DISTINCT FROM late.symbol AND sent.window_start = late.window_start
"""

STREAM_TARGETS = f"""
SELECT symbol, window_start, price, {sql.label_columns(1e-12)}
FROM {sql.with_row_numbers(_closed_bars_query(FOUR_HOURS_MS), "window_start")}
QUALIFY place < count(*) OVER (PARTITION BY symbol)
"""

_HISTORY_THEN_LIVE = f"""
SELECT * FROM ({sql.CANDLE_PRICES}) WHERE timestamp < '2024-04-01'
UNION ALL
SELECT symbol, window_start, price, volume FROM ({_closed_bars_query(FOUR_HOURS_MS)})
WHERE window_start >= '2024-04-01'
"""
STREAM_FEATURES_WARM_START = f"""
SELECT symbol, timestamp, {sql.MODEL_INPUT_COLUMNS}
FROM ({sql.all_features_query(_HISTORY_THEN_LIVE, "timestamp", tolerance=1e-12)})
WHERE timestamp >= '2024-04-01'
"""

# The deduplication stream emits one of these rows per trade; which one is unspecified.
ON_TIME_TRADES_SQL = f"""
SELECT symbol, trade_id, epoch_ms(timestamp) AS timestamp, price, quantity, is_buyer_maker
FROM ({_ON_TIME_TRADES}) WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
"""
