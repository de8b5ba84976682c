"""DuckDB SQL equivalents of the queries in `bars`."""

from tickloom.plans import inputs_sql as sql
from tickloom.plans.inputs_sql import FOUR_HOURS_MS, MINUTE_MS

BARS_1M = sql.bars_query("FROM trades", MINUTE_MS)

BARS_4H = sql.bars_query("FROM trades", FOUR_HOURS_MS)

BARS_SLIDING = sql.bars_query("FROM trades", FOUR_HOURS_MS, 60 * MINUTE_MS)

BARS_OHLCV = f"""
SELECT symbol, open_time,
    first(price ORDER BY timestamp, trade_id NULLS FIRST, price) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY timestamp, trade_id NULLS FIRST, price) AS close,
    sum(quantity) AS volume, open_time + {FOUR_HOURS_MS - 1} AS close_time,
    sum(price * quantity) AS quote_asset_volume, count(*)::INT AS number_of_trades,
    sum(if(NOT is_buyer_maker, quantity, 0)) AS taker_buy_base_asset_volume,
    sum(if(NOT is_buyer_maker, price * quantity, 0)) AS taker_buy_quote_asset_volume,
    '4h' AS "interval"
FROM (SELECT *, floor(timestamp / {FOUR_HOURS_MS})::BIGINT * {FOUR_HOURS_MS} AS open_time
      FROM trades)
WHERE timestamp IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
GROUP BY symbol, open_time
"""

BARS_GAP_FILLED = f"""
WITH bars AS ({BARS_4H}),
grid AS (
    SELECT symbol,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 4 HOUR)) AS start
    FROM bars GROUP BY symbol)
SELECT grid.symbol, start AS window_start, start + INTERVAL 4 HOUR AS window_end,
    if(bars.window_start IS NULL,
       last_value(price IGNORE NULLS) OVER (PARTITION BY grid.symbol ORDER BY start),
       price) AS price,
    if(bars.window_start IS NULL, 0, volume) AS volume,
    bars.window_start IS NULL AS is_filled
FROM grid
LEFT JOIN bars ON bars.symbol IS NOT DISTINCT FROM grid.symbol AND bars.window_start = start
"""

BARS_LATE_TRADE_MERGE = f"""
SELECT symbol, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    avg(price) AS price, sum(quantity) AS volume, count(*) AS trades,
    count(DISTINCT monday) AS loads, max(monday) AS last_load
FROM (
    SELECT *, date_trunc('minute', epoch_ms(timestamp)) AS window_start,
        date_trunc('week', received_at)::DATE AS monday
    FROM {sql.TRADES} WHERE timestamp IS NOT NULL)
GROUP BY symbol, window_start
"""

HISTORY_LIVE_SERIES = f"""
SELECT * FROM (
    SELECT *, 'candle' AS source FROM ({sql.CANDLE_PRICES})
    UNION ALL
    SELECT symbol, window_start, price, volume, 'live'
    FROM ({sql.bars_query(sql.DECODED_MESSAGES, FOUR_HOURS_MS)}))
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY source) = 1
"""
