"""DuckDB SQL equivalents of the queries in `ingest`."""

from tickloom.plans import inputs_sql as sql
from tickloom.plans.inputs_sql import CANDLE_VALUE_COLUMNS

FEED_TO_TRADE_TOPIC = f"""
SELECT symbol AS message_key, symbol, price, quantity, timestamp, trade_id, is_buyer_maker
FROM ({sql.CLASSIFIED_FRAMES}) WHERE kind = 'accepted'
"""

FEED_TRADES_DECODE = f"""
SELECT symbol, price, quantity, timestamp, trade_id, is_buyer_maker, received_at
FROM ({sql.CLASSIFIED_FRAMES}) WHERE kind = 'accepted'
"""

TRADE_MESSAGES_PARSE = f"""
SELECT log_partition, log_offset, decode(key) AS message_key, symbol, price, quantity,
    epoch_ms(timestamp) AS timestamp, trade_id, is_buyer_maker
FROM ({sql.DECODED_MESSAGES})
"""

CANDLE_PAGES_DECODE = f"""
SELECT * FROM (
    SELECT page_id, (place - 1)::INT AS position, lower(symbol) AS symbol,
        {sql.parse_integer("(element ->> '$[0]')", "BIGINT")} AS open_time,
        {sql.parse_decimal("(element ->> '$[1]')")} AS open,
        {sql.parse_decimal("(element ->> '$[2]')")} AS high,
        {sql.parse_decimal("(element ->> '$[3]')")} AS low,
        {sql.parse_decimal("(element ->> '$[4]')")} AS close,
        {sql.parse_decimal("(element ->> '$[5]')")} AS volume,
        {sql.parse_integer("(element ->> '$[6]')", "BIGINT")} AS close_time,
        {sql.parse_decimal("(element ->> '$[7]')")} AS quote_asset_volume,
        {sql.parse_integer("(element ->> '$[8]')", "INT")} AS number_of_trades,
        {sql.parse_decimal("(element ->> '$[9]')")} AS taker_buy_base_asset_volume,
        {sql.parse_decimal("(element ->> '$[10]')")} AS taker_buy_quote_asset_volume,
        '4h' AS "interval", fetched_at
    FROM (
        SELECT page_id, symbol, fetched_at,
            unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (SELECT *, json_extract({sql.parse_json("body", "ARRAY")}, '$[*]') AS elements
              FROM {sql.with_utc_timestamp("candle_pages", "fetched_at")})))
WHERE COLUMNS(*) IS NOT NULL
"""

_DEDUPLICATED_PAGE_CANDLES = f"""
SELECT * EXCLUDE (page_id, position) FROM ({CANDLE_PAGES_DECODE})
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
"""

CANDLE_BACKFILL_TO_TOPIC = f"""
SELECT symbol AS message_key, * EXCLUDE (fetched_at) FROM ({_DEDUPLICATED_PAGE_CANDLES})
WHERE open_time BETWEEN epoch_ms(TIMESTAMP '2024-01-18') AND epoch_ms(TIMESTAMP '2024-04-17')
"""

INGEST_BACKFILL_THEN_LIVE = f"""
SELECT topic, symbol, count(is_sent) AS messages, min(time) AS first_time, max(time) AS last_time
FROM (SELECT unnest(['history', 'trades']) AS topic, symbol FROM ({sql.TRACKED_SYMBOLS}))
LEFT JOIN (
    SELECT 'history' AS topic, symbol, open_time AS time, true AS is_sent
    FROM ({CANDLE_BACKFILL_TO_TOPIC})
    UNION ALL
    SELECT 'trades', symbol, timestamp, true FROM ({FEED_TO_TRADE_TOPIC})) USING (topic, symbol)
GROUP BY topic, symbol
"""

CANDLES_DEDUP = sql.LATEST_CANDLES

CANDLE_HISTORY_UPSERT = f"""
SELECT * EXCLUDE (is_incoming), CASE
    WHEN NOT is_incoming THEN 'kept'
    WHEN count(*) OVER candle = 1 THEN 'inserted'
    WHEN count(DISTINCT struct_pack({CANDLE_VALUE_COLUMNS})) OVER candle = 1 THEN 'confirmed'
    ELSE 'updated' END AS outcome
FROM (
    SELECT * EXCLUDE (record_id, versions, is_closed), false AS is_incoming FROM ({CANDLES_DEDUP})
    UNION ALL
    SELECT *, true FROM ({_DEDUPLICATED_PAGE_CANDLES}))
WINDOW candle AS (PARTITION BY symbol, open_time)
QUALIFY row_number() OVER (candle ORDER BY fetched_at DESC, is_incoming) = 1
"""

TRADES_DEDUP = f"""
SELECT *, count(*) OVER trade AS deliveries,
    count(DISTINCT struct_pack(price, quantity, timestamp, is_buyer_maker)) OVER trade > 1
        AS conflicting
FROM {sql.TRADES} WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
WINDOW trade AS (PARTITION BY symbol, trade_id)
QUALIFY row_number() OVER (trade ORDER BY received_at, timestamp NULLS LAST, price NULLS LAST,
    quantity NULLS LAST, is_buyer_maker NULLS LAST) = 1
UNION ALL
SELECT *, 1, false FROM {sql.TRADES} WHERE symbol IS NULL OR trade_id IS NULL
"""

TRADES_WATCHLIST_FILTER = f"""
SELECT symbol, upper(symbol) AS request_symbol, * EXCLUDE (symbol)
FROM (SELECT * REPLACE (lower(trim(symbol, ' ')) AS symbol) FROM {sql.TRADES})
WHERE symbol IN ({sql.TRACKED_SYMBOLS})
"""

TRADES_WRITE_BY_SYMBOL = """
SELECT symbol, count(*) AS trades, sum(quantity) AS volume,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM trades GROUP BY symbol
"""
