"""DuckDB reference SQL for the exact (non-approximate) queries in `quality`."""

from tickloom.plans import inputs_sql as sql
from tickloom.plans.bars_sql import BARS_4H
from tickloom.plans.ingest_sql import CANDLE_PAGES_DECODE
from tickloom.plans.inputs_sql import FOUR_HOURS_MS

FEED_FRAME_AUDIT = f"""
SELECT connection_id, kind, count(*) AS frames,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM ({sql.CLASSIFIED_FRAMES}) GROUP BY connection_id, kind
"""

FEED_REJECT_REASONS = f"""
SELECT received_at::DATE AS received_date, {sql.BAD_FIELD} AS bad_field,
    count(*) AS frames, min(frame_id) AS first_frame_id
FROM ({sql.CLASSIFIED_FRAMES}) WHERE kind = 'rejected' GROUP BY ALL
"""

TRADE_TOPIC_AUDIT = f"""
SELECT log_partition, count(*) AS messages,
    sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
    count(*) FILTER (timestamp IS NULL) AS untimed,
    count(*) FILTER (symbol IS NOT NULL AND key IS DISTINCT FROM encode(symbol)) AS wrong_keys,
    count(*) FILTER (symbol IS NOT NULL AND latest > timestamp) AS out_of_order
FROM (
    SELECT *, max(timestamp) OVER (PARTITION BY log_partition, symbol ORDER BY log_offset) AS latest
    FROM ({sql.DECODED_MESSAGES}))
GROUP BY log_partition
"""

CANDLE_PAGE_AUDIT = f"""
SELECT page_id, symbol,
    CASE WHEN elements > 0 THEN 'candles' WHEN elements = 0 THEN 'end'
        WHEN problem IS NOT NULL THEN 'error' ELSE 'unreadable' END AS outcome,
    {sql.extract_unquoted_field("problem", "code", "BIGINT")} AS error_code,
    coalesce(candles, 0) AS accepted, coalesce(elements, 0) - coalesce(candles, 0) AS skipped,
    if(elements = 0, NULL, coalesce(last_open_time + 1, start_time)) AS next_start
FROM (
    SELECT *, json_array_length({sql.parse_json("body", "ARRAY")})::BIGINT AS elements,
        {sql.parse_json("body", "OBJECT")} AS problem
    FROM candle_pages)
LEFT JOIN (
    SELECT page_id, count(*) AS candles, arg_max(open_time, position) AS last_open_time
    FROM ({CANDLE_PAGES_DECODE}) GROUP BY page_id) USING (page_id)
"""

_CANDLE_RULES = {
    "missing_value": f"list_count([{sql.CANDLE_VALUE_COLUMNS}]) < 10",
    "not_positive": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "price_order": "high < open OR high < close OR high < low OR low > open OR low > close",
    "negative_amount": """number_of_trades < 0 OR volume < 0 OR quote_asset_volume < 0
        OR taker_buy_base_asset_volume < 0 OR taker_buy_quote_asset_volume < 0""",
    "taker_excess": """taker_buy_base_asset_volume > volume
        OR taker_buy_quote_asset_volume > quote_asset_volume""",
    "off_grid": f"open_time % {FOUR_HOURS_MS} <> 0",
    "wrong_length": f"close_time <> open_time + {FOUR_HOURS_MS - 1}",
}
CANDLE_VALIDATION = "\nUNION ALL\n".join(
    f"SELECT record_id, '{rule}' AS rule, symbol, open_time FROM candles WHERE {is_violated}"
    for rule, is_violated in _CANDLE_RULES.items()
)

_FIRST_SLOT = "epoch_ms(TIMESTAMP '2024-01-02')"
_MISSING_SLOTS = f"""
SELECT symbol,
    unnest(range({_FIRST_SLOT}, epoch_ms(TIMESTAMP '2024-04-01'), {FOUR_HOURS_MS})) AS slot
FROM (SELECT symbol FROM candles UNION {sql.TRACKED_SYMBOLS})
EXCEPT
SELECT symbol, open_time FROM candles WHERE close_time * 1000 < epoch_us(fetched_at)
"""

CANDLE_HISTORY_GAPS = f"""
SELECT symbol, min(slot) AS start_time, max(slot) AS end_time, count(*) AS missing
FROM (
    SELECT *, slot - {FOUR_HOURS_MS} * row_number() OVER (PARTITION BY symbol ORDER BY slot) AS run
    FROM ({_MISSING_SLOTS}))
GROUP BY symbol, run
"""

BACKFILL_REQUESTS = f"""
SELECT symbol, upper(symbol) AS request_symbol,
    min(slot) AS start_time, max(slot) AS end_time, count(*) AS missing
FROM ({_MISSING_SLOTS})
GROUP BY symbol, (slot - {_FIRST_SLOT}) // {1000 * FOUR_HOURS_MS}
"""

TRADE_ID_GAPS = """
SELECT symbol, lag(trade_id) OVER ids + 1 AS first_missing, trade_id - 1 AS last_missing,
    trade_id - lag(trade_id) OVER ids - 1 AS missing,
    lag(max(timestamp)) OVER ids AS time_before, min(timestamp) AS time_after
FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id
WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing > 0
"""

BARS_CANDLE_RECONCILIATION = f"""
WITH bars AS ({BARS_4H}),
finished AS (
    SELECT *, epoch_ms(open_time) AS window_start FROM ({sql.LATEST_CANDLES})
    WHERE is_closed AND epoch_ms(open_time)
        BETWEEN (SELECT min(window_start) FROM bars) AND (SELECT max(window_start) FROM bars))
SELECT symbol, window_start, CASE
        WHEN record_id IS NULL THEN 'no_candle'
        WHEN window_end IS NULL THEN 'no_trades'
        WHEN price IS NULL OR low IS NULL OR high IS NULL THEN 'unknown'
        WHEN low - price > 1e-9 * abs(price) OR price - high > 1e-9 * abs(price) THEN 'outside'
        ELSE 'inside' END AS status,
    price AS bar_price, close AS candle_close,
    bars.volume / nullif(finished.volume, 0) AS volume_share
FROM bars FULL JOIN finished USING (symbol, window_start)
"""
