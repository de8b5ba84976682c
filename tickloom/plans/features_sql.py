"""DuckDB SQL equivalents of the queries in `features`."""

from tickloom.plans import inputs_sql as sql
from tickloom.plans.bars_sql import BARS_4H
from tickloom.plans.ingest_sql import FEED_TO_TRADE_TOPIC

ALL_FEATURES = sql.all_features_query(
    sql.POINTS_WITH_VOLUME, "timestamp", ties="point_id"
)

CANDLE_FEATURES = sql.all_features_query(sql.CANDLE_PRICES, "timestamp")

TRADE_FEATURES_4H = sql.bar_features_query(BARS_4H)

FEED_REPLAY_TO_FEATURES = sql.bar_features_query(
    sql.bars_query(FEED_TO_TRADE_TOPIC, sql.MINUTE_MS)
)

LATEST_FEATURE_VECTOR = f"""
SELECT symbol, point_id, timestamp, {sql.MODEL_INPUT_COLUMNS} FROM ({ALL_FEATURES})
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, point_id DESC) = 1
"""

CANDLE_TRAINING_SET = f"""
SELECT symbol, timestamp, {sql.MODEL_INPUT_COLUMNS}, target_pct_change_1
FROM ({CANDLE_FEATURES}) WHERE target_pct_change_1 IS NOT NULL
"""

FEATURES_INCREMENTAL_UPDATE = f"""
SELECT * FROM ({ALL_FEATURES}) JOIN (
    SELECT point_id, CASE
        WHEN is_new THEN 'new'
        WHEN bool_or(is_new) OVER (
            PARTITION BY symbol ORDER BY timestamp NULLS FIRST, point_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 FOLLOWING) THEN 'revisited'
        ELSE 'kept' END AS status
    FROM (SELECT *, received_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS is_new FROM price_points)
) USING (point_id)
"""

FEATURES_RANGE_REBUILD = f"""
SELECT * FROM ({ALL_FEATURES}) WHERE timestamp >= '2024-03-01' AND timestamp < '2024-03-08'
"""

TRADES_WITH_KNOWN_FEATURES = f"""
SELECT t.* EXCLUDE (received_at), c.timestamp AS candle_time, c.price AS candle_price,
    ema_24, rsi_14, macd_histogram, bb_upper_24, bb_lower_24
FROM trades t LEFT JOIN (
    SELECT *, epoch_ms(timestamp) + {sql.FOUR_HOURS_MS} AS known_from,
        lead(known_from) OVER (PARTITION BY symbol ORDER BY timestamp) AS known_until
    FROM ({CANDLE_FEATURES})) c
ON c.symbol = t.symbol AND t.timestamp >= known_from AND coalesce(t.timestamp < known_until, true)
"""
