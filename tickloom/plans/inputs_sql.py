"""DuckDB SQL fragments shared by the other `*_sql` modules.

Those modules define a simple reference implementation of each query, over views named after the
archive tables. The tests compare Spark results against them. Timestamps are timezone-naive UTC.
"""

MINUTE_MS = 60_000
FOUR_HOURS_MS = 14_400_000

# Model input columns, selected from the output of `all_features_query`.
MODEL_INPUT_COLUMNS = """
    price, volume, sma_3, sma_6, sma_12, sma_24, sma_72, ema_3, ema_6, ema_12, ema_24, ema_72,
    rsi_14, bb_upper_24 AS bb_upper, bb_lower_24 AS bb_lower, bb_middle_24 AS bb_middle,
    macd_line AS macd, macd_signal, macd_histogram AS macd_hist, volatility_6, volatility_pct_6,
    momentum_1, momentum_3, momentum_6, momentum_12, hour_of_day, day_of_week, is_weekend
"""
CANDLE_VALUE_COLUMNS = """
    open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
    taker_buy_base_asset_volume, taker_buy_quote_asset_volume
"""


def with_utc_timestamp(table: str, column: str) -> str:
    """Build a subquery over `table` that converts `column` to a timezone-naive UTC timestamp."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us({column})) AS {column}) FROM {table})"


TRADES = with_utc_timestamp("trades", "received_at")
POINTS = f"SELECT point_id, symbol, timestamp, price FROM {with_utc_timestamp('price_points', 'timestamp')}"
POINTS_WITH_VOLUME = f"SELECT * EXCLUDE (received_at) FROM {with_utc_timestamp('price_points', 'timestamp')}"
TRACKED_SYMBOLS = """
SELECT DISTINCT lower(trim(symbol, ' ')) AS symbol FROM watchlist WHERE trim(symbol) <> ''
"""

LATEST_CANDLES = f"""
SELECT *, count(*) OVER (PARTITION BY symbol, open_time) AS versions,
    coalesce(close_time::HUGEINT * 1000 < epoch_us(fetched_at), false) AS is_closed
FROM {with_utc_timestamp("candles", "fetched_at")}
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time ORDER BY fetched_at DESC, record_id DESC) = 1
"""

CANDLE_PRICES = f"""
SELECT symbol, epoch_ms(open_time) AS timestamp, close AS price, volume
FROM ({LATEST_CANDLES}) WHERE is_closed
"""


def parse_json(text: str, json_type: str) -> str:
    """Build SQL that parses `text` as a JSON `OBJECT` or `ARRAY`, yielding null if invalid."""
    typed_json = f"if(json_type({text}) = '{json_type}', {text}::JSON, NULL)"
    return f"CASE WHEN json_valid({text}) THEN {typed_json} END"


def extract_unquoted_field(document: str, key: str, sql_type: str) -> str:
    """Build SQL to extract a `DOUBLE`, `BIGINT` or `BOOLEAN` field if its JSON type matches."""
    integer_types = "'BIGINT', 'UBIGINT'"
    json_types = {
        "DOUBLE": f"'DOUBLE', {integer_types}",
        "BIGINT": integer_types,
        "BOOLEAN": "'BOOLEAN'",
    }
    return (
        f"CASE WHEN json_type({document}, '$.{key}') IN ({json_types[sql_type]}) "
        f"THEN try_cast({document} ->> '$.{key}' AS {sql_type}) END"
    )


def parse_decimal(text: str) -> str:
    """Build SQL that parses a decimal string as a double, yielding null if invalid or infinite."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    number = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def parse_integer(text: str, sql_type: str) -> str:
    """Build SQL that parses a whole-number string as `sql_type`, yielding null if invalid."""
    decimal_value = f"try_cast({text} AS DECIMAL(38, 18))"
    is_integer = f"{parse_decimal(text)} IS NOT NULL AND {decimal_value} = trunc({decimal_value})"
    return f"if({is_integer}, try_cast({decimal_value} AS {sql_type}), NULL)"


DECODED_MESSAGES = f"""
SELECT log_partition, log_offset, key, value, epoch_us(appended_at) AS appended_us,
    document ->> '$.symbol' AS symbol,
    {extract_unquoted_field("document", "price", "DOUBLE")} AS price,
    {extract_unquoted_field("document", "quantity", "DOUBLE")} AS quantity,
    {extract_unquoted_field("document", "timestamp", "BIGINT")} AS timestamp,
    {extract_unquoted_field("document", "trade_id", "BIGINT")} AS trade_id,
    {extract_unquoted_field("document", "is_buyer_maker", "BOOLEAN")} AS is_buyer_maker
FROM (SELECT *, {parse_json("text", "OBJECT")} AS document
      FROM (SELECT *, try(decode(value)) AS text FROM trade_messages))
"""

BAD_FIELD = """CASE
    WHEN json_type(event, '$.s') IS DISTINCT FROM 'VARCHAR' THEN 'symbol'
    WHEN price IS NULL THEN 'price'
    WHEN quantity IS NULL THEN 'quantity'
    WHEN timestamp IS NULL AND json_type(event, '$.T') IS DISTINCT FROM 'NULL' THEN 'timestamp'
    WHEN trade_id IS NULL AND json_type(event, '$.t') IS DISTINCT FROM 'NULL' THEN 'trade_id'
    WHEN is_buyer_maker IS NULL AND json_type(event, '$.m') IS DISTINCT FROM 'NULL'
        THEN 'is_buyer_maker' END"""

CLASSIFIED_FRAMES = f"""
SELECT *, CASE
    WHEN coalesce(payload, '') = '' THEN 'empty'
    WHEN event IS NULL THEN 'malformed'
    WHEN (event ->> '$.e') IS NULL THEN 'control'
    WHEN (event ->> '$.e') <> 'trade' THEN 'other_event'
    WHEN {BAD_FIELD} IS NULL THEN 'accepted'
    ELSE 'rejected' END AS kind
FROM (
    SELECT *, lower(event ->> '$.s') AS symbol,
        {parse_decimal("(event ->> '$.p')")} AS price,
        {parse_decimal("(event ->> '$.q')")} AS quantity,
        {extract_unquoted_field("event", "T", "BIGINT")} AS timestamp,
        {extract_unquoted_field("event", "t", "BIGINT")} AS trade_id,
        {extract_unquoted_field("event", "m", "BOOLEAN")} AS is_buyer_maker
    FROM (SELECT *, {parse_json("payload", "OBJECT")} AS event
          FROM {with_utc_timestamp("feed_frames", "received_at")}))
"""


def bars_query(trades_query: str, duration_ms: int, slide_ms: int | None = None) -> str:
    """Build a query that aggregates trades with epoch-millisecond timestamps into bars."""
    slide_ms = slide_ms or duration_ms
    return f"""
    SELECT symbol, epoch_ms(start) AS window_start, epoch_ms(start + {duration_ms}) AS window_end,
        avg(price) AS price, sum(quantity) AS volume
    FROM (
        SELECT *, floor(timestamp / {slide_ms})::BIGINT * {slide_ms}
            - unnest(range(0, {duration_ms}, {slide_ms})) AS start
        FROM ({trades_query}) WHERE timestamp IS NOT NULL)
    GROUP BY symbol, start
    """


def trailing_window(size: int) -> str:
    """Build a window of `size` rows ending at the current row. Requires `with_row_numbers`."""
    return f"OVER (PARTITION BY symbol ORDER BY place ROWS {size - 1} PRECEDING)"


SERIES_WINDOW = "OVER (PARTITION BY symbol ORDER BY place)"


def with_row_numbers(
    query: str, order_by: str = "timestamp NULLS FIRST, point_id"
) -> str:
    """Add the per-symbol row number (`place`) and previous and next prices (`before`, `after`)."""
    return f"""(
    SELECT *, row_number() OVER series AS place,
        lag(price) OVER series AS before, lead(price) OVER series AS after
    FROM ({query}) WINDOW series AS (PARTITION BY symbol ORDER BY {order_by}))
    """


def with_emas(numbered_query: str, periods: tuple[int, ...]) -> str:
    """Add an `ema_n` column per period to `with_row_numbers` output, using a recursive CTE."""
    initial_emas = ", ".join(f"price AS ema_{n}" for n in periods)
    recursive_emas = ", ".join(f"""CASE WHEN r.place <= {n} THEN r.mean_so_far
            ELSE coalesce(2 / {n + 1} * r.price + (1 - 2 / {n + 1}) * ema_{n},
                ema_{n}, r.price) END""" for n in periods)
    return f"""(
    WITH RECURSIVE prepared AS MATERIALIZED (
        SELECT *, avg(price) {SERIES_WINDOW} AS mean_so_far,
            dense_rank() OVER (ORDER BY symbol) AS series
        FROM {numbered_query}),
    steps AS (
        SELECT series, place, {initial_emas} FROM prepared WHERE place = 1
        UNION ALL
        SELECT r.series, r.place, {recursive_emas}
        FROM steps s JOIN prepared r ON r.series = s.series AND r.place = s.place + 1)
    SELECT * EXCLUDE (mean_so_far, series) FROM prepared JOIN steps USING (series, place))
    """


def calendar_columns(time_column: str) -> str:
    """Build SQL columns for the five calendar features."""
    return f"""
    hour({time_column})::INT AS hour_of_day, (dayofweek({time_column}) + 1)::INT AS day_of_week,
    day({time_column})::INT AS day_of_month, month({time_column})::INT AS month,
    CASE WHEN dayofweek({time_column}) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
    """


def sma_columns(periods: tuple[int, ...]) -> str:
    """Build SQL columns for the simple moving averages."""
    return ", ".join(f"avg(price) {trailing_window(n)} AS sma_{n}" for n in periods)


def band_columns(period: int) -> str:
    """Build SQL columns for Bollinger bands at two standard deviations."""
    middle = f"avg(price) {trailing_window(period)}"
    stddev = f"stddev_samp(price) {trailing_window(period)}"
    return f"""
    {middle} AS bb_middle_{period},
    {middle} + 2 * {stddev} AS bb_upper_{period},
    {middle} - 2 * {stddev} AS bb_lower_{period}
    """


def _differs_beyond_tolerance(left: str, right: str, tolerance: float) -> str:
    return (
        f"abs({left} - {right}) > {tolerance:e} * greatest(abs({left}), abs({right}))"
    )


def rsi_column(period: int, tolerance: float = 0.0) -> str:
    """Build the SQL column for the relative strength index."""
    price_changed = _differs_beyond_tolerance("price", "before", tolerance)
    avg_gain = f"avg(if({price_changed} AND price > before, price - before, 0)) {trailing_window(period)}"
    avg_loss = f"avg(if({price_changed} AND price < before, before - price, 0)) {trailing_window(period)}"
    return f"if({avg_loss} = 0, 100, 100 - 100 / (1 + {avg_gain} / {avg_loss})) AS rsi_{period}"


def macd_columns(fast: int, slow: int, signal: int) -> str:
    """Build SQL columns for the MACD line, signal and histogram. Requires `with_emas`."""
    macd_line = f"(ema_{fast} - ema_{slow})"
    signal_line = f"avg{macd_line} {trailing_window(signal)}"
    return f"{macd_line} AS macd_line, {signal_line} AS macd_signal, {macd_line} - {signal_line} AS macd_histogram"


def volatility_columns(period: int) -> str:
    """Build SQL columns for the rolling standard deviation, absolute and as a percent of price."""
    stddev = f"stddev_samp(price) {trailing_window(period)}"
    return f"""
    {stddev} AS volatility_{period}, {stddev} / nullif(price, 0) * 100 AS volatility_pct_{period}
    """


def momentum_columns(periods: tuple[int, ...]) -> str:
    """Build SQL columns for the percent price change over each period."""
    return ", ".join(
        f"(price / nullif(lag(price, {k}) {SERIES_WINDOW}, 0) - 1) * 100 AS momentum_{k}"
        for k in periods
    )


def label_columns(tolerance: float = 0.0) -> str:
    """Build SQL columns for the labels: next price, percent change and direction."""
    pct_change = "(after - price) / nullif(price, 0) * 100"
    return f"""
    after AS target_price_1, {pct_change} AS target_pct_change_1,
    if({pct_change} > 0 AND {_differs_beyond_tolerance("after", "price", tolerance)}, 1, 0) AS target_direction_1
    """


def all_features_query(
    query: str, time_column: str, ties: str = "", tolerance: float = 0.0
) -> str:
    """Add the 33 standard feature and label columns to `query`."""
    periods = (3, 6, 9, 12, 24, 72)
    order_by = f"{time_column} NULLS FIRST" + (f", {ties}" if ties else "")
    return f"""
    SELECT COLUMNS(lambda name: name NOT IN ('place', 'before', 'after') AND name NOT LIKE 'ema%'),
        {calendar_columns(time_column)}, {sma_columns(periods)}, COLUMNS('^ema_'), {band_columns(24)},
        {rsi_column(14, tolerance)}, {macd_columns(3, 9, 4)}, {volatility_columns(6)},
        {momentum_columns((1, 3, 6, 12))}, {label_columns(tolerance)}
    FROM {with_emas(with_row_numbers(query, order_by), periods)}
    """


def bar_features_query(bars: str) -> str:
    """Add the 33 standard feature and label columns to the `bars` query."""
    return all_features_query(bars, "window_start", tolerance=1e-12)
