"""Parsing of the exchange's live feed: raw text frames, most of which are trade events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, VariantType

from tickloom.functions.columns import with_sql_columns, with_sql_columns_once
from tickloom.functions.strict_json import parse_finite_decimal, with_parsed_json
from tickloom.schemas import (
    BOOLEAN,
    FEED_FRAME_SCHEMA,
    LONG,
    STRING,
    TRADE_SCHEMA,
    build_schema,
)

REJECTED_FRAME_SCHEMA = build_schema(FEED_FRAME_SCHEMA, bad_field=STRING)

# JSON key of each trade event field. Keys are case-sensitive: `E` and `M` are different fields.
_EVENT_KEYS = {
    "event_type": "e",
    "symbol": "s",
    "price": "p",
    "quantity": "q",
    "timestamp": "T",
    "trade_id": "t",
    "is_buyer_maker": "m",
}
_NULLABLE_FIELDS_SCHEMA = build_schema(
    timestamp=LONG, trade_id=LONG, is_buyer_maker=BOOLEAN
)
_STRING_FIELDS_SCHEMA = build_schema(
    event_type=STRING, symbol=STRING, price=STRING, quantity=STRING
)
_EVENT_SCHEMA = build_schema(_STRING_FIELDS_SCHEMA, _NULLABLE_FIELDS_SCHEMA)

# `_EVENT_SCHEMA` accepts any JSON value as a string, and also yields null for missing and mistyped
# fields. Variants distinguish these cases but take four times as long, so only ambiguous frames are
# reparsed as variants. A value that starts with an uppercase letter can only be a JSON string.
_RAW_VARIANT_SCHEMA = build_schema(
    **dict.fromkeys(["symbol", *_NULLABLE_FIELDS_SCHEMA.names], VariantType())
)
_NEEDS_TYPE_CHECK_SQL = " OR ".join(
    ["left(_event.symbol, 1) NOT BETWEEN 'A' AND 'Z'"]
    + [f"_event.{name} IS NULL" for name in _NULLABLE_FIELDS_SCHEMA.names]
)

_TRADE_FIELD_EXPRS = {
    "symbol": "if(schema_of_variant(_written.symbol) <> 'STRING', NULL, lower(_event.symbol))",
    "price": parse_finite_decimal("_event.price"),
    "quantity": parse_finite_decimal("_event.quantity"),
    **{name: f"_event.{name}" for name in _NULLABLE_FIELDS_SCHEMA.names},
}
_FRAME_KIND_SQL = """CASE
    WHEN nvl(payload, '') = '' THEN 'empty'
    WHEN _event IS NULL THEN 'malformed'
    WHEN _event.event_type IS NULL THEN 'control'
    WHEN _event.event_type <> 'trade' THEN 'other_event'
    WHEN bad_field IS NOT NULL THEN 'rejected'
    ELSE 'accepted' END"""


def classify_frames(frames_df: DataFrame) -> DataFrame:
    """Add each frame's `kind`, its trade fields and, for rejected frames, the `bad_field`.

    `kind` is the first match of: `empty`, `malformed` (not a single JSON object), `control` (no
    event type), `other_event`, `rejected` (a trade with an invalid field) or `accepted`. A trade
    requires a symbol and a finite price and quantity. Its timestamp, ID and side may be null but
    must be present. Supports batch and streaming DataFrames.
    """
    is_trade = "_event.event_type = 'trade'"
    ambiguous_payload = f"if({is_trade} AND ({_NEEDS_TYPE_CHECK_SQL}), payload, NULL)"
    parsed_df = _with_parsed_event(frames_df, "_event", "payload", _EVENT_SCHEMA)
    parsed_df = _with_parsed_event(
        parsed_df, "_written", ambiguous_payload, _RAW_VARIANT_SCHEMA
    )

    checks = " ".join(
        f"WHEN {_build_invalid_field_sql(name)} THEN '{name}'"
        for name in TRADE_SCHEMA.names
    )
    bad_field = f"if({is_trade}, CASE {checks} END, NULL)"
    checked_df = with_sql_columns(
        with_sql_columns_once(parsed_df, _TRADE_FIELD_EXPRS), {"bad_field": bad_field}
    )
    return with_sql_columns(checked_df, {"kind": _FRAME_KIND_SQL}).drop(
        "_event", "_written"
    )


def get_accepted_trades(classified_df: DataFrame, *frame_columns: str) -> DataFrame:
    """Return the typed trades from accepted frames."""
    return classified_df.filter("kind = 'accepted'").select(
        *TRADE_SCHEMA.names, *frame_columns
    )


def get_rejected_frames(classified_df: DataFrame) -> DataFrame:
    """Return the trade frames that failed validation, each with its first invalid field."""
    return classified_df.filter("kind = 'rejected'").select(
        *REJECTED_FRAME_SCHEMA.names
    )


def _with_parsed_event(
    df: DataFrame, name: str, json_expr: str, schema: StructType
) -> DataFrame:
    json_schema = build_schema(
        **{_EVENT_KEYS[field.name]: field.dataType for field in schema}
    )
    # Spark resolves names case-insensitively, so rename `T` and `t` with a positional cast before use.
    return with_parsed_json(df, name, json_expr, json_schema).withColumn(
        name, col(name).cast(schema)
    )


def _build_invalid_field_sql(field: str) -> str:
    if field in _NULLABLE_FIELDS_SCHEMA.names:
        return f"{field} IS NULL AND NOT is_variant_null(_written.{field})"
    return f"{field} IS NULL"
