"""Parsing of backfill pages: exchange responses, each normally a JSON array of positional candles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower, posexplode_outer
from pyspark.sql.types import ArrayType, VariantType

from tickloom.functions.columns import with_sql_columns, with_sql_columns_once
from tickloom.functions.strict_json import (
    parse_finite_decimal,
    parse_integer,
    with_parsed_json,
)
from tickloom.schemas import (
    CANDLE_SCHEMA,
    CANDLE_VALUES_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    STRING,
    build_schema,
)

CANDLE_INTERVAL = "4h"
# Maximum number of candles the exchange returns per page.
PAGE_SIZE = 1000
REJECTED_PAGE_PART_SCHEMA = build_schema(
    page_id=LONG, position=INT, reason=STRING, content=STRING
)

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_PAGE_SUMMARY_EXPRS = {
    "outcome": """CASE
        WHEN _error IS NOT NULL THEN 'error'
        WHEN _elements IS NULL THEN 'unreadable'
        WHEN size(_elements) > 0 THEN 'candles'
        ELSE 'end' END""",
    "error_code": "_error.code",
    "_unread_body": "if(_elements IS NULL, body, NULL)",
}


def page_elements(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per element, or one row with a null `position` if it has none.

    `outcome` classifies the page: `candles`, `end` (an empty array), `error` (an object, with its
    `error_code`) or `unreadable`. `is_candle` flags elements that start with eleven valid numbers,
    which are unpacked into columns. `content` holds the text of anything that is not a candle.
    """
    parsed_df = _with_elements(pages_df)
    parsed_df = with_parsed_json(
        parsed_df,
        "_error",
        _PAGE_SUMMARY_EXPRS["_unread_body"],
        build_schema(code=LONG),
    )
    elements_df = with_sql_columns(parsed_df, _PAGE_SUMMARY_EXPRS).select(
        *("page_id", "symbol", "start_time", "fetched_at", *_PAGE_SUMMARY_EXPRS),
        posexplode_outer("_elements").alias("position", "_element"),
    )

    strings_df = with_sql_columns(
        elements_df, {"_texts": "try_cast(_element AS array<string>)"}
    )
    is_candle = " AND ".join(
        f"{name} IS NOT NULL" for name in CANDLE_VALUES_SCHEMA.names
    )
    validation_exprs = {
        "is_candle": is_candle,
        "content": f"if({is_candle}, NULL, coalesce(to_json(_element), _unread_body))",
    }
    values_df = with_sql_columns_once(strings_df, _build_candle_value_exprs("_texts"))
    return with_sql_columns(values_df, validation_exprs).drop(
        "_element", "_texts", "_unread_body"
    )


def extract_candles(elements_df: DataFrame) -> DataFrame:
    """Return the typed candles from `page_elements` output, with their source page and position."""
    return (
        elements_df.filter("is_candle")
        .withColumns({"symbol": lower("symbol"), "interval": lit(CANDLE_INTERVAL)})
        .select("page_id", "position", *CANDLE_SCHEMA.names, "fetched_at")
    )


def get_rejected_page_parts(elements_df: DataFrame) -> DataFrame:
    """Return error pages, unreadable pages and invalid elements, each with a rejection reason."""
    rejected_df = elements_df.filter("NOT is_candle AND outcome <> 'end'")
    reason_exprs = {"reason": "if(outcome = 'candles', 'bad_element', outcome)"}
    return with_sql_columns(rejected_df, reason_exprs).select(
        *REJECTED_PAGE_PART_SCHEMA.names
    )


def _with_elements(pages_df: DataFrame) -> DataFrame:
    """Parse the body into the variant array `_elements`; null unless it is a single valid array.

    Variant parsing is the fast path, but one object with a duplicate key fails the whole array.
    Such pages fall back to an array of strings, each decoded separately. Reparsing the body with
    its string literals emptied distinguishes real arrays from strings that only look like arrays.
    """
    masked_body = (
        f"""regexp_replace(nvl2(_parts, body, NULL), r'{_JSON_STRING_PATTERN}', '""')"""
    )
    parsed_df = with_parsed_json(
        pages_df, "_elements", "body", ArrayType(VariantType())
    )
    parsed_df = with_parsed_json(
        parsed_df, "_parts", _PAGE_SUMMARY_EXPRS["_unread_body"], ArrayType(STRING)
    )
    parsed_df = with_parsed_json(parsed_df, "_shapes", masked_body, ArrayType(STRING))
    array_expr = "to_variant_object(from_json(part, 'array<string>'))"
    decode_element = f"(part, shape) -> if(startswith(shape, '['), {array_expr}, CAST(part AS variant))"
    elements_col = expr(
        f"coalesce(_elements, zip_with(_parts, _shapes, {decode_element}))"
    )
    return parsed_df.withColumn("_elements", elements_col).drop("_parts", "_shapes")


def _build_candle_value_exprs(array_col: str) -> dict[str, str]:
    """Build SQL to parse `CANDLE_VALUES_SCHEMA` fields from a string array; null if missing or invalid."""
    exprs = {}
    for index, field in enumerate(CANDLE_VALUES_SCHEMA):
        raw_value = f"get({array_col}, {index})"
        dtype = field.dataType
        is_decimal = dtype == DOUBLE
        exprs[field.name] = (
            parse_finite_decimal(raw_value)
            if is_decimal
            else parse_integer(raw_value, dtype.simpleString())
        )
    return exprs
