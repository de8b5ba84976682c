"""Strict JSON parsing that returns null for malformed input instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType, DataType

from tickloom.functions.columns import evaluate_once, quoted, with_sql_columns
from tickloom.functions.formulas import finite_or_null
from tickloom.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\s*+\z"
# Matches decimals whose exponent is small enough to keep an exact cast cheap.
_BOUNDED_EXPONENT_PATTERN = r"\A\s*+[+-]?+[\d.]++([eE][+-]?+\d{1,3})?+\s*+\z"


def with_parsed_json(
    df: DataFrame, name: str, json_expr: str, schema: DataType
) -> DataFrame:
    """Parse the SQL expression `json_expr` as JSON and add the result as column `name`.

    The result is null unless the input is exactly one well-formed value with the shape of `schema`.
    A field with a type mismatch becomes null without affecting the other fields.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array between two sentinels of the same shape. The sentinels contain a hash of the input,
    so the input cannot forge one or close the array early without being detected.
    """
    if isinstance(schema, ArrayType):
        first_type, prefix, suffix, accessor = (
            schema.elementType,
            "[",
            "]",
            "get({}, 0)",
        )
    else:
        first_type = schema[0].dataType
        key = schema[0].name
        prefix, suffix, accessor = f'{{"{key}":', "}", "{}." + quoted(key)
    quote = '"' if first_type == STRING else ""
    sentinel = f"'{prefix}{quote}', _seal, '{quote}{suffix}'"
    envelope = from_json(
        expr(
            f"""concat('{{"found":[', {sentinel}, ',', {name}, ',', {sentinel}, ']}}')"""
        ),
        build_schema(found=ArrayType(schema)),
        _STRICT_JSON_OPTIONS,
    )
    items = f"{name}.found"
    sentinel_checks = (
        f"string({accessor.format(f'get({items}, {i})')}) = _seal" for i in (0, 2)
    )
    value_sql = f"if(size({items}) = 3 AND {' AND '.join(sentinel_checks)}, get({items}, 1), NULL)"
    df = with_sql_columns(
        with_sql_columns(df, {name: json_expr}), {"_seal": f"string(xxhash64({name}))"}
    )
    parsed = df.withColumn(name, evaluate_once(envelope))
    return parsed.withColumn(name, expr(value_sql)).drop("_seal")


def parse_integer(text: str, sql_type: str) -> str:
    """Build SQL to parse a decimal string as an integer, or null if fractional or out of range."""
    as_decimal = f"try_cast({text} AS decimal(38, 18))"
    as_integer = f"if({as_decimal} % 1 = 0, try_cast({as_decimal} AS {sql_type}), NULL)"
    fallback = f"if({text} RLIKE r'{_BOUNDED_EXPONENT_PATTERN}', {as_integer}, NULL)"
    return f"coalesce(try_cast({text} AS {sql_type}), {fallback})"


def parse_finite_decimal(text: str) -> str:
    """Build SQL to parse a string as a double, or null unless it is a finite decimal number."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(text)}, NULL)"
