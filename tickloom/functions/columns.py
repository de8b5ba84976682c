"""Small helpers for building projections."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_sql_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each SQL expression with its key, for use in `selectExpr`."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add new columns from SQL expressions.

    This makes a single JVM call, whereas a wide projection of `Column` objects makes thousands.
    Streaming jobs would incur that overhead on every micro-batch.
    """
    return (
        df.selectExpr("*", *alias_sql_expressions(expressions)) if expressions else df
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, but doesn't
    push those filters down through a generator.
    """
    return explode(array(expr))


def with_sql_columns_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like `with_sql_columns`, but evaluate each expression once per row (see `evaluate_once`)."""
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_sql_expressions(expressions))})))"
    )
