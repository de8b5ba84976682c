"""Helpers for comparing results regardless of row order and floating-point rounding."""

from collections.abc import Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickloom.plans.catalog import Query
from tickloom.sources.archive import ARCHIVE_SCHEMAS


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL from its sibling `_sql` module, or None if undefined."""
    module_name = f"{query.__module__}_sql"
    if not find_spec(module_name):
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


def run_sql(archive: str, statement: str, **tables: DataFrame) -> pa.Table:
    """Run DuckDB SQL over an archive's tables and the given Spark DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ARCHIVE_SCHEMAS:
            path = Path(archive) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(name)
        for name, df in tables.items():
            connection.register(name, as_arrow(df))
        return connection.sql(statement).to_arrow_table()


def as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert schemas and rows match, allowing a relative or absolute `tolerance` for floats."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), _describe_first_difference(
            actual, expected, name
        )
    for name in float_columns:
        nulls_match = actual[name].is_null().equals(expected[name].is_null())
        assert nulls_match, f"nulls differ in {name}"
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, tolerance, tolerance, err_msg=name
        )


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist())
    actual_row, expected_row = next(
        pair for pair in row_pairs if pair[0][column] != pair[1][column]
    )
    return f"{column} differs:\n  found  {actual_row}\n  wanted {expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_columns = columns or df.columns
    sort_keys = [(name, "ascending") for name in selected_columns]
    sorted_table = (
        df.select(*selected_columns)
        .toArrow()
        .sort_by(sort_keys, null_placement="at_start")
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def values(df: DataFrame, column: str, order: Sequence[str] = ("point_id",)) -> list:
    """Collect the values of `column`, sorted by the `order` columns."""
    return [row[-1] for row in collect_sorted_tuples(df, *order, column)]


def to_pandas_df(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return as_arrow(data).to_pandas()


def count_written_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet files under a folder, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the initial plan if `df` has not been executed)."""
    return df._jdf.queryExecution().executedPlan().toString()
