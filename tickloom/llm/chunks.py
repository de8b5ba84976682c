"""Utilities for applying vectorized functions to a DataFrame in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.llm.arrays import list_offsets, counts_to_offsets

MEGABYTE = 1 << 20
_MAX_ROWS = 1 << 16


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: int | str = "text",
    max_bytes: int = MEGABYTE,
    max_rows: int = _MAX_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of at most `max_rows` rows and `max_bytes` bytes in `column`.

    For list columns, `max_bytes` counts elements instead. An oversized value gets its own chunk
    and is never split.
    """
    for batch in batches:
        array = batch.column(column)
        if pa.types.is_list(array.type):
            offsets = list_offsets(array)
        else:
            offsets = counts_to_offsets(pc.binary_length(array).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            n_fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(n_fitting, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def with_computed_columns(
    df: DataFrame,
    columns_ddl: str,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    reads: Sequence[str] = ("text",),
    drops: Sequence[str] = (),
    max_bytes: int = MEGABYTE,
    max_rows: int = _MAX_ROWS,
) -> DataFrame:
    """Add the columns declared in `columns_ddl`, replacing existing columns of the same name.

    `compute` is called per chunk with the columns in `reads`; the first determines the chunk size.
    Columns in `drops` are not sent back from Python.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    names = [name.lower() for name in df.columns]
    input_idx = [names.index(name.lower()) for name in reads]
    excluded_names = {name.lower() for name in (*new_fields.names, *drops)}
    keep_idx = [i for i, name in enumerate(names) if name not in excluded_names]
    positional_df = rename_columns_by_position(df)
    schema = StructType([*(positional_df.schema[i] for i in keep_idx), *new_fields])
    output_names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, input_idx[0], max_bytes, max_rows):
            columns = [
                *chunk.select(keep_idx).columns,
                *compute(*chunk.select(input_idx).columns),
            ]
            yield pa.record_batch(columns, names=output_names)

    result_df = positional_df.mapInArrow(append_columns, schema)
    return result_df.toDF(*(df.columns[i] for i in keep_idx), *new_fields.names)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to `_0`, `_1`, ... so duplicate or dotted names can't break resolution."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
