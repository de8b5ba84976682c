"""Pack numeric data into binary blocks to shuffle one row per chunk and shard, not one per value."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import to_binary_array, flatten_bytes, run_offsets

SHARD_BLOCK_SCHEMA = "shard int, keys binary, values binary"
# Above this shard count, a task processes multiple shards sequentially.
_MAX_TASKS = 100_000


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard ID using its upper 32 bits."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.min_scalar_type(num_shards))


def pack_shard_blocks(
    shard_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and values into one `SHARD_BLOCK_SCHEMA` row per shard, preserving their order."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    offsets = run_offsets(shard_ids)
    packed_columns = [
        to_binary_array(offsets, column[order]) for column in (keys, values)
    ]
    block_shard_ids = shard_ids[offsets[:-1]].astype(np.int32)
    return pa.record_batch(
        [block_shard_ids, *packed_columns], names=["shard", "keys", "values"]
    )


def unpack_shard_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack one binary column of a shard's blocks into a flat array of `dtype`."""
    return np.concatenate([flatten_bytes(chunk)[0] for chunk in column.chunks]).view(
        dtype
    )


def map_shards(
    blocks: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard's blocks, partitioning shards round-robin to avoid skew."""
    repartitioned = blocks.repartitionById(min(num_shards, _MAX_TASKS), "shard")
    return repartitioned.groupBy("shard").applyInArrow(func, schema)
