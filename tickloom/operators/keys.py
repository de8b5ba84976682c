"""Null-safe joins and deduplication by key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tickloom.functions.columns import alias_columns


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Spark broadcasts a side only if its measured size is small, and otherwise splits skewed partitions.
    """
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(aliases[name])) for name in key)
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `version` per key, plus `aggregates` over all the key's rows.

    Uses an aggregation instead of a window, so partial aggregation removes duplicates before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in {*key, *version}]
    latest_record = F.max(struct(*version, *value_columns)).alias("_newest")
    latest_df = df.groupBy(*key).agg(latest_record, *alias_columns(aggregates))
    return latest_df.select(*key, "_newest.*", *aggregates).select(
        *df.columns, *aggregates
    )
