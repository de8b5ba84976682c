"""Pearson correlations that return null instead of NaN when either input is constant."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickloom.operators.trades import filter_tracked_symbols
from tickloom.schemas import DOUBLE, LONG, STRING, build_schema
from tickloom.session import materialize

_SIDE_STATISTICS = ("mean", "squares", "least", "greatest")
_PAIR_MOMENTS_SCHEMA = build_schema(
    column_a=STRING,
    column_b=STRING,
    pairs=LONG,
    products=DOUBLE,
    **{
        f"{statistic}_{side}": DOUBLE for statistic in _SIDE_STATISTICS for side in "ab"
    },
)


def compute_column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and correlation for each column pair, using pairwise-complete rows.

    Hundreds of `corr` aggregates would generate too much code to compile. Instead, each task
    computes central moments with a few matrix products, and these are pooled per column pair.
    """
    names = sorted(columns)
    numeric_df = df.select(*(col(name).cast("double") for name in names))
    moments_df = numeric_df.mapInArrow(
        partial(_compute_partition_moments, names=names), _PAIR_MOMENTS_SCHEMA
    )

    # Include every column pair, even when the input is empty and no task runs.
    column_a = col("column_a")
    column_b = col("column_b")
    all_pairs_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(names)).alias("column_a"), lit(0).alias("pairs"))
        .withColumn("column_b", explode(lit(names)))
        .filter(column_a < column_b)
    )

    pair_window = Window.partitionBy(column_a, column_b)
    weight = col("pairs")

    def offset_from_pooled_mean(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(weight * mean).over(pair_window), F.sum(weight).over(pair_window)
        )

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(col(moment) + weight * col(f"_off_{left}") * col(f"_off_{right}"))

    def has_variance(side: str) -> Column:
        return F.min(f"least_{side}") < F.max(f"greatest_{side}")

    denominator = sqrt(pool_moment("squares_a", "a", "a")) * sqrt(
        pool_moment("squares_b", "b", "b")
    )
    correlation = when(
        has_variance("a") & has_variance("b"),
        _clamped_correlation(pool_moment("products", "a", "b"), denominator),
    )
    return (
        moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .withColumns({f"_off_{side}": offset_from_pooled_mean(side) for side in "ab"})
        .groupBy(column_a, column_b)
        .agg(F.sum(weight).alias("pairs"), correlation.alias("correlation"))
    )


def pearson(x: Column, y: Column) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    denominator = stddev_pop(x) * stddev_pop(y)
    return when(both_vary, _clamped_correlation(covar_pop(x, y), denominator))


def _clamped_correlation(covariance: Column, denominator: Column) -> Column:
    """Return the correlation, clamped to [-1, 1] to guard against rounding error."""
    ratio = try_divide(covariance, denominator)
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute the moments of each column pair within one partition.

    Entry `[i, j]` of each matrix describes column i over the rows where column j is also present.
    """
    shape = (len(names), len(names))
    pair_counts, sums, squares, products = (np.zeros(shape) for _ in range(4))
    minima = np.full(shape, np.nan)
    maxima = np.full(shape, np.nan)
    # Shift each column by a typical value to preserve precision when its mean is large relative to its spread.
    origin = np.full(len(names), np.nan)
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        for j in np.flatnonzero(is_valid.any(axis=1)):
            paired_values = values[:, is_valid[j]]
            minima[:, j] = np.fmin(minima[:, j], np.fmin.reduce(paired_values, axis=1))
            maxima[:, j] = np.fmax(maxima[:, j], np.fmax.reduce(paired_values, axis=1))
            if np.isnan(origin[j]):
                origin[j] = np.median(paired_values[j])
        offsets = np.where(is_valid, values - origin[:, None], 0.0)
        weights = is_valid.astype(float)
        pair_counts += weights @ weights.T
        sums += offsets @ weights.T
        squares += offsets**2 @ weights.T
        products += offsets @ offsets.T

    means = sums / np.maximum(pair_counts, 1)
    side_stats = (
        origin[:, None] + means,
        np.maximum(squares - sums * means, 0),
        minima,
        maxima,
    )
    a, b = np.nonzero(np.triu(pair_counts, 1))
    columns = [np.take(names, a), np.take(names, b), pair_counts[a, b].astype(np.int64)]
    columns.append((products - sums * means.T)[a, b])
    columns += [
        entries for matrix in side_stats for entries in (matrix[a, b], matrix[b, a])
    ]
    yield pa.record_batch(columns, names=_PAIR_MOMENTS_SCHEMA.names)


def correlate_with_tracked_symbols(
    returns_df: DataFrame, tracked_df: DataFrame, min_pairs: int
) -> DataFrame:
    """Compute the correlation and beta of each symbol's `change` against each tracked symbol's.

    Each return joins on timestamp to at most one return per tracked symbol, so the cost is linear.
    Tracked returns are materialized separately so that Spark knows their size and broadcasts them.
    """
    returns_df = materialize(
        returns_df.select("symbol", "timestamp", "change"), "returns"
    )
    tracked_returns_df = filter_tracked_symbols(
        returns_df, tracked_df
    ).withColumnsRenamed({"symbol": "tracked_symbol", "change": "tracked_change"})
    change = col("change")
    tracked_change = col("tracked_change")
    beta = try_divide(covar_pop(change, tracked_change), var_pop(tracked_change))
    return (
        returns_df.join(materialize(tracked_returns_df, "tracked-returns"), "timestamp")
        .filter(col("symbol") != col("tracked_symbol"))
        .groupBy("tracked_symbol", "symbol")
        .agg(
            count("*").alias("pairs"),
            pearson(change, tracked_change).alias("correlation"),
            when(F.min(tracked_change) < F.max(tracked_change), beta).alias("beta"),
        )
        .filter(col("pairs") >= min_pairs)
    )
