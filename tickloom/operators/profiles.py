"""Approximate profiling of trades and features using mergeable sketches."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    xxhash64,
)

from tickloom.functions.clock import to_millis, utc_date, utc_month
from tickloom.functions.columns import alias_columns
from tickloom.operators.bars import trade_time
from tickloom.session import materialize

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def _approx_quantiles(
    column: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return named quantile columns from a single sketch, accurate to within `rank_error`."""
    estimates = percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def compute_daily_quantiles(trades: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the trade count and price and quantity quantiles per symbol and UTC day."""
    price_quantiles = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}
    quantity_quantiles = {"quantity_p50": 0.5, "quantity_p99": 0.99}
    return (
        trades.filter(col("timestamp").isNotNull())
        .groupBy("symbol", utc_date(trade_time(trades)).alias("trade_date"))
        .agg(
            count("*").alias("trades"),
            *_approx_quantiles(col("price"), price_quantiles, rank_error),
            *_approx_quantiles(col("quantity"), quantity_quantiles, rank_error),
        )
    )


def compute_delay_quantiles(
    trades: DataFrame, allowed_lateness: timedelta, rank_error: float = 0.0001
) -> DataFrame:
    """Compute arrival delay quantiles (ms) and the late trade count per UTC arrival day."""
    delay_ms = unix_millis("received_at") - col("timestamp")
    quantiles = {"delay_p50": 0.5, "delay_p95": 0.95, "delay_p99": 0.99}
    return (
        trades.filter(col("timestamp").isNotNull())
        .groupBy(utc_date(col("received_at")).alias("received_date"))
        .agg(
            count("*").alias("trades"),
            count_if(delay_ms > to_millis(allowed_lateness)).alias("late_trades"),
            F.max(delay_ms).alias("max_delay"),
            *_approx_quantiles(delay_ms, quantiles, rank_error),
        )
    )


def estimate_distinct_counts(trades: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct trades and symbols, per UTC day and overall.

    The final total row has a null date and merges the daily sketches to avoid a second scan.
    """
    # HLL sketches ignore empty strings, so the symbol is hashed even when counted on its own.
    hashed_keys = {
        "distinct_trades": xxhash64("symbol", "trade_id"),
        "active_symbols": xxhash64("symbol"),
    }
    sketches = {
        name: hll_sketch_agg(key, _SKETCH_BITS) for name, key in hashed_keys.items()
    }
    daily_df = materialize(
        trades.dropna(subset=["symbol", "trade_id", "timestamp"])
        .groupBy(utc_date(trade_time(trades)).alias("trade_date"))
        .agg(count("*").alias("deliveries"), *alias_columns(sketches)),
        "daily-sketches",
    )
    total_df = daily_df.agg(
        coalesce(F.sum("deliveries"), lit(0)).alias("deliveries"),
        *alias_columns({name: hll_union_agg(name) for name in hashed_keys}),
    )
    return daily_df.unionByName(total_df, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in hashed_keys}
    )


def compute_monthly_distributions(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute non-null and null counts and the p05, p50 and p95 per feature and UTC month.

    All features are sketched in one aggregation, and only the summaries are unpivoted into rows.
    """

    def summarize_feature(feature: str) -> Column:
        values = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            count(values).alias("present"),
            (count("*") - count(values)).alias("missing"),
            *_approx_quantiles(
                values, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
            ),
        )

    return (
        df.groupBy(utc_month(col("timestamp")).alias("month_start"))
        .agg(array(*map(summarize_feature, features)).alias("_summaries"))
        .select("month_start", inline("_summaries"))
        .select("feature", "month_start", "present", "missing", "p05", "p50", "p95")
    )
