"""Forecast evaluation against actual bars, and backtesting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    product,
    sqrt,
    when,
)

from tickloom.functions.clock import utc_date
from tickloom.functions.formulas import percent_of, price_change
from tickloom.models.forecast import PREDICTION_COL
from tickloom.operators.features import BAR_FEATURES, MODEL_TARGET
from tickloom.operators.keys import join_null_safe


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Join each scored forecast to its target bar and compute `error` and `is_hit`.

    Every closed bar is published with its price, scored or not, so the topic also contains the
    actuals. If a target bar never closed, the metrics stay null; no later bar is substituted.
    """
    join_keys = ["symbol", "forecast_for"]
    actuals_df = forecasts.selectExpr(
        "symbol", "timestamp AS forecast_for", "price AS actual_price"
    )
    change_sql = price_change("price", "actual_price", BAR_FEATURES.tolerance)
    actual = when(
        col("actual_price").isNotNull(), expr(percent_of(change_sql, "price"))
    )
    predicted = col(PREDICTION_COL)
    return join_null_safe(
        forecasts.filter("is_scored"), actuals_df, join_keys, "left"
    ).select(
        *join_keys,
        "price",
        predicted,
        "actual_price",
        actual.alias("actual_pct_change"),
        (predicted - actual).alias("error"),
        ((predicted > 0) == (actual > 0)).alias("is_hit"),
        utc_date(col("forecast_for")).alias("forecast_date"),
    )


def daily_accuracy(evaluated_df: DataFrame) -> DataFrame:
    """Compute the count, MAE, RMSE and hit rate per `forecast_date` across all symbols."""
    error = col("error")
    return evaluated_df.groupBy("forecast_date").agg(
        count(error).alias("day_judged"),
        avg(F.abs(error)).alias("day_mae"),
        sqrt(avg(error * error)).alias("day_rmse"),
        avg(col("is_hit").cast("int")).alias("day_hit_rate"),
    )


def backtest(forecasts: DataFrame, fee_rate: float) -> DataFrame:
    """Backtest each symbol separately, going long until the next candle when a rise is forecast.

    Adds `position`, `equity` (starting at 1), `drawdown` from the running peak, and the
    buy-and-hold benchmark `hold_equity`. Each position change costs `fee_rate` times the equity.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("timestamp")
    cumulative_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)

    def growth_factor(position: Column) -> Column:
        position_changed = position != lag(position, 1, 0).over(symbol_window)
        return (1 + position * col(MODEL_TARGET) / 100) * when(
            position_changed, 1 - fee_rate
        ).otherwise(1.0)

    peak_equity = greatest(F.max("equity").over(cumulative_window), lit(1.0))
    return (
        forecasts.withColumn("position", when(col(PREDICTION_COL) > 0, 1).otherwise(0))
        .withColumns(
            {
                "equity": growth_factor(col("position")),
                "hold_equity": growth_factor(lit(1)),
            }
        )
        .withColumns(
            {
                name: product(name).over(cumulative_window)
                for name in ("equity", "hold_equity")
            }
        )
        .withColumn("drawdown", 1 - col("equity") / peak_equity)
        .select(*forecasts.columns, "position", "equity", "drawdown", "hold_equity")
    )
