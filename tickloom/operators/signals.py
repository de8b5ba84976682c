"""Signals derived from indicators: MACD crossovers and Bollinger band breakouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tickloom.operators.exponential import Macd
from tickloom.operators.features import add_macd
from tickloom.operators.indicators import (
    BollingerBands,
    Indicators,
    ShiftSpec,
    add_indicators,
)
from tickloom.operators.series import POINTS, Running
from tickloom.session import materialize

# Differences below this fraction of the price level are treated as rounding error and ignored.
NOISE_TOLERANCE = 1e-9


def find_macd_crossovers(points: DataFrame, periods: Macd = Macd()) -> DataFrame:
    """Return the points where the MACD line crosses its signal line, with the new `side`.

    Points where the two lines are equal within tolerance have no side and are skipped.
    """
    histogram = col("macd_histogram")
    threshold = F.abs(f"ema_{periods.slow}") * NOISE_TOLERANCE
    side = when(histogram > threshold, "bullish").when(
        histogram < -threshold, "bearish"
    )
    classified_df = (
        add_macd(points, periods, series=POINTS)
        .select(*points.columns, side.alias("side"), "macd_line", "macd_signal")
        .dropna(subset="side")
    )
    # Compute segments from the input points, which are cheaper to scan than the derived rows.
    segments = POINTS.segments(points)
    if segments.is_split:
        classified_df = materialize(classified_df, "macd-sides")
    with_previous_df = segments.running(
        classified_df, {"_side_before": Running.latest(col("side"))}
    )
    return with_previous_df.filter(col("side") != col("_side_before")).drop(
        "_side_before"
    )


def find_breakout_runs(
    points: DataFrame, bands: BollingerBands = BollingerBands()
) -> DataFrame:
    """Return one row per run of consecutive points above the upper band or below the lower band."""
    price, side = col("price"), col("side")
    threshold = F.abs(f"bb_middle_{bands.period}") * NOISE_TOLERANCE
    is_above = price - col(f"bb_upper_{bands.period}") > threshold
    is_below = col(f"bb_lower_{bands.period}") - price > threshold
    lag_specs = {"_previous": ShiftSpec(-1, "point_id")}
    bands_df = add_indicators(
        points, Indicators(bollinger=bands), series=POINTS, shifted=lag_specs
    )
    classified_df = bands_df.withColumn(
        "side", when(is_above, "above").when(is_below, "below")
    )
    # Filter early, since few points fall outside the bands.
    breakouts = materialize(
        classified_df.dropna(subset="side").select(*points.columns, *lag_specs, "side"),
        "breakouts",
    )

    segments = POINTS.segments(breakouts)
    with_previous_df = segments.running(
        breakouts, {"_last": Running.latest(struct("point_id", "side"))}
    )
    continues_run = (col("_last.point_id") == col("_previous")) & (
        col("_last.side") == side
    )
    with_run_start_df = with_previous_df.withColumn(
        "_start", when(~continues_run.eqNullSafe(True), POINTS.place)
    )
    return (
        segments.running(
            with_run_start_df, {"_earlier_start": Running.latest(col("_start"))}
        )
        .groupBy("symbol", "side", coalesce("_start", "_earlier_start").alias("_first"))
        .agg(
            F.max("timestamp").alias("end_time"),
            count("*").alias("points"),
            when(side == "above", F.max(price))
            .otherwise(F.min(price))
            .alias("extreme_price"),
        )
        .select(
            col("_first.point_id").alias("first_point_id"),
            "symbol",
            "side",
            col("_first.timestamp").alias("start_time"),
            "end_time",
            "points",
            "extreme_price",
        )
    )
