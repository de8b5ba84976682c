"""Gap detection for the candle history and trade archive, and backfill request planning."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
)

from tickloom.functions.clock import epoch_ms
from tickloom.functions.columns import alias_columns
from tickloom.functions.symbols import to_exchange_symbol
from tickloom.operators.candles import CANDLE_MS, is_closed
from tickloom.operators.series import Running, SeriesSpec
from tickloom.session import materialize


def find_history_gaps(
    candles_df: DataFrame, tracked_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find ranges of four-hour slots in `[start, end)` for which a symbol has no closed candle.

    Covers every symbol that has candles or is tracked.
    """
    first_slot = _ceil_to_slot(start)
    end_slot = _ceil_to_slot(end)
    open_time = col("open_time")
    slot = col("_slot")
    is_valid_slot = (
        (open_time >= first_slot)
        & (open_time < end_slot)
        & (open_time % CANDLE_MS == 0)
    )
    existing_slots_df = candles_df.filter(is_valid_slot & is_closed()).select(
        "symbol", open_time.alias("_slot")
    )
    # Add a sentinel slot just past the range for each symbol so that trailing gaps are detected.
    sentinels_df = (
        candles_df.select("symbol").union(tracked_df).withColumn("_slot", lit(end_slot))
    )

    # After `distinct`, a symbol has at most one row per slot of the range.
    window = Window.partitionBy("symbol").orderBy("_slot")
    gap_start = coalesce(lag(slot).over(window) + CANDLE_MS, lit(first_slot))
    gap_columns = {
        "end_time": slot - CANDLE_MS,
        "missing": expr(f"(_slot - start_time) div {CANDLE_MS}"),
    }
    return (
        existing_slots_df.union(sentinels_df)
        .distinct()
        .withColumn("start_time", gap_start)
        .select("symbol", "start_time", *alias_columns(gap_columns))
        .filter("missing > 0")
    )


def build_page_requests(
    gaps_df: DataFrame, start: datetime, page_size: int
) -> DataFrame:
    """Build backfill requests for `find_history_gaps` output, in pages of `page_size` slots from `start`.

    The exchange rate-limits requests, so gaps within the same page share one request. It covers
    their first through last slot, and `missing` is the number of candles it is expected to add.
    """
    origin = _ceil_to_slot(start)
    page_ms = page_size * CANDLE_MS
    page_bounds = (
        f"({bound} - {origin}) div {page_ms}" for bound in ("start_time", "end_time")
    )
    page_start = col("_page") * page_ms + origin
    first_slot = greatest("start_time", page_start)
    last_slot = least("end_time", page_start + (page_ms - CANDLE_MS))
    aggregates = {
        "start_time": F.min(first_slot),
        "end_time": F.max(last_slot),
        "missing": F.sum((last_slot - first_slot) / CANDLE_MS + 1).cast("long"),
    }
    return (
        gaps_df.withColumn("_page", explode(sequence(*map(expr, page_bounds))))
        .groupBy("symbol", "_page")
        .agg(*alias_columns(aggregates))
        .select(
            "symbol",
            to_exchange_symbol(col("symbol")).alias("request_symbol"),
            *aggregates,
        )
    )


def find_trade_id_gaps(trades_df: DataFrame) -> DataFrame:
    """Find each symbol's ranges of missing trade IDs, with the timestamps of the surrounding trades."""
    valid_df = trades_df.dropna(subset=["symbol", "trade_id"])
    gaps_df = _find_id_gap_bounds(valid_df)
    endpoints_df = gaps_df.withColumn("trade_id", explode(array("low", "high")))
    # Materialize the endpoints so that Spark knows their size and can decide whether to broadcast them.
    return (
        valid_df.join(materialize(endpoints_df, "gap-ends"), ["symbol", "trade_id"])
        .groupBy("symbol", "low", "high")
        .agg(
            expr("max(timestamp) FILTER (WHERE trade_id = low) AS time_before"),
            expr("min(timestamp) FILTER (WHERE trade_id = high) AS time_after"),
        )
        .selectExpr(
            "symbol",
            "low + 1 AS first_missing",
            "high - 1 AS last_missing",
            "try_subtract(high - 1, low) AS missing",
            "time_before",
            "time_after",
        )
    )


def _find_id_gap_bounds(trades_df: DataFrame) -> DataFrame:
    """Find each symbol's pairs of adjacent trade IDs, `low` and `high`, that differ by more than 1.

    Tasks pack each block of 64 IDs into a bitmask. IDs are mostly consecutive, so only a fraction
    of the rows need to be shuffled and sorted.
    """

    def max_id_expr(mask: str) -> str:
        return f"block + (length(bin({mask})) - 1)"

    by_block = trades_df.groupBy("symbol", expr("trade_id & ~63 AS block"))
    blocks_df = materialize(
        by_block.agg(expr("bit_or(1L << int(trade_id & 63)) AS mask")), "blocks"
    )
    running_aggregates = {"before_block": Running.greatest(expr(max_id_expr("mask")))}
    with_previous_id_df = (
        SeriesSpec(order=("block",))
        .segments(blocks_df)
        .running(blocks_df, running_aggregates)
    )

    run_start_bits = (
        "filter(sequence(0, 63), bit -> bit_get(mask & ~(mask << 1), bit) = 1)"
    )
    lower_ids_mask = "mask & ~(-1L << bit)"
    previous_id = (
        f"if({lower_ids_mask} = 0, before_block, {max_id_expr(lower_ids_mask)})"
    )
    return (
        with_previous_id_df.selectExpr("*", f"explode({run_start_bits}) AS bit")
        .selectExpr("symbol", f"{previous_id} AS low", "block + bit AS high")
        .filter("low + 1 < high")
    )


def _ceil_to_slot(timestamp: datetime) -> int:
    """Return the start of the first four-hour slot at or after `timestamp`, in epoch milliseconds."""
    return -(-epoch_ms(timestamp) // CANDLE_MS) * CANDLE_MS
