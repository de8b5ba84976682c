"""Exponential moving averages (EMAs), the only indicator that a window frame cannot express.

Each value depends on the previous one. Spark sorts and numbers the rows, and a vectorized scan
processes each partition's prices one Arrow batch at a time. The full history of each series is
used, without truncation.

A split series needs a seed value for each segment. The recurrence is linear, so each segment is
first scanned independently and reduced to one summary row. Combining the summaries gives the seeds.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, max_by, struct

from tickloom.functions.columns import alias_columns, with_sql_columns
from tickloom.operators.series import BORROWED, PRICE, SEGMENT, Segments
from tickloom.schemas import DOUBLE, build_schema

_POSITION_COL = "_position"
_PRICE_COUNT_COL = "_prices_seen"
_FIRST_PRICE_COL = "_first_price"


class Macd(NamedTuple):
    """Periods, in rows, of the fast EMA, the slow EMA and the signal line's simple moving average."""

    fast: int = 12
    slow: int = 26
    signal: int = 9


def smoothing_factor(period: int) -> float:
    """Return the weight (alpha) that an EMA of `period` rows gives to each new price."""
    return 2 / (period + 1)


def scan(
    df: DataFrame, segments: Segments, periods: Sequence[int], macd: Macd | None = None
) -> DataFrame:
    """Add `ema_n` of `PRICE` for each period, plus `macd_line` and `macd_signal` if `macd` is set.

    Existing `ema_n` values in `df` are preserved, and later rows resume from them. Spark loses
    partitioning information here, so apply any other window functions first.
    """
    output_columns = [f"ema_{period}" for period in periods] + (
        ["macd_line", "macd_signal"] if macd else []
    )

    @arrow_udf(build_schema(**dict.fromkeys(output_columns, DOUBLE)))
    def exponential_averages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _scan_partition(
            map(pa.RecordBatch.from_struct_array, batches), periods, macd
        )

    counters = {
        _POSITION_COL: f"row_number() OVER ({segments.window})",
        _PRICE_COUNT_COL: f"count({PRICE}) OVER ({segments.window} ROWS UNBOUNDED PRECEDING)",
    }
    existing_columns = [name for name in output_columns if name in df.columns]
    inputs = struct(
        PRICE, *counters, *existing_columns, *([SEGMENT] if segments.is_split else [])
    )
    # Each result depends on earlier rows, so mark the UDF nondeterministic to prevent filter pushdown.
    averages = exponential_averages.asNondeterministic()(inputs)
    scanned_df = with_sql_columns(df, counters).withColumn("_averages", averages)
    return scanned_df.selectExpr(
        f"* EXCEPT ({', '.join(['_averages', *existing_columns])})", "_averages.*"
    )


def build_seed_rows(
    df: DataFrame, segments: Segments, periods: Sequence[int]
) -> DataFrame:
    """For each segment after the first, build a row with the EMAs just before its `overlapping` rows.

    A seed row has a null sort key, so it sorts first and the segment's `scan` resumes from it.
    Only the prices of split series are shuffled, and they are reduced to one row per segment.
    """
    seed_segments = segments.at_first_copies()
    ema_columns = [f"ema_{period}" for period in periods]
    key = list(segments.series.key)

    def combine_summaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SEGMENT)
        emas = [
            pa.array(_combine_segment_emas(summaries, period), from_pandas=True)
            for period in periods
        ]
        key_table = summaries.select([*key, SEGMENT])
        return pa.table(
            [*key_table.columns, *emas], names=[*key_table.column_names, *ema_columns]
        )

    local_emas_df = scan(
        seed_segments.spread(seed_segments.assign(df, cut_series_only=True)),
        seed_segments,
        periods,
    )
    aggregates = {
        _FIRST_PRICE_COL: expr(
            f"min_by({PRICE}, {_POSITION_COL}) FILTER (WHERE {PRICE} IS NOT NULL)"
        ),
        _PRICE_COUNT_COL: F.count(PRICE),
        **{name: max_by(name, _POSITION_COL) for name in ema_columns},
    }
    summaries_df = local_emas_df.groupBy(*segments.key).agg(*alias_columns(aggregates))
    seeds_df = summaries_df.groupBy(*key).applyInArrow(
        combine_summaries, summaries_df.select(*segments.key, *ema_columns).schema
    )
    return seeds_df.withColumns({SEGMENT: col(SEGMENT) + 1, BORROWED: lit(True)})


def _combine_segment_emas(summaries: pa.Table, period: int) -> np.ndarray:
    """Combine per-segment EMAs into the full-series EMA at the end of each segment."""
    # A segment is equivalent to a single observation `target` with smoothing factor `gain`.
    local_ema = _to_float_array(summaries[f"ema_{period}"])
    first_price = _to_float_array(summaries[_FIRST_PRICE_COL])
    gain = 1 - (1 - smoothing_factor(period)) ** _to_float_array(
        summaries[_PRICE_COUNT_COL]
    )
    target = first_price + (local_ema - first_price) / np.where(gain > 0, gain, np.nan)
    has_value = ~np.isnan(local_ema)
    is_first_valid = has_value & (np.cumsum(has_value) == 1)
    return smooth_exponentially(
        np.where(is_first_valid, local_ema, target), gain, np.arange(len(local_ema)) + 1
    )


def smooth_exponentially(
    target: np.ndarray, gain: np.ndarray, position: np.ndarray, carried: float = np.nan
) -> np.ndarray:
    """Exponentially smooth `target`, using `gain` as the per-row smoothing factor.

    `position` is 1 at the start of each series. The smoothed level is NaN until the series' first
    valid target, which initializes it. Rows with a missing target keep the previous level.
    `carried` is the level before the first row, for a series that began in an earlier batch.
    """
    target = np.concatenate([[carried], target])
    index = np.arange(len(target))
    series_start = np.maximum(index - np.concatenate([[1], position]) + 1, 0)
    has_target = np.isfinite(target)
    last_valid_index = np.maximum.accumulate(np.where(has_target, index, -1))
    has_level = last_valid_index >= series_start
    filled_target = np.where(has_level, target[last_valid_index], 0.0)

    decay = np.zeros(len(target))
    decay[1:] = np.where(has_target[1:], 1 - gain, 1.0) * (
        last_valid_index[:-1] >= series_start[1:]
    )
    # Scan the residual from the latest target so that a constant series stays exactly constant.
    residual = decay * -np.diff(filled_target, prepend=0.0)
    stride = 1
    while decay.any():
        residual[stride:] += decay[stride:] * residual[:-stride]
        decay[stride:] *= decay[:-stride]
        stride *= 2
    return np.where(has_level, filled_target + residual, np.nan)[1:]


def _scan_partition(
    batches: Iterator[pa.RecordBatch], periods: Sequence[int], macd: Macd | None
) -> Iterator[pa.StructArray]:
    last_emas = dict.fromkeys(periods, np.nan)
    last_position = 0
    macd_buffer = np.full(macd.signal - 1 if macd else 0, np.nan)
    for batch in filter(len, batches):
        position = batch[_POSITION_COL].to_numpy()
        if ((np.diff(position, prepend=last_position) != 1) & (position != 1)).any():
            raise RuntimeError(
                "rows reached the exponential scan out of their window's order"
            )
        last_position = position[-1]

        outputs = {}
        for period in periods:
            emas = smooth_exponentially(
                *_compute_targets_and_gains(batch, period), position, last_emas[period]
            )
            outputs[f"ema_{period}"] = emas
            last_emas[period] = emas[-1]
        if macd:
            outputs["macd_line"] = (
                outputs[f"ema_{macd.fast}"] - outputs[f"ema_{macd.slow}"]
            )
            macd_values = np.concatenate([macd_buffer, outputs["macd_line"]])
            outputs["macd_signal"] = _rolling_mean(macd_values, position, macd.signal)
            macd_buffer = macd_values[len(batch) :]
        columns = [pa.array(values, from_pandas=True) for values in outputs.values()]
        yield pa.StructArray.from_arrays(columns, list(outputs))


def _compute_targets_and_gains(
    batch: pa.RecordBatch, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value to smooth and the smoothing factor for each row.

    In a series' first `period` rows, a gain of 1/k yields the mean of the first k prices.
    """
    target = _to_float_array(batch[PRICE])
    is_seed = batch[_POSITION_COL].to_numpy() <= period
    if SEGMENT in batch.schema.names:
        is_seed &= batch[SEGMENT].to_numpy() == 0
    price_count = np.maximum(batch[_PRICE_COUNT_COL].to_numpy(), 1)
    gain = np.where(is_seed, 1 / price_count, smoothing_factor(period))
    if f"ema_{period}" not in batch.schema.names:
        return target, gain
    existing_ema = _to_float_array(batch[f"ema_{period}"])
    return np.where(np.isnan(existing_ema), target, existing_ema), np.where(
        np.isnan(existing_ema), gain, 1.0
    )


def _rolling_mean(values: np.ndarray, position: np.ndarray, period: int) -> np.ndarray:
    """Return per-series means over `period` rows. `values` starts `period - 1` rows before the batch."""
    total = np.zeros(len(position))
    count = np.zeros(len(position))
    for lag in range(period):
        lagged_values = values[period - 1 - lag : len(values) - lag]
        is_valid = (position > lag) & ~np.isnan(lagged_values)
        total += np.where(is_valid, lagged_values, 0.0)
        count += is_valid
    return total / np.where(count > 0, count, np.nan)


def _to_float_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a NumPy float array, with nulls as NaN."""
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)
