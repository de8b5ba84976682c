"""Grid search for the exponential smoothing factor that best forecasts each series' next price.

All candidate factors are evaluated in one pass. The squared error of a chunk of prices is a
quadratic function of its initial level, so chunks are summarized independently and merged in order:
first the Arrow batches of a segment that Spark has sorted, then the segments of a series.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import quoted, with_sql_columns
from tickloom.functions.formulas import finite_or_null
from tickloom.operators.exponential import smoothing_factor
from tickloom.operators.series import PRICE, SEGMENT, SeriesSpec
from tickloom.schemas import DOUBLE, LONG, build_schema

# Near its minimum the loss grows by at most about 1.5 times the squared relative error of the
# factor. This grid spacing therefore gets within 0.06% of the minimum loss.
_GRID_RATIO = 1.04
# Decay weights are truncated below this value, where a price change's effect on later errors is
# lost to rounding. Every price change still contributes in full to the loss.
_NEGLIGIBLE_WEIGHT = 1e-20

_PER_ALPHA_FIELDS = ("squares", "cross", "last_level")
_SUMMARY_SCHEMA = build_schema(
    points=LONG,
    first_price=DOUBLE,
    **dict.fromkeys(_PER_ALPHA_FIELDS, ArrayType(DOUBLE)),
)
_FIT_SCHEMA = build_schema(points=LONG, alpha=DOUBLE, rmse=DOUBLE, naive_rmse=DOUBLE)


def fit_smoothing(
    df: DataFrame,
    price_col: str = "price",
    series: SeriesSpec = SeriesSpec(),
    max_period: int = 72,
    min_points: int = 30,
) -> DataFrame:
    """Fit simple exponential smoothing to each series with at least `min_points` prices.

    Returns the best `alpha`, its `rmse`, and the `naive_rmse` of a last-price baseline. The level
    starts at the first price and is updated by `alpha` times each subsequent forecast error.
    """
    min_alpha = smoothing_factor(max_period)
    alphas = np.geomspace(
        min_alpha, 1, math.ceil(math.log(1 / min_alpha, _GRID_RATIO)) + 1
    )
    decay_powers = (1 - alphas) ** np.arange(
        math.log(_NEGLIGIBLE_WEIGHT, 1 - min_alpha)
    )[:, None]
    key_cols = list(series.key)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_key = summary = None
        for batch in batches:
            prices = batch[PRICE].to_numpy()
            is_segment_start = batch["_row"].to_numpy() == 1
            for start, end in pairwise(
                sorted({0, *np.flatnonzero(is_segment_start), len(prices)})
            ):
                chunk_summary = _summarize_segment(
                    prices[start:end], alphas, decay_powers
                )
                if not is_segment_start[start]:
                    summary = _merge_summaries(summary, chunk_summary, alphas)
                    continue
                if summary:
                    yield from _to_single_row_table(segment_key, summary).to_batches()
                segment_key = pa.table(batch.select([*key_cols, SEGMENT]).slice(start))
                summary = chunk_summary
        if summary:
            yield from _to_single_row_table(segment_key, summary).to_batches()

    def fit_series(summaries: pa.Table) -> pa.Table:
        return _to_single_row_table(
            summaries.select(key_cols),
            _select_best_alpha(summaries.sort_by(SEGMENT), alphas),
        )

    prices_df = df.select(
        *key_cols, *series.order, expr(finite_or_null(quoted(price_col))).alias(PRICE)
    )
    prices_df = prices_df.dropna(subset=PRICE)
    segments = series.segments(prices_df)
    segmented_df = segments.spread(segments.assign(prices_df))
    return (
        with_sql_columns(
            segmented_df, {"_row": f"row_number() OVER ({segments.window})"}
        )
        .mapInArrow(
            summarize_partition,
            build_schema(
                segmented_df.select(*key_cols, SEGMENT).schema, _SUMMARY_SCHEMA
            ),
        )
        .groupBy(*key_cols)
        .applyInArrow(
            fit_series, build_schema(segmented_df.select(*key_cols).schema, _FIT_SCHEMA)
        )
        .filter(col("points") >= max(min_points, 2))
    )


def _to_single_row_table(group_key: pa.Table, values: dict) -> pa.Table:
    row = group_key.slice(0, 1)
    for name, value in values.items():
        row = row.append_column(name, pa.array([value]))
    return row


def _summarize_segment(
    prices: np.ndarray, alphas: np.ndarray, decay_powers: np.ndarray
) -> dict:
    """Compute a chunk's error statistics for each alpha, starting the level at its first price.

    A row's error is its price difference plus `1 - alpha` times the previous error. The sum of
    squared errors is therefore a polynomial in `1 - alpha` whose coefficients are the
    autocovariances of the differences, so a single FFT covers all alphas.

    Lowering the initial level by `offset` adds `offset * (1 - alpha) ** t` to the error of row t.
    `cross` is the sum of the errors weighted by `(1 - alpha) ** t`.
    """
    diffs = np.diff(prices, prepend=prices[0])
    decay = 1 - alphas
    fft_size = 1 << (2 * len(diffs)).bit_length()
    autocovariances = np.fft.irfft(np.abs(np.fft.rfft(diffs, fft_size)) ** 2)[
        : len(diffs)
    ]

    def sum_with_decay(values: np.ndarray) -> np.ndarray:
        return np.einsum(
            "t,tf->f", values[: len(decay_powers)], decay_powers[: len(values)]
        )

    last_error = sum_with_decay(diffs[::-1])
    squares = (
        2 * sum_with_decay(autocovariances)
        - autocovariances[0]
        - (decay * last_error) ** 2
    )
    cross = sum_with_decay(diffs) - decay ** (len(diffs) + 1) * last_error
    return {
        "points": len(prices),
        "first_price": prices[0],
        "squares": squares / (1 - decay**2),
        "cross": cross / (1 - decay**2),
        "last_level": prices[-1] - decay * last_error,
    }


def _merge_summaries(earlier: dict, later: dict, alphas: np.ndarray) -> dict:
    """Merge the summaries of two consecutive chunks."""
    decay = 1 - alphas
    offset = later["first_price"] - earlier["last_level"]
    total_decay = decay ** later["points"]
    offset_weight = (1 - total_decay**2) / (1 - decay**2)
    later_squares = (
        later["squares"] + 2 * offset * later["cross"] + offset**2 * offset_weight
    )
    later_cross = later["cross"] + offset * offset_weight
    return {
        "points": earlier["points"] + later["points"],
        "first_price": earlier["first_price"],
        "squares": earlier["squares"] + later_squares,
        "cross": earlier["cross"] + decay ** earlier["points"] * later_cross,
        "last_level": later["last_level"] - offset * total_decay,
    }


def _select_best_alpha(summaries: pa.Table, alphas: np.ndarray) -> dict:
    summary_rows = zip(*(summaries[name].to_numpy() for name in _SUMMARY_SCHEMA.names))
    segment_summaries = (
        dict(zip(_SUMMARY_SCHEMA.names, values)) for values in summary_rows
    )
    series_summary = reduce(partial(_merge_summaries, alphas=alphas), segment_summaries)
    sse = series_summary["squares"]
    num_points = series_summary["points"]
    losses = np.sqrt(np.maximum(sse, 0) / max(num_points - 1, 1))
    best_index = losses.argmin()
    return {
        "points": num_points,
        "alpha": alphas[best_index],
        "rmse": losses[best_index],
        "naive_rmse": losses[-1],
    }
