"""Rolling means and standard deviations with O(log period) cost per row.

Spark re-aggregates a sliding frame for every row, so a 72-row frame takes 72 updates per row.
This module pools statistics hierarchically: the last 6 rows from single rows read with `lag`, the
last 36 from six such blocks, and so on. Unlike subtracting cumulative sums, pooling loses no
precision: a constant window has exactly its value as the mean and a standard deviation of 0.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_sql_columns
from tickloom.operators.series import PRICE

_PIECES_PER_LEVEL = 6


class _Stretch(NamedTuple):
    """A block of `length` rows ending `back` rows before the current row.

    It is summarized by its non-null count, mean and sum of squared deviations from the mean.
    """

    length: int
    back: int = 0

    def statistic(self, name: str) -> str:
        """Return SQL for `count`, `mean` or `squares`. A single row needs only its price column."""
        if self.length > 1:
            return f"_{name}_{self.length}_{self.back}"
        price = f"{PRICE}_{self.back}" if self.back else PRICE
        return {
            "count": f"if({price} IS NULL, 0D, 1D)",
            "mean": price,
            "squares": "0D",
        }[name]

    def fetched(self, window: str) -> dict[str, str]:
        """Return `lag` expressions that read this block's statistics from its last row."""
        source = _Stretch(self.length)

        def lag_statistic(name: str, default: str) -> dict[str, str]:
            lag_expr = (
                f"lag({source.statistic(name)}, {self.back}, {default}) OVER ({window})"
            )
            return {self.statistic(name): lag_expr}

        if self.length == 1:
            return lag_statistic("mean", "NULL")
        return (
            lag_statistic("count", "0D")
            | lag_statistic("mean", "NULL")
            | lag_statistic("squares", "0D")
        )

    def pieces(self, block_size: int) -> list["_Stretch"]:
        """Split into blocks of `block_size` rows. The earliest block may be shorter."""
        offsets = range(0, self.length, block_size)
        return [
            _Stretch(min(block_size, self.length - offset), offset)
            for offset in offsets
        ]


def mean(period: int) -> str:
    """Return SQL for the `period`-row mean, null if there are no values. Requires `add_moments`."""
    return _Stretch(period).statistic("mean")


def stddev(period: int) -> str:
    """Return SQL for the rolling sample standard deviation, null with fewer than two values."""
    count, sum_of_squares = map(_Stretch(period).statistic, ("count", "squares"))
    return f"if({count} > 1, sqrt({sum_of_squares} / ({count} - 1)), NULL)"


def moments(period: int) -> tuple[str, ...]:
    """Return SQL for the rolling non-null count, mean and sum of squared deviations."""
    return tuple(map(_Stretch(period).statistic, ("count", "mean", "squares")))


def add_moments(df: DataFrame, window: str, periods: Collection[int]) -> DataFrame:
    """Add the helper columns for the rolling `mean` and `stddev` of `PRICE`, ignoring nulls.

    Args:
        window: SQL window specification (partitioning and ordering). All levels share one sort.
    """
    max_period = max(periods, default=1)
    if max_period == 1:
        return df
    block_size = 1
    while block_size * _PIECES_PER_LEVEL < max_period:
        block_size *= _PIECES_PER_LEVEL

    frames = [_Stretch(period) for period in sorted(periods) if period > block_size]
    blocks_by_frame = {frame: frame.pieces(block_size) for frame in frames}
    all_blocks = sorted(set().union(*blocks_by_frame.values()))
    shorter_periods = {block.length for block in all_blocks} | {
        period for period in periods if period <= block_size
    }
    df = add_moments(df, window, shorter_periods)

    lag_exprs = {}
    count_mean_exprs = {}
    squares_exprs = {}
    for block in all_blocks:
        lag_exprs.update(block.fetched(window) if block.back else {})
    for frame, blocks in blocks_by_frame.items():
        count_mean_exprs[frame.statistic("count")] = _pooled_count(blocks)
        count_mean_exprs[frame.statistic("mean")] = _pooled_mean(blocks)
        squares_exprs[frame.statistic("squares")] = _pooled_sum_of_squares(
            blocks, frame.statistic("mean")
        )
    return with_sql_columns(
        with_sql_columns(with_sql_columns(df, lag_exprs), count_mean_exprs),
        squares_exprs,
    )


def _pooled_count(blocks: list[_Stretch]) -> str:
    return " + ".join(block.statistic("count") for block in blocks)


def _pooled_mean(blocks: list[_Stretch]) -> str:
    """Return SQL for the weighted mean, clamped to the block means' range to limit rounding error."""
    means = ", ".join(block.statistic("mean") for block in blocks)
    weighted_sum = " + ".join(
        f"{block.statistic('count')} * coalesce({block.statistic('mean')}, 0D)"
        for block in blocks
    )
    weighted_mean = f"try_divide({weighted_sum}, {_pooled_count(blocks)})"
    return f"least(greatest({weighted_mean}, least({means})), greatest({means}))"


def _pooled_sum_of_squares(blocks: list[_Stretch], pooled_mean: str) -> str:
    def build_term(block: _Stretch) -> str:
        delta = f"coalesce({block.statistic('mean')} - {pooled_mean}, 0D)"
        return f"{block.statistic('squares')} + {block.statistic('count')} * {delta} * {delta}"

    return " + ".join(map(build_term, blocks))
