"""Training examples and the feature transformations applied to model inputs."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tickloom.operators.candles import compute_candle_indicators
from tickloom.operators.features import (
    ALL_FEATURES,
    MODEL_INPUTS,
    MODEL_TARGET,
    model_input_columns,
)
from tickloom.operators.indicators import ShiftSpec

# SQL predicate for rows that can be used for training or scoring.
HAS_ALL_INPUTS = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)

# Percentages beyond this magnitude are scaled logarithmically, so a single outlier candle can't
# dominate a linear model. Unlike clipping, this keeps distinct values distinct.
_TYPICAL_PERCENT = 10


class Term(NamedTuple):
    """A numeric feature derived from one model input, as a SQL expression."""

    input: str
    sql: str


def build_training_examples(candles: DataFrame) -> DataFrame:
    """Return the model inputs and target for each closed candle with a non-null target.

    `due_at` is the timestamp of the row the target comes from. Splitting on it, rather than on the
    example's own timestamp, prevents future prices from leaking into the training set.
    """
    features_df = compute_candle_indicators(
        candles, ALL_FEATURES, due_at=ShiftSpec(1, "timestamp")
    )
    labeled_df = features_df.dropna(subset=MODEL_TARGET)
    return labeled_df.select(
        "symbol", "timestamp", *model_input_columns(), MODEL_TARGET, "due_at"
    )


def build_complete_examples(candles: DataFrame) -> DataFrame:
    """Return the rows of `build_training_examples` that have no null inputs."""
    return build_training_examples(candles).filter(HAS_ALL_INPUTS)


def is_due_before(cutoff: datetime) -> Column:
    """Return whether an example is available to a model trained at `cutoff`."""
    return col("due_at") < cutoff


def count_cutoffs_passed(cutoffs: Sequence[datetime]) -> Column:
    """Count the `cutoffs` at or before an example's `due_at`."""
    return sum((~is_due_before(cutoff)).cast("int") for cutoff in cutoffs)


def assign_train_test_split(cutoff: datetime) -> Column:
    """Assign examples due before `cutoff` to `train` and the rest to `test`."""
    return when(is_due_before(cutoff), "train").otherwise("test").alias("split")


def _build_input_terms(name: str) -> list[str]:
    """Build the SQL expressions for the terms derived from one input.

    Most inputs are in their symbol's price units, which span seven orders of magnitude. Normalizing
    them to percentages of the price makes them comparable across symbols and price levels.
    """

    def asinh_scale(percent_sql: str) -> list[str]:
        return [f"{_TYPICAL_PERCENT} * asinh(({percent_sql}) / {_TYPICAL_PERCENT})"]

    def encode_cyclical(period: int) -> list[str]:
        return [
            f"{trig_fn}(2 * pi() * {name} / {period})" for trig_fn in ("sin", "cos")
        ]

    if name in ("price", "volume"):
        return [f"asinh({name})"]
    if name.startswith(("sma_", "ema_", "bb_")):
        return asinh_scale(f"try_divide({name}, price) * 100 - 100")
    if name.startswith("macd") or name == "volatility_6":
        return asinh_scale(f"try_divide({name}, price) * 100")
    if name == "hour_of_day":
        return encode_cyclical(24)
    if name == "day_of_week":
        return encode_cyclical(7)
    if name == "rsi_14":
        return [f"{name} / 50 - 1"]
    if name in ("momentum_1", "is_weekend"):
        return [f"double({name})"]
    return asinh_scale(name)


TERMS = tuple(
    Term(name, sql) for name in MODEL_INPUTS for sql in _build_input_terms(name)
)
