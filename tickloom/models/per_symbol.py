"""A separate ridge regression for every symbol, all fitted in one pass.

Only partial `Moments` are shuffled and solved, so no task has to hold all of a symbol's examples.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import with_sql_columns
from tickloom.models.forecast import PREDICTION_COL, WEIGHTS_COL, LinearModelConfig
from tickloom.models.moments import (
    GROUP_COL,
    PRODUCTS_COL,
    Moments,
    compute_partial_products,
)
from tickloom.operators.features import MODEL_INPUTS
from tickloom.schemas import DOUBLE, LONG, STRING, build_schema

MIN_TRAIN_ROWS = 40
SYMBOL_MODEL_CONFIG = LinearModelConfig("ridge", shrinkage=0)

_SYMBOL_MODEL_SCHEMA = build_schema(
    symbol=STRING, train_rows=LONG, **{WEIGHTS_COL: ArrayType(DOUBLE)}
)


def fit_per_symbol(examples: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Fit one model per symbol and return its `train_rows`, `weights` and `inputs` as a row.

    `weights` is null for symbols with fewer than `min_rows` examples.
    """

    def fit_symbol(partial_sums: pa.Table) -> pa.Table:
        moments = Moments.of_cells(sum(partial_sums[PRODUCTS_COL].to_numpy()))
        weights = (
            SYMBOL_MODEL_CONFIG.solve(moments).weights
            if moments.rows >= min_rows
            else None
        )
        model_columns = [[moments.rows], pa.array([weights], pa.list_(pa.float64()))]
        return pa.table(
            [partial_sums[GROUP_COL][:1], *model_columns],
            names=_SYMBOL_MODEL_SCHEMA.names,
        )

    partial_sums_df = compute_partial_products(
        examples, col("symbol"), SYMBOL_MODEL_CONFIG.columns
    )
    models_df = partial_sums_df.groupBy(GROUP_COL).applyInArrow(
        fit_symbol, _SYMBOL_MODEL_SCHEMA
    )
    return models_df.withColumn("inputs", lit(list(MODEL_INPUTS)))


def predict_per_symbol(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each row with its symbol's model and add `train_rows`.

    Symbols without a model get a null prediction.
    """
    joined_df = df.join(models_df.select(*_SYMBOL_MODEL_SCHEMA.names), "symbol", "left")
    predictions_df = with_sql_columns(
        joined_df, {PREDICTION_COL: SYMBOL_MODEL_CONFIG.prediction}
    )
    return predictions_df.fillna({"train_rows": 0}).drop(WEIGHTS_COL)
