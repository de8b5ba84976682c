"""Queries that fit models on the candle history and the sampled price series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.clock import DAY, utc
from tickloom.functions.formulas import flag
from tickloom.models.evaluation import (
    compute_feature_importance,
    select_model,
    predict_walk_forward,
)
from tickloom.models.examples import (
    build_complete_examples,
    is_due_before,
    assign_train_test_split,
)
from tickloom.models.forecast import (
    DIRECTION_MODEL_CONFIG,
    PREDICTION_COL,
    RETURN_MODEL_CONFIG,
    DIRECTION_LABEL,
    load_model,
)
from tickloom.models.outcomes import backtest
from tickloom.models.per_symbol import fit_per_symbol, predict_per_symbol
from tickloom.models.regimes import cluster_regimes
from tickloom.models.smoothing import fit_smoothing
from tickloom.operators.features import MODEL_TARGET
from tickloom.operators.series import POINTS
from tickloom.plans.inputs import price_points, read_stored_candles
from tickloom.session import materialize, new_work_dir
from tickloom.sources.tables import Table

# Examples whose target candle opens at or after this time are held out for testing.
TEST_START = utc(2024, 3, 22)
VALIDATION_LENGTH = 10 * DAY


def _materialize_examples(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize the examples, since they are read for both training and prediction."""
    return materialize(
        build_complete_examples(read_stored_candles(spark, archive)), "examples"
    )


def return_forecast_model(
    spark: SparkSession,
    archive: str,
    output: str = "",
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Train, save and reload one model for all symbols, then forecast the next four-hour return.

    Returns one row per candle with complete features and a target. The ridge regression is fitted
    only on the `train` split: rows whose target candle opens before `test_start`.
    """
    examples = _materialize_examples(spark, archive)
    path = output or new_work_dir(spark, "return-model")
    RETURN_MODEL_CONFIG.fit(examples.filter(is_due_before(test_start))).save(
        spark, path
    )
    predictions = load_model(spark, path).predict(examples)
    return predictions.select(
        "symbol",
        "timestamp",
        assign_train_test_split(test_start),
        MODEL_TARGET,
        PREDICTION_COL,
    )


def direction_classifier(
    spark: SparkSession,
    archive: str,
    output: str = "",
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Train and save a classifier, then predict the probability that the next candle closes higher.

    Uses linear discriminant analysis, with the same rows and splits as `return_forecast_model`.
    """
    examples = _materialize_examples(spark, archive)
    model = DIRECTION_MODEL_CONFIG.fit(examples.filter(is_due_before(test_start)))
    model.save(spark, output or new_work_dir(spark, "direction-model"))
    return model.predict(examples, "up_probability").select(
        "symbol",
        "timestamp",
        assign_train_test_split(test_start),
        expr(DIRECTION_LABEL).alias("target_direction_1"),
        "up_probability",
        expr(flag("up_probability > 0.5")).alias("predicted_direction"),
    )


def per_symbol_forecast_models(
    spark: SparkSession,
    archive: str,
    output: str = "",
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Train one model per symbol, save the models in a single table and return their forecasts.

    Uses the same rows and splits as `return_forecast_model`. Symbols with fewer than 40 training
    rows get no model and null forecasts.
    """
    examples = _materialize_examples(spark, archive)
    model_table = Table(spark, output or new_work_dir(spark, "symbol-models"))
    model_table.replace(fit_per_symbol(examples.filter(is_due_before(test_start))))
    return predict_per_symbol(examples, model_table.read()).select(
        "symbol",
        "timestamp",
        assign_train_test_split(test_start),
        "train_rows",
        MODEL_TARGET,
        PREDICTION_COL,
    )


def walk_forward_forecasts(
    spark: SparkSession,
    archive: str,
    first_fold: datetime = utc(2024, 3, 4),
    folds: int = 4,
) -> DataFrame:
    """Generate out-of-sample forecasts by retraining weekly and predicting only the next week.

    This simulates production performance. Returns one row per example whose target candle opens
    within a fold.
    """
    return predict_walk_forward(
        _materialize_examples(spark, archive), first_fold, folds
    )


def forecast_backtest(
    spark: SparkSession, archive: str, fee: float = 0.001
) -> DataFrame:
    """Backtest trading each symbol on the out-of-sample forecasts, net of fees.

    Returns one row per `walk_forward_forecasts` row. The strategy is long whenever the forecast
    return is positive; `hold_equity` is the buy-and-hold benchmark.
    """
    forecasts = walk_forward_forecasts(spark, archive)
    return backtest(forecasts.drop("train_rows"), fee)


def forecast_model_selection(
    spark: SparkSession,
    archive: str,
    output: str = "",
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Rank model types and hyperparameters on a validation set, and save the best model.

    Returns one row per candidate: ridge regressions with varying regularization, and tree
    ensembles. Validation uses the ten days before `test_start`, and only the best model is
    evaluated on the test set.
    """
    validation_start = test_start - VALIDATION_LENGTH
    best_model, ranking = select_model(
        _materialize_examples(spark, archive), validation_start, test_start
    )
    best_model.save(spark, output or new_work_dir(spark, "selected-model"))
    return ranking


def forecast_feature_importance(
    spark: SparkSession, archive: str, test_start: datetime = TEST_START
) -> DataFrame:
    """Rank the 28 features by how much the forecasts change when each is removed.

    Uses the same model as `return_forecast_model`. A negative `test_rmse_increase` means the
    feature hurt performance on the test set.
    """
    return compute_feature_importance(
        build_complete_examples(read_stored_candles(spark, archive)), test_start
    )


def market_regimes(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster candles into four market regimes by RSI, volatility and momentum.

    Clusters are shared across symbols. Regime 0 has the lowest mean momentum, regime 3 the highest.
    """
    return cluster_regimes(read_stored_candles(spark, archive))


def ema_smoothing_fit(spark: SparkSession, archive: str) -> DataFrame:
    """Fit the EMA smoothing factor that best forecasts the next price for each symbol.

    An `alpha` near 1 means smoothing does not beat the naive last-price forecast, whose error is
    `naive_rmse`. Each series requires at least 30 prices.
    """
    return fit_smoothing(price_points(spark, archive), series=POINTS)
