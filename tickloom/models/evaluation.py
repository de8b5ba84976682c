"""Forecast model evaluation. Holdout data is always later in time than the training data."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from tickloom.functions.clock import WEEK
from tickloom.functions.columns import with_sql_columns
from tickloom.models.examples import TERMS, count_cutoffs_passed, is_due_before
from tickloom.models.forecast import (
    PREDICTION_COL,
    RETURN_MODEL_CONFIG,
    WEIGHTS_COL,
    LinearModelConfig,
    Model,
    ModelConfig,
    TreeModelConfig,
)
from tickloom.models.moments import compute_moments_by_group
from tickloom.operators.features import MODEL_INPUTS, MODEL_TARGET
from tickloom.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema
from tickloom.session import create_empty_df, create_small_df

_TREE_PARAMS = {"minInstancesPerNode": 50, "seed": 1}
# The first candidate is the default when there is no validation data.
CANDIDATES = (
    RETURN_MODEL_CONFIG,
    LinearModelConfig("ridge", prior_rows=10, shrinkage=0.001),
    LinearModelConfig("ridge", shrinkage=1),
    LinearModelConfig("ridge", shrinkage=20),
    TreeModelConfig("random_forest", {"numTrees": 20, "maxDepth": 5, **_TREE_PARAMS}),
    TreeModelConfig("boosted_trees", {"maxIter": 10, "maxDepth": 3, **_TREE_PARAMS}),
)

_LEADERBOARD_SCHEMA = build_schema(
    place=INT,
    kind=STRING,
    recipe=STRING,
    train_rows=LONG,
    validation_rows=LONG,
    validation_rmse=DOUBLE,
    is_chosen=BOOLEAN,
    test_rmse=DOUBLE,
)
_IMPORTANCE_SCHEMA = build_schema(
    place=INT,
    feature=STRING,
    importance=DOUBLE,
    share=DOUBLE,
    test_rmse_increase=DOUBLE,
)


def rmse(prediction: str) -> Column:
    """Return the root mean squared error of a prediction column against the target."""
    return expr(f"sqrt(avg(pow({prediction} - {MODEL_TARGET}, 2)))")


def predict_walk_forward(
    examples: DataFrame,
    first_fold_start: datetime,
    num_folds: int,
    fold_length: timedelta = WEEK,
    config: LinearModelConfig = RETURN_MODEL_CONFIG,
) -> DataFrame:
    """Predict the examples due in each fold with a model fitted on those due before the fold.

    One pass fits the models for all folds, and a second pass generates the predictions.
    """
    fold_starts = [first_fold_start + fold * fold_length for fold in range(num_folds)]
    examples = examples.filter(is_due_before(fold_starts[-1] + fold_length))
    train_df = examples.filter(is_due_before(fold_starts[-1]))
    period_moments = compute_moments_by_group(
        train_df, count_cutoffs_passed(fold_starts), config.columns
    )
    models = [
        config.solve(moments)
        for moments in accumulate(period_moments[n] for n in range(num_folds))
    ]

    def select_by_fold(values: list[str]) -> str:
        return f"element_at(array({', '.join(values)}), _fold)"

    test_df = examples.filter(~is_due_before(first_fold_start))
    with_model = with_sql_columns(
        test_df.withColumn("_fold", count_cutoffs_passed(fold_starts)),
        {
            "fold_start": select_by_fold(
                [f"DATE '{start.date()}'" for start in fold_starts]
            ),
            "train_rows": select_by_fold([f"{model.train_rows}L" for model in models]),
            WEIGHTS_COL: select_by_fold([model.weights_sql for model in models]),
        },
    )
    return with_sql_columns(with_model, {PREDICTION_COL: config.prediction}).select(
        "symbol", "timestamp", "fold_start", "train_rows", MODEL_TARGET, PREDICTION_COL
    )


def select_model(
    examples: DataFrame,
    validation_start: datetime,
    test_start: datetime,
    candidates: Sequence[ModelConfig] = CANDIDATES,
) -> tuple[Model, DataFrame]:
    """Return the best candidate, refitted on all data before `test_start`, and a leaderboard.

    Candidates are fitted on the examples due before `validation_start` and ranked on those due from
    then until `test_start`. Only the best model is evaluated on the test set.
    """
    train_val_df = examples.filter(is_due_before(test_start))
    models = _fit_all(candidates, train_val_df.filter(is_due_before(validation_start)))

    prediction_cols = [f"_candidate_{i}" for i in range(len(models))]
    validation_df = train_val_df.filter(~is_due_before(validation_start))
    for prediction_col, model in zip(prediction_cols, models):
        validation_df = model.predict(validation_df, prediction_col)
    validation_rows, *errors = validation_df.agg(
        count("*"), *map(rmse, prediction_cols)
    ).first()

    ranking = sorted(zip(errors, models), key=lambda entry: entry[0] or 0.0)
    best_model = ranking[0][1].recipe.fit(train_val_df)
    if not best_model.train_rows:
        return best_model, create_empty_df(examples.sparkSession, _LEADERBOARD_SCHEMA)
    test_predictions = best_model.predict(examples.filter(~is_due_before(test_start)))
    (test_error,) = test_predictions.agg(rmse(PREDICTION_COL)).first()

    leaderboard = [
        {
            "place": rank,
            "kind": model.recipe.kind,
            "recipe": json.dumps(asdict(model.recipe)),
            "train_rows": model.train_rows,
            "validation_rows": validation_rows,
            "validation_rmse": error,
            "is_chosen": rank == 1,
            "test_rmse": test_error if rank == 1 else None,
        }
        for rank, (error, model) in enumerate(ranking, start=1)
    ]
    return best_model, create_small_df(
        examples.sparkSession, leaderboard, _LEADERBOARD_SCHEMA
    )


def compute_feature_importance(
    examples: DataFrame,
    test_start: datetime,
    config: LinearModelConfig = RETURN_MODEL_CONFIG,
) -> DataFrame:
    """Rank features by how much the predictions change when each is fixed at its training mean.

    `importance` is the root mean square of that change over the training set, in percentage
    points, and `share` is its fraction of the total importance. `test_rmse_increase` is the
    resulting increase in test RMSE. All metrics are derived from the moments in a single pass.
    """
    split_moments = compute_moments_by_group(
        examples, is_due_before(test_start), config.columns
    )
    train = split_moments[True]
    test = split_moments[False]
    if not train.rows:
        return create_empty_df(examples.sparkSession, _IMPORTANCE_SCHEMA)
    weights = np.array(config.solve(train).weights)

    def contribution_weights(feature: str) -> np.ndarray:
        """Return the weights that give the feature's mean-centered contribution to a prediction."""
        feature_weights = weights * [False, *(term.input == feature for term in TERMS)]
        feature_weights[0] = -feature_weights @ train.means[:-1]
        return feature_weights

    def rmse_increase(feature: str) -> float | None:
        return (
            test.rmse(weights - contribution_weights(feature)) - test.rmse(weights)
            if test.rows
            else None
        )

    importances = {
        feature: train.root_mean_square([*contribution_weights(feature), 0])
        for feature in MODEL_INPUTS
    }
    total = sum(importances.values())
    ranking = [
        {
            "place": rank,
            "feature": feature,
            "importance": importances[feature],
            "share": importances[feature] / total if total else None,
            "test_rmse_increase": rmse_increase(feature),
        }
        for rank, feature in enumerate(
            sorted(importances, key=importances.get, reverse=True), start=1
        )
    ]
    return create_small_df(examples.sparkSession, ranking, _IMPORTANCE_SCHEMA)


def _fit_all(configs: Sequence[ModelConfig], examples: DataFrame) -> list[Model]:
    """Fit all models. Ridge models share one pass; the many short tree jobs run concurrently."""
    if any(config.is_classifier for config in configs):
        raise ValueError("candidates must predict the percent change")
    moments = RETURN_MODEL_CONFIG.moments(examples)

    def fit(config: ModelConfig) -> Model:
        return (
            config.solve(moments)
            if isinstance(config, LinearModelConfig)
            else config.fit(examples)
        )

    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(fit, configs))
