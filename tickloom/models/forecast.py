"""Forecast models: fitting, scoring, saving and loading.

Linear models are fitted from `Moments` in one pass and scored by a SQL expression, so streaming
inference stays in the JVM. Tree ensembles use Spark ML.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.functions.columns import with_sql_columns
from tickloom.functions.formulas import flag
from tickloom.models.examples import HAS_ALL_INPUTS, TERMS
from tickloom.models.moments import Moments, compute_moments_by_group
from tickloom.operators.features import MODEL_INPUTS, MODEL_TARGET
from tickloom.sources.files import Folder, CommitLog

PREDICTION_COL = "predicted_pct_change"
DIRECTION_LABEL = flag(f"{MODEL_TARGET} > 0")
WEIGHTS_COL = "weights"

_ENSEMBLES = {"random_forest": RandomForestRegressor, "boosted_trees": GBTRegressor}


@dataclass(frozen=True)
class LinearModelConfig:
    """Training configuration for a linear model.

    The intercept and the last price change are not regularized, so on its training set a `ridge`
    model is never worse than a simple regression on that change. Other weights shrink toward zero.

    Attributes:
        kind: `ridge` predicts the percent change to the next price, and `discriminant` the
            probability that the price rises.
        prior_rows: Regularization strength, as the equivalent number of rows in which a term had
            no effect.
        shrinkage: Additional regularization, as a fraction of the training rows. Symbols are
            correlated, so the effective sample size of pooled rows is smaller than their count.
    """

    kind: Literal["ridge", "discriminant"] = "ridge"
    prior_rows: float = 1000
    shrinkage: float = 0.05

    @property
    def is_classifier(self) -> bool:
        """Whether the model predicts the direction rather than the change."""
        return self.kind == "discriminant"

    @property
    def columns(self) -> tuple[str, ...]:
        """SQL expressions for the `Moments` columns: the intercept, the terms and the label."""
        if self.is_classifier:
            # Direction depends more on a move's sign than its magnitude, so compress magnitudes.
            return (
                "1",
                *(f"asinh(2 * ({term.sql}))" for term in TERMS),
                DIRECTION_LABEL,
            )
        return ("1", *(term.sql for term in TERMS), MODEL_TARGET)

    @property
    def prediction(self) -> str:
        """SQL expression that scores a row from its inputs and its `WEIGHTS_COL` array."""
        terms = enumerate(self.columns[:-1])
        score = " + ".join(
            f"{WEIGHTS_COL}[{index}] * ({term})" for index, term in terms
        )
        value = f"1 / (1 + exp(-({score})))" if self.is_classifier else score
        return f"if({HAS_ALL_INPUTS}, {value}, NULL)"

    def moments(self, examples: DataFrame) -> Moments:
        """Compute the sufficient statistics for fitting on `examples`."""
        return compute_moments_by_group(examples, lit(0), self.columns)[0]

    def solve(self, moments: Moments) -> "LinearModel":
        """Fit a model from `moments`. With no training rows, the model predicts null."""
        if not moments.rows:
            return LinearModel(self, 0, None)
        is_regularized = np.array(
            [False, *(term.input != "momentum_1" for term in TERMS)]
        )
        penalty = self.prior_rows + self.shrinkage * moments.rows
        weights = moments.ridge_weights(is_regularized * penalty)
        if self.is_classifier:
            weights = moments.log_odds_weights(weights)
        return LinearModel(self, moments.rows, weights.tolist())

    def fit(self, examples: DataFrame) -> "LinearModel":
        """Fit on all of `examples`."""
        return self.solve(self.moments(examples))


@dataclass(frozen=True)
class TreeModelConfig:
    """Tree ensemble type and Spark ML estimator settings for predicting the percent change."""

    kind: Literal["random_forest", "boosted_trees"]
    settings: Mapping[str, float | str] = field(default_factory=dict)
    is_classifier = False

    def fit(self, examples: DataFrame) -> "TreeModel":
        """Fit on all of `examples` in multiple passes. With no rows, the model predicts null."""
        train_rows = examples.count()
        if not train_rows:
            return TreeModel(self, 0, None)
        estimator = _ENSEMBLES[self.kind](
            featuresCol="_terms",
            labelCol=MODEL_TARGET,
            predictionCol="_score",
            **self.settings,
        )
        return TreeModel(
            self,
            train_rows,
            PipelineModel([estimator.fit(_add_feature_vector(examples))]),
        )


ModelConfig = LinearModelConfig | TreeModelConfig

RETURN_MODEL_CONFIG = LinearModelConfig("ridge")
DIRECTION_MODEL_CONFIG = LinearModelConfig("discriminant")


@dataclass(frozen=True)
class Model(ABC):
    """Base class for fitted models. `recipe` holds the training configuration."""

    recipe: ModelConfig
    train_rows: int

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add a prediction column, which is null where any model input is null."""

    @abstractmethod
    def _store(self, spark: SparkSession, folder: Folder) -> dict:
        """Write any separate model artifacts and return the model-specific metadata entries."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model and its ordered input names as the latest version at `path`."""
        folder = Folder(spark, path)
        metadata = {
            "inputs": MODEL_INPUTS,
            "terms": [term.sql for term in TERMS],
            "target": MODEL_TARGET,
            "recipe": asdict(self.recipe),
            "train_rows": self.train_rows,
            **self._store(spark, folder),
        }
        commit_log = CommitLog(folder)
        commit_log.add(commit_log.count + 1, metadata)


@dataclass(frozen=True)
class LinearModel(Model):
    """A fitted linear model with an intercept and one weight per term."""

    weights: Sequence[float] | None

    @property
    def weights_sql(self) -> str:
        """The weights as a SQL array."""
        if self.weights is None:
            return "CAST(NULL AS array<double>)"
        return "array(" + ", ".join(f"{weight!r}D" for weight in self.weights) + ")"

    def predict(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        with_weights_df = with_sql_columns(df, {WEIGHTS_COL: self.weights_sql})
        return with_sql_columns(
            with_weights_df, {output_col: self.recipe.prediction}
        ).drop(WEIGHTS_COL)

    def _store(self, spark: SparkSession, folder: Folder) -> dict:
        return {"weights": self.weights}


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted Spark ML tree ensemble that uses the terms as features."""

    trees: PipelineModel | None

    def predict(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        if self.trees is None:
            return with_sql_columns(df, {output_col: "double(NULL)"})
        scored_df = self.trees.transform(_add_feature_vector(df))
        predictions_df = with_sql_columns(
            scored_df, {output_col: f"if({HAS_ALL_INPUTS}, _score, NULL)"}
        )
        return predictions_df.drop("_terms", "_score")

    def _store(self, spark: SparkSession, folder: Folder) -> dict:
        if self.trees is None:
            return {"trees": None}
        artifact_name = folder.reserve("trees")
        self.trees.write().session(spark).save(folder / artifact_name)
        return {"trees": artifact_name}


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been saved at `path`."""
    return CommitLog(Folder(spark, path)).count > 0


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model at `path`. Raise if it was trained on different inputs or terms."""
    folder = Folder(spark, path)
    metadata = CommitLog(folder).latest()
    if metadata is None:
        raise FileNotFoundError(f"no model has been saved to {path}")
    if tuple(metadata["inputs"]) != MODEL_INPUTS:
        raise ValueError(
            f"the model in {path} expects other inputs: {metadata['inputs']}"
        )
    if metadata.get("terms") != [term.sql for term in TERMS]:
        raise ValueError(
            f"the model in {path} was fitted on other terms; train it again"
        )
    if "weights" in metadata:
        return LinearModel(
            LinearModelConfig(**metadata["recipe"]),
            metadata["train_rows"],
            metadata["weights"],
        )
    trees = metadata["trees"] and PipelineModel.read().session(spark).load(
        folder / metadata["trees"]
    )
    return TreeModel(
        TreeModelConfig(**metadata["recipe"]), metadata["train_rows"], trees
    )


def _add_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the terms into the `_terms` feature vector.

    Vectors can't hold nulls, so nulls are filled with zero. Rows with a null input still get a
    null prediction.
    """
    terms_sql = ", ".join(f"nvl({term.sql}, 0D)" for term in TERMS)
    return df.withColumn("_terms", array_to_vector(expr(f"array({terms_sql})")))
