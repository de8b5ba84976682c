"""Sufficient statistics (Gram matrices) for fitting and evaluating linear models in one pass.

Each task computes partial cross-product sums for its own partition. Only those small matrices are
shuffled, so the cost is unaffected by skew across groups.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import ArrayType

from tickloom.schemas import DOUBLE, build_schema

GROUP_COL = "group"
PRODUCTS_COL = "products"

# A task flushes its partial sums once it holds more than this many groups.
_MAX_GROUPS_IN_MEMORY = 2_000
# Variance floor used when penalizing near-constant terms.
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class Moments:
    """Gram matrix (summed pairwise products) of the constant 1, terms and label, in that order."""

    products: np.ndarray

    @classmethod
    def of_cells(cls, cells: np.ndarray) -> "Moments":
        """Build from a matrix flattened in row-major order."""
        return cls(cells.reshape(math.isqrt(len(cells)), -1))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def rows(self) -> int:
        """The number of rows aggregated."""
        return round(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The mean of each column. Requires at least one row."""
        return self.products[0] / self.rows

    def root_mean_square(self, coefficients: Sequence[float]) -> float | None:
        """Return the RMS of a linear combination of the columns, or None if there are no rows."""
        sum_squares = np.dot(coefficients, self.products @ coefficients)
        return math.sqrt(max(sum_squares, 0) / self.rows) if self.rows else None

    def rmse(self, weights: Sequence[float]) -> float | None:
        """Return the RMSE of predicting the label with the given intercept and term weights."""
        return self.root_mean_square([*weights, -1])

    def ridge_weights(self, prior_rows: np.ndarray) -> np.ndarray:
        """Solve ridge regression, giving each weight a zero prior worth its `prior_rows` rows."""
        gram = self.products[:-1, :-1]
        label_products = self.products[:-1, -1]
        variance = np.diag(gram) / self.rows - self.means[:-1] ** 2
        system = gram + np.diag(prior_rows * np.maximum(variance, _MIN_VARIANCE))
        # Using lstsq on the equilibrated system also handles a constant series, which is singular.
        scale = 1 / np.sqrt(np.where(np.diag(system) > 0, np.diag(system), 1))
        return (
            scale
            * np.linalg.lstsq(system * np.outer(scale, scale), label_products * scale)[
                0
            ]
        )

    def log_odds_weights(self, weights: np.ndarray) -> np.ndarray:
        """Rescale least-squares weights for a 0/1 label to give the positive class's log odds.

        This is linear discriminant analysis: the fitted score is assumed to be normally distributed
        within each class, with a shared variance.
        """
        n_pos = self.products[0, -1]
        n_neg = self.rows - n_pos
        log_odds = np.zeros(len(weights))
        if n_pos and n_neg:
            score_sum, pos_score_sum = weights @ self.products[:-1, [0, -1]]
            pos_mean = pos_score_sum / n_pos
            neg_mean = (score_sum - pos_score_sum) / n_neg
            within_class_ss = (
                weights @ self.products[:-1, :-1] @ weights
                - n_pos * pos_mean**2
                - n_neg * neg_mean**2
            )
            slope = (pos_mean - neg_mean) / max(
                within_class_ss / self.rows, np.finfo(float).eps
            )
            log_odds = slope * weights
            log_odds[0] -= slope * (pos_mean + neg_mean) / 2
        log_odds[0] += math.log((n_pos + 0.5) / (n_neg + 0.5))
        return log_odds


def compute_partial_products(
    df: DataFrame, group_key: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute partial cross-product sums (`PRODUCTS_COL`) per task and `GROUP_COL`.

    `columns` are SQL expressions and must not evaluate to null.
    """
    numeric_df = df.withColumn(GROUP_COL, group_key).selectExpr(
        f"`{GROUP_COL}`",
        *(f"double({sql}) AS _{index}" for index, sql in enumerate(columns)),
    )
    schema = build_schema(
        **{
            GROUP_COL: numeric_df.schema[GROUP_COL].dataType,
            PRODUCTS_COL: ArrayType(DOUBLE),
        }
    )
    return numeric_df.mapInPandas(_sum_products, schema)


def compute_moments_by_group(
    df: DataFrame, group_key: Column, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Collect the moments for each value of a low-cardinality key. Missing groups get zero sums."""
    totals_df = (
        compute_partial_products(df, group_key, columns)
        .select(GROUP_COL, posexplode(PRODUCTS_COL).alias("cell", "value"))
        .groupBy(GROUP_COL, "cell")
        .sum("value")
    )
    size = len(columns)
    moments = defaultdict(lambda: Moments(np.zeros((size, size))))
    for key, flat_index, total in totals_df.collect():
        moments[key].products.flat[flat_index] = total
    return moments


def _sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals = defaultdict(float)
    for batch in batches:
        values = batch.drop(columns=GROUP_COL).to_numpy(float)
        for key, row_indices in batch.groupby(GROUP_COL).indices.items():
            group_values = values[row_indices]
            totals[key] += (group_values.T @ group_values).ravel()
        if len(totals) > _MAX_GROUPS_IN_MEMORY:
            yield pd.DataFrame(totals.items(), columns=[GROUP_COL, PRODUCTS_COL])
            totals.clear()
    if totals:
        yield pd.DataFrame(totals.items(), columns=[GROUP_COL, PRODUCTS_COL])
