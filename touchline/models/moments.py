"""Compute means and covariances of a few columns in one aggregation, and derive least-squares fits from them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

# Relative variance below this is floating-point noise.
_VARIANCE_TOLERANCE = 1e-11


def linear_combination(
    features: Sequence[str], coefficients: Iterable[float], intercept: float
) -> Column:
    """Build an expression for the intercept plus each feature times its coefficient."""
    terms = [
        f"{coefficient:.17e} * {feature}"
        for coefficient, feature in zip(coefficients, features)
    ]
    return expr(" + ".join([f"{intercept:.17e}", *terms]))


def product_sums(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the row count, the column sums and the sums of all pairwise products."""
    factors = ["1D", *(f"double({name})" for name in columns)]
    pairs = combinations_with_replacement(factors, 2)
    return [
        expr(f"sum({left} * {right}) AS ProductSum{index}")
        for index, (left, right) in enumerate(pairs)
    ]


@dataclass(frozen=True)
class Moments:
    """The means and population covariance matrix of non-null columns; all zeros for empty input."""

    columns: list[str]
    count: float
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of `columns` in a single pass."""
        return cls._from_totals(df.agg(*product_sums(columns)).first(), columns)

    @classmethod
    def of_groups(cls, aggregated_df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the overall moments by merging the per-group `product_sums` of `columns`."""
        sums = [
            F.sum(name)
            for name in aggregated_df.columns
            if name.startswith("ProductSum")
        ]
        return cls._from_totals(aggregated_df.agg(*sums).first(), columns)

    @classmethod
    def _from_totals(
        cls, totals: Sequence[float | None], columns: Sequence[str]
    ) -> "Moments":
        count, size = totals[0] or 0.0, len(columns) + 1
        products = np.zeros((size, size))
        upper = np.triu_indices(size)
        if count:
            products[upper] = products.T[upper] = np.array(totals) / count
        mean = products[0, 1:]
        return cls(list(columns), count, mean, products[1:, 1:] - np.outer(mean, mean))

    def whitening(self, columns: Sequence[str], ridge: float = 0.0) -> np.ndarray:
        """Return the whitening matrix: a row per uncorrelated, unit-variance component, omitting constant ones."""
        indices = [self.columns.index(name) for name in columns]
        covariance = self.covariance[np.ix_(indices, indices)]
        variance = np.diag(covariance)
        has_variance = variance > _VARIANCE_TOLERANCE * self.mean[indices] ** 2
        scale = np.zeros(len(indices))
        scale[has_variance] = 1 / np.sqrt(variance[has_variance])
        eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
        is_nonzero = eigenvalues > _VARIANCE_TOLERANCE
        return (
            eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero] + ridge)
        ).T * scale

    def regression(
        self, features: Sequence[str], label: str, ridge: float = 1e-3
    ) -> Column:
        """Return the least-squares prediction of `label`, or null if there were no training rows.

        The `ridge` penalty stabilises the coefficients of correlated features.
        """
        if not self.count:
            return lit(None).cast("double")
        indices = [self.columns.index(name) for name in features]
        label_index = self.columns.index(label)
        whitening = self.whitening(features, ridge)
        coefficients = whitening.T @ whitening @ self.covariance[indices, label_index]
        return linear_combination(
            features,
            coefficients,
            self.mean[label_index] - coefficients @ self.mean[indices],
        )
