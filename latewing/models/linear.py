"""The mean baseline and ridge regression.

Column means and covariances are sufficient statistics for ridge regression. After one aggregation
computes them, the model can be solved for any penalty and any feature subset without another
pass. MLlib's ``LinearRegression`` rescales the penalty by the label's standard deviation and would
rescan the data for each variant.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.models.base import RegressionModel, Regressor

DEFAULT_PENALTY = 1.0

_MEDIAN_SAMPLE_ROWS = 101


@dataclass(eq=False)
class LinearModel(RegressionModel):
    weights: Sequence[float]
    intercept: float

    def value(self) -> Column:
        terms = [
            f"{weight!r}D * `{name}`"
            for name, weight in zip(self.features, self.weights)
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def coefficients(self) -> dict[str, float]:
        return {"intercept": self.intercept, **dict(zip(self.features, self.weights))}


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix of a set of numeric columns."""

    columns: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def pooled(cls, parts: Sequence[Self]) -> Self:
        """Merge partial moments into the moments of the combined rows."""
        counts = [part.n_rows for part in parts]
        means = np.average([part.means for part in parts], axis=0, weights=counts)
        covs = [
            p.covariances + np.outer(p.means - means, p.means - means) for p in parts
        ]
        return cls(
            parts[0].columns,
            sum(counts),
            means,
            np.average(covs, axis=0, weights=counts),
        )

    def mean_model(self, label: str) -> LinearModel:
        return LinearModel((), (), float(self.means[self.columns.index(label)]))

    def ridge_model(
        self, features: Sequence[str], label: str, penalty: float = DEFAULT_PENALTY
    ) -> LinearModel:
        """Minimise the sum of squared errors plus ``penalty`` times the squared weights.

        Features are not standardised and the intercept is not penalised.
        """
        x = [self.columns.index(name) for name in features]
        y = self.columns.index(label)
        system = self.covariances[np.ix_(x, x)] + np.eye(len(x)) * penalty / self.n_rows
        # Scale to a unit diagonal for numerical stability: flight counts are far larger than rates.
        scale = np.sqrt(system.diagonal())
        solution = np.linalg.solve(
            system / np.outer(scale, scale), self.covariances[x, y] / scale
        )
        weights = solution / scale
        return LinearModel(
            features, weights.tolist(), float(self.means[y] - weights @ self.means[x])
        )


def compute_grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    shift: np.ndarray | None = None,
) -> dict[tuple, Moments]:
    """Compute the moments of ``columns`` for a small number of groups in one aggregation.

    Values are centred on ``shift`` because products of raw values such as years would lose their
    covariances to rounding. It defaults to the median of the first rows, which takes an extra
    read, so ``df`` should be materialized unless ``shift`` is given.
    """
    if shift is None:
        sample_rows = df.select(*columns).head(_MEDIAN_SAMPLE_ROWS)
        if not sample_rows:
            return {}
        shift = np.median(np.array(sample_rows, float), axis=0)
    shifted = [
        f"(`{name}` - {value!r}D)" for name, value in zip(columns, shift.tolist())
    ]
    products = ", ".join(
        f"sum(value * cells[{index}])" for index in range(len(columns))
    )
    matrix_df = (
        df.selectExpr(*keys, f"array({', '.join(shifted)}) AS cells")
        .selectExpr("*", "posexplode(cells) AS (position, value)")
        .groupBy(*keys, "position")
        .agg(F.count("*"), F.avg("value"), F.expr(f"array({products})"))
    )
    moments_by_group = {}
    for group, matrix in groupby(
        sorted(matrix_df.collect()), lambda row: row[: len(keys)]
    ):
        (n_rows, *_), offsets, sums = zip(*(row[-3:] for row in matrix))
        covariances = np.array(sums) / n_rows - np.outer(offsets, offsets)
        moments_by_group[group] = Moments(
            tuple(columns), n_rows, shift + offsets, covariances
        )
    return moments_by_group


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over all rows."""
    moments_by_group = compute_grouped_moments(df, columns, [])
    if not moments_by_group:
        raise ValueError("There are no rows to fit")
    return moments_by_group[()]


@dataclass(eq=False, kw_only=True)
class MeanRegressor(Regressor):
    """Baseline regressor that predicts the mean training label."""

    features: tuple[str, ...] = ()

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return compute_moments(dataset, [self.label]).mean_model(self.label)


@dataclass(eq=False, kw_only=True)
class RidgeRegressor(Regressor):
    """Least squares on unscaled features with an L2 penalty on the weights."""

    penalty: float = DEFAULT_PENALTY

    def _fit(self, dataset: DataFrame) -> LinearModel:
        moments = compute_moments(dataset, [*self.features, self.label])
        return moments.ridge_model(self.features, self.label, self.penalty)
