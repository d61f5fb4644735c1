"""Ridge regression with one-hot encoded carriers and airports.

The normal equations are sparse: they consist of the feature sums per category code and the row
count per route. Spark aggregates these once, so solver iterations do not rescan the data.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.models.base import PREDICTION
from latewing.models.linear import LinearModel, Moments
from latewing.models.trees import column_matrix
from latewing.operators.lookup import BYTES_PER_VALUE, Lookup
from latewing.schema import CODE_FEATURES, LABEL, PANEL_FEATURES

# The normal equations are collected to the driver, at 16 bytes per route and 172 bytes per code.
MAX_ROUTES = 5_000_000
MAX_CODES = 1_000_000

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100_000


@dataclass(eq=False)
class OneHotModel(Model):
    """A linear model plus one lookup table per code column, holding each code's ``effect``."""

    linear: LinearModel
    effects: dict[str, Lookup]

    def __post_init__(self) -> None:
        Model.__init__(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.linear.transform(dataset)
        for code_col, lookup in self.effects.items():
            df = lookup.join(df, [code_col], "left", spread_by=[PREDICTION])
            prediction = F.col(PREDICTION) + F.zeroifnull("effect")
            df = df.withColumn(PREDICTION, prediction).drop("effect")
        return df


def fit_one_hot(
    train_df: DataFrame, route_counts_df: DataFrame, moments: Moments, penalty: float
) -> OneHotModel:
    """Fit the model, given the ``count`` per code pair and the moments of the other columns."""
    columns = [*PANEL_FEATURES, LABEL]
    idx = list(map(moments.columns.index, columns))
    means = moments.means[idx]
    gram = moments.n_rows * moments.covariances[np.ix_(idx, idx)]
    centred_sums = [
        F.sum(F.col(name) - mean) for name, mean in zip(columns, means.tolist())
    ]
    code_stats = [
        train_df.groupBy(code_col)
        .agg(F.count("*"), *centred_sums)
        .toArrow()
        .sort_by(code_col)
        for code_col in CODE_FEATURES
    ]
    sums = np.hstack([column_matrix(table.columns[1:]) for table in code_stats])
    carriers, airports = (table[0].to_numpy() for table in code_stats)
    carrier, airport, n_rows = (
        column.to_numpy() for column in route_counts_df.toArrow()
    )
    carrier, airport = carriers.searchsorted(carrier), airports.searchsorted(airport)
    airport += len(carriers)

    # Eliminate the intercept and the few dense weights (Schur complement), leaving a system in
    # the category effects only.
    dense = np.pad(gram[:-1, :-1] + penalty * np.eye(len(PANEL_FEATURES)), (1, 0))
    dense[0, 0] = moments.n_rows
    scale = np.sqrt(np.outer(dense.diagonal(), dense.diagonal()))
    inverse = np.linalg.inv(dense / scale) / scale
    rhs = np.r_[0, gram[:-1, -1]]
    coupling, diagonal = sums[:-1], sums[0] + penalty

    def matvec(effects: np.ndarray) -> np.ndarray:
        off_diagonal = np.bincount(carrier, n_rows * effects[airport], len(effects))
        off_diagonal += np.bincount(airport, n_rows * effects[carrier], len(effects))
        return (
            diagonal * effects
            + off_diagonal
            - inverse @ (coupling @ effects) @ coupling
        )

    effects = _solve_conjugate_gradient(
        matvec, sums[-1] - inverse @ rhs @ coupling, diagonal
    )
    offset, *weights = (inverse @ (rhs - coupling @ effects)).tolist()
    linear = LinearModel(
        PANEL_FEATURES, weights, float(offset + means[-1] - means[:-1] @ weights)
    )
    lookups = {}
    for code_col, stats, coefs in zip(
        CODE_FEATURES, code_stats, np.split(effects, [len(carriers)])
    ):
        table = train_df.sparkSession.createDataFrame(
            pa.table({code_col: stats[0], "effect": coefs})
        )
        lookups[code_col] = Lookup(table, 2 * BYTES_PER_VALUE * len(coefs))
    return OneHotModel(linear, lookups)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient with a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs / diagonal
    initial_error = error = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if error <= _TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution += step * direction
        residual -= step * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    raise RuntimeError("The one-hot weights did not converge")
