"""Score fitted models and compute error metrics."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.measures import clip_rate
from latewing.models.base import PREDICTION
from latewing.models.trees import TreeEnsemble, TreeScorer, iter_column_matrices
from latewing.operators.splitting import TEST
from latewing.schema import LABEL


def predict(model: Transformer, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Score ``df`` and return ``keep_cols``, ``actual`` and ``predicted``.

    Predictions are clipped to [0, 1]. Labels are not, so invalid reports show up as errors.
    """
    return model.transform(df).select(
        *keep_cols,
        F.col(LABEL).alias("actual"),
        clip_rate(F.col(PREDICTION)).alias("predicted"),
    )


def predict_wide(models: Mapping[str, Transformer], df: DataFrame) -> DataFrame:
    """Add ``actual`` and one clipped prediction column per model, named after the model."""
    scored = df.withColumn("actual", F.col(LABEL))
    for name, model in models.items():
        predicted = clip_rate(F.col(PREDICTION)).alias(name)
        scored = model.transform(scored).select(
            *_quote_identifiers(scored.columns), predicted
        )
    return scored


def predict_long(
    models: Mapping[str, Transformer], df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``predict``, but return one row per ``model`` and input row, in a single pass."""
    scored = predict_wide(models, df)
    unpivoted = scored.unpivot(
        [*keep_cols, "actual"], _quote_identifiers(models), "model", "predicted"
    )
    return unpivoted.select("model", *keep_cols, "actual", "predicted")


def residual(prediction_col: str = "predicted") -> Column:
    """Return predicted minus actual, which is positive when the model overpredicts delays."""
    return F.col(prediction_col) - F.col("actual")


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute row count, MAE, RMSE and R2 per group.

    For a constant label, R2 is 1 if the predictions are exact and 0 otherwise.
    """
    error = residual()
    mse = F.avg(error * error)
    r2 = (
        F.when(
            F.min("actual") < F.max("actual"),
            1 - F.try_divide(mse, F.var_pop("actual")),
        )
        .when(mse == 0, 1.0)
        .otherwise(0.0)
    )
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_test"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        r2.alias("r2"),
    )


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Return each model's metrics and its rank (``place``) by ascending RMSE."""
    rank = F.row_number().over(Window.orderBy("rmse", "model"))
    return regression_metrics(predictions).withColumn("place", rank)


def error_by_segment(
    model: Transformer, baseline: Transformer, df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the model's bias, MAE and RMSE and the baseline's RMSE per dimension value."""
    scored = predict_wide({"predicted": model, "baseline": baseline}, df)
    segments = scored.unpivot(
        ["actual", "predicted", "baseline"],
        [F.col(name).cast("string").alias(name) for name in dimensions],
        "dimension",
        "segment",
    )
    return segments.groupBy("dimension", "segment").agg(
        F.count("*").alias("n_test"),
        F.avg(residual()).alias("bias"),
        mae(residual()).alias("mae"),
        rmse(residual()).alias("rmse"),
        rmse(residual("baseline")).alias("baseline_rmse"),
    )


def scatter_grids(
    predictions: DataFrame, cells_per_unit: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Bin the ``fit`` and ``residual`` scatter plots into 2D histograms, to plot any data volume."""
    axes = {
        "fit": (F.col("actual"), F.col("predicted")),
        "residual": (F.col("predicted"), residual()),
    }
    points = [
        F.struct(
            F.lit(plot).alias("plot"),
            F.floor(x * cells_per_unit).alias("x_cell"),
            F.floor(y * cells_per_unit).alias("y_cell"),
        )
        for plot, (x, y) in axes.items()
    ]
    cells = predictions.select(*by, F.inline(F.array(*points)))
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("n"))


def error_by_tree_count(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Compute train and test RMSE after each boosting round, in a single pass.

    ``df`` must have a ``split`` column. Only test predictions are clipped, so that the training
    error matches the loss that boosting minimises.
    """
    base_score = model.base
    trees = model.shared_trees()

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_trees = len(trees.value)
        scorer = TreeScorer(trees.value)
        counts = np.zeros(2, np.int64)
        sse = np.zeros((n_trees, 2))
        for matrix in iter_column_matrices(batch.columns for batch in batches):
            is_test = matrix[0].astype(np.intp)
            actual = matrix[1]
            features = matrix[2:]
            counts += np.bincount(is_test, minlength=2)
            predicted = np.full(len(actual), base_score)
            for round_sse, leaf_values in zip(sse, scorer.leaf_values(features)):
                predicted += leaf_values
                error = np.where(is_test, predicted.clip(0, 1), predicted) - actual
                round_sse += np.bincount(is_test, error * error, 2)
        yield pa.record_batch(
            {
                "n_rounds": np.arange(1, n_trees + 1, dtype=np.int32),
                "n_train": np.full(n_trees, counts[0]),
                "n_test": np.full(n_trees, counts[1]),
                "train_error": sse[:, 0],
                "test_error": sse[:, 1],
            }
        )

    partial_sums = df.select(F.col("split") == TEST, LABEL, *model.features).mapInArrow(
        sum_squared_errors,
        "n_rounds int, n_train bigint, n_test bigint, train_error double, test_error double",
    )
    return partial_sums.groupBy("n_rounds").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        F.sqrt(F.try_divide(F.sum("train_error"), F.sum("n_train"))).alias(
            "train_rmse"
        ),
        F.sqrt(F.try_divide(F.sum("test_error"), F.sum("n_test"))).alias("test_rmse"),
    )


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]
