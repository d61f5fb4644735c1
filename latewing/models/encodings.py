"""Compare three carrier and airport encodings for the ridge model on the test years."""

from functools import reduce

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.models.dataset import ModelInput
from latewing.models.evaluation import predict, regression_metrics
from latewing.models.linear import DEFAULT_PENALTY, Moments, compute_moments
from latewing.models.one_hot import MAX_CODES, MAX_ROUTES, fit_one_hot
from latewing.operators.encoding import CATEGORY_COLUMNS
from latewing.operators.lookup import Lookup
from latewing.operators.splitting import TEST, TRAIN
from latewing.schema import CODE_FEATURES, FEATURES, LABEL, PANEL_FEATURES
from latewing.sources.storage import materialize

_TARGET_FEATURES = tuple(f"{column}_target" for column in CATEGORY_COLUMNS)


def compare_encodings(
    data: ModelInput, penalty: float = DEFAULT_PENALTY, solver: str = "auto"
) -> DataFrame:
    """Return test metrics for ``ordinal``, ``one_hot`` and ``target`` encoding.

    One-hot features are sparse and high-dimensional. With ``solver="auto"``, their sparse normal
    equations are solved if they fit in memory. Otherwise, or with any other solver, MLlib is used.
    """
    rows = materialize(_with_target_encoding(data))
    train, test = (rows.filter(F.col("split") == name) for name in (TRAIN, TEST))
    moments = compute_moments(train, [*FEATURES, *_TARGET_FEATURES, LABEL])
    n_codes = data.codes.table.count()
    models = {
        "ordinal": (moments.ridge_model(FEATURES, LABEL, penalty), len(CODE_FEATURES)),
        "one_hot": (
            _fit_one_hot_model(train, moments, n_codes, penalty, solver),
            n_codes,
        ),
        "target": (
            moments.ridge_model([*PANEL_FEATURES, *_TARGET_FEATURES], LABEL, penalty),
            len(_TARGET_FEATURES),
        ),
    }
    predictions = [
        predict(model, test, []).withColumns(
            {
                "encoding": F.lit(name),
                "n_features": F.lit(len(PANEL_FEATURES) + n_encoded),
            }
        )
        for name, (model, n_encoded) in models.items()
    ]
    return regression_metrics(
        reduce(DataFrame.union, predictions), ["encoding", "n_features"]
    )


def _with_target_encoding(data: ModelInput) -> DataFrame:
    """Add leave-one-out target encodings from the training rows, defaulting to their mean label."""
    global_mean = data.train.agg(F.avg(LABEL)).first()[0]
    rows = data.rows
    is_train = (F.col("split") == TRAIN).cast("int")
    leave_one_out_mean = F.try_divide(
        F.col("labels") - is_train * F.col(LABEL), F.col("n") - is_train
    )
    for column, feature in zip(CATEGORY_COLUMNS, _TARGET_FEATURES):
        label_stats = data.train.groupBy(column).agg(
            F.sum(LABEL).alias("labels"), F.count("*").alias("n")
        )
        rows = Lookup.of(label_stats).join(
            rows, [column], "left", spread_by=data.rows.columns
        )
        rows = rows.withColumn(
            feature, F.coalesce(leave_one_out_mean, F.lit(global_mean))
        )
        rows = rows.drop("labels", "n")
    return rows


def _fit_one_hot_model(
    train: DataFrame, moments: Moments, n_codes: int, penalty: float, solver: str
) -> Transformer:
    if solver == "auto" and penalty > 0 and n_codes <= MAX_CODES:
        route_counts = train.groupBy(*CODE_FEATURES).count()
        if route_counts.count() <= MAX_ROUTES:
            return fit_one_hot(train, route_counts, moments, penalty)
    # MLlib averages the squared error and divides the penalty by the label's standard deviation.
    scaled_penalty = (
        penalty * max(moments.covariances[-1, -1], 0) ** 0.5 / moments.n_rows
    )
    return _build_one_hot_pipeline(scaled_penalty, solver).fit(train)


def _build_one_hot_pipeline(penalty: float, solver: str) -> Pipeline:
    indicator_cols = [f"{column}_indicators" for column in CATEGORY_COLUMNS]
    # Unseen codes map to an extra last category, which is the one the encoder drops.
    encoder = OneHotEncoder(
        inputCols=CODE_FEATURES, outputCols=indicator_cols, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*PANEL_FEATURES, *indicator_cols], outputCol="features"
    )
    ridge = LinearRegression(
        labelCol=LABEL,
        regParam=penalty,
        standardization=False,
        solver=solver,
        tol=1e-13,
        maxIter=2_000,
    )
    return Pipeline(stages=[encoder, assembler, ridge])
