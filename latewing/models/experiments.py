"""Ridge model experiments. Each fits all its variants in one pass and scores them in another."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing import schema
from latewing.functions.measures import clip_rate
from latewing.models.dataset import MODEL_COLUMNS, ModelInput
from latewing.models.evaluation import predict_long, regression_metrics
from latewing.models.linear import LinearModel, compute_moments, compute_grouped_moments
from latewing.operators.encoding import CategoryCodes
from latewing.operators.splitting import full_years, compute_year_coverage
from latewing.schema import FEATURES, LABEL
from latewing.sources.tables import create_local_df

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)

# These features describe the target month, so they are unavailable at forecast time. The rolling
# means mostly cover other carriers in that same month, so the last ablation drops both sets and
# leaves only features that are known in advance.
_SAME_MONTH_FEATURES = (
    *schema.TRAFFIC_FEATURES,
    *schema.SHARE_FEATURES,
    *schema.INTERACTION_FEATURES,
)
FEATURE_GROUPS = {
    "none": (),
    "calendar": ("year", *schema.CALENDAR_FEATURES),
    "same_month": _SAME_MONTH_FEATURES,
    "lags": schema.LAG_FEATURES,
    "rolling": schema.ROLLING_FEATURES,
    "codes": schema.CODE_FEATURES,
    "same_month_and_rolling": (*_SAME_MONTH_FEATURES, *schema.ROLLING_FEATURES),
}

_BACKTEST_TYPES = {
    "test_year": "int",
    "model": "string",
    "n_train": "bigint",
    "n_test": "bigint",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
}


def search_penalty(
    data: ModelInput, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Validate each penalty on the last training year, without using the test years."""
    *fit_years, validation_year = data.split.train_years
    if not fit_years:
        raise ValueError(
            f"The search takes two training years, but there is only {validation_year}"
        )
    moments = compute_moments(
        data.train.filter(F.col("year") < validation_year), [*FEATURES, LABEL]
    )
    models = {
        str(penalty): moments.ridge_model(FEATURES, LABEL, penalty)
        for penalty in penalties
    }
    validation_df = data.train.filter(F.col("year") == validation_year)
    penalty = F.col("model").cast("double")
    return regression_metrics(predict_long(models, validation_df)).select(
        penalty.alias("penalty"),
        F.lit(moments.n_rows).cast("bigint").alias("n_fit"),
        F.col("n_test").alias("n_valid"),
        "mae",
        "rmse",
        (F.row_number().over(Window.orderBy("rmse", penalty.desc())) == 1).alias(
            "is_best"
        ),
    )


def ablate_feature_groups(
    data: ModelInput, groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS
) -> DataFrame:
    """Return the model's test metrics with each feature group excluded in turn."""
    moments = compute_moments(data.train, [*FEATURES, LABEL])
    models = {
        group: moments.ridge_model(
            [name for name in FEATURES if name not in excluded], LABEL
        )
        for group, excluded in groups.items()
    }
    feature_counts = _literal_map(
        {group: len(model.features) for group, model in models.items()}
    )
    return regression_metrics(predict_long(models, data.test)).select(
        F.col("model").alias("left_out"),
        feature_counts[F.col("model")].alias("n_features"),
        "mae",
        "rmse",
        "r2",
    )


def backtest_by_year(features_df: DataFrame) -> DataFrame:
    """Backtest the baseline and ridge models on each full year, training on all prior full years.

    ``features_df`` is a materialized feature table. Category codes are fitted per test year.
    """
    years = list(full_years(compute_year_coverage(features_df)))
    if len(years) < 2:
        return create_local_df(
            features_df.sparkSession, [], schema.to_ddl(_BACKTEST_TYPES)
        )

    year = F.col("year")
    test_year = F.col("test_year")
    df = features_df.filter(year.isin(years)).select(*MODEL_COLUMNS)
    train_df = df.withColumn("test_year", F.explode(F.lit(years[1:]))).filter(
        year < test_year
    )
    test_df = df.filter(year > years[0]).withColumn("test_year", year)
    codes = CategoryCodes.learn(train_df, scope=["test_year"])
    grouped = compute_grouped_moments(
        codes.encode(train_df), [*FEATURES, LABEL], ["test_year"]
    )
    folds = {fold: moments for (fold,), moments in grouped.items()}

    def predict(models: Mapping[int, LinearModel]) -> Column:
        cases = [
            F.when(test_year == fold, model.value()) for fold, model in models.items()
        ]
        return clip_rate(F.coalesce(*cases))

    scored_df = codes.encode(test_df).select(
        "test_year",
        F.col(LABEL).alias("actual"),
        predict({y: moments.mean_model(LABEL) for y, moments in folds.items()}).alias(
            "mean"
        ),
        predict(
            {y: moments.ridge_model(FEATURES, LABEL) for y, moments in folds.items()}
        ).alias("ridge"),
    )
    long_df = scored_df.unpivot(
        ["test_year", "actual"], ["mean", "ridge"], "model", "predicted"
    )
    n_train = _literal_map({fold: moments.n_rows for fold, moments in folds.items()})[
        test_year
    ]
    return (
        regression_metrics(long_df, ["test_year", "model"])
        .withColumn("n_train", n_train.cast("bigint"))
        .select(*_BACKTEST_TYPES)
    )


def _literal_map(mapping: Mapping) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
