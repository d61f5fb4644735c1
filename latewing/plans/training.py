"""Training pipeline: ingest CSV exports, fit and save the models, and build a leaderboard."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.models.catalog import CONCURRENT_FITS, fit_all, standard_models
from latewing.models.dataset import ModelInput
from latewing.models.evaluation import leaderboard, predict_long
from latewing.models.importance import (
    feature_importances,
    importance_consensus,
    with_importances,
)
from latewing.models.store import ModelStore, describe_settings
from latewing.plans.features import (
    prepare_audited_panel,
    write_feature_table,
    write_model_input,
)
from latewing.plans.loading import ingest_csv_folder
from latewing.schema import CUTOFF
from latewing.sources.csv_folder import LINE_ORDER
from latewing.sources.stored import write_table

log = logging.getLogger(__name__)


def compare_models(
    spark: SparkSession,
    folder: str,
    output: str,
    estimators: Mapping[str, Estimator] | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train the models on a folder of CSV exports and return their leaderboard.

    Writes ``lines``, ``features`` and all outputs of ``train_models`` under ``output``.
    """
    panel = prepare_audited_panel(
        ingest_csv_folder(spark, folder, output).reports, cutoff
    )
    features = write_feature_table(panel, output, LINE_ORDER)
    return train_models(ModelInput.build(features, LINE_ORDER), output, estimators)


def train_models(
    data: ModelInput, output: str, estimators: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Fit, save and compare the models, and return their leaderboard.

    Writes ``model_input``, ``codes``, ``models``, ``importances``, ``importance_matrix`` and
    ``leaderboard`` under ``output``. Rerun to resume after an interruption: saved models are
    reused unless the training data or their hyperparameters have changed.
    """
    spark = data.rows.sparkSession
    data = write_model_input(data, output)
    store = ModelStore(spark, f"{output}/models")
    models = fit_and_save(estimators or standard_models(), data, store)

    importances = write_table(
        feature_importances(spark, models), f"{output}/importances"
    )
    matrix = importance_consensus(importances, with_importances(models))
    write_table(matrix, f"{output}/importance_matrix")
    ranking = leaderboard(predict_long(models, data.test))
    n_train = F.lit(data.split.n_train).cast("bigint").alias("n_train")
    return write_table(
        ranking.select("model", n_train, *ranking.columns[1:]), f"{output}/leaderboard"
    )


def fit_and_save(
    estimators: Mapping[str, Estimator],
    data: ModelInput,
    store: ModelStore,
    parallelism: int = CONCURRENT_FITS,
) -> dict[str, Transformer]:
    """Load up-to-date models from the store and fit the rest, saving each as it completes."""
    data_fingerprint = data.fingerprint()
    cache_keys = {
        name: f"{describe_settings(estimator)} on {data_fingerprint}"
        for name, estimator in estimators.items()
    }
    cached_models = {
        name: store.load(name).model
        for name in estimators
        if store.holds(name, cache_keys[name])
    }
    for name in cached_models:
        log.info("Keeping the finished model %s", name)

    def save_model(name: str, model: Transformer) -> None:
        store.save(name, model, data.codes, cache_keys[name], data.split)
        log.info("Fitted and saved the model %s", name)

    pending = {
        name: estimator
        for name, estimator in estimators.items()
        if name not in cached_models
    }
    models = cached_models | fit_all(
        pending, data.train, parallelism, when_fitted=save_model
    )
    return {name: models[name] for name in estimators}
