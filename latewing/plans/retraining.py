"""Retraining pipeline: train on the merged reports and promote the model only if it is better."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from latewing.models.dataset import ModelInput
from latewing.models.evaluation import regression_metrics
from latewing.models.linear import RidgeRegressor
from latewing.models.store import ModelStore, SavedModel
from latewing.plans.features import build_modelling_features
from latewing.plans.revisions import merge_reports
from latewing.plans.scoring import score
from latewing.schema import CODE_FEATURES, FEATURES, REPORT_COLUMNS
from latewing.sources.storage import materialize
from latewing.sources.stored import write_table
from latewing.sources.tables import create_local_df

CURRENT = "current"
CANDIDATE = "candidate"
LIVE = "live"

_COMPARISON_SCHEMA = (
    "model string, n_train bigint, last_train_year int, "
    "n_test bigint, mae double, rmse double, r2 double, is_live boolean"
)


def retrain_and_promote(
    history: DataFrame,
    feed: DataFrame,
    current: SavedModel,
    output: str,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Merge the feed, fit a candidate with no date cutoff, and compare it with the current model.

    Both models are evaluated on the latest full years and saved under ``<output>/models`` as
    ``current`` and ``candidate``. The one with the lower RMSE is promoted to ``live`` for scoring;
    ties go to the current model. The comparison is written to ``<output>/comparison`` and returned.
    Promotion is a single, final step, so a failed or interrupted run leaves the live model
    unchanged and is safe to retry.
    """
    store = ModelStore(history.sparkSession, f"{output}/models")

    def save_model(name: str, saved_model: SavedModel) -> None:
        store.save(name, saved_model.model, saved_model.codes, split=saved_model.split)

    if not store.holds(LIVE, recipe=""):
        save_model(LIVE, current)
    # Materialize: building features takes several passes, and each would re-resolve the revisions.
    merged = materialize(merge_reports(history, feed, output).select(*REPORT_COLUMNS))
    data = ModelInput.build(
        build_modelling_features(merged, cutoff=None, identifiers=()), identifiers=()
    )
    candidate = (estimator or RidgeRegressor()).fit(data.train)
    models = {
        CURRENT: current,
        CANDIDATE: SavedModel(candidate, FEATURES, data.codes, data.split),
    }

    metrics = {}
    for name, saved_model in models.items():
        save_model(name, saved_model)
        scores = score(saved_model, data.test.drop(*CODE_FEATURES), keep=[])
        metrics[name] = regression_metrics(scores, by=[]).first()
    best_name = min(models, key=lambda name: metrics[name]["rmse"])
    rows = [
        (name, *_get_training_summary(saved_model), *metrics[name], name == best_name)
        for name, saved_model in models.items()
    ]
    comparison = create_local_df(history.sparkSession, rows, _COMPARISON_SCHEMA)
    comparison = write_table(comparison, f"{output}/comparison")
    save_model(LIVE, models[best_name])
    return comparison


def _get_training_summary(saved_model: SavedModel) -> tuple[int | None, int | None]:
    return (
        (saved_model.split.n_train, saved_model.split.train_years[-1])
        if saved_model.split
        else (None, None)
    )
