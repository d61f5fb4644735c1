"""Batch scoring with a saved model, independent of the training run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.models.dataset import ModelInput
from latewing.models.evaluation import predict
from latewing.models.linear import RidgeRegressor
from latewing.models.store import ModelStore, SavedModel
from latewing.operators.cleaning import prepare_panel
from latewing.operators.history import DEFAULT_TIE_BREAK, build_feature_table
from latewing.schema import CODE_FEATURES, CUTOFF
from latewing.sources.stored import write_table

RIDGE_MODEL_NAME = "ridge"


def save_ridge_model(data: ModelInput, store: ModelStore) -> None:
    """Fit only the ridge model, the fastest useful one to train, and save it as ``ridge``."""
    store.save(
        RIDGE_MODEL_NAME, RidgeRegressor().fit(data.train), data.codes, split=data.split
    )


def score(
    saved_model: SavedModel, features: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score a feature table using the category encoding that the model was trained with."""
    return predict(saved_model.model, saved_model.codes.encode(features), keep)


def score_later_months(
    saved_model: SavedModel, reports: DataFrame, output: str, since: date = CUTOFF
) -> DataFrame:
    """Score the months on or after ``since`` and write the results to ``<output>/scores``.

    Features are built before filtering, so lags and rolling means include earlier months.
    """
    features = build_feature_table(prepare_panel(reports, cutoff=None))
    passthrough_columns = [
        *DEFAULT_TIE_BREAK,
        "flight_date",
        "carrier",
        "airport",
        *CODE_FEATURES,
    ]
    scores = score(
        saved_model, features.filter(F.col("flight_date") >= since), passthrough_columns
    )
    return write_table(scores, f"{output}/scores")
