"""Tests for categorical encoding comparison, model retraining and the delay cause forecast."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latewing.models.cause_forecast import forecast_causes
from latewing.models.encodings import compare_encodings
from latewing.models.linear import MeanRegressor
from latewing.models.store import ModelStore, SavedModel
from latewing.operators.cleaning import prepare_panel
from latewing.plans.features import build_model_input
from latewing.plans.retraining import LIVE, retrain_and_promote
from latewing.queries import modelling
from latewing.queries.panels import PREPARED_PANEL_SQL
from latewing.schema import CAUSE_COUNTS, CAUSE_MINUTES, FEATURES, PANEL_FEATURES
from latewing.sources.tables import read_arrivals, read_table
from tests.support import (
    assert_same_rows,
    failing_commit,
    predict_reference_ridge,
    list_shuffle_files,
    sql_to_pandas,
)

CATEGORY_COLUMNS = ["carrier", "airport"]


@pytest.fixture(scope="module")
def data(spark, tiny_dir):
    return build_model_input(read_arrivals(spark, tiny_dir))


def metrics(train, test, features):
    error = predict_reference_ridge(train, test, features) - test["delay_rate"]
    mse = float((error**2).mean())
    r2 = float(1 - mse / np.var(test["delay_rate"]))
    return len(test), float(error.abs().mean()), mse**0.5, r2


def reference_encoding_metrics(data_dir):
    pdf = sql_to_pandas(data_dir, modelling.MODEL_INPUT_SQL)
    is_train = pdf["split"] == "train"
    indicators = pd.get_dummies(pdf[CATEGORY_COLUMNS], prefix_sep="=").loc[
        :, lambda d: d[is_train].any()
    ]
    labels = pdf["delay_rate"] * is_train
    for column in CATEGORY_COLUMNS:
        sums, counts = (
            values.groupby(pdf[column]).transform("sum") - values
            for values in (labels, 1 * is_train)
        )
        pdf[f"{column} mean"] = (sums / counts.where(counts > 0)).fillna(
            labels[is_train].mean()
        )
    pdf = pdf.join(indicators)
    columns_by_encoding = {
        "ordinal": FEATURES[-2:],
        "one_hot": list(indicators),
        "target": [f"{c} mean" for c in CATEGORY_COLUMNS],
    }
    return [
        (
            name,
            19 + len(columns),
            *metrics(pdf[is_train], pdf[~is_train], [*PANEL_FEATURES, *columns]),
        )
        for name, columns in columns_by_encoding.items()
    ]


def test_encodings_match_dense_least_squares(spark, small_dir):
    result = modelling.encoding_comparison(spark, small_dir).collect()
    assert_same_rows(result, reference_encoding_metrics(small_dir), tolerance=1e-7)


def test_lbfgs_solver_matches_reference(tiny_dir, data):
    result = compare_encodings(data, solver="l-bfgs").collect()
    assert_same_rows(result, reference_encoding_metrics(tiny_dir), tolerance=1e-5)


def test_live_model_is_replaced_only_after_successful_retraining(
    spark, tiny_dir, data, tmp_path
):
    history = read_arrivals(spark, tiny_dir)
    feed = read_table(spark, tiny_dir, "report_feed")
    baseline_model = SavedModel(MeanRegressor().fit(data.train), (), data.codes)

    def load_live_features(output_dir):
        return ModelStore(spark, f"{output_dir}/models").load(LIVE).features

    with pytest.raises(ValueError, match="3 full years"):
        retrain_and_promote(
            history.where("year < 2016"), feed, baseline_model, f"{tmp_path}/short"
        )
    assert load_live_features(f"{tmp_path}/short") == ()
    with failing_commit(after=6), pytest.raises(OSError, match="on purpose"):
        retrain_and_promote(history, feed, baseline_model, str(tmp_path))
    assert load_live_features(tmp_path) == ()
    retrain_and_promote(history, feed, baseline_model, str(tmp_path))
    assert load_live_features(tmp_path) == FEATURES


def test_cause_forecast_outperforms_constant_rate_baseline(spark, small_dir):
    model_input = sql_to_pandas(small_dir, modelling.MODEL_INPUT_SQL).set_index(
        "row_id"
    )
    panel = sql_to_pandas(small_dir, PREPARED_PANEL_SQL).set_index("row_id")
    train, test = (
        panel.loc[model_input.index[model_input["split"] == name]]
        for name in ("train", "test")
    )
    result = modelling.delay_cause_forecast(spark, small_dir).toPandas()
    indexer = test.index, list(CAUSE_MINUTES)
    actual, predicted, is_primary = (
        result.pivot(index="row_id", columns="cause", values=name).loc[indexer]
        for name in ("actual", "predicted", "is_primary")
    )
    assert len(result) == 5 * len(test) and np.array_equal(
        actual, test[list(CAUSE_COUNTS)]
    )
    assert (predicted >= 0).all(axis=None)
    assert (predicted.sum(axis=1) <= test["arr_flights"] + 1e-9).all()
    assert (is_primary.sum(axis=1) == 1).all()
    assert is_primary.idxmax(axis=1).equals(predicted.idxmax(axis=1))
    rates = train[list(CAUSE_COUNTS)].sum() / train["arr_flights"].sum()
    baseline = np.outer(test["arr_flights"], rates)
    errors = [
        (forecast - actual).abs().mean(axis=None) for forecast in (predicted, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_cause_forecast_has_no_leakage_from_target_month(spark, tiny_dir, data):
    panel = prepare_panel(read_arrivals(spark, tiny_dir))
    is_target_month = (F.col("year") == data.split.test_years[0]) & (
        F.col("month") == 6
    )
    # Overwrite the cause counts for one test month with dummy values.
    modified = panel.withColumns(
        {n: F.when(is_target_month, 1.0).otherwise(F.col(n)) for n in CAUSE_COUNTS}
    )
    before, after = (
        forecast_causes(df, data).join(panel.where(is_target_month), "row_id", "semi")
        for df in (panel, modified)
    )
    assert_same_rows(before.drop("actual").collect(), after.drop("actual").collect())


def test_cause_forecast_does_not_leak_shuffle_files(spark, tiny_dir, data):
    files_before = list_shuffle_files(spark)
    result = forecast_causes(
        prepare_panel(read_arrivals(spark, tiny_dir)), data
    ).collect()
    assert (
        len(result) == 5 * data.split.n_test
        and list_shuffle_files(spark) <= files_before
    )


def test_one_hot_weights_are_fit_from_aggregates_without_mllib_solver(
    tiny_dir, data, monkeypatch
):
    monkeypatch.delattr("latewing.models.encodings.LinearRegression")
    result = compare_encodings(data).collect()
    assert_same_rows(result, reference_encoding_metrics(tiny_dir), tolerance=1e-8)
