"""Test the linear models and downstream analyses against NumPy and pandas references."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latewing.models import experiments
from latewing.models.effects import carrier_airport_effects
from latewing.models.evaluation import predict, regression_metrics, residual
from latewing.models.forecast import FORECAST_FEATURES, classify_high_delay_months
from latewing.models.linear import LinearModel, RidgeRegressor
from latewing.operators.cleaning import prepare_panel
from latewing.operators.splitting import YearSplit
from latewing.plans.features import build_model_input
from latewing.queries import modelling
from latewing.queries.panels import PREPARED_PANEL_SQL, feature_table_sql, prepared_sql
from latewing.queries.tables import ARRIVALS_SQL
from latewing.schema import FEATURES, LAG_FEATURES
from latewing.sources.tables import read_arrivals, create_local_df
from tests.support import (
    assert_same_rows,
    fit_reference_ridge,
    predict_reference_ridge,
    pandas_to_rows,
    sql_to_pandas,
    with_category_codes,
)

UNCUT_PANEL_SQL = prepared_sql(ARRIVALS_SQL, cutoff=False)


@pytest.fixture(scope="module")
def rows(damaged_dir):
    return sql_to_pandas(damaged_dir, modelling.MODEL_INPUT_SQL)


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows["split"] == "train"]


@pytest.fixture(scope="module")
def scored(rows, train):
    test = rows[rows["split"] == "test"]
    return test.assign(
        predicted=predict_reference_ridge(train, test, FEATURES),
        baseline=train["delay_rate"].mean(),
    )


def metrics(predicted, rows):
    errors = predicted - rows["delay_rate"]
    actual = rows["delay_rate"]
    mse = (errors**2).mean()
    r2 = 1 - mse / actual.var(ddof=0) if actual.nunique() > 1 else 0
    return errors.abs().mean(), mse**0.5, r2


def test_ridge_fits_three_points_with_constant_feature(spark):
    points = create_local_df(
        spark, [(x, 0.1, x / 2) for x in range(3)], "x int, c double, y double"
    )
    model = RidgeRegressor(features=("x", "c"), label="y").fit(points)
    assert model.coefficients() == {
        "intercept": pytest.approx(1 / 6),
        "x": pytest.approx(1 / 3),
        "c": 0,
    }


def test_predictions_are_clipped_before_evaluation(spark):
    pairs = [(0, -0.5), (0.5, 0.25), (1, 1.5), (0.5, 0.75)]
    predictions = predict(
        LinearModel(["raw"], [1.0], 0.0),
        create_local_df(spark, pairs, "delay_rate double, raw double"),
        [],
    )
    assert [error for (error,) in predictions.select(residual()).collect()] == [
        0,
        -0.25,
        0,
        0.25,
    ]
    assert regression_metrics(predictions, []).first() == pytest.approx(
        (4, 0.125, 32**-0.5, 0.75)
    )


def test_r2_with_constant_label(spark):
    rows = [("exact", 0.1, 0.1)] * 3 + [("off", 0.1, 0.2)] * 3
    result = regression_metrics(
        create_local_df(spark, rows, "model string, actual double, predicted double")
    )
    assert {row.model: row.r2 for row in result.collect()} == {"exact": 1, "off": 0}


def test_ridge_coefficients(spark, damaged_dir, train):
    coefficients = dict(modelling.ridge_coefficients(spark, damaged_dir).collect())
    weights, intercept = fit_reference_ridge(train, FEATURES)
    assert coefficients.pop("intercept") == pytest.approx(intercept, abs=1e-8)
    errors = np.array([coefficients[name] for name in FEATURES]) - weights
    assert np.abs(train[list(FEATURES)].to_numpy(float) * errors).max() < 1e-8


def test_ridge_predictions(spark, damaged_dir, scored):
    result = modelling.ridge_predictions(spark, damaged_dir).collect()
    assert_same_rows(
        result, pandas_to_rows(scored, "row_id", "delay_rate", "predicted")
    )


def test_mean_and_ridge_metrics(spark, damaged_dir, scored):
    columns = {"mean": "baseline", "ridge": "predicted"}
    expected = [
        (name, len(scored), *metrics(scored[c], scored)) for name, c in columns.items()
    ]
    assert_same_rows(
        modelling.regression_metrics(spark, damaged_dir).collect(), expected
    )


def test_errors_by_segment(spark, damaged_dir, scored):
    expected = [
        (
            dimension,
            str(segment),
            len(group),
            (group["predicted"] - group["delay_rate"]).mean(),
            *metrics(group["predicted"], group)[:2],
            metrics(group["baseline"], group)[1],
        )
        for dimension in ("carrier", "airport", "month")
        for segment, group in scored.groupby(dimension)
    ]
    assert_same_rows(modelling.error_by_segment(spark, damaged_dir).collect(), expected)


def test_scatter_grids(spark, damaged_dir, scored):
    actual = scored["delay_rate"]
    predicted = scored["predicted"]
    plots = {"fit": (actual, predicted), "residual": (predicted, predicted - actual)}
    expected = [
        (plot, *map(int, cell), int(count))
        for plot, axes in plots.items()
        for cell, count in zip(
            *np.unique(np.floor(np.array(axes).T * 50), axis=0, return_counts=True)
        )
    ]
    assert_same_rows(
        modelling.predicted_actual_grid(spark, damaged_dir).collect(), expected
    )


def test_backtest_refits_model_and_category_encoding_per_year(
    spark, damaged_dir, rows, as_if_large
):
    expected = []
    for year in sorted(set(rows["year"]))[1:]:
        history = rows[rows["year"] < year]
        train = with_category_codes(history, history)
        test = with_category_codes(history, rows[rows["year"] == year])
        predictions = {
            "mean": train["delay_rate"].mean(),
            "ridge": predict_reference_ridge(train, test, FEATURES),
        }
        expected += [
            (year, m, len(train), len(test), *metrics(p, test))
            for m, p in predictions.items()
        ]
    assert_same_rows(modelling.yearly_backtest(spark, damaged_dir).collect(), expected)


def test_penalty_search_validates_on_last_training_year(spark, damaged_dir, train):
    is_last_year = train["year"] == train["year"].max()
    fit_set = train[~is_last_year]
    validation_set = train[is_last_year]
    errors = {
        p: metrics(
            predict_reference_ridge(fit_set, validation_set, FEATURES, p),
            validation_set,
        )[:2]
        for p in experiments.PENALTIES
    }
    best_penalty = min(errors, key=lambda penalty: errors[penalty][1])
    expected = [
        (p, len(fit_set), len(validation_set), *scores, p == best_penalty)
        for p, scores in errors.items()
    ]
    assert_same_rows(
        modelling.ridge_penalty_search(spark, damaged_dir).collect(), expected
    )


def test_penalty_search_requires_two_training_years(spark, tiny_dir):
    data = build_model_input(read_arrivals(spark, tiny_dir))
    with pytest.raises(ValueError, match="two training years"):
        experiments.search_penalty(
            replace(data, split=replace(data.split, train_years=(2017,)))
        )


def test_feature_group_ablation(spark, damaged_dir, train, scored):
    expected = []
    for group, excluded in experiments.FEATURE_GROUPS.items():
        features = [name for name in FEATURES if name not in excluded]
        expected.append(
            (
                group,
                len(features),
                *metrics(predict_reference_ridge(train, scored, features), scored),
            )
        )
    assert [row[1] for row in expected] == [21, 17, 12, 18, 18, 19, 9]
    assert_same_rows(
        modelling.feature_group_ablation(spark, damaged_dir).collect(), expected
    )


def test_scores_post_cutoff_months_with_saved_model_and_encoding(
    spark, damaged_dir, train
):
    post_cutoff = sql_to_pandas(damaged_dir, feature_table_sql(UNCUT_PANEL_SQL)).query(
        "flight_date >= '2020-03-01'"
    )
    post_cutoff = with_category_codes(train, post_cutoff)
    post_cutoff = post_cutoff.assign(
        actual=post_cutoff["delay_rate"],
        predicted=predict_reference_ridge(train, post_cutoff, FEATURES),
    )
    result = modelling.score_later_months(spark, damaged_dir)
    assert_same_rows(result.collect(), pandas_to_rows(post_cutoff, *result.columns))


def test_next_month_forecast(spark, damaged_dir, as_if_large):
    route_keys = ["carrier", "airport"]
    panel = sql_to_pandas(
        damaged_dir, f"{UNCUT_PANEL_SQL} ORDER BY flight_date, row_id"
    ).dropna(subset=route_keys)
    rates = panel.groupby(route_keys)["delay_rate"]
    examples = panel.assign(
        **{name: rates.shift(n + 1) for n, name in enumerate(LAG_FEATURES)}
    )
    latest = panel.assign(
        **{name: rates.shift(n) for n, name in enumerate(LAG_FEATURES)}
    )
    latest = (
        latest[latest["flight_date"] == panel["flight_date"].max()]
        .groupby(route_keys)
        .tail(1)
    )
    forecast_date = panel["flight_date"].max() + pd.DateOffset(months=1)
    latest = latest.dropna(subset="lag3_delay").assign(
        forecast_date=forecast_date,
        month_sin=np.sin(forecast_date.month * np.pi / 6),
        month_cos=np.cos(forecast_date.month * np.pi / 6),
        is_peak_season=forecast_date.month in (6, 7, 8, 12),
    )
    latest["predicted"] = predict_reference_ridge(
        examples.dropna(subset="lag3_delay"), latest, FORECAST_FEATURES
    )
    result = modelling.next_month_forecast(spark, damaged_dir)
    assert len(latest) > 5
    assert_same_rows(result.collect(), pandas_to_rows(latest, *result.columns))


@pytest.mark.parametrize(
    "name", ["yearly_backtest", "next_month_forecast", "carrier_airport_effects"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(modelling, name)(spark, empty_dir).isEmpty()


def test_classifier_labels_by_training_median_and_has_high_auc(spark, small_dir):
    monthly_rates = sql_to_pandas(
        small_dir,
        f"""SELECT airport, flight_date, year, sum(arr_del15) / sum(arr_flights) AS delay_rate
            FROM ({PREPARED_PANEL_SQL}) WHERE airport IS NOT NULL GROUP BY ALL""",
    ).merge(sql_to_pandas(small_dir, modelling.YEAR_SPLIT_SQL))
    median = monthly_rates.query("split == 'train'")["delay_rate"].median()
    test = monthly_rates.assign(
        is_high=(monthly_rates["delay_rate"] > median).astype(int)
    ).query("split == 'test'")
    result = modelling.high_delay_classifier(spark, small_dir)
    assert_same_rows(
        result.drop("probability").collect(), pandas_to_rows(test, *result.columns[:-1])
    )

    scores = result.toPandas()
    assert scores["probability"].between(0, 1).all()
    positives, negatives = (
        scores["probability"][scores["is_high"] == label].to_numpy() for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() > 0.8


def test_classifier_has_no_leakage_from_current_or_future_months(spark, tiny_dir):
    panel = prepare_panel(read_arrivals(spark, tiny_dir))
    split = YearSplit((2015, 2016, 2017), (2018, 2019), 0, 0)
    is_june_or_later = F.col("flight_date") >= "2018-06-01"
    modified = panel.withColumn(
        "arr_del15", F.when(is_june_or_later, 0).otherwise(F.col("arr_del15"))
    )

    def predict_through_june(rows):
        result = classify_high_delay_months(rows, split).where(
            F.col("flight_date") <= "2018-06-01"
        )
        return result.select("airport", "flight_date", "probability").collect()

    assert_same_rows(
        predict_through_june(modified), predict_through_june(panel), tolerance=1e-6
    )


def test_effects_match_closed_form_solution(spark, as_if_large):
    rng = np.random.default_rng(2)
    panel = pd.DataFrame(
        {name: rng.choice(list("abc"), 60) for name in ("carrier", "airport")}
    )
    panel["delay_rate"] = rng.random(60)
    design = pd.get_dummies(panel[["carrier", "airport"]], dtype=float)
    centred = panel["delay_rate"] - panel["delay_rate"].mean()
    expected = np.linalg.solve(design.T @ design + np.eye(6), design.T @ centred)
    result = carrier_airport_effects(
        spark.createDataFrame(panel), tolerance=1e-10
    ).collect()
    assert {f"{r.kind}_{r.code}": r.effect for r in result} == pytest.approx(
        dict(zip(design, expected))
    )


def test_each_effect_equals_its_group_residual_sum(spark, damaged_dir):
    panel = sql_to_pandas(damaged_dir, PREPARED_PANEL_SQL).dropna(
        subset=["carrier", "airport"]
    )
    result = modelling.carrier_airport_effects(spark, damaged_dir).toPandas()
    effects_by_kind = {
        kind: effects.set_index("code").sort_index()
        for kind, effects in result.groupby("kind")
    }
    assert result["overall_rate"].to_numpy() == pytest.approx(
        panel["delay_rate"].mean()
    )
    total_effect = sum(
        panel[kind].map(effects["effect"]) for kind, effects in effects_by_kind.items()
    )
    panel["residual"] = panel["delay_rate"] - panel["delay_rate"].mean() - total_effect
    for kind, effects in effects_by_kind.items():
        groups = panel.groupby(kind)
        assert effects["n_rows"].to_dict() == groups.size().to_dict()
        assert effects["mean_rate"].to_numpy() == pytest.approx(
            groups["delay_rate"].mean().to_numpy()
        )
        assert (
            (effects["effect"] - groups["residual"].sum()).abs()
            <= 1e-4 * (effects["n_rows"] + 1)
        ).all()
