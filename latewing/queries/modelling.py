"""Queries for the model input and the baseline, ridge and other linear models."""

from pyspark.sql import DataFrame, SparkSession

from latewing.models import effects, evaluation, experiments, forecast
from latewing.models.cause_forecast import forecast_causes
from latewing.models.dataset import ModelInput
from latewing.models.encodings import compare_encodings
from latewing.models.linear import (
    LinearModel,
    MeanRegressor,
    RidgeRegressor,
    compute_moments,
)
from latewing.models.store import ModelStore
from latewing.operators.cleaning import prepare_panel
from latewing.operators.history import DEFAULT_TIE_BREAK, build_feature_table
from latewing.operators.splitting import choose_split, compute_year_coverage
from latewing.plans import retraining, scoring
from latewing.plans.features import (
    build_model_input,
    build_modelling_features,
    write_model_input,
)
from latewing.queries.panels import TEMPORAL_PANEL_SQL
from latewing.schema import FEATURES, LABEL, PANEL_FEATURES
from latewing.sources.storage import materialize, create_scratch_folder
from latewing.sources.tables import read_arrivals, read_table, create_local_df


def year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each year of the feature table as train, test or unused."""
    features = build_feature_table(prepare_panel(read_arrivals(spark, data_dir)))
    coverage = materialize(compute_year_coverage(features))
    return coverage.withColumn("split", choose_split(coverage).label())


YEAR_SPLIT_SQL = f"""
SELECT *, CASE WHEN n_months < 12 THEN 'unused'
               WHEN row_number() OVER (PARTITION BY n_months ORDER BY year DESC) <= 2 THEN 'test'
               ELSE 'train' END AS split
FROM (SELECT year, count(DISTINCT month)::INT AS n_months, count(*) AS n_rows
      FROM ({TEMPORAL_PANEL_SQL}) GROUP BY year)
"""

_SPLIT_ROWS_SQL = f"""
SELECT * FROM ({TEMPORAL_PANEL_SQL})
JOIN (SELECT year, split FROM ({YEAR_SPLIT_SQL}) WHERE split <> 'unused') USING (year)
"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category codes fitted on the training set, plus unseen test categories."""
    return _data(spark, data_dir).category_usage()


CATEGORY_CODES_SQL = f"""
WITH usage AS (
    SELECT column_name, category, count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'test') AS n_test
    FROM (UNPIVOT (SELECT split, carrier, airport FROM ({_SPLIT_ROWS_SQL}))
          ON carrier, airport INTO NAME column_name VALUE category)
    GROUP BY column_name, category)
SELECT column_name, category,
       CASE WHEN n_train = 0 THEN -1
            ELSE row_number() OVER (PARTITION BY column_name, n_train = 0 ORDER BY category) - 1
       END::INT AS code,
       n_train, n_test
FROM usage
"""


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train and test rows with their label and 21 features."""
    return write_model_input(_data(spark, data_dir), create_scratch_folder(spark)).rows


MODEL_INPUT_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL})
SELECT row_id, split, month, carrier, airport, delay_rate, {", ".join(PANEL_FEATURES)},
       c.code AS carrier_enc, a.code AS airport_enc
FROM ({_SPLIT_ROWS_SQL})
JOIN codes c ON c.column_name = 'carrier' AND c.category = carrier
JOIN codes a ON a.column_name = 'airport' AND a.category = airport
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label and feature drift between the training and test years."""
    return _data(spark, data_dir).drift()


FEATURE_DRIFT_SQL = f"""
WITH splits AS (
    SELECT column_name, split, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS low, max(x) AS high
    FROM (UNPIVOT (SELECT split, COLUMNS({[LABEL, *FEATURES]})::DOUBLE FROM ({MODEL_INPUT_SQL}))
          ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE x)
    GROUP BY column_name, split)
SELECT column_name, a.mean AS train_mean, b.mean AS test_mean,
       CASE WHEN a.low < a.high THEN (b.mean - a.mean) / a.std END AS shift,
       b.low < a.low OR b.high > a.high AS leaves_range
FROM (FROM splits WHERE split = 'train') a
JOIN (FROM splits WHERE split = 'test') b USING (column_name)
"""


def mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's mean delay rate for every test row, as a baseline."""
    data = _data(spark, data_dir)
    return evaluation.predict(
        MeanRegressor().fit(data.train), data.test, DEFAULT_TIE_BREAK
    )


MEAN_PREDICTIONS_SQL = f"""
WITH rows AS ({_SPLIT_ROWS_SQL})
SELECT row_id, delay_rate AS actual,
       (SELECT least(greatest(avg(delay_rate), 0), 1) FROM rows WHERE split = 'train') AS predicted
FROM rows WHERE split = 'test'
"""


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's intercept and coefficients on the original feature scales."""
    model = RidgeRegressor().fit(_data(spark, data_dir).train)
    return create_local_df(
        spark, model.coefficients().items(), "term string, coefficient double"
    )


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's prediction for every test row."""
    data = _data(spark, data_dir)
    return evaluation.predict(
        RidgeRegressor().fit(data.train), data.test, DEFAULT_TIE_BREAK
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for the baseline and ridge models on the test years."""
    data = _data(spark, data_dir)
    return evaluation.regression_metrics(
        evaluation.predict_long(_fit_mean_and_ridge(data), data.test)
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge and baseline errors for each carrier, airport and month."""
    data = _data(spark, data_dir)
    models = _fit_mean_and_ridge(data)
    dimensions = ["carrier", "airport", "month"]
    return evaluation.error_by_segment(
        models["ridge"], models["mean"], data.test, dimensions
    )


def predicted_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D histograms for the ridge model's predicted-vs-actual and residual plots."""
    return evaluation.scatter_grids(ridge_predictions(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline and ridge models on each full year, training on earlier years."""
    return experiments.backtest_by_year(
        build_modelling_features(read_arrivals(spark, data_dir))
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seven ridge penalties, using the last training year as the validation set."""
    return experiments.search_penalty(_data(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's metrics with each feature group removed in turn."""
    return experiments.ablate_feature_groups(_data(spark, data_dir))


def score_later_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model, reload it, and score the months from March 2020 onward."""
    output = create_scratch_folder(spark)
    store = ModelStore(spark, f"{output}/models")
    scoring.save_ridge_model(_data(spark, data_dir), store)
    saved_model = store.load(scoring.RIDGE_MODEL_NAME)
    return scoring.score_later_months(
        saved_model, read_arrivals(spark, data_dir), output
    )


def encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model's metrics with ordinal, one-hot and target encoding."""
    return compare_encodings(_data(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge on the history, retrain with the report feed, and promote the better model."""
    output = create_scratch_folder(spark)
    store = ModelStore(spark, f"{output}/models")
    scoring.save_ridge_model(_data(spark, data_dir), store)
    history = read_arrivals(spark, data_dir)
    feed = read_table(spark, data_dir, "report_feed")
    return retraining.retrain_and_promote(
        history, feed, store.load(scoring.RIDGE_MODEL_NAME), output
    )


def delay_cause_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast delayed flights by cause, and the primary cause, for each test row."""
    return forecast_causes(
        prepare_panel(read_arrivals(spark, data_dir)), _data(spark, data_dir)
    )


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active route's delay rate for the month after the history ends."""
    return forecast.forecast_next_month(
        prepare_panel(read_arrivals(spark, data_dir), cutoff=None)
    )


def high_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability of high delays for each airport-month in the test years."""
    panel = prepare_panel(read_arrivals(spark, data_dir))
    split = choose_split(compute_year_coverage(build_feature_table(panel)))
    return forecast.classify_high_delay_months(panel, split)


def carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effect of each carrier and airport on the delay rate."""
    return effects.carrier_airport_effects(
        prepare_panel(read_arrivals(spark, data_dir))
    )


def _data(spark: SparkSession, data_dir: str) -> ModelInput:
    return build_model_input(read_arrivals(spark, data_dir))


def _fit_mean_and_ridge(data: ModelInput) -> dict[str, LinearModel]:
    moments = compute_moments(data.train, [*FEATURES, LABEL])
    return {
        "mean": moments.mean_model(LABEL),
        "ridge": moments.ridge_model(FEATURES, LABEL),
    }
