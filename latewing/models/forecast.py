"""Forecasting models that use only data available before the target month."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.measures import calendar_features, clip_rate, flight_aggregates
from latewing.models.linear import compute_grouped_moments
from latewing.operators.history import DEFAULT_TIE_BREAK, add_lags
from latewing.operators.quantiles import exact_median, compute_value_counts
from latewing.operators.splitting import YearSplit
from latewing.schema import CALENDAR_FEATURES, LABEL, LAG_FEATURES, ROUTE_KEY, to_ddl
from latewing.sources.storage import materialize
from latewing.sources.tables import create_local_df

FORECAST_FEATURES = (*CALENDAR_FEATURES, *LAG_FEATURES)

_FORECAST_TYPES = {
    "carrier": "string",
    "airport": "string",
    "forecast_date": "date",
    **dict.fromkeys((*LAG_FEATURES, "predicted"), "double"),
}


def forecast_next_month(panel: DataFrame) -> DataFrame:
    """Forecast the delay rate of every active route for the month after the panel ends.

    A route is active if it reported in the last month, and it needs at least three reports. The
    model is a ridge regression on the calendar features and the route's last three delay rates.
    """
    lagged_df = add_lags(panel.dropna(subset=list(ROUTE_KEY)))
    routes_df = materialize(
        lagged_df.select(
            *ROUTE_KEY, "flight_date", *DEFAULT_TIE_BREAK, *FORECAST_FEATURES, LABEL
        )
    )
    moments = compute_grouped_moments(
        routes_df.dropna(), [*FORECAST_FEATURES, LABEL], []
    ).get(())
    if moments is None:
        return create_local_df(panel.sparkSession, [], to_ddl(_FORECAST_TYPES))
    model = moments.ridge_model(FORECAST_FEATURES, LABEL)

    # Shift the lags by one: a route's latest rate becomes lag 1, lag 1 becomes lag 2, and so on.
    lags = [
        F.max_by(source, *DEFAULT_TIE_BREAK).alias(name)
        for source, name in zip((LABEL, *LAG_FEATURES), LAG_FEATURES)
    ]
    return (
        routes_df.filter(
            F.col("flight_date") == routes_df.agg(F.max("flight_date")).scalar()
        )
        .groupBy(*ROUTE_KEY, F.add_months("flight_date", 1).alias("forecast_date"))
        .agg(*lags)
        .dropna()
        .withColumns(calendar_features(F.month("forecast_date")))
        .withColumn("predicted", clip_rate(model.value()))
        .select(*_FORECAST_TYPES)
    )


def classify_high_delay_months(panel: DataFrame, split: YearSplit) -> DataFrame:
    """Predict the probability that each airport-month in the test years has a high delay rate.

    High means above the median airport-month of the training years. The model is a logistic
    regression on seasonality and the airport's previous months, fitted on the training years.
    """
    monthly_df = materialize(
        panel.dropna(subset="airport")
        .groupBy("airport", "flight_date")
        .agg(*flight_aggregates())
    )
    is_train = F.year("flight_date").isin(*split.train_years)
    median = exact_median(compute_value_counts(monthly_df.filter(is_train), [LABEL]))
    features = _airport_anomaly_features(median)
    labeled_df = materialize(
        _with_seasonal_baseline(monthly_df, is_train, median)
        .withColumns(features)
        .withColumn("is_high", (F.col(LABEL) > median).cast("int"))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(
                labelCol="is_high", regParam=1e-3, tol=1e-4, family="binomial"
            ),
        ]
    )
    test_df = labeled_df.filter(F.year("flight_date").isin(*split.test_years))
    probability = F.zeroifnull(F.get(vector_to_array(F.col("probability")), 1))
    return (
        pipeline.fit(labeled_df.filter(is_train))
        .transform(test_df)
        .select(
            "airport", "flight_date", LABEL, "is_high", probability.alias("probability")
        )
    )


def _with_seasonal_baseline(
    monthly_df: DataFrame, is_train: Column, default: float
) -> DataFrame:
    """Add ``norm``, the mean training delay rate for the calendar month (twelve values)."""
    df = monthly_df.withColumn("month", F.month("flight_date"))
    baseline_df = (
        df.filter(is_train)
        .groupBy("month")
        .agg(F.avg(clip_rate(F.col(LABEL))).alias("norm"))
    )
    return df.join(F.broadcast(baseline_df), "month", "left").fillna(
        default, subset=["norm"]
    )


def _airport_anomaly_features(median: float) -> dict[str, Column]:
    """Build the seasonal feature and the airport's mean past deviations from the seasonal baseline.

    Deviations are 0 for an airport with no history. Window partitions hold one row per month, so
    they stay small even for hub airports.
    """
    anomaly = clip_rate(F.col(LABEL)) - F.col("norm")
    airport_window = Window.partitionBy("airport").orderBy("flight_date")
    same_month_window = Window.partitionBy("airport", "month").orderBy("flight_date")
    windows = {
        "last_month": airport_window.rowsBetween(-1, -1),
        "last_quarter": airport_window.rowsBetween(-3, -1),
        "last_year": airport_window.rowsBetween(-12, -1),
        "ever": airport_window.rowsBetween(Window.unboundedPreceding, -1),
        "same_month": same_month_window.rowsBetween(Window.unboundedPreceding, -1),
    }
    return {
        "season": F.col("norm") - median,
        **{
            f"excess_{name}": F.zeroifnull(F.avg(anomaly).over(w))
            for name, w in windows.items()
        },
    }
