import pytest
from pyspark.sql import functions as F

from latewing.operators.cleaning import prepare_panel
from latewing.operators.history import (
    add_history,
    add_temporal_features,
    build_feature_table,
)
from latewing.sources.tables import read_arrivals
from tests.support import assert_same_rows, get_executed_plan, table

# All rows share one airport. Carrier BB has no delay in February and no report in April.
MONTH_CARRIER_PAIRS = [
    (1, "AA"),
    (1, "BB"),
    (2, "AA"),
    (2, "BB"),
    (3, "AA"),
    (3, "BB"),
    (4, "AA"),
    (5, "AA"),
    (5, "BB"),
]


@pytest.fixture
def panel(spark):
    rows = [
        {
            "month": month,
            "carrier": carrier,
            "arr_flights": 10.0 * n,
            "arr_del15": float(n * n),
        }
        for n, (month, carrier) in enumerate(MONTH_CARRIER_PAIRS, start=1)
    ]
    rows[3] |= {"arr_del15": 0.0, "arr_delay": 0.0}
    return prepare_panel(table(spark, "arrivals", rows))


def column(df, name):
    return [value for (value,) in df.orderBy("row_id").select(name).collect()]


def test_lags_are_partitioned_by_route_and_skip_missing_months(panel):
    features = add_history(panel)
    assert column(features, "lag1_delay") == [
        None,
        None,
        0.1,
        0.2,
        0.3,
        0.0,
        0.5,
        0.7,
        0.6,
    ]
    assert column(features, "lag3_delay") == [*[None] * 6, 0.1, 0.3, 0.2]


def test_rolling_means_use_three_preceding_rows_per_airport(panel):
    features = add_history(panel)
    assert column(features, "rolling_arrivals_3") == [
        *[None] * 3,
        20,
        30,
        40,
        50,
        60,
        70,
    ]
    shares = column(features, "rolling_late_aircraft_3")
    assert shares == pytest.approx([None, None, None, 0.2, None, None, None, 0.2, 0.2])


def test_incomplete_rows_are_dropped_after_computing_window_features(panel):
    features = build_feature_table(panel)
    assert column(features, "row_id") == [8, 9]
    assert_same_rows(
        features.collect(), add_temporal_features(panel).dropna().collect()
    )


@pytest.mark.parametrize("absent", ["carrier", "airport"])
def test_lags_span_carriers_when_a_key_column_is_missing(panel, absent):
    lags = column(add_history(panel.drop(absent)), "lag1_delay")
    assert lags == [None, 0.1, 0.2, 0.3, 0.0, 0.5, 0.6, 0.7, 0.8]


def test_null_carrier_rows_have_no_lags_but_count_in_airport_window(spark):
    rows = [
        {"carrier": None, "month": month, "arr_flights": float(month)}
        for month in range(1, 5)
    ]
    rows += [{"airport": None, "month": month} for month in range(1, 5)]
    features = add_history(prepare_panel(table(spark, "arrivals", rows)))
    assert column(features, "lag1_delay") == [None] * 8
    assert column(features, "rolling_arrivals_3") == [
        None,
        None,
        None,
        2.0,
        *[None] * 4,
    ]


def test_features_are_independent_of_future_data_and_partitioning(spark, tiny_dir):
    reports = read_arrivals(spark, tiny_dir)
    is_early = F.col("year") < 2017
    modified = reports.withColumn(
        "arr_del15", F.when(is_early, F.col("arr_del15"))
    ).repartition(5)
    before, after = (
        build_feature_table(prepare_panel(df)).filter(is_early)
        for df in (reports, modified)
    )
    assert_same_rows(before.collect(), after.collect(), tolerance=0)


def test_windows_share_one_shuffle_and_use_no_python_udfs(spark, tiny_dir):
    plan = get_executed_plan(
        build_feature_table(prepare_panel(read_arrivals(spark, tiny_dir)))
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
