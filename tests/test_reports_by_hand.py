"""Check reports on a small synthetic dataset against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest

from latewing.models.dataset import ModelInput
from latewing.operators.cleaning import prepare_panel
from latewing.reports import (
    causes,
    distributions,
    profile,
    quality,
    rankings,
    revisions,
    trends,
)
from latewing.schema import FEATURES
from latewing.sources.tables import create_local_df
from tests.support import assert_same_rows, table

COLUMNS = "year month carrier carrier_name airport arr_flights arr_del15 weather_delay".split()
ROWS = [
    (2019, 11, "a", "Ant", "X", 10.0, 1.0, 4.0),
    (2020, 2, "a", "Ant", "X", 30.0, 9.0, None),
    (2020, 3, "a", "Asp", "X", 20.0, 10.0, 0.0),
    (2020, 2, "b", "Ant", "Y", 2.0, 3.0, 12.0),
    (2020, 13, "c", "Cod", "Y", 40.0, 0.0, 0.0),
    (None, 2, None, None, "Y", 0.0, None, 0.0),
]
NOVEMBER = date(2019, 11, 1)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)

EXPECTED = {
    quality.name_conflicts: [
        ("carrier", "a", "Ant", 2, 2019, 2020, 2, 2),
        ("carrier", "a", "Asp", 1, 2020, 2020, 2, 1),
        ("carrier", "b", "Ant", 1, 2020, 2020, 1, 2),
        ("airport", "X", "Airport", 3, 2019, 2020, 1, 2),
        ("airport", "Y", "Airport", 3, 2020, 2020, 1, 2),
    ],
    quality.row_loss_funnel: [
        ("raw", 1, 6, 0),
        ("has_flights", 2, 5, 1),
        ("valid_date", 3, 4, 1),
        ("before_cutoff", 4, 3, 1),
        ("complete", 5, 0, 3),
        ("full_years", 6, 0, 0),
    ],
    quality.cutoff_audit: [
        ("2019", 1, NOVEMBER, NOVEMBER, 1, NOVEMBER, NOVEMBER),
        ("2020", 3, FEBRUARY, MARCH, 2, FEBRUARY, FEBRUARY),
        ("all", 4, NOVEMBER, MARCH, 3, NOVEMBER, FEBRUARY),
    ],
    quality.missing_report: [
        (name, 1, 100 / 6, rank)
        for rank, name in enumerate(
            "arr_del15 carrier carrier_name weather_delay year".split(), 1
        )
    ],
    quality.delays_exceed_flights: [(4, 2020, 2, "b", "Y", 2.0, 3.0)],
    causes.cause_breakdown: [
        ("Weather", 16.0, 0.4, 3.2),
        *(
            (cause, 6.0, 0.15, 1.0)
            for cause in ("Carrier", "NAS", "Security", "Late Aircraft")
        ),
    ],
    causes.cause_mix_by_year: [
        (2019, 1 / 8, 4 / 8, 1 / 8, 1 / 8, 1 / 8),
        (2020, 1 / 7, 3 / 7, 1 / 7, 1 / 7, 1 / 7),
    ],
    rankings.top_carriers_by_delays: [
        ("Ant", 13.0, 1),
        ("Asp", 10.0, 2),
        ("Cod", 0.0, 3),
    ],
    rankings.top_carriers_by_volume: [
        ("Ant", 42.0, 1),
        ("Cod", 40.0, 2),
        ("Asp", 20.0, 3),
    ],
    trends.cutoff_shift: [
        ("X", 20.0, 20.0, 0.25, 0.5, 0.05, 0.05),
        ("Y", 2.0, None, 1.5, None, 0.5, None),
    ],
    trends.monthly_delay_rate: [
        (2, 32.0, 12.0, 0.375),
        (3, 20.0, 10.0, 0.5),
        (11, 10.0, 1.0, 0.1),
        (13, 40.0, 0.0, 0.0),
    ],
    profile.period_coverage: [
        ("year", 2019),
        ("year", 2020),
        *(("month", n) for n in (2, 3, 11, 13)),
    ],
    profile.key_cardinality: [(3, 2)],
    profile.rows_per_year: [(2019, 1), (2020, 4)],
}


@pytest.fixture(scope="module")
def reports(spark):
    return table(spark, "arrivals", [dict(zip(COLUMNS, row)) for row in ROWS])


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(reports, report):
    assert_same_rows(report(reports).collect(), EXPECTED[report])


def test_trend_includes_only_top_carriers(reports):
    expected = [(2019, "Ant", 0.1), (2020, "Ant", 0.9), (2020, "Cod", 0.0)]
    assert_same_rows(rankings.top_carrier_trend(reports, count=2).collect(), expected)


def test_route_gaps_count_missing_months(reports):
    gaps_df = quality.route_month_gaps(prepare_panel(reports, cutoff=None))
    assert gaps_df.collect() == [("a", "X", NOVEMBER, FEBRUARY, 2)]


def test_table_overview_and_preview(reports):
    overview = profile.table_overview(reports).collect()
    assert overview[0] == ("year", 1, "int", 6, 21)
    assert overview[-1] == ("late_aircraft_delay", 21, "double", 6, 21)
    preview = profile.preview_rows(reports.orderBy("arr_flights")).collect()
    assert [(row.row_id, row.arr_flights) for row in preview] == [
        (1, 10),
        (2, 30),
        (3, 20),
        (4, 2),
        (5, 40),
    ]


def test_distributions(reports):
    rate_bins = distributions.delay_rate_distribution(reports, bins=3).collect()
    assert_same_rows(
        rate_bins, [(1, 0.0, 0.5, 3, 0.3), (2, 0.5, 1.0, 1, 0.3), (3, 1.0, 1.5, 1, 0.3)]
    )
    log_bins = distributions.delayed_log_histogram(reports, bins=2).collect()
    max_log = math.log(11)
    assert_same_rows(log_bins, [(1, 0.0, max_log / 2, 2), (2, max_log / 2, max_log, 3)])
    binned_cols = {
        row.column_name
        for row in distributions.measure_histograms(reports, bins=1).collect()
    }
    assert binned_cols == {
        "arr_flights",
        "arr_del15",
        "arr_cancelled",
        "arr_diverted",
    } | {
        f"{cause}_delay"
        for cause in ("arr", "carrier", "weather", "nas", "late_aircraft")
    }


def test_feature_summary_uses_uncleaned_rows(reports):
    summary = {row[0]: row[1:] for row in profile.feature_summary(reports).collect()}
    names = "cancel_rate carrier_share delay_rate is_peak_season month_cos month_sin weather_share"
    assert sorted(summary) == names.split()
    assert summary["delay_rate"] == pytest.approx(
        (5, 0.48, math.sqrt(0.362), 0, 0.1, 0.3, 0.5, 1.5)
    )


def test_revisions_change_monthly_delay_rate(spark):
    history_df = table(spark, "arrivals", [{"carrier": "kept"}, {}])
    revision = {"filed_at": datetime(2024, 1, 1), "arr_del15": 1.0}
    feed_df = table(
        spark,
        "report_feed",
        [revision, revision | {"carrier": "new"}, revision | {"month": 2}],
    )
    expected = [(2019, 1, 1, 1, 1, 0.5, 7 / 30), (2019, 2, 1, 0, 0, None, 0.1)]
    assert_same_rows(revisions.revision_impact(history_df, feed_df).collect(), expected)


def test_drift_is_normalized_by_training_stddev(spark):
    labels = [
        ("train", 1.0),
        ("train", 3.0),
        ("train", 5.0),
        ("test", 2.0),
        ("test", 6.0),
    ]
    df = create_local_df(spark, labels, "split string, delay_rate double")
    df = df.selectExpr("*", *(f"7 AS {name}" for name in FEATURES))
    expected = [
        ("delay_rate", 3.0, 4.0, 0.5, True),
        *((name, 7.0, 7.0, None, False) for name in FEATURES),
    ]
    assert_same_rows(ModelInput(df, split=None, codes=None).drift().collect(), expected)
