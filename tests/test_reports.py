import numpy as np
import pytest
from pyspark.sql import functions as F

from latewing.plans.exploration import REPORTS, write_exploration_reports
from latewing.queries import distributions, profile
from latewing.queries.catalog import all_queries, get_query_sql
from latewing.queries.tables import ARRIVALS_SQL
from latewing.reports import causes, estimates, quality, rankings, trends
from latewing.schema import CAUSE_MINUTES, NUMERIC_COLUMNS
from latewing.sources.stored import write_table
from tests.support import assert_same_rows, connect_duckdb, sql_to_pandas, table


def test_yearly_rate_is_ratio_of_sums_and_heatmap_is_mean_of_rates(spark):
    reports_df = table(spark, "arrivals", [{}, {"arr_flights": 90.0, "arr_del15": 9.0}])
    assert trends.yearly_delay_rate(reports_df).first().delay_rate == pytest.approx(
        0.14
    )
    assert trends.year_month_heatmap(reports_df).first().rate_jan == pytest.approx(0.30)


def test_duplicate_count_includes_null_keys(spark):
    reports_df = table(spark, "arrivals", [{}] * 3 + [{"carrier": None}] * 2)
    assert quality.data_quality_report(reports_df).collect() == [(5, 2, 3, 0, 0.0)]


def test_rankings_break_ties_by_name_and_allow_best_worst_overlap(spark):
    delay_counts = {"b": 5.0, "B": 5.0, "c": 9.0, "d": 1.0}
    rows = [
        {"carrier_name": name, "airport_name": name, "arr_del15": n}
        for name, n in delay_counts.items()
    ]
    reports_df = table(spark, "arrivals", rows)
    ranked_rows = (
        rankings.carrier_ranking(reports_df, min_flights=9).orderBy("place").collect()
    )
    assert [row.carrier_name for row in ranked_rows] == ["c", "B", "b", "d"]
    assert [row.above_median for row in ranked_rows] == [True, False, False, False]
    assert rankings.carrier_ranking(reports_df, min_flights=10).isEmpty()
    extremes_df = rankings.airport_extremes(reports_df, count=3, min_flights=0).select(
        "side", "place"
    )
    assert sorted(extremes_df.collect()) == [
        *(("best", rank) for rank in (2, 3, 4)),
        *(("worst", rank) for rank in (1, 2, 3)),
    ]


def test_ranking_beyond_single_task_limit(spark, as_if_large):
    rows = [{"carrier_name": f"{n:03}", "arr_del15": float(n % 7)} for n in range(300)]
    ranked_df = rankings.carrier_ranking(
        table(spark, "arrivals", rows), min_flights=0
    ).orderBy("place")
    expected = sorted(rows, key=lambda row: (-row["arr_del15"], row["carrier_name"]))
    assert ranked_df.select("place", "carrier_name", "median_rate").collect() == [
        (rank, row["carrier_name"], 0.3) for rank, row in enumerate(expected, start=1)
    ]


def test_main_cause_is_first_maximum_and_must_be_positive(spark):
    rows = [{"year": 1, "nas_delay": 9.0, "weather_delay": 9.0}]
    rows += [
        {"year": 2, **dict.fromkeys(CAUSE_MINUTES.values(), -1.0), "nas_delay": None}
    ]
    scorecards_df = causes.delay_scorecards(table(spark, "arrivals", rows))
    assert_same_rows(
        scorecards_df.select("year", "main_cause").collect(),
        [(1, "Weather"), (2, None)] * 4,
    )


def assert_quartiles_within(row, values, rank_error):
    assert row.n == len(values)
    assert values.min() <= row.q25 <= row.q50 <= row.q75 <= values.max()
    for p, estimate in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
        assert (values < estimate).sum() <= (p + rank_error) * row.n + 1
        assert (values <= estimate).sum() >= (p - rank_error) * row.n - 1


def test_approx_column_quartiles_are_within_rank_error(spark, small_dir):
    reports_pdf = sql_to_pandas(small_dir, ARRIVALS_SQL)
    actual = profile.approx_numeric_quartiles(spark, small_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(NUMERIC_COLUMNS)
    for row in actual:
        values = reports_pdf[row.column_name].dropna()
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert_quartiles_within(row, values, 0.001)


def test_approx_airport_quartiles_are_within_rank_error_under_skew(spark):
    reports_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'hub', string(id % 200)) AS airport",
        "double(id % 1000) AS arr_flights",
        "sqrt(id) AS arr_del15",
    )
    reports_pdf = reports_df.toPandas().query("arr_flights != 0")
    rates = (reports_pdf["arr_del15"] / reports_pdf["arr_flights"]).groupby(
        reports_pdf["airport"]
    )
    actual = estimates.approx_airport_rate_quartiles(reports_df).collect()
    assert len(actual) == 201
    for row in actual:
        assert_quartiles_within(row, rates.get_group(row.airport), 0.01)


def test_approx_cardinalities_are_within_tolerance(spark, damaged_dir):
    reports_pdf = sql_to_pandas(damaged_dir, ARRIVALS_SQL).dropna(subset="year")
    periods = {
        "all": reports_pdf,
        **{str(int(year)): pdf for year, pdf in reports_pdf.groupby("year")},
    }
    actual = profile.approx_key_cardinality(spark, damaged_dir).collect()
    assert sorted(row.period for row in actual) == sorted(periods)
    for period, n_rows, *approx_counts in actual:
        period_pdf, keys = periods[period], (
            ["carrier"],
            ["airport"],
            ["carrier", "airport"],
        )
        assert n_rows == len(period_pdf)
        exact_counts = [len(period_pdf[key].dropna().drop_duplicates()) for key in keys]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_can_be_merged_for_a_subset_of_years(spark):
    rows = [(1, "", "AB"), (2, "A", "B"), (2, None, "C"), (2, "", "AB"), (3, "X", "Y")]
    reports_df = table(
        spark,
        "arrivals",
        [dict(zip(("year", "carrier", "airport"), row)) for row in rows],
    )
    sketches_df = estimates.build_yearly_key_sketches(reports_df).where(
        F.col("year") < 3
    )
    assert estimates.combined_key_cardinality(sketches_df).collect() == [(4, 2, 3, 2)]


def test_estimates_handle_empty_input(spark, empty_dir):
    assert profile.approx_key_cardinality(spark, empty_dir).collect() == [
        ("all", 0, 0, 0, 0)
    ]
    assert profile.approx_airport_rate_quartiles(spark, empty_dir).isEmpty()
    quartiles = profile.approx_numeric_quartiles(spark, empty_dir).collect()
    assert_same_rows(quartiles, [(name, 0, *[None] * 5) for name in NUMERIC_COLUMNS])


def test_scatter_sample_returns_unmodified_non_null_rows(spark, small_dir):
    sample_pdf = (
        distributions.scatter_sample(spark, small_dir).toPandas().set_index("row_id")
    )
    reports_pdf = sql_to_pandas(small_dir, ARRIVALS_SQL).set_index("row_id")
    assert sample_pdf.index.nunique() == len(sample_pdf) == 3000
    measure_cols = ["arr_flights", "arr_del15"]
    assert np.array_equal(
        sample_pdf[measure_cols], reports_pdf.loc[sample_pdf.index, measure_cols]
    )


def test_exploration_writes_all_reports_and_returns_metrics(
    spark, damaged_dir, tmp_path
):
    write_table(spark.range(1), str(tmp_path / "rows_per_year"))
    metrics_df = write_exploration_reports(
        spark, f"{damaged_dir}/arrivals.parquet", str(tmp_path)
    )
    assert {path.name for path in tmp_path.iterdir()} == set(REPORTS)

    expected = []
    with connect_duckdb(damaged_dir) as connection:
        for name, key_cols in ((name, report.key) for name, report in REPORTS.items()):
            if key_cols is not None:
                result = connection.sql(get_query_sql(all_queries()[name]))
                for row in (
                    dict(zip(result.columns, values)) for values in result.fetchall()
                ):
                    row_key = "|".join(str(row.pop(column)) for column in key_cols)
                    expected += [
                        (name, row_key, metric, v if v is None else float(v))
                        for metric, v in row.items()
                    ]
    assert_same_rows(metrics_df.collect(), expected)
