import logging
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from latewing.functions.dates import (
    parse_iso_date,
    month_start,
    month_starts_before,
    resolve_date,
)
from latewing.operators.cleaning import audit_cutoff, before_cutoff, prepare_panel
from latewing.sources.tables import read_arrivals, read_reports, create_local_df
from tests.support import get_executed_plan, table


def test_drops_rows_without_flights_and_fills_other_nulls_with_zero(spark):
    counts = [
        (10.0, 2.0),
        (0.0, 0.0),
        (None, 1.0),
        (float("nan"), 1.0),
        (-3.0, 1.0),
        (5.0, None),
    ]
    reports = table(
        spark, "arrivals", [{"arr_flights": a, "arr_del15": b} for a, b in counts]
    )
    assert prepare_panel(reports).select("row_id", "delay_rate").collect() == [
        (1, 0.2),
        (6, 0.0),
    ]


def test_row_features(spark):
    reports = table(
        spark,
        "arrivals",
        [{"month": 6, "arr_del15": 30.0}, {"month": 3, "arr_delay": 0.0}],
    )
    june, march = prepare_panel(reports).collect()
    assert len(june) == 33
    assert (june.delay_rate, june.cancel_rate, june.nas_share) == (3, 0.1, 0.2)
    assert june.is_peak_season == 1
    assert (june.month_cos, march.month_sin) == pytest.approx((-1, 1))
    assert (march.weather_share, march.is_peak_season) == (None, 0)


def test_parses_only_strict_iso_dates(spark):
    valid = ["2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2019-02-29",
        "0000-01-01",
        "2020-1-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020",
        "",
    ]
    invalid += ["2020-01-01T00:00", "٢٠٢٠-01-01", "01/02/2020", None]
    df = create_local_df(spark, [(text,) for text in valid + invalid], "text string")
    parsed_dates = [
        value for (value,) in df.select(parse_iso_date(F.col("text"))).collect()
    ]
    assert parsed_dates == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "cutoff", [date(2020, 3, 1), date(2020, 3, 2), date(2020, 1, 1)]
)
def test_month_filter_matches_date_comparison(spark, cutoff):
    months = [
        (year, month)
        for year in (None, 0, 2019, 2020, 2021, 10000)
        for month in (None, *range(14))
    ]
    df = create_local_df(spark, months, "year int, month int")
    expected = df.filter(month_start() < cutoff).collect()
    assert df.filter(month_starts_before(cutoff)).collect() == expected


def test_date_source_is_resolved_from_schema_without_per_row_fallback(spark):
    df = create_local_df(
        spark,
        [("bad", datetime(2019, 5, 6, 7), 2018, 2)],
        "date string, flight_date timestamp_ntz, year int, month int",
    )
    variants = [df, df.drop("date"), df.drop("date", "flight_date")]
    result = [variant.select(resolve_date(variant)).first()[0] for variant in variants]
    assert result == [None, date(2019, 5, 6), date(2018, 2, 1)]


def test_cutoff_is_exclusive_and_reported_in_audit(spark, caplog):
    date_strings = ["2019-12-31", "2020-02-29", "2020-03-01", "2021-01-01", "bad", None]
    daily_df = table(
        spark, "carrier_days", [{"flight_date": text} for text in date_strings]
    )
    with caplog.at_level(logging.INFO, logger="latewing"):
        report = audit_cutoff(daily_df, before_cutoff(daily_df))
    assert [row.row_id for row in before_cutoff(daily_df).collect()] == [1, 2]
    assert report.n_invalid_dates == 2
    assert report.before.rows_per_year == {2019: 1, 2020: 2, 2021: 1}
    assert (report.after.n_rows, report.after.last) == (2, date(2020, 2, 29))
    assert "2 rows from 2019-12-31 to 2020-02-29" in caplog.text
    with pytest.raises(ValueError, match="2021-01-01"):
        audit_cutoff(daily_df, kept=daily_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_executed_plan(
        prepare_panel(read_arrivals(spark, tiny_dir)).select("delay_rate")
    )
    assert "struct<year:int,month:int,arr_flights:double,arr_del15:double>" in plan
    assert "GreaterThanOrEqual(year,1)" in plan


def test_rejects_table_missing_report_columns(spark, tiny_dir):
    with pytest.raises(ValueError, match="carrier, carrier_name, airport_name"):
        read_reports(spark, f"{tiny_dir}/airport_days.parquet")
