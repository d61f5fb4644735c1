"""Test each stream with out-of-order input, redeliveries, restarts and a replayed micro-batch."""

import os
import time
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from latewing.models.store import ModelStore
from latewing.plans.features import build_model_input
from latewing.plans.loading import LoadedLines, ingest_csv_folder
from latewing.plans.scoring import RIDGE_MODEL_NAME, save_ridge_model
from latewing.queries.modelling import MODEL_INPUT_SQL
from latewing.queries.panels import prepared_sql
from latewing.queries.tables import ARRIVALS_SQL, nan_to_null_sql
from latewing.schema import CAUSE_COUNTS, FEATURES, LAG_FEATURES, ROLLING_FEATURES
from latewing.sources.tables import read_arrivals
from latewing.streaming import csv_ingest, current, lags, quality, runner, scoring
from tests.support import (
    assert_same_rows,
    predict_reference_ridge,
    pandas_to_rows,
    sql_to_pandas,
    with_category_codes,
    write_files,
)

DISTINCT_FEED_SQL = f"SELECT DISTINCT * FROM ({nan_to_null_sql('report_feed')})"


@pytest.fixture(autouse=True)
def second_batch_fails_once(monkeypatch):
    """Fail the second micro-batch once, after it is processed, so Spark replays it on restart."""
    failures = [RuntimeError("stopped on purpose")]

    def start_with_failure(name, stream, handle_batch, *args, **kwargs):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1 and failures:
                raise failures.pop()

        return runner.start(name, stream, handle_and_fail, *args, **kwargs)

    for module in (csv_ingest, current, lags, quality, scoring):
        monkeypatch.setattr(module, "start", start_with_failure)


@pytest.fixture
def run_over_feed(spark, damaged_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    feed = pq.read_table(f"{damaged_dir}/report_feed.parquet")

    def run(start_query):
        input_dir.mkdir()
        pq.write_table(feed.slice(0, 250), input_dir / "first.parquet")
        pq.write_table(
            feed.slice(200, len(feed) - 210), input_dir / "overlapping.parquet"
        )
        with pytest.raises(StreamingQueryException, match="on purpose"):
            start_query(
                runner.read_feed_stream(spark, str(input_dir), 1), output_dir
            ).awaitTermination()
        pq.write_table(feed.slice(len(feed) - 12), input_dir / "few.parquet")
        pq.write_table(feed.slice(0, 0), input_dir / "none.parquet")
        start_query(
            runner.read_feed_stream(spark, str(input_dir), 1), output_dir
        ).awaitTermination()
        return output_dir

    return run


def assert_matches_pandas(actual_df, expected_pdf):
    assert len(expected_pdf)
    assert_same_rows(
        actual_df.collect(), pandas_to_rows(expected_pdf, *actual_df.columns)
    )


def test_streaming_csv_ingest_matches_batch_ingest(spark, tiny_dir, tmp_path):
    files = list(
        zip(*pq.read_table(f"{tiny_dir}/csv_files.parquet").to_pydict().values())
    )
    initial_files = dict(files[:3]) | {
        "_b.csv": "year\n1",
        "export 12:30.csv": "year\n2",
    }
    input_dir = write_files(tmp_path / "inbox", initial_files)
    output_dir = str(tmp_path / "output")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        csv_ingest.start_csv_ingest(
            spark, input_dir, output_dir, files_per_batch=2
        ).awaitTermination()
    # The malformed file is synthetic test data.
    edge_case_files = {
        "copy[1].csv": files[0][1],
        "broken.csv": "year\nx",
        ".c.csv": "year\n3",
    }
    write_files(tmp_path / "inbox", dict(files[3:]) | edge_case_files)
    write_files(tmp_path / "inbox" / "archive", dict(files[:1]))
    os.utime(tmp_path / "inbox" / "broken.csv", (86_400, 86_400))
    csv_ingest.start_csv_ingest(spark, input_dir, output_dir).awaitTermination()

    stream_result = LoadedLines.read(spark, output_dir)
    batch_result = ingest_csv_folder(spark, input_dir, str(tmp_path / "batch"))
    assert_same_rows(
        *(
            result.reports.drop("line_id").collect()
            for result in (stream_result, batch_result)
        )
    )
    assert_same_rows(
        stream_result.quarantine.collect(), batch_result.quarantine.collect()
    )
    totals_df = csv_ingest.compute_file_totals(spark, output_dir).select(
        "file_name", "n_rows"
    )
    assert_same_rows(
        totals_df.collect(), batch_result.reports.groupBy("file_name").count().collect()
    )
    assert {("_b.csv", 1), (".c.csv", 1), ("export 12:30.csv", 1)} <= set(
        totals_df.collect()
    )


def test_running_stream_ingests_file_hidden_from_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ingest, "_SECONDS_BETWEEN_COPIES", 1)
    input_dir = write_files(tmp_path / "inbox", {})
    output_dir = str(tmp_path / "output")
    query = csv_ingest.start_csv_ingest(
        spark, input_dir, output_dir, interval="1 second"
    )
    try:
        (tmp_path / "draft").write_text("year\n1")
        (tmp_path / "draft").rename(tmp_path / "inbox" / "_late.csv")
        deadline = time.monotonic() + 120
        while (
            csv_ingest.compute_file_totals(spark, output_dir).isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(1)
    finally:
        query.stop()
    assert [
        row[:2] for row in csv_ingest.compute_file_totals(spark, output_dir).collect()
    ] == [("_late.csv", 1)]


def test_quality_findings_match_pandas_reference(spark, damaged_dir, run_over_feed):
    feed_pdf = sql_to_pandas(damaged_dir, DISTINCT_FEED_SQL)
    checks_pdf = feed_pdf.assign(
        filed_day=feed_pdf["filed_at"].dt.normalize(),
        missing=feed_pdf.isna().any(axis=1),
        impossible=feed_pdf["arr_del15"] > feed_pdf["arr_flights"],
        gap=(feed_pdf[list(CAUSE_COUNTS)].sum(axis=1) - feed_pdf["arr_del15"]).abs(),
    )
    expected_pdf = checks_pdf.groupby("filed_day", as_index=False).agg(
        n_reports=("report_id", "size"),
        n_with_missing=("missing", "sum"),
        n_delays_exceed_flights=("impossible", "sum"),
        max_cause_count_gap=("gap", "max"),
    )
    assert_matches_pandas(
        quality.daily_findings(spark, run_over_feed(quality.start_quality_monitor)),
        expected_pdf,
    )


def reference_features(report, history_pdf):
    """Compute one report's expected features from the rows preceding it in the sorted history."""
    airport_pdf = history_pdf[history_pdf["airport"] == report["airport"]]
    is_same_month = (airport_pdf["flight_date"] == report["flight_date"]) & airport_pdf[
        "carrier"
    ].notna()
    is_earlier_carrier = is_same_month & (
        airport_pdf["carrier"].fillna("") < report["carrier"]
    )
    preceding_pdf = airport_pdf[
        (airport_pdf["flight_date"] < report["flight_date"]) | is_earlier_carrier
    ]
    rates = preceding_pdf[preceding_pdf["carrier"] == report["carrier"]]["delay_rate"]
    window_pdf = preceding_pdf[
        ["arr_flights", "late_aircraft_share", "cancel_rate"]
    ].tail(3)
    return {
        **report,
        **dict(zip(LAG_FEATURES, [*rates[::-1], None, None, None])),
        **dict(zip(ROLLING_FEATURES, window_pdf.sum(min_count=3) / 3)),
        "traffic_weather_interaction": report["arr_flights"] * report["weather_share"],
        "traffic_peak_interaction": report["arr_flights"] * report["is_peak_season"],
    }


def reference_scores(data_dir):
    panel_sql = prepared_sql(ARRIVALS_SQL, cutoff=False)
    history_pdf = sql_to_pandas(
        data_dir, f"{panel_sql} ORDER BY flight_date, carrier NULLS LAST, row_id"
    )
    reports_pdf = sql_to_pandas(
        data_dir, prepared_sql(DISTINCT_FEED_SQL, cutoff=False)
    ).dropna()
    pdf = pd.DataFrame(
        reference_features(row, history_pdf) for row in reports_pdf.to_dict("records")
    )
    train_pdf = sql_to_pandas(data_dir, MODEL_INPUT_SQL).query("split == 'train'")
    pdf = with_category_codes(train_pdf, pdf.dropna())
    return pdf.assign(
        actual=pdf["delay_rate"],
        predicted=predict_reference_ridge(train_pdf, pdf, FEATURES),
    )


def test_scores_match_pandas_reference(
    spark, damaged_dir, run_over_feed, tmp_path, as_if_large
):
    arrivals_df = read_arrivals(spark, damaged_dir)
    store = ModelStore(spark, str(tmp_path / "models"))
    save_ridge_model(build_model_input(arrivals_df), store)
    output_dir = run_over_feed(
        partial(scoring.start_scoring, store.load(RIDGE_MODEL_NAME), arrivals_df)
    )
    assert_matches_pandas(
        scoring.read_report_scores(spark, output_dir), reference_scores(damaged_dir)
    )
