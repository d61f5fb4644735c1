"""CSV ingestion tests. All file contents are synthetic, and many are deliberately malformed."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewing.functions import csv_fields
from latewing.plans.loading import (
    audit_csv_folder,
    ingest_csv_folder,
    prepare_csv_folder,
)
from latewing.schema import REPORT_COLUMNS
from latewing.sources.csv_folder import LINE_ORDER, parsed_lines, read_lines
from latewing.sources.stored import read_stored_table
from latewing.sources.tables import read_arrivals, create_local_df
from tests.support import assert_same_rows, get_executed_plan, write_files


@pytest.fixture
def load(spark, tmp_path):
    def ingest_files(files):
        return ingest_csv_folder(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )

    return ingest_files


def test_maps_columns_by_per_file_header(load):
    loaded = load(
        {
            "a.csv": "\ufeffyear,carrier,arr_flights\r\n2019,AA,1.5\r\n\r\n2019,AA,1.5",
            "b 100%+é.csv": (
                '\n\r\nremark,"arr_flights",carrier,carrier,Year\nx, 2e1 ," B,""b"" ",no,1\n'
            ),
            "c.CSV": "year\n1\n",
            "d.csv.tmp": "year\n2\n",
        }
    )
    assert_same_rows(
        loaded.reports.select(
            "file_name", "year", "carrier", "arr_flights", "nas_ct"
        ).collect(),
        [
            *[("a.csv", 2019, "AA", 1.5, None)] * 2,
            ("b 100%+é.csv", None, ' B,"b" ', 20.0, None),
        ],
    )
    assert loaded.quarantine.isEmpty()


def test_quarantines_malformed_lines_with_reason(load):
    header = "year,arr_flights,carrier"
    malformed_lines = {
        '2019,1,"cut off': "open quote",
        '2019,1,"cut off""': "open quote",
        "2019,1": "too few fields",
        " ": "too few fields",
        "2019,1,AA,": "too many fields",
        header: "invalid year",
        **{
            f"{year},1,AA": "invalid year"
            for year in ("2019.0", "2147483648", " ", " NA", "\t1")
        },
        **{
            f"1,{n},AA": "invalid arr_flights"
            for n in ("1e999", "inf", "1d", "0x1p3", '"1,5"', ".")
        },
    }
    loaded = load(
        {"a.csv": "\n".join([header, *malformed_lines, '-2147483648,+.5,5" disk'])}
    )
    assert {
        row.line: row.reason for row in loaded.quarantine.collect()
    } == malformed_lines
    assert loaded.reports.select(*header.split(",")).collect() == [
        (-(2**31), 0.5, '5" disk')
    ]


def test_parses_quoted_and_unquoted_null_tokens_as_null(load):
    lines = [f'{token},"{token}",{token}' for token in csv_fields.NULL_TOKENS]
    loaded = load({"a.csv": "\n".join(["year,arr_flights,carrier", *lines, ",,none"])})
    result = loaded.reports.select("year", "arr_flights", "carrier").collect()
    assert_same_rows(result, [*[(None, None, None)] * len(lines), (None, None, "none")])


def test_treats_repeated_header_as_data(load):
    loaded = load({"a.csv": "carrier\ncarrier\nAA\ncarrier\n"})
    assert sorted(row.carrier for row in loaded.reports.collect()) == [
        "AA",
        "carrier",
        "carrier",
    ]


def test_splits_large_file_across_partitions_preserving_line_order(
    spark, load, as_if_large
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        loaded = load(
            {"a.csv": "\n" * 2500 + "year\n" + "\n".join(map(str, range(3000)))}
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = loaded.reports.orderBy(*LINE_ORDER).collect()
    assert [row.year for row in rows] == list(range(3000))
    assert len({row.split_start for row in rows}) > 5


def test_reports_round_trip_through_csv(spark, tiny_dir, load):
    reports = (
        read_arrivals(spark, tiny_dir)
        .select(*REPORT_COLUMNS)
        .replace("", None)
        .collect()
    )
    buffer = io.StringIO()
    csv.writer(buffer).writerows([REPORT_COLUMNS, *reports])
    loaded = load({"all.csv": buffer.getvalue()})
    assert (
        loaded.reports.orderBy(*LINE_ORDER).select(*REPORT_COLUMNS).collect() == reports
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a ,"\\é\u2028'), min_size=2, max_size=5), min_size=20)
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = create_local_df(
        spark, [(line,) for line in buffer.getvalue().split("\n")[:-1]], "line string"
    )
    fields = csv_fields.split_fields(F.col("line"))
    result = lines.select(
        F.transform(fields, csv_fields.unquote), csv_fields.has_unclosed_quote(fields)
    )
    assert result.collect() == [(record, False) for record in records]


def test_rerun_does_not_duplicate_rows(load):
    load({"a.csv": "year\n1\nx\n"})
    loaded = load({"b.csv": "year\n2\n"})
    assert (loaded.reports.count(), loaded.quarantine.count()) == (2, 1)


def test_raises_when_no_csv_files_are_found(spark, load, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no"):
        load({"notes.txt": "year\n1\n"})
    with pytest.raises(FileNotFoundError, match="holds no"):
        ingest_csv_folder(spark, str(tmp_path / "absent"), str(tmp_path / "out"))


def test_audit_lists_every_top_level_file(spark, tmp_path):
    files = {
        "a.csv": "year,x\n1,\nbad,\n1,\n",
        "b.csv": "",
        "c.csv": "\n",
        "d.csv": "a,b,c",
        "e.txt": "1",
    }
    input_dir = write_files(tmp_path / "in box", files)
    write_files(tmp_path / "in box" / "year=1", files)
    audit = audit_csv_folder(spark, input_dir, str(tmp_path / "out"))
    assert sorted(audit.collect()) == [
        ("a.csv", True, 2, 2, 1),
        ("b.csv", True, 0, 0, 0),
        ("c.csv", True, 0, 0, 0),
        ("d.csv", True, 3, 0, 0),
        ("e.txt", False, None, None, None),
    ]


def test_loads_and_audits_hidden_and_special_character_file_names(spark, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "export 12:30.csv",
        "_%3A+é:.csv",
        "copy-_b.csv",
    ]
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys([*names, "_notes.txt"], "year\n1\nx")
    )
    audit = audit_csv_folder(spark, input_dir, str(tmp_path / "out"))
    expected = [(name, True, 1, 1, 1) for name in names] + [
        ("_notes.txt", False, None, None, None)
    ]
    assert_same_rows(audit.collect(), expected)
    hidden_only_dir = write_files(tmp_path / "hidden", {"_only.csv": "year\n1"})
    assert (
        ingest_csv_folder(spark, hidden_only_dir, str(tmp_path / "out")).reports.count()
        == 1
    )


def test_lines_are_neither_cached_nor_shuffled(spark, tmp_path):
    with parsed_lines(
        read_lines(spark, write_files(tmp_path, {"a.csv": "year\n1"}))
    ) as parsed:
        plan = get_executed_plan(parsed)
    assert "InMemoryRelation" not in plan and "InMemoryTableScan" not in plan
    assert " Exchange" not in plan


def test_prepare_csv_folder_cleans_rows_and_applies_cutoff(spark, tmp_path):
    files = {
        "a.csv": "year,month,arr_flights,arr_del15\n2010,1,4,1\n2010,2,4,1\n2009,13,4,1\n2009,1,0,0"
    }
    input_dir = write_files(tmp_path / "in", files)
    panel = prepare_csv_folder(
        spark, input_dir, str(tmp_path / "out"), date(2010, 2, 1)
    )
    assert panel.select("flight_date", "delay_rate", "nas_ct").collect() == [
        (date(2010, 1, 1), 0.25, 0)
    ]
    assert read_stored_table(spark, str(tmp_path / "out" / "panel")).count() == 1
