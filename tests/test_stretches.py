"""Check lookups in a chunked history against a brute-force search. All rows are synthetic."""

from datetime import date
from random import Random

import pytest

from latewing.operators.stretches import AIRPORT_MEANS, CHUNK_ROWS
from latewing.sources.storage import materialize
from latewing.sources.tables import create_local_df
from tests.support import assert_same_rows

KEY_SCHEMA = "row_id bigint, airport string, flight_date date, carrier string"
VALUE_SCHEMA = "arr_flights double, late_aircraft_share double, cancel_rate double"


def reference_rolling_mean(history, airport, flight_date, carrier):
    airport_rows = sorted(
        (d, c is None, c, row_id) for row_id, a, d, c in history if a == airport
    )
    window_values = [
        row[-1] for row in airport_rows if row[:3] < (flight_date, False, carrier)
    ][-3:]
    return sum(window_values) / 3 if len(window_values) == 3 else None


@pytest.mark.parametrize("months", [range(1, 8), [4]], ids=["all months", "one month"])
def test_chunked_lookup_finds_preceding_rows_for_any_key(spark, months, as_if_large):
    choice = Random(1).choice
    history = [
        (
            row_id,
            choice("AAAB"),
            date(2019, choice([2, 3, 4, 6]), 1),
            choice([*"bbbbdfhé", None]),
        )
        for row_id in range(600)
    ]
    history += [(600 + i, "C", date(2019, 1 + i, 1), "d") for i in range(3)]
    rows = [(*row, float(row[0]), 0.0, 0.0) for row in history]
    chunks_df = materialize(
        AIRPORT_MEANS.pack(
            create_local_df(spark, rows, f"{KEY_SCHEMA}, {VALUE_SCHEMA}")
        )
    )
    assert chunks_df.count() <= len(history) / CHUNK_ROWS + 3

    keys = [
        (a, date(2019, month, 1), c)
        for a in "ABCD"
        for month in months
        for c in "abcdhéü"
    ]
    reports_df = create_local_df(
        spark, [(row_id, *key) for row_id, key in enumerate(keys)], KEY_SCHEMA
    )
    actual_df = AIRPORT_MEANS.look_back(
        chunks_df, chunks_df.count(), materialize(reports_df)
    )
    assert_same_rows(
        actual_df.select("row_id", "rolling_arrivals_3").collect(),
        [
            (row_id, reference_rolling_mean(history, *key))
            for row_id, key in enumerate(keys)
        ],
    )
