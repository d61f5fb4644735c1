import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from latewing.operators import lookup, sequences
from latewing.session import build_session
from latewing.sources.tables import TABLE_TYPES

pytest.register_assert_rewrite("tests.support")

_NON_NULL_COLUMNS = ("row_id", "report_id", "filed_at")
_SKEWED_KEY = {
    "year": 2016,
    "month": 5,
    "carrier": "é crowded",
    "date": "2016-05-05",
    "flight_date": None,
}


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _with_skewed_key(table: pa.Table) -> pa.Table:
    """Append 50% more rows, all with the same key, to simulate data skew."""
    skewed_count = len(table) // 2
    id_column = table.column_names[0]
    skewed_columns = dict(zip(table.column_names, table.slice(0, skewed_count).columns))
    key = {**_SKEWED_KEY, "airport": skewed_columns.get("airport", [None])[0]}
    for column in skewed_columns.keys() & key.keys():
        skewed_columns[column] = pa.array(
            [key[column]] * skewed_count, table[column].type
        )
    skewed_columns[id_column] = pc.add(skewed_columns[id_column], 10**6)
    return pa.concat_tables([table, pa.table(skewed_columns, table.schema)])


def _with_missing_values(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Set random values to null or NaN, consistently across duplicates of a redelivered report."""
    id_indices = np.unique(table.column(0), return_inverse=True)[1]
    columns = dict(zip(table.column_names, table.columns))
    for name, dtype in zip(table.column_names, table.schema.types):
        if name not in _NON_NULL_COLUMNS:
            for missing_value in (None, np.nan) if dtype == pa.float64() else (None,):
                mask = rng.random(len(table))[id_indices] < 0.005
                columns[name] = pc.if_else(
                    mask, pa.scalar(missing_value, dtype), columns[name]
                )
    return pa.table(columns)


@pytest.fixture(scope="session")
def damaged_dir(tiny_dir, tmp_path_factory):
    """Write the tiny tables with injected missing values and a third of the rows on one hot key."""
    folder = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(7)
    for name in TABLE_TYPES:
        table = _with_skewed_key(pq.read_table(Path(tiny_dir, f"{name}.parquet")))
        table = _with_missing_values(table, rng).take(rng.permutation(len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_TYPES:
        schema = pq.read_schema(Path(tiny_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths: split groups into blocks and use shuffle joins."""
    monkeypatch.setattr(sequences, "MIN_BLOCK_ROWS", 2)
    monkeypatch.setattr(sequences, "MIN_UNGROUPED_BLOCK_ROWS", 2)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
