"""Shared test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from latewing.schema import MEASURES, to_ddl
from latewing.sources.storage import RecordLog
from latewing.sources.tables import TABLE_TYPES, nan_to_null, create_local_df

TABLES = (*TABLE_TYPES, "csv_files")

_DEFAULT_REPORT = {
    "year": 2019,
    "month": 1,
    "carrier": "C",
    "carrier_name": "Carrier",
    "airport": "A",
    "airport_name": "Airport",
    **dict.fromkeys(MEASURES, 1.0),
    "arr_flights": 10.0,
    "arr_del15": 5.0,
    "arr_delay": 5.0,
}


def table(spark: SparkSession, name: str, overrides: Iterable[Mapping]) -> DataFrame:
    """Build a table of synthetic reports from defaults and per-row overrides, with IDs from 1."""
    column_types = TABLE_TYPES[name]
    records = [
        {"row_id": row_id, "report_id": row_id, **_DEFAULT_REPORT, **row}
        for row_id, row in enumerate(overrides, start=1)
    ]
    return nan_to_null(
        create_local_df(
            spark,
            [list(map(row.get, column_types)) for row in records],
            to_ddl(column_types),
        )
    )


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


def pandas_to_rows(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    """Convert the columns to tuples as Spark would collect them.

    Missing values become None and timestamps become dates.
    """

    def normalize_value(value):
        if pd.isna(value):
            return None
        return value.date() if isinstance(value, pd.Timestamp) else value

    return [
        tuple(map(normalize_value, record.values()))
        for record in pdf[list(columns)].to_dict("records")
    ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{tuple(left)} != {tuple(right)}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def fit_reference_ridge(
    train: pd.DataFrame, features: Sequence[str], penalty: float = 1.0
):
    """Return ridge weights and intercept, solving least squares augmented with penalty rows."""
    x = train[list(features)].to_numpy(float)
    y = train["delay_rate"].to_numpy()
    augmented = np.vstack(
        [x - x.mean(axis=0), math.sqrt(penalty) * np.eye(len(features))]
    )
    weights = np.linalg.lstsq(augmented, np.r_[y - y.mean(), np.zeros(len(features))])[
        0
    ]
    return weights, y.mean() - x.mean(axis=0) @ weights


def predict_reference_ridge(
    train: pd.DataFrame,
    pdf: pd.DataFrame,
    features: Sequence[str],
    penalty: float = 1.0,
) -> np.ndarray:
    weights, intercept = fit_reference_ridge(train, features, penalty)
    return (pdf[list(features)].to_numpy(float) @ weights + intercept).clip(0, 1)


def with_category_codes(train: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
    """Add ordinal encodings of carrier and airport, using the categories in ``train``."""
    return pdf.assign(
        **{
            f"{column}_enc": pd.Index(sorted(set(train[column]))).get_indexer(
                pdf[column]
            )
            for column in ("carrier", "airport")
        }
    )


@contextmanager
def failing_commit(after: int) -> Iterator[None]:
    """Allow ``after`` table commits to succeed, then fail the next just before it takes effect."""
    original_append = RecordLog.append
    allowed_commits = iter(range(after))

    def append_or_fail(log: RecordLog, record: dict) -> None:
        if next(allowed_commits, None) is None:
            raise OSError("stopped on purpose")
        original_append(log, record)

    with patch.object(RecordLog, "append", append_or_fail):
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, making each task fail mid-batch on its first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("failed on purpose")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of a local session's shuffle data files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [round(value, 7) for value in row if isinstance(value, float)],
        repr(tuple(row)),
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
