"""Schemas and readers for the Parquet tables of arrival reports.

Missing measures are stored as null or NaN. The readers normalize NaN to null, so that the rest
of the library only has to handle nulls.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latewing.schema import MEASURE_TYPES, REPORT_COLUMNS, REPORT_TYPES, to_ddl

_MONTH_TYPES = {"year": "int", "month": "int"}

TABLE_TYPES = {
    "arrivals": {"row_id": "bigint", **REPORT_TYPES},
    "report_feed": {"report_id": "bigint", "filed_at": "timestamp_ntz", **REPORT_TYPES},
    "airport_days": {
        "row_id": "bigint",
        "date": "string",
        **_MONTH_TYPES,
        "airport": "string",
        **MEASURE_TYPES,
    },
    "carrier_days": {
        "row_id": "bigint",
        "flight_date": "string",
        **_MONTH_TYPES,
        "carrier": "string",
        **MEASURE_TYPES,
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    reader = spark.read.schema(to_ddl(TABLE_TYPES[name]))
    return nan_to_null(reader.parquet(table_path(data_dir, name)))


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw monthly arrivals history."""
    return read_table(spark, data_dir, "arrivals")


def read_reports(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Read a Parquet table, validating that it has the report columns and ``extra_columns``."""
    reports = spark.read.parquet(path)
    missing = [
        name
        for name in (*extra_columns, *REPORT_COLUMNS)
        if name not in reports.columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return nan_to_null(reports)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients, that can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
