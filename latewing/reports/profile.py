"""Data profiling for the raw history: schema, coverage and summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.quantiles import Values
from latewing.operators.statistics import describe
from latewing.reports.distributions import with_derived_values
from latewing.reports.subtotals import report_count
from latewing.schema import CALENDAR_FEATURES, NUMERIC_COLUMNS, REPORT_COLUMNS

PREVIEW_FEATURES = (
    "delay_rate",
    "cancel_rate",
    "carrier_share",
    "weather_share",
    *CALENDAR_FEATURES,
)


def table_overview(reports: DataFrame) -> DataFrame:
    """Return each report column's ordinal and data type, with the row and column counts."""
    dtypes = dict(reports.dtypes)
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtypes[name]).alias("data_type"),
        )
        for ordinal, name in enumerate(REPORT_COLUMNS, start=1)
    ]
    return reports.agg(F.count("*").alias("n_rows")).select(
        F.inline(F.array(*column_structs)),
        "n_rows",
        F.lit(len(column_structs)).alias("n_columns"),
    )


def preview_rows(reports: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in source order."""
    return reports.select("row_id", *REPORT_COLUMNS).orderBy("row_id").limit(count)


def describe_numeric(reports: Values) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of year, month and each measure."""
    return describe(reports, NUMERIC_COLUMNS)


def feature_summary(reports: Values) -> DataFrame:
    """Compute summary statistics for ``PREVIEW_FEATURES`` without cleaning the input."""
    return describe(with_derived_values(reports), PREVIEW_FEATURES)


def period_coverage(reports: DataFrame) -> DataFrame:
    """Return the distinct years and month numbers in the data."""
    periods = reports.unpivot([], ["year", "month"], "unit", "period")
    return periods.filter(F.col("period").isNotNull()).distinct()


def key_cardinality(reports: DataFrame) -> DataFrame:
    """Return exact distinct counts of carrier and airport codes."""
    return reports.agg(
        F.count_distinct("carrier").alias("n_carriers"),
        F.count_distinct("airport").alias("n_airports"),
    )


def rows_per_year(reports: DataFrame) -> DataFrame:
    """Count the reports in each year."""
    return (
        reports.dropna(subset="year")
        .groupBy("year")
        .agg(report_count(reports).alias("n_rows"))
    )
