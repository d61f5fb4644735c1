"""Shape, coverage and summary statistics of the raw history."""

from pyspark.sql import DataFrame, SparkSession

from latewing.plans.exploration import write_exploration_reports
from latewing.queries.tables import (
    ARRIVALS_SQL,
    CALENDAR_SQL,
    ROW_RATE_SQL,
    unpivot_sql,
)
from latewing.reports import estimates, profile
from latewing.schema import NUMERIC_COLUMNS, REPORT_COLUMNS
from latewing.sources.storage import create_scratch_folder
from latewing.sources.stored import write_table
from latewing.sources.tables import read_arrivals, read_reports, table_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every exploration report and return all their metrics in one table."""
    return write_exploration_reports(
        spark, table_path(data_dir, "arrivals"), create_scratch_folder(spark)
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's schema with its row and column counts."""
    return profile.table_overview(read_reports(spark, table_path(data_dir, "arrivals")))


TABLE_OVERVIEW_SQL = f"""
SELECT column_name,
       list_position({list(REPORT_COLUMNS)}, column_name) AS ordinal,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM arrivals) AS n_rows,
       (count(*) OVER ())::INT AS n_columns
FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM arrivals)
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in source order."""
    return profile.preview_rows(read_arrivals(spark, data_dir))


PREVIEW_ROWS_SQL = f"{ARRIVALS_SQL} ORDER BY row_id LIMIT 5"


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years and month numbers."""
    return profile.period_coverage(read_arrivals(spark, data_dir))


PERIOD_COVERAGE_SQL = """
SELECT 'year' AS unit, year AS period FROM arrivals WHERE year IS NOT NULL
UNION
SELECT 'month', month FROM arrivals WHERE month IS NOT NULL
"""


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of carriers and airports."""
    return profile.key_cardinality(read_arrivals(spark, data_dir))


KEY_CARDINALITY_SQL = """
SELECT count(DISTINCT carrier) AS n_carriers, count(DISTINCT airport) AS n_airports FROM arrivals
"""


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in each year."""
    return profile.rows_per_year(read_arrivals(spark, data_dir))


ROWS_PER_YEAR_SQL = """
SELECT year, count(*) AS n_rows FROM arrivals WHERE year IS NOT NULL GROUP BY year
"""


def _describe_sql(source: str, columns: tuple[str, ...]) -> str:
    return f"""
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT unnest({list(columns)}) AS column_name)
    LEFT JOIN ({unpivot_sql(source, columns)}) USING (column_name)
    GROUP BY column_name
    """


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of every numeric column."""
    return profile.describe_numeric(read_arrivals(spark, data_dir))


DESCRIBE_NUMERIC_SQL = _describe_sql(ARRIVALS_SQL, NUMERIC_COLUMNS)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for seven derived features on the uncleaned history."""
    return profile.feature_summary(read_arrivals(spark, data_dir))


FEATURE_SUMMARY_SQL = _describe_sql(
    f"""
    SELECT {ROW_RATE_SQL} AS delay_rate,
           arr_cancelled / nullif(arr_flights, 0) AS cancel_rate,
           carrier_delay / nullif(arr_delay, 0) AS carrier_share,
           weather_delay / nullif(arr_delay, 0) AS weather_share,
           {CALENDAR_SQL}
    FROM ({ARRIVALS_SQL})
    """,
    profile.PREVIEW_FEATURES,
)


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric column in a single pass."""
    return estimates.approx_numeric_quartiles(read_arrivals(spark, data_dir))


def approx_airport_rate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay rate quartiles for each airport."""
    return estimates.approx_airport_rate_quartiles(read_arrivals(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct carriers, airports and routes per year and overall from saved sketches."""
    sketches = estimates.build_yearly_key_sketches(read_arrivals(spark, data_dir))
    saved_sketches = write_table(
        sketches, f"{create_scratch_folder(spark)}/yearly_key_sketches"
    )
    return estimates.key_cardinality_by_period(saved_sketches)
