"""Data quality checks on the arrival history and audits of the rows dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from latewing.operators.cleaning import prepare_panel
from latewing.queries.panels import PREPARED_PANEL_SQL, TEMPORAL_PANEL_SQL, prepared_sql
from latewing.queries.tables import ARRIVALS_SQL
from latewing.reports import quality
from latewing.schema import CAUSE_COUNTS
from latewing.sources.tables import read_arrivals

_DATED_SQL = prepared_sql(ARRIVALS_SQL, cutoff=False)

CAUSE_COUNT_GAP_SQL = (
    f"abs({' + '.join(f'coalesce({c}, 0)' for c in CAUSE_COUNTS)} - arr_del15)"
)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, ranked by descending null count."""
    return quality.missing_report(read_arrivals(spark, data_dir))


MISSING_REPORT_SQL = f"""
WITH counts AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM ({ARRIVALS_SQL}))
SELECT column_name, n_missing, 100 * n_missing / (SELECT count(*) FROM arrivals) AS pct_missing,
       (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS place
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
WHERE n_missing > 0
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (year, month, carrier, airport) keys that occur more than once."""
    return quality.duplicate_keys(read_arrivals(spark, data_dir))


DUPLICATE_KEYS_SQL = """
SELECT year, month, carrier, airport,
       count(*) AS n_rows, count(*) - 1 AS n_extra, min(row_id) AS first_row_id
FROM arrivals GROUP BY year, month, carrier, airport HAVING count(*) > 1
"""


def delays_exceed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where delayed flights exceed total flights."""
    return quality.delays_exceed_flights(read_arrivals(spark, data_dir))


DELAYS_EXCEED_FLIGHTS_SQL = f"""
SELECT row_id, year, month, carrier, airport, arr_flights, arr_del15
FROM ({ARRIVALS_SQL}) WHERE arr_del15 > arr_flights
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all data quality checks in a single row."""
    return quality.data_quality_report(read_arrivals(spark, data_dir))


DATA_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS n_rows,
       (SELECT coalesce(sum(n_missing), 0)::BIGINT FROM ({MISSING_REPORT_SQL})) AS n_missing_values,
       (SELECT coalesce(sum(n_extra), 0)::BIGINT FROM ({DUPLICATE_KEYS_SQL})) AS n_duplicate_rows,
       count(*) FILTER (arr_del15 > arr_flights) AS n_delays_exceed_flights,
       max({CAUSE_COUNT_GAP_SQL}) AS max_cause_count_gap
FROM ({ARRIVALS_SQL})
"""


def cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data with and without the March 2020 cutoff filter, per year and overall."""
    return quality.cutoff_audit(read_arrivals(spark, data_dir))


CUTOFF_AUDIT_SQL = f"""
SELECT coalesce(year::VARCHAR, 'all') AS period,
       count(*) AS rows_before, min(flight_date) AS first_before, max(flight_date) AS last_before,
       count(kept) AS rows_after, min(kept) AS first_after, max(kept) AS last_after
FROM (SELECT *, CASE WHEN flight_date < DATE '2020-03-01' THEN flight_date END AS kept
      FROM ({_DATED_SQL}))
GROUP BY ROLLUP (year)
"""


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each stage between the raw history and the model input."""
    return quality.row_loss_funnel(read_arrivals(spark, data_dir))


ROW_LOSS_FUNNEL_SQL = f"""
WITH features AS ({TEMPORAL_PANEL_SQL}),
stages (stage, stage_no, n_rows) AS (
    SELECT 'raw', 1, count(*) FROM arrivals
    UNION ALL SELECT 'has_flights', 2, count(*) FROM ({ARRIVALS_SQL}) WHERE arr_flights > 0
    UNION ALL SELECT 'valid_date', 3, count(*) FROM ({_DATED_SQL})
    UNION ALL SELECT 'before_cutoff', 4, count(*) FROM ({PREPARED_PANEL_SQL})
    UNION ALL SELECT 'complete', 5, count(*) FROM features
    UNION ALL SELECT 'full_years', 6, count(*) FROM features
        WHERE year IN (SELECT year FROM features GROUP BY year HAVING count(DISTINCT month) = 12))
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped FROM stages
"""


def route_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each route's cleaned monthly time series."""
    return quality.route_month_gaps(prepare_panel(read_arrivals(spark, data_dir)))


ROUTE_MONTH_GAPS_SQL = f"""
SELECT carrier, airport, flight_date AS last_before,
       lead(flight_date) OVER (PARTITION BY carrier, airport ORDER BY flight_date) AS first_after,
       (date_diff('month', last_before, first_after) - 1)::INT AS n_missing_months
FROM ({PREPARED_PANEL_SQL}) WHERE carrier IS NOT NULL AND airport IS NOT NULL
QUALIFY n_missing_months > 0
"""


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code-to-name mappings that are not one-to-one, which distort rankings by name."""
    return quality.name_conflicts(read_arrivals(spark, data_dir))


NAME_CONFLICTS_SQL = """
SELECT kind, code, name, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       count(*) OVER (PARTITION BY kind, code) AS n_names,
       count(*) OVER (PARTITION BY kind, name) AS n_codes
FROM (SELECT 'carrier' AS kind, carrier AS code, carrier_name AS name, year FROM arrivals
      UNION ALL
      SELECT 'airport', airport, airport_name, year FROM arrivals)
WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY kind, code, name
QUALIFY n_names > 1 OR n_codes > 1
"""
