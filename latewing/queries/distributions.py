"""Histograms, correlations and a sample of the raw history."""

from pyspark.sql import DataFrame, SparkSession

from latewing.queries.tables import ARRIVALS_SQL, ROW_RATE_SQL, unpivot_sql
from latewing.reports import distributions
from latewing.reports.distributions import CORRELATED_MEASURES, HISTOGRAM_MEASURES
from latewing.sources.tables import read_arrivals


def _histograms_sql(values: str, bins: int) -> str:
    return f"""
    WITH cells AS (SELECT * FROM ({values}) WHERE x IS NOT NULL),
    ranges AS (
        SELECT column_name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
               min(x) - margin AS a, max(x) + margin AS b
        FROM cells GROUP BY column_name),
    counts AS (
        SELECT column_name, least(1 + floor((x - a) * {bins} / (b - a)), {bins})::INT AS bin,
               count(*) AS n
        FROM cells JOIN ranges USING (column_name) GROUP BY ALL)
    SELECT column_name, bin, a + (bin - 1) * (b - a) / {bins} AS lo,
           a + bin * (b - a) / {bins} AS hi, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(generate_series(1, {bins}))::INT AS bin FROM ranges)
    LEFT JOIN counts USING (column_name, bin)
    """


def _histogram_sql(value: str) -> str:
    values = f"SELECT 'x' AS column_name, {value} AS x FROM ({ARRIVALS_SQL})"
    return f"SELECT bin, lo, hi, n FROM ({_histograms_sql(values, 60)})"


def delayed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of delayed flight counts with 60 equal-width bins."""
    return distributions.delayed_histogram(read_arrivals(spark, data_dir))


DELAYED_HISTOGRAM_SQL = _histogram_sql("arr_del15")


def delayed_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of log-transformed delayed flight counts with 60 equal-width bins."""
    return distributions.delayed_log_histogram(read_arrivals(spark, data_dir))


DELAYED_LOG_HISTOGRAM_SQL = _histogram_sql(
    "CASE WHEN arr_del15 > -1 THEN ln(1 + arr_del15) END"
)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram for each of nine flight-count and delay-minute measures."""
    return distributions.measure_histograms(read_arrivals(spark, data_dir))


MEASURE_HISTOGRAMS_SQL = _histograms_sql(
    unpivot_sql(ARRIVALS_SQL, HISTOGRAM_MEASURES), 50
)


def delay_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of per-row delay rates with 60 equal-width bins, plus the median."""
    return distributions.delay_rate_distribution(read_arrivals(spark, data_dir))


DELAY_RATE_DISTRIBUTION_SQL = f"""
SELECT *, (SELECT median({ROW_RATE_SQL}) FROM ({ARRIVALS_SQL})) AS median_rate
FROM ({_histogram_sql(ROW_RATE_SQL)})
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations between measures."""
    return distributions.correlation_matrix(read_arrivals(spark, data_dir))


CORRELATION_MATRIX_SQL = f"WITH source AS MATERIALIZED ({ARRIVALS_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM source WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for position, a in enumerate(CORRELATED_MEASURES)
    for b in CORRELATED_MEASURES[:position]
)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 3,000-row sample for plotting delayed against arriving flights."""
    return distributions.scatter_sample(read_arrivals(spark, data_dir))
