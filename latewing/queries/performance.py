"""Trends, rankings and delay causes of the raw history."""

from pyspark.sql import DataFrame, SparkSession

from latewing.queries.panels import prepared_sql, with_flights_sql
from latewing.queries.tables import ARRIVALS_SQL, FLIGHT_TOTALS_SQL, ROW_RATE_SQL
from latewing.reports import causes, rankings, trends
from latewing.schema import CAUSE_MINUTES
from latewing.sources.tables import read_arrivals


def _delay_rate_sql(column: str) -> str:
    return f"""
    SELECT {column}, {FLIGHT_TOTALS_SQL}
    FROM ({ARRIVALS_SQL}) WHERE {column} IS NOT NULL GROUP BY {column}
    """


def yearly_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total flights, delayed flights and delay rate by year."""
    return trends.yearly_delay_rate(read_arrivals(spark, data_dir))


YEARLY_DELAY_RATE_SQL = _delay_rate_sql("year")


def monthly_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total flights, delayed flights and delay rate by calendar month across all years."""
    return trends.monthly_delay_rate(read_arrivals(spark, data_dir))


MONTHLY_DELAY_RATE_SQL = _delay_rate_sql("month")


def year_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean delay rate into one row per year and one column per month."""
    return trends.year_month_heatmap(read_arrivals(spark, data_dir))


_MONTH_CELLS = ", ".join(
    f"avg({ROW_RATE_SQL}) FILTER (month = {number}) AS rate_{name}"
    for number, name in enumerate(trends.MONTH_NAMES, start=1)
)
YEAR_MONTH_HEATMAP_SQL = f"""
SELECT year, {_MONTH_CELLS}
FROM ({ARRIVALS_SQL}) WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year
"""


def cutoff_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's traffic, delays and cancellations before and after March 2020."""
    return trends.cutoff_shift(read_arrivals(spark, data_dir))


CUTOFF_SHIFT_SQL = f"""
WITH sides AS (
    SELECT airport, flight_date < DATE '2020-03-01' AS is_before,
           sum(arr_flights) / count(DISTINCT flight_date) AS flights,
           sum(arr_del15) / sum(arr_flights) AS delays,
           sum(arr_cancelled) / sum(arr_flights) AS cancellations
    FROM ({prepared_sql(ARRIVALS_SQL, cutoff=False)}) WHERE airport IS NOT NULL GROUP BY ALL)
SELECT airport,
       b.flights AS monthly_flights_before, a.flights AS monthly_flights_after,
       b.delays AS delay_rate_before, a.delays AS delay_rate_after,
       b.cancellations AS cancel_rate_before, a.cancellations AS cancel_rate_after
FROM (FROM sides WHERE is_before) b FULL JOIN (FROM sides WHERE NOT is_before) a USING (airport)
"""


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers with over 10,000 flights by delay rate, flagging those above the median."""
    return rankings.carrier_ranking(read_arrivals(spark, data_dir))


CARRIER_RANKING_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY delay_rate DESC, carrier_name))::INT AS place,
       median(delay_rate) OVER () AS median_rate, delay_rate > median_rate AS above_median
FROM ({_delay_rate_sql("carrier_name")}) WHERE total_flights > 10000
"""


def airport_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports with over 50,000 arrivals by delay rate."""
    return rankings.airport_ranking(read_arrivals(spark, data_dir))


AIRPORT_RANKING_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY delay_rate DESC, airport_name))::INT AS place
FROM ({_delay_rate_sql("airport_name")}) WHERE total_flights > 50000
"""


def airport_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 worst and 15 best airports from ``airport_ranking``."""
    return rankings.airport_extremes(read_arrivals(spark, data_dir))


AIRPORT_EXTREMES_SQL = f"""
WITH ranked AS (SELECT airport_name, place, total_flights, delay_rate FROM ({AIRPORT_RANKING_SQL}))
(SELECT 'worst' AS side, * FROM ranked ORDER BY place LIMIT 15)
UNION ALL
(SELECT 'best', * FROM ranked ORDER BY place DESC LIMIT 15)
"""


def _top_carriers_sql(by: str, count: int) -> str:
    return f"""
    SELECT carrier_name, {by}, (row_number() OVER (ORDER BY {by} DESC, carrier_name))::INT AS place
    FROM ({_delay_rate_sql("carrier_name")}) QUALIFY place <= {count}
    """


def top_carriers_by_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 carriers with the most delayed flights."""
    return rankings.top_carriers_by_delays(read_arrivals(spark, data_dir))


TOP_CARRIERS_BY_DELAYS_SQL = _top_carriers_sql("total_delayed", 15)


def top_carriers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five carriers with the most flights."""
    return rankings.top_carriers_by_volume(read_arrivals(spark, data_dir))


TOP_CARRIERS_BY_VOLUME_SQL = _top_carriers_sql("total_flights", 5)


def top_carrier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mean delay rate for the five carriers with the most flights."""
    return rankings.top_carrier_trend(read_arrivals(spark, data_dir))


TOP_CARRIER_TREND_SQL = f"""
SELECT year, carrier_name, avg({ROW_RATE_SQL}) AS mean_delay_rate
FROM ({ARRIVALS_SQL}) SEMI JOIN ({TOP_CARRIERS_BY_VOLUME_SQL}) USING (carrier_name)
WHERE year IS NOT NULL GROUP BY year, carrier_name
"""


def cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delay cause's total minutes, share of the total and mean minutes per report."""
    return causes.cause_breakdown(read_arrivals(spark, data_dir))


_CAUSE_TOTALS = " UNION ALL ".join(f"""
    SELECT '{cause}' AS cause, coalesce(sum({minutes}), 0) AS total_minutes,
           avg({minutes}) AS mean_minutes
    FROM ({ARRIVALS_SQL})
    """ for cause, minutes in CAUSE_MINUTES.items())
CAUSE_BREAKDOWN_SQL = f"""
SELECT cause, total_minutes, total_minutes / nullif(sum(total_minutes) OVER (), 0) AS share,
       mean_minutes
FROM ({_CAUSE_TOTALS})
"""


def cause_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cause's share of delay minutes by year."""
    return causes.cause_mix_by_year(read_arrivals(spark, data_dir))


CAUSE_MIX_BY_YEAR_SQL = f"""
SELECT year, c / minutes AS carrier_share, w / minutes AS weather_share, n / minutes AS nas_share,
       s / minutes AS security_share, l / minutes AS late_aircraft_share
FROM (
    SELECT year, coalesce(sum(carrier_delay), 0) AS c, coalesce(sum(weather_delay), 0) AS w,
           coalesce(sum(nas_delay), 0) AS n, coalesce(sum(security_delay), 0) AS s,
           coalesce(sum(late_aircraft_delay), 0) AS l, nullif(c + w + n + s + l, 0) AS minutes
    FROM ({ARRIVALS_SQL}) WHERE year IS NOT NULL GROUP BY year)
"""


def delay_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly scorecards at the network, carrier, airport and route levels."""
    return causes.delay_scorecards(read_arrivals(spark, data_dir))


DELAY_SCORECARDS_SQL = f"""
SELECT * EXCLUDE (minutes),
       CASE WHEN list_max(minutes) > 0
            THEN {list(CAUSE_MINUTES)}[list_position(minutes, list_max(minutes))] END AS main_cause
FROM (
    SELECT ['route', 'carrier', 'airport', 'network'][1 + grouping(carrier, airport)] AS level,
           year, carrier, airport, sum(arr_flights) AS total_flights,
           sum(arr_del15) / sum(arr_flights) AS delay_rate,
           sum(arr_cancelled) / sum(arr_flights) AS cancel_rate,
           sum(arr_diverted) / sum(arr_flights) AS divert_rate,
           [sum(carrier_delay), sum(weather_delay), sum(nas_delay), sum(security_delay),
            sum(late_aircraft_delay)] AS minutes
    FROM ({with_flights_sql(ARRIVALS_SQL)})
    WHERE year IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
    GROUP BY year, CUBE (carrier, airport))
"""
