"""Cleaning, dates and history features, for the monthly history and the two daily tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.functions.dates import detect_date_source, resolve_date
from latewing.functions.measures import row_features
from latewing.operators import history
from latewing.operators.cleaning import (
    audit_cutoff,
    before_cutoff,
    prepare_panel,
    clean_reports,
)
from latewing.plans.features import prepare_audited_panel, write_feature_table
from latewing.queries.tables import (
    ARRIVALS_SQL,
    CALENDAR_SQL,
    MONTH_START_SQL,
    iso_date_sql,
    nan_to_null_sql,
)
from latewing.schema import LAG_FEATURES, MEASURES, ROLLING_FEATURES
from latewing.sources.storage import create_scratch_folder
from latewing.sources.tables import read_arrivals, read_table

_MONTHLY_ROW = ("row_id", "flight_date", "airport", "carrier")
_DAILY_ROW = ("row_id", "resolved_date")

LAGS_SQL = """
    lag(delay_rate, 1) OVER series AS lag1_delay,
    lag(delay_rate, 2) OVER series AS lag2_delay,
    lag(delay_rate, 3) OVER series AS lag3_delay"""

_ROLLING_SQL = ", ".join(
    f"CASE WHEN count({value}) OVER recent = 3 THEN avg({value}) OVER recent END AS {name}"
    for name, value in zip(ROLLING_FEATURES, history.ROLLING_INPUTS)
)
_LAST_THREE = "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING"


def _series_partition_sql(*codes: str) -> str:
    """Partition by the codes, with every row that lacks one in a partition of its own."""
    lacks_code = " OR ".join(f"{code} IS NULL" for code in codes)
    return f"PARTITION BY {', '.join(codes)}, CASE WHEN {lacks_code} THEN row_id END"


_ROUTE_WINDOW = f"series AS ({_series_partition_sql('airport', 'carrier')} ORDER BY flight_date, row_id)"
_AIRPORT_WINDOW = f"""
    recent AS ({_series_partition_sql("airport")}
               ORDER BY flight_date, carrier NULLS LAST, row_id {_LAST_THREE})"""
_DAILY_ORDER = "ORDER BY resolved_date NULLS LAST, row_id"


def with_flights_sql(source: str) -> str:
    filled = ", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)
    return f"SELECT * REPLACE ({filled}) FROM ({source}) WHERE arr_flights > 0"


def prepared_sql(source: str, cutoff: bool = True) -> str:
    return f"""
    SELECT *, arr_del15 / arr_flights AS delay_rate, {MONTH_START_SQL} AS flight_date,
           arr_cancelled / arr_flights AS cancel_rate, arr_diverted / arr_flights AS divert_rate,
           carrier_delay / nullif(arr_delay, 0) AS carrier_share,
           weather_delay / nullif(arr_delay, 0) AS weather_share,
           nas_delay / nullif(arr_delay, 0) AS nas_share,
           late_aircraft_delay / nullif(arr_delay, 0) AS late_aircraft_share,
           {CALENDAR_SQL}
    FROM ({with_flights_sql(source)})
    WHERE flight_date {"< DATE '2020-03-01'" if cutoff else "IS NOT NULL"}
    """


def feature_table_sql(panel: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT *, {LAGS_SQL}, {_ROLLING_SQL},
               arr_flights * weather_share AS traffic_weather_interaction,
               arr_flights * is_peak_season AS traffic_peak_interaction
        FROM ({panel}) WINDOW {_ROUTE_WINDOW}, {_AIRPORT_WINDOW})
    WHERE COLUMNS(*) IS NOT NULL
    """


def prepared_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history before March 2020, with the delay rate and the row features."""
    return prepare_audited_panel(read_arrivals(spark, data_dir))


PREPARED_PANEL_SQL = prepared_sql(ARRIVALS_SQL)


def temporal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table: the panel's complete rows with their history features."""
    return write_feature_table(
        _load_panel(spark, data_dir), create_scratch_folder(spark)
    )


TEMPORAL_PANEL_SQL = feature_table_sql(PREPARED_PANEL_SQL)


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's place in the order that the history features use."""
    return history.add_chronological_rank(
        _load_panel(spark, data_dir).select(*_MONTHLY_ROW)
    )


CHRONOLOGICAL_ORDER_SQL = f"""
SELECT row_id, flight_date, airport, carrier,
       row_number() OVER (
           ORDER BY flight_date, airport NULLS LAST, carrier NULLS LAST, row_id) AS place
FROM ({PREPARED_PANEL_SQL})
"""


def route_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's three previous delay rates on its route, as far as they exist."""
    lagged = history.add_lags(_load_panel(spark, data_dir))
    return lagged.select(*_MONTHLY_ROW, "delay_rate", *LAG_FEATURES)


ROUTE_LAG_FEATURES_SQL = f"""
SELECT row_id, flight_date, airport, carrier, delay_rate, {LAGS_SQL}
FROM ({PREPARED_PANEL_SQL}) WINDOW {_ROUTE_WINDOW}
"""


def airport_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's recent congestion at its airport, as far as it is known."""
    averaged = history.add_rolling_means(_load_panel(spark, data_dir))
    return averaged.select(*_MONTHLY_ROW, *ROLLING_FEATURES)


AIRPORT_ROLLING_FEATURES_SQL = f"""
SELECT row_id, flight_date, airport, carrier, {_ROLLING_SQL}
FROM ({PREPARED_PANEL_SQL}) WINDOW {_AIRPORT_WINDOW}
"""


def _daily_panel_sql(table: str, date_column: str) -> str:
    return f"""
    SELECT *, {iso_date_sql(date_column)} AS resolved_date,
           arr_del15 / arr_flights AS delay_rate, arr_cancelled / arr_flights AS cancel_rate,
           late_aircraft_delay / nullif(arr_delay, 0) AS late_aircraft_share
    FROM ({with_flights_sql(nan_to_null_sql(table))})
    """


def airport_only_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and rolling means of the daily airport figures, where both run per airport."""
    days = history.add_history(_load_daily_panel(spark, data_dir, "airport_days"))
    return days.select(
        *_DAILY_ROW, "airport", "delay_rate", *LAG_FEATURES, *ROLLING_FEATURES
    )


AIRPORT_ONLY_HISTORY_SQL = f"""
SELECT row_id, resolved_date, airport, delay_rate, {LAGS_SQL}, {_ROLLING_SQL}
FROM ({_daily_panel_sql("airport_days", "date")})
WINDOW series AS ({_series_partition_sql("airport")} {_DAILY_ORDER}),
       recent AS ({_series_partition_sql("airport")} {_DAILY_ORDER} {_LAST_THREE})
"""


def global_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags of the daily carrier figures; without an airport column they are one series."""
    days = history.add_lags(_load_daily_panel(spark, data_dir, "carrier_days"))
    return days.select(*_DAILY_ROW, "delay_rate", *LAG_FEATURES)


GLOBAL_LAG_FEATURES_SQL = f"""
SELECT row_id, resolved_date, delay_rate, {LAGS_SQL}
FROM ({_daily_panel_sql("carrier_days", "flight_date")}) WINDOW series AS ({_DAILY_ORDER})
"""


def global_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means over that same single series."""
    days = history.add_rolling_means(_load_daily_panel(spark, data_dir, "carrier_days"))
    return days.select(*_DAILY_ROW, *ROLLING_FEATURES)


GLOBAL_ROLLING_FEATURES_SQL = f"""
SELECT row_id, resolved_date, {_ROLLING_SQL}
FROM ({_daily_panel_sql("carrier_days", "flight_date")})
WINDOW recent AS ({_DAILY_ORDER} {_LAST_THREE})
"""


def text_date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily carrier figures before March 2020; unreadable dates are counted and dropped."""
    days = read_table(spark, data_dir, "carrier_days")
    kept = before_cutoff(days)
    audit_cutoff(days, kept)
    return kept


TEXT_DATE_CUTOFF_SQL = f"""
SELECT * FROM (
    SELECT * REPLACE ({iso_date_sql("flight_date")} AS flight_date)
    FROM ({nan_to_null_sql("carrier_days")}))
WHERE flight_date < DATE '2020-03-01'
"""


def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of every row of three tables, each of which keeps its dates differently."""

    def dates(name: str) -> DataFrame:
        rows = read_table(spark, data_dir, name)
        return rows.select(
            F.lit(name).alias("source_table"),
            "row_id",
            F.lit(detect_date_source(rows)).alias("date_source"),
            resolve_date(rows).alias("resolved_date"),
        )

    return reduce(
        DataFrame.union, map(dates, ("airport_days", "carrier_days", "arrivals"))
    )


RESOLVE_DATES_SQL = f"""
SELECT 'airport_days' AS source_table, row_id, 'date' AS date_source,
       {iso_date_sql("date")} AS resolved_date
FROM airport_days
UNION ALL
SELECT 'carrier_days', row_id, 'flight_date', {iso_date_sql("flight_date")} FROM carrier_days
UNION ALL
SELECT 'arrivals', row_id, 'year_month', {MONTH_START_SQL} FROM arrivals
"""


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_panel(read_arrivals(spark, data_dir))


def _load_daily_panel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    days = clean_reports(read_table(spark, data_dir, name))
    return days.withColumns({"resolved_date": resolve_date(days), **row_features()})
