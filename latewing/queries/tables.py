"""Shared SQL fragments, including those that mirror how the library reads its input tables."""

from latewing.schema import MEASURES


def nan_to_null_sql(table: str) -> str:
    measures = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in MEASURES
    )
    return f"SELECT * REPLACE ({measures}) FROM {table}"


def iso_date_sql(column: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND NOT starts_with({column}, '0000')
         THEN TRY_CAST({column} AS DATE) END"""


def unpivot_sql(source: str, columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots ``columns`` into (column_name, x) rows, including nulls."""
    selects = [
        f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM source"
        for name in columns
    ]
    return f"WITH source AS ({source}) {' UNION ALL '.join(selects)}"


ARRIVALS_SQL = nan_to_null_sql("arrivals")

MONTH_START_SQL = """
    CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
         THEN make_date(year, month, 1) END"""

ROW_RATE_SQL = "arr_del15 / nullif(arr_flights, 0)"

FLIGHT_TOTALS_SQL = """
    coalesce(sum(arr_flights), 0) AS total_flights,
    coalesce(sum(arr_del15), 0) AS total_delayed,
    total_delayed / nullif(total_flights, 0) AS delay_rate"""

CALENDAR_SQL = """
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos,
    CASE WHEN month IN (6, 7, 8, 12) THEN 1 ELSE 0 END AS is_peak_season"""
