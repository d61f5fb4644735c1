"""Rates, shares and totals of the report measures. Division by zero returns null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewing.schema import CAUSE_COUNTS, PEAK_MONTHS, SHARE_FEATURES


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def flight_aggregates() -> list[Column]:
    """Return the aggregates ``total_flights``, ``total_delayed`` and their ratio ``delay_rate``."""
    flights = total("arr_flights")
    delayed = total("arr_del15")
    return [
        flights.alias("total_flights"),
        delayed.alias("total_delayed"),
        F.try_divide(delayed, flights).alias("delay_rate"),
    ]


def delay_rate() -> Column:
    """Return the fraction of a row's flights that arrived at least 15 minutes late."""
    return F.try_divide("arr_del15", "arr_flights")


def calendar_features(month: Column) -> dict[str, Column]:
    """Return a cyclical month encoding (December is adjacent to January) and a peak-season flag."""
    angle = month * math.tau / 12
    return {
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
        "is_peak_season": F.when(month.isin(*PEAK_MONTHS), 1).otherwise(0),
    }


def row_features() -> dict[str, Column]:
    """Return row-level features: disruption rates, delay cause shares and calendar features."""
    return {
        "cancel_rate": F.try_divide("arr_cancelled", "arr_flights"),
        "divert_rate": F.try_divide("arr_diverted", "arr_flights"),
        **{
            share_col: F.try_divide(share_col.replace("_share", "_delay"), "arr_delay")
            for share_col in SHARE_FEATURES
        },
        **calendar_features(F.col("month")),
    }


def traffic_interactions() -> dict[str, Column]:
    """Return interaction terms of flight volume with weather delay share and peak season."""
    flights = F.col("arr_flights")
    return {
        "traffic_weather_interaction": flights * F.col("weather_share"),
        "traffic_peak_interaction": flights * F.col("is_peak_season"),
    }


def has_more_delays_than_flights() -> Column:
    """Return true if a row reports more delayed flights than total flights."""
    return F.col("arr_del15") > F.col("arr_flights")


def cause_count_discrepancy() -> Column:
    """Return the absolute difference between the five cause counts' sum and ``arr_del15``."""
    cause_total = sum(F.coalesce(cause, F.lit(0.0)) for cause in CAUSE_COUNTS)
    return F.abs(cause_total - F.col("arr_del15"))


def clip_rate(value: Column) -> Column:
    """Clip a predicted rate to [0, 1], preserving nulls."""
    return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
