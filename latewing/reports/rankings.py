"""Carrier and airport rankings, grouped by display name since readers recognize names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.ranking import rank_all, rank_top_n
from latewing.reports.subtotals import mean_rate
from latewing.reports.trends import delay_rate_by

# Below these flight counts, delay rates are too noisy to rank.
MIN_CARRIER_FLIGHTS = 10_000
MIN_AIRPORT_FLIGHTS = 50_000


def carrier_ranking(
    reports: DataFrame, min_flights: float = MIN_CARRIER_FLIGHTS
) -> DataFrame:
    """Rank carriers over ``min_flights`` by descending delay rate; flag those above the median."""
    ranked, n_carriers = _rank_by_delay_rate(reports, "carrier_name", min_flights)
    median_rows = ranked.filter(
        F.col("place").isin((n_carriers + 1) // 2, n_carriers // 2 + 1)
    )
    median = median_rows.agg(F.avg("delay_rate")).scalar()
    return ranked.withColumn("median_rate", median).withColumn(
        "above_median", F.col("delay_rate") > F.col("median_rate")
    )


def airport_ranking(
    reports: DataFrame, min_flights: float = MIN_AIRPORT_FLIGHTS
) -> DataFrame:
    """Rank airports with more than ``min_flights`` flights by descending delay rate."""
    return _rank_by_delay_rate(reports, "airport_name", min_flights)[0]


def airport_extremes(
    reports: DataFrame, count: int = 15, min_flights: float = MIN_AIRPORT_FLIGHTS
) -> DataFrame:
    """Return the ``count`` worst and best airports. The two can overlap in a short ranking."""
    ranked, n_airports = _rank_by_delay_rate(reports, "airport_name", min_flights)
    rank = F.col("place")
    labels = F.array(
        F.when(rank <= count, "worst"), F.when(rank > n_airports - count, "best")
    )
    return ranked.select(
        F.explode(F.array_compact(labels)).alias("side"),
        "airport_name",
        "place",
        "total_flights",
        "delay_rate",
    )


def top_carriers_by_delays(reports: DataFrame, count: int = 15) -> DataFrame:
    """Return the carriers with the most delayed flights."""
    return _top_carriers(reports, "total_delayed", count)


def top_carriers_by_volume(reports: DataFrame, count: int = 5) -> DataFrame:
    """Return the carriers with the most flights."""
    return _top_carriers(reports, "total_flights", count)


def top_carrier_trend(reports: DataFrame, count: int = 5) -> DataFrame:
    """Compute the yearly mean of row-level delay rates for the top carriers by volume."""
    top_carriers = top_carriers_by_volume(reports, count)
    return (
        reports.dropna(subset="year")
        .join(F.broadcast(top_carriers), "carrier_name", "left_semi")
        .groupBy("year", "carrier_name")
        .agg(F.avg(mean_rate(reports)).alias("mean_delay_rate"))
    )


def _rank_by_delay_rate(
    reports: DataFrame, group_col: str, min_flights: float
) -> tuple[DataFrame, int]:
    eligible_df = delay_rate_by(reports, group_col).filter(
        F.col("total_flights") > min_flights
    )
    return rank_all(eligible_df, "delay_rate", group_col)


def _top_carriers(reports: DataFrame, metric_col: str, count: int) -> DataFrame:
    totals = delay_rate_by(reports, "carrier_name").select("carrier_name", metric_col)
    return rank_top_n(totals, metric_col, "carrier_name", count)
