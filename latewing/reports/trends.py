"""Traffic and delays over time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.measures import flight_aggregates
from latewing.operators.cleaning import prepare_panel
from latewing.reports.subtotals import mean_rate
from latewing.schema import CUTOFF

MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def delay_rate_by(reports: DataFrame, group_col: str) -> DataFrame:
    """Compute total flights, delayed flights and the flight-weighted delay rate per group."""
    return reports.dropna(subset=group_col).groupBy(group_col).agg(*flight_aggregates())


def yearly_delay_rate(reports: DataFrame) -> DataFrame:
    """Compute the network-wide delay rate per year."""
    return delay_rate_by(reports, "year")


def monthly_delay_rate(reports: DataFrame) -> DataFrame:
    """Compute the network-wide delay rate per calendar month, pooling years to show seasonality."""
    return delay_rate_by(reports, "month")


def year_month_heatmap(reports: DataFrame) -> DataFrame:
    """Pivot the unweighted mean of row-level delay rates into a year-by-month grid."""
    month_exprs = [
        F.avg(F.when(F.col("month") == month, F.col("rate"))).alias(
            f"rate_{month_name}"
        )
        for month, month_name in enumerate(MONTH_NAMES, start=1)
    ]
    valid_df = reports.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
    return (
        valid_df.withColumn("rate", mean_rate(reports))
        .groupBy("year")
        .agg(*month_exprs)
    )


def cutoff_shift(reports: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Compare each airport's monthly traffic, delay and cancel rates before and after cutoff."""
    sum_cols = ("arr_flights", "arr_del15", "arr_cancelled")
    monthly_totals = (
        prepare_panel(reports, cutoff=None)
        .dropna(subset="airport")
        .groupBy("airport", "flight_date")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols), F.lit(1).alias("n_months")
        )
    )
    ratios = {
        "monthly_flights": ("arr_flights", "n_months"),
        "delay_rate": ("arr_del15", "arr_flights"),
        "cancel_rate": ("arr_cancelled", "arr_flights"),
    }
    periods = {
        "before": F.col("flight_date") < cutoff,
        "after": F.col("flight_date") >= cutoff,
    }
    return monthly_totals.groupBy("airport").agg(
        *(
            F.try_divide(
                *(F.sum(F.when(in_period, F.col(name))) for name in operands)
            ).alias(f"{metric}_{period}")
            for metric, operands in ratios.items()
            for period, in_period in periods.items()
        )
    )
