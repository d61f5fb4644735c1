"""Breakdowns of delay minutes by cause.

Shares use the sum of the five causes as the denominator, since it can differ from the total delay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.measures import total
from latewing.operators.cleaning import clean_reports
from latewing.schema import CAUSE_MINUTES, FLIGHT_COUNTS


def cause_breakdown(reports: DataFrame) -> DataFrame:
    """Compute total minutes, share of minutes and mean minutes per report for each cause."""
    cause_structs = [
        F.struct(
            F.lit(cause).alias("cause"),
            total(minutes_col).alias("total_minutes"),
            _cause_share(minutes_col).alias("share"),
            F.avg(minutes_col).alias("mean_minutes"),
        )
        for cause, minutes_col in CAUSE_MINUTES.items()
    ]
    return reports.agg(F.array(*cause_structs).alias("causes")).select(
        F.inline("causes")
    )


def cause_mix_by_year(reports: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per year."""
    share_exprs = [
        _cause_share(name).alias(name.replace("_delay", "_share"))
        for name in CAUSE_MINUTES.values()
    ]
    return reports.dropna(subset="year").groupBy("year").agg(*share_exprs)


def delay_scorecards(reports: DataFrame) -> DataFrame:
    """Compute yearly volume, rates and main cause at network, carrier, airport and route level."""
    sum_exprs = [
        F.sum(name).alias(name) for name in (*FLIGHT_COUNTS, *CAUSE_MINUTES.values())
    ]
    keys = ["year", "carrier", "airport"]
    # Pre-aggregate by route so the grouping sets do not replicate every input row.
    route_totals = (
        clean_reports(reports).dropna(subset=keys).groupBy(*keys).agg(*sum_exprs)
    )
    grouping_sets = [["year"], ["year", "carrier"], ["year", "airport"], keys]
    carrier_rolled_up = F.isnull("carrier")
    airport_rolled_up = F.isnull("airport")
    level = (
        F.when(carrier_rolled_up & airport_rolled_up, "network")
        .when(airport_rolled_up, "carrier")
        .when(carrier_rolled_up, "airport")
        .otherwise("route")
    )
    return (
        route_totals.groupingSets(grouping_sets, *keys)
        .agg(*sum_exprs)
        .select(
            level.alias("level"),
            *keys,
            F.col("arr_flights").alias("total_flights"),
            F.try_divide("arr_del15", "arr_flights").alias("delay_rate"),
            F.try_divide("arr_cancelled", "arr_flights").alias("cancel_rate"),
            F.try_divide("arr_diverted", "arr_flights").alias("divert_rate"),
            _main_cause().alias("main_cause"),
        )
    )


def _cause_share(minutes_col: str) -> Column:
    return F.try_divide(total(minutes_col), sum(map(total, CAUSE_MINUTES.values())))


def _main_cause() -> Column:
    """Return the cause with the most delay minutes, or null if none is positive.

    Ties are broken by the order of ``CAUSE_MINUTES``.
    """
    max_minutes = F.greatest(*CAUSE_MINUTES.values())
    candidates = [
        F.when(F.col(name) == max_minutes, cause)
        for cause, name in CAUSE_MINUTES.items()
    ]
    return F.when(max_minutes > 0, F.coalesce(*candidates))
