"""Distributions and correlations of the raw measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.measures import delay_rate, row_features
from latewing.operators.quantiles import (
    CountedColumns,
    Values,
    exact_median,
    compute_value_counts,
)
from latewing.operators.statistics import (
    compute_correlations,
    compute_histograms,
    deterministic_sample,
)
from latewing.schema import CAUSE_COUNTS, CAUSE_MINUTES, FLIGHT_COUNTS, SEED

_MINUTE_COLUMNS = ("arr_delay", *CAUSE_MINUTES.values())

# Security delays are too rare to produce a useful histogram.
HISTOGRAM_MEASURES = (
    *FLIGHT_COUNTS,
    *(name for name in _MINUTE_COLUMNS if name != "security_delay"),
)
CORRELATED_MEASURES = (*FLIGHT_COUNTS, *CAUSE_COUNTS, *_MINUTE_COLUMNS)


def with_derived_values(reports: Values) -> Values:
    """Add the derived columns used by the summary reports.

    Precomputed value counts are returned unchanged and must already include these columns.
    """
    if isinstance(reports, CountedColumns):
        return reports
    derived_columns = {"delay_rate": delay_rate(), "log_delayed": F.log1p("arr_del15")}
    return reports.withColumns(derived_columns | row_features())


def delayed_histogram(reports: Values, bins: int = 60) -> DataFrame:
    """Compute a histogram of delayed flight counts."""
    return compute_histograms(reports, ["arr_del15"], bins).drop("column_name")


def delayed_log_histogram(reports: Values, bins: int = 60) -> DataFrame:
    """Compute a histogram of log(1 + delayed flights), which spreads out the many small routes."""
    return compute_histograms(with_derived_values(reports), ["log_delayed"], bins).drop(
        "column_name"
    )


def measure_histograms(reports: Values, bins: int = 50) -> DataFrame:
    """Compute histograms of flight counts and delay minutes, each binned over its own range."""
    return compute_histograms(reports, HISTOGRAM_MEASURES, bins)


def delay_rate_distribution(reports: Values, bins: int = 60) -> DataFrame:
    """Compute a histogram of row-level delay rates, along with their exact median."""
    rates = with_derived_values(reports)
    median = exact_median(compute_value_counts(rates, ["delay_rate"]))
    histogram = compute_histograms(rates, ["delay_rate"], bins).drop("column_name")
    return histogram.withColumn("median_rate", F.lit(median).cast("double"))


def correlation_matrix(reports: DataFrame) -> DataFrame:
    """Return the lower triangle of the measures' correlation matrix, one row per cell."""
    return compute_correlations(reports, CORRELATED_MEASURES)


def scatter_sample(reports: DataFrame, size: int = 3000, seed: int = SEED) -> DataFrame:
    """Return a deterministic sample for a scatter plot of delayed versus arriving flights."""
    points = reports.select("row_id", "year", "arr_flights", "arr_del15")
    non_null_points = points.dropna(subset=["arr_flights", "arr_del15"])
    return deterministic_sample(non_null_points, "row_id", size, seed)
