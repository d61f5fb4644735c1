"""Pre-aggregated subtotals that can replace the history in reports at the same or coarser grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.measures import delay_rate
from latewing.schema import CAUSE_MINUTES
from latewing.sources.storage import materialize

_SUM_COLUMNS = ("arr_flights", "arr_del15", *CAUSE_MINUTES.values())
_N_REPORTS = "_n_reports"
_MEAN_RATE = "_mean_rate"

type Grouping = tuple[str, ...]


def compute_subtotals(
    reports: DataFrame, groupings: Sequence[Grouping]
) -> dict[Grouping, DataFrame]:
    """Compute one DataFrame per grouping in a single scan. Sums keep their source column names."""
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    subtotals_df = materialize(
        reports.groupingSets(groupings, *keys).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.count("*").alias(_N_REPORTS),
            F.avg(delay_rate()).alias(_MEAN_RATE),
            F.array(*(F.grouping(key) == 0 for key in keys)).alias("grouped_by"),
        )
    )
    return {
        grouping: subtotals_df.filter(
            F.col("grouped_by") == F.lit([key in grouping for key in keys])
        )
        for grouping in groupings
    }


def report_count(df: DataFrame) -> Column:
    """Return an aggregate that counts the underlying reports in raw or pre-aggregated data."""
    return F.zeroifnull(F.sum(_N_REPORTS)) if _N_REPORTS in df.columns else F.count("*")


def mean_rate(df: DataFrame) -> Column:
    """Return the precomputed mean delay rate for subtotals, or the row-level rate for raw data."""
    return F.col(_MEAN_RATE) if _MEAN_RATE in df.columns else delay_rate()
