"""Build the cleaned panel from raw reports: filtering, dates, the cutoff and row-level features."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.dates import (
    as_date,
    is_valid_year_month,
    month_start,
    month_starts_before,
)
from latewing.functions.measures import delay_rate, row_features
from latewing.schema import CUTOFF, MEASURES

log = logging.getLogger(__name__)


def has_flights() -> Column:
    return F.col("arr_flights") > 0


def clean_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have flights, fill missing measures with 0 and add ``delay_rate``."""
    valid_df = reports.filter(has_flights()).fillna(0.0, subset=list(MEASURES))
    return valid_df.withColumn("delay_rate", delay_rate())


def to_dated_reports(reports: DataFrame) -> DataFrame:
    """Clean monthly reports and add ``flight_date``, the first of the month (null if invalid)."""
    return clean_reports(reports).withColumn("flight_date", month_start())


def before_cutoff(
    df: DataFrame, cutoff: date = CUTOFF, date_col: str = "flight_date"
) -> DataFrame:
    """Keep rows with a valid date strictly before the cutoff, parsing string dates if needed."""
    return df.withColumn(date_col, as_date(df, date_col)).filter(
        F.col(date_col) < cutoff
    )


def prepare_panel(reports: DataFrame, cutoff: date | None = CUTOFF) -> DataFrame:
    """Clean monthly reports and derive row-level features; ``cutoff=None`` keeps all months."""
    date_filter = (
        is_valid_year_month() if cutoff is None else month_starts_before(cutoff)
    )
    return to_dated_reports(reports.filter(date_filter)).withColumns(row_features())


@dataclass(frozen=True)
class DateSpan:
    """A table's row count per year and its first and last date."""

    rows_per_year: dict[int, int]
    first: date | None
    last: date | None

    @property
    def n_rows(self) -> int:
        return sum(self.rows_per_year.values())

    def __str__(self) -> str:
        return f"{self.n_rows} rows from {self.first} to {self.last}, by year {self.rows_per_year}"


@dataclass(frozen=True)
class CutoffReport:
    n_invalid_dates: int
    before: DateSpan
    after: DateSpan


def audit_cutoff(
    source_df: DataFrame,
    kept: DataFrame,
    cutoff: date = CUTOFF,
    date_col: str = "flight_date",
) -> CutoffReport:
    """Log how ``kept`` differs from ``source_df``; raise if it has rows on or after the cutoff."""
    before_df, after_df = (
        df.select(F.lit(side).alias("side"), as_date(df, date_col).alias("day"))
        for side, df in (("before", source_df), ("after", kept))
    )
    yearly_stats = (
        before_df.union(after_df)
        .groupBy("side", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("n"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .collect()
    )

    def get_date_span(side: str) -> DateSpan:
        stats = sorted(
            row for row in yearly_stats if row.side == side and row.year is not None
        )
        if not stats:
            return DateSpan({}, None, None)
        return DateSpan(
            {row.year: row.n for row in stats}, stats[0].first, stats[-1].last
        )

    n_invalid = sum(
        row.n for row in yearly_stats if row.side == "before" and row.year is None
    )
    report = CutoffReport(n_invalid, get_date_span("before"), get_date_span("after"))
    log.info("Rows dropped for an invalid or missing date: %d", report.n_invalid_dates)
    log.info("Without the cutoff: %s", report.before)
    log.info("With the cutoff %s: %s", cutoff, report.after)
    if report.after.last is not None and report.after.last >= cutoff:
        raise ValueError(
            f"A kept row is dated {report.after.last}, not before {cutoff}"
        )
    return report
