"""Build dates from strings or from year and month. Invalid dates become null instead of raising."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

YEAR_MONTH = "year_month"

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_valid_year_month() -> Column:
    """Return true if the row's ``year`` and ``month`` form a valid calendar month."""
    return F.col("year").between(1, 9999) & F.col("month").between(1, 12)


def month_start() -> Column:
    """Return the first day of the row's ``year`` and ``month``."""
    return F.when(is_valid_year_month(), F.make_date("year", "month", F.lit(1)))


def month_starts_before(cutoff: date) -> Column:
    """Express ``month_start() < cutoff`` as a predicate that lets Parquet scans skip files."""
    year = F.col("year")
    last_month = cutoff.month if cutoff.day > 1 else cutoff.month - 1
    is_before_cutoff = (year < cutoff.year) | (
        (year == cutoff.year) & (F.col("month") <= last_month)
    )
    return is_valid_year_month() & is_before_cutoff


def parse_iso_date(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DD`` only, since day and month are ambiguous in other formats."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def as_date(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column of ``df`` to a date."""
    if isinstance(df.schema[column].dataType, StringType):
        return parse_iso_date(F.col(column))
    return F.col(column).cast("date")


def detect_date_source(df: DataFrame) -> str:
    """Return the first available date source: ``date``, ``flight_date``, or year and month."""
    return next(
        (name for name in ("date", "flight_date") if name in df.columns), YEAR_MONTH
    )


def resolve_date(df: DataFrame) -> Column:
    """Return each row's date, using the same detected source for the whole table."""
    source = detect_date_source(df)
    return month_start() if source == YEAR_MONTH else as_date(df, source)
