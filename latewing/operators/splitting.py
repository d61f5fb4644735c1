"""Chronological train/test split by calendar year: test years follow all training years."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TRAIN, TEST, UNUSED = "train", "test", "unused"
N_TEST_YEARS = 2


def compute_year_coverage(panel: DataFrame) -> DataFrame:
    """Count the distinct months and the rows in each year."""
    return panel.groupBy("year").agg(
        F.count_distinct("month").cast("int").alias("n_months"),
        F.count("*").alias("n_rows"),
    )


def is_full_year() -> Column:
    """Return a predicate for the ``compute_year_coverage`` rows that have all twelve months."""
    return F.col("n_months") == 12


def full_years(coverage: DataFrame) -> dict[int, int]:
    """Return the row count of each full year from ``compute_year_coverage``, sorted by year."""
    return dict(
        sorted(coverage.filter(is_full_year()).select("year", "n_rows").collect())
    )


@dataclass(frozen=True)
class YearSplit:
    train_years: tuple[int, ...]
    test_years: tuple[int, ...]
    n_train: int
    n_test: int

    def label(self) -> Column:
        """Return a column that labels each row ``train``, ``test`` or ``unused`` by its year."""
        year = F.col("year")
        return (
            F.when(year.isin(*self.train_years), TRAIN)
            .when(year.isin(*self.test_years), TEST)
            .otherwise(UNUSED)
        )


def choose_split(coverage: DataFrame, n_test_years: int = N_TEST_YEARS) -> YearSplit:
    """Test on the last full years and train on the earlier ones; partial years are excluded."""
    counts = full_years(coverage)
    years = tuple(counts)
    if len(years) <= n_test_years:
        raise ValueError(
            f"The split takes {n_test_years + 1} full years, but the data has only {list(years)}"
        )
    train = years[:-n_test_years]
    test = years[-n_test_years:]
    split = YearSplit(
        train, test, sum(map(counts.get, train)), sum(map(counts.get, test))
    )
    log.info("Training on %d rows of %s", split.n_train, list(train))
    log.info("Testing on %d rows of %s", split.n_test, list(test))
    return split
