"""Ingest a folder of CSV exports into a typed table and build the cleaned panel from it."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.plans.features import prepare_audited_panel
from latewing.schema import CUTOFF, REPORT_COLUMNS
from latewing.sources import csv_folder
from latewing.sources.csv_folder import ACCEPTED, HEADER, LINE_ORDER, REJECTED
from latewing.sources.stored import read_stored_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedLines:
    """Ingested CSV lines, partitioned by ``status`` into the typed table and the quarantine."""

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, output: str) -> "LoadedLines":
        """Read the lines that a batch or streaming load wrote to its output folder."""
        return cls(read_stored_table(spark, f"{output}/lines"))

    @property
    def reports(self) -> DataFrame:
        return self.lines.filter(F.col("status") == ACCEPTED).select(
            *LINE_ORDER, *REPORT_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.filter(F.col("status") == REJECTED).select(
            "file_name", "reason", "line"
        )

    def audit(self, files_df: DataFrame) -> DataFrame:
        """Return column, loaded and rejected counts per file; non-CSV files get null counts."""
        status = F.col("status")
        is_csv = F.col("file_name").endswith(csv_folder.CSV_SUFFIX)
        counts = self.lines.groupBy("file_name").agg(
            F.max(F.when(status == HEADER, F.col("n_fields"))).alias("n_columns"),
            F.count_if(status == ACCEPTED).alias("n_loaded"),
            F.count_if(status == REJECTED).alias("n_rejected"),
        )
        return files_df.join(counts, "file_name", "left").select(
            "file_name",
            is_csv.alias("is_csv"),
            *(
                F.when(is_csv, F.zeroifnull(name)).alias(name)
                for name in counts.columns[1:]
            ),
        )


def parse_and_write_lines(lines: DataFrame, path: str) -> LoadedLines:
    """Parse lines and write both accepted and rejected records in a single pass."""
    with csv_folder.parsed_lines(lines) as parsed_df:
        written_df = write_table(parsed_df, path, partition_by=["status"])
    counts = dict(written_df.groupBy("status").count().collect())
    log.info(
        "Loaded %d rows of %d columns", counts.get(ACCEPTED, 0), len(REPORT_COLUMNS)
    )
    log.info("Set %d broken lines aside", counts.get(REJECTED, 0))
    return LoadedLines(written_df)


def ingest_csv_folder(spark: SparkSession, folder: str, output: str) -> LoadedLines:
    """Load all ``*.csv`` files in a folder into ``<output>/lines``, overwriting that table."""
    csv_folder.require_csv_files(spark, folder)
    return parse_and_write_lines(
        csv_folder.read_lines(spark, folder), f"{output}/lines"
    )


def audit_csv_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder, which may contain no CSV files, and return an audit row for every file."""
    loaded = parse_and_write_lines(
        csv_folder.read_lines(spark, folder), f"{output}/lines"
    )
    return loaded.audit(csv_folder.list_files(spark, folder))


def prepare_csv_folder(
    spark: SparkSession, folder: str, output: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Ingest a folder, clean its reports and write them to ``<output>/panel``."""
    reports = ingest_csv_folder(spark, folder, output).reports
    return write_table(prepare_audited_panel(reports, cutoff), f"{output}/panel")
