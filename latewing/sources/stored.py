"""Versioned Parquet output tables with atomic commits.

Spark's overwrite mode deletes a table or partition before its replacement is in place, so an
interrupted job loses data. Here, new rows are written to a new subfolder and become visible once a
version record listing the table's current folders is committed. Files from earlier runs are never
deleted; ``superseded_folders`` lists those that a retention job can remove.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewing.operators.precedence import DeduplicationRule
from latewing.sources.clusters import (
    CLUSTER_COLUMN,
    ROW_GROUP_BYTES,
    sort_by_cluster,
    build_cluster_filter,
)
from latewing.sources.storage import OwnFolder, RecordLog, SharedPath

_YEAR_PARTITION = "part"
_DELTAS_PER_COMPACTION = 8


class StoredTable:
    """A versioned table that is either fully overwritten on every write or append-only."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._versions = RecordLog(spark, f"{folder}/_versions")

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        if "precedence" in self._current():
            return self._resolved(F.lit(True))
        return self._read(self._current_places())

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._publish(rows, {"all": self._write(rows, partition_by).name})

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows, skipping the commit if ``batch_id`` replays the last committed micro-batch.

        A replayed batch is still computed, because that is what updates the stream's state.
        """
        output_dir = self._write(rows, partition_by)
        last_version = self._versions.latest() or {}
        if batch_id is not None and last_version.get("batch") == batch_id:
            output_dir.remove()
        else:
            self._publish(rows, {"all": output_dir.name}, batch=batch_id)

    def superseded_folders(self) -> list[str]:
        """List the folders with no current rows. Call only while no job is writing the table."""
        in_use = {path.partition("/")[0] for path in self._current_places()} | {
            "_versions"
        }
        names = SharedPath(self._spark, self._folder).names()
        return [f"{self._folder}/{name}" for name in names if name not in in_use]

    def _current(self) -> dict:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"{self._folder} holds no table")
        return version

    def _current_places(self) -> list[str]:
        current = self._current()
        versions = self._versions.all() if "batch" in current else [current]
        return [path for version in versions for path in version["places"].values()]

    def _read(self, paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._current()["schema"])
        # This option allows several separately partitioned folders to be read as one table.
        reader = self._spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(f"{self._folder}/{path}" for path in paths)).to(schema)

    def _resolved(self, predicate: Column) -> DataFrame:
        current = self._current()
        *deltas, largest = sorted(row_counts := current["sizes"], key=row_counts.get)
        base_df = self._read([largest]).filter(predicate).drop(CLUSTER_COLUMN)
        if not deltas:
            return base_df
        delta_df = self._read(deltas).filter(predicate).drop(CLUSTER_COLUMN)
        precedence = DeduplicationRule(**current["precedence"])
        return precedence.overlay(
            base_df, row_counts[largest], delta_df, sum(map(row_counts.get, deltas))
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> OwnFolder:
        output_dir = OwnFolder(self._spark, self._folder, "rows")
        options = (
            {"parquet.block.size": ROW_GROUP_BYTES}
            if CLUSTER_COLUMN in rows.columns
            else {}
        )
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            output_dir.path
        )
        return output_dir

    def _publish(
        self, rows: DataFrame, paths: dict[str, str], **metadata: object
    ) -> None:
        schema = rows.schema.toNullable().jsonValue()
        self._versions.append({"schema": schema, "places": paths, **metadata})


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the update size.

    Each upsert is stored as a delta, and readers deduplicate by ``precedence``. Once several deltas
    together have at least as many rows as the preceding folder, they are compacted with it, so a
    row is rewritten only a logarithmic number of times. ``cluster`` must be derived from the key;
    see ``sources.clusters``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        precedence: DeduplicationRule,
        cluster: Column,
    ):
        super().__init__(spark, folder)
        self._precedence = precedence
        self._cluster = cluster
        self._written_here: dict[str, OwnFolder] = {}

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert rows idempotently and return the deduplicated input."""
        row_counts = self._current()["sizes"] if self.exists() else {}
        delta_counts = self._add(rows, row_counts)
        names, counts = zip(*(row_counts | delta_counts).items())
        for start in range(len(names) - _DELTAS_PER_COMPACTION):
            if counts[start] <= sum(counts[start + 1 :]):
                # Folders superseded by this compaction stay until the next one, for active readers.
                for name in self._written_here.keys() - set(names):
                    self._written_here.pop(name).remove()
                self._add(
                    self._read(names[start:]).drop(CLUSTER_COLUMN),
                    dict(zip(names[:start], counts)),
                )
                break
        return self._read(delta_counts).drop(CLUSTER_COLUMN)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows in the same clusters as ``rows``. May also return other rows."""
        stored_row_count = sum(self._current()["sizes"].values())
        return self._resolved(
            build_cluster_filter(rows, self._cluster, stored_row_count)
        )

    def _add(self, rows: DataFrame, retained_counts: dict[str, int]) -> dict[str, int]:
        """Commit rows on top of the retained folders and return ``{new folder: row count}``."""
        rows = sort_by_cluster(self._precedence.resolve(rows), self._cluster)
        output_dir = self._write(rows, ())
        row_count = (
            self._spark.read.schema(rows.schema).parquet(output_dir.path).count()
        )
        if retained_counts and not row_count:
            output_dir.remove()
            return {}
        row_counts = retained_counts | {output_dir.name: row_count}
        self._publish(
            rows,
            dict(zip(row_counts, row_counts)),
            sizes=row_counts,
            precedence=asdict(self._precedence),
        )
        self._written_here[output_dir.name] = output_dir
        return {output_dir.name: row_count}


class YearPartitionedTable(StoredTable):
    """A table partitioned by a non-null ``year``, with support for partition overwrites.

    ``recipe`` identifies the settings that the rows depend on. A table written with a different
    value is treated as nonexistent.
    """

    def __init__(self, spark: SparkSession, folder: str, recipe: str = ""):
        super().__init__(spark, folder)
        self._recipe = recipe
        self._written_here: dict[str, OwnFolder] = {}

    def exists(self) -> bool:
        return super().exists() and self._current().get("recipe") == self._recipe

    def read_years(self, years: Collection[int]) -> DataFrame:
        paths = self._current()["places"]
        return self._read(path for year, path in paths.items() if int(year) in years)

    def replace_years(
        self, rows: DataFrame, years: Collection[int] | None = None
    ) -> None:
        """Overwrite the given years (default: all). ``rows`` may be derived from this table."""
        previous_paths = self._current()["places"] if self.exists() else {}
        new_paths = self._write_years(rows)
        retained_paths = {}
        if years is not None:
            if unexpected_years := sorted(set(map(int, new_paths)) - set(years)):
                raise ValueError(
                    f"Rows of {unexpected_years} lie outside the years being replaced"
                )
            retained_paths = {
                year: path
                for year, path in previous_paths.items()
                if int(year) not in years
            }
        self._publish(rows, retained_paths | new_paths, recipe=self._recipe)
        self._remove_own_folders(
            except_for={*previous_paths.values(), *new_paths.values()}
        )

    def _write_years(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return the relative partition path of each year."""
        output_dir = self._write(
            rows.withColumn(_YEAR_PARTITION, F.col("year")), [_YEAR_PARTITION]
        )
        paths = {
            name.partition("=")[2]: f"{output_dir.name}/{name}"
            for name in SharedPath(self._spark, output_dir.path).names()
            if name.startswith(f"{_YEAR_PARTITION}=")
        }
        self._written_here |= dict.fromkeys(paths.values(), output_dir)
        return paths

    def _remove_own_folders(self, except_for: set[str]) -> None:
        """Delete this run's stale partitions; the previous version is kept for active readers."""
        for path in set(self._written_here) - except_for:
            self._written_here.pop(path).remove(path.partition("/")[2])


def read_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of any stored table."""
    return StoredTable(spark, folder).read()


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite a table and return a DataFrame that reads the new version."""
    table = StoredTable(rows.sparkSession, folder)
    table.replace(rows, partition_by)
    return table.read()
