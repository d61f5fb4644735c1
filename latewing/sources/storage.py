"""Shared storage for scratch tables, checkpoints and small JSON records.

All I/O uses the Hadoop FileSystem API, so paths may point to HDFS or an object store.
"""

import json
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_scoped_folders: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class SharedPath:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files, self._path = _get_hadoop_fs_and_path(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, so that non-Spark readers resolve the same location."""
        uri = self._files.makeQualified(self._path).toUri().toASCIIString()
        return re.sub("^s3[an]:", "s3:", uri)

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._files.makeQualified(self._path).depth()

    def holds(self, pattern: str) -> bool:
        """Return whether this folder exists and contains an entry matching the glob pattern."""
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            self.exists() and len(self._files.listStatus(self._path, glob_filter)) > 0
        )

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def file_names(self) -> DataFrame:
        """Return the ``file_name`` of each file in this folder, including hidden and empty files.

        The listing is written to a scratch file directly from the JVM and never loaded into Python.
        """
        jvm = self._spark._jvm
        listing_path = f"{create_scratch_folder(self._spark)}/listing"
        stat_to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        # The second listStatus call keeps files and replaces each subfolder with its children.
        paths = stat_to_paths(
            self._files.listStatus(stat_to_paths(self._files.listStatus(self._path)))
        )
        lines = self._spark.sparkContext._gateway.new_array(jvm.Object, len(paths))
        jvm.System.arraycopy(paths, 0, lines, 0, len(paths))
        fs, hadoop_path = _get_hadoop_fs_and_path(self._spark, listing_path)
        with closing(fs.create(hadoop_path)) as stream:
            write_lines = getattr(jvm, "org.apache.commons.io.IOUtils").writeLines
            write_lines(jvm.java.util.Arrays.asList(lines), "\0", stream, "UTF-8")
        folder = self._files.makeQualified(self._path).toString().rstrip("/")
        name = F.substr("value", F.lit(len(folder) + 2)).alias("file_name")
        names_df = self._spark.read.text(listing_path, lineSep="\0").select(name)
        return names_df.filter(~F.col("file_name").contains("/"))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was created by another writer")


class OwnFolder:
    """A uniquely named folder that contains only this run's files and is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or only the entry ``child`` if given."""
        fs, path = _get_hadoop_fs_and_path(self._spark, f"{self.path}/{child}")
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def create_until_exit(self) -> None:
        fs, path = _get_hadoop_fs_and_path(self._spark, self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="latewing-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def discard_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Unpersist an RDD that this run created and no longer needs, and delete its checkpoint."""
    rdd.unpersist()
    fs, path = _get_hadoop_fs_and_path(spark, rdd.getCheckpointFile())
    fs.delete(path, True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared checkpoint folder and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    return _allocate_scratch_folder(spark).path


def _allocate_scratch_folder(spark: SparkSession) -> OwnFolder:
    folder = OwnFolder(spark, get_checkpoint_folder(spark), "latewing")
    folder.create_until_exit()
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table, to truncate lineage and survive executor loss."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession))


class IterationState:
    """Materialized state of an iterative job. Each iteration's table replaces the previous one."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _allocate_scratch_folder(
            df.sparkSession
        )
        materialized_df = _write_and_read_back(df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RecordLog:
    """An append-only log of JSON records, stored as files numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict[str, Any] | None:
        count = self._count()
        return self._read(count) if count else None

    def all(self) -> list[dict[str, Any]]:
        return [self._read(record_id) for record_id in range(1, self._count() + 1)]

    def append(self, record: dict[str, Any]) -> None:
        self._file(self._count() + 1).create_text(json.dumps(record))

    def _count(self) -> int:
        """Count records by exponential search; listing would slow down on long-running streams."""

        def is_missing(record_id: int) -> bool:
            return not self._file(record_id).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _read(self, record_id: int) -> dict[str, Any]:
        return json.loads(self._file(record_id).read_text())

    def _file(self, record_id: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{record_id:08d}.json")
