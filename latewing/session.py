"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance; results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative training reuse more plans than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state retains every report ID and would outgrow the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_package_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("latewing")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{__package__}-tasks.zip"
    )
    with _ship_package_lock:
        if not archive_path.exists():
            package_root = resources.files(__package__)
            archive_path.parent.mkdir(exist_ok=True)
            with ZipFile(archive_path, "w") as zip_file:
                for module_path, source in _iter_module_sources(
                    package_root, __package__
                ):
                    zip_file.writestr(module_path, source)
            sc.addPyFile(str(archive_path))


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def run_concurrently[Name, Result](
    spark: SparkSession,
    job: Callable[[Name], Result],
    names: Iterable[Name],
    parallelism: int,
) -> dict[Name, Result]:
    """Run ``job`` for each name in a thread pool, so independent Spark jobs can use idle cores.

    The threads inherit the caller's job group and scheduler pool. If one fails, the others still
    finish before its error is raised.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
