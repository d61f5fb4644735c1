"""Helpers for choosing partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, but at least the core count and at least 2."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism, 2)


def repartition_evenly(df: DataFrame, n_rows: int, rows_per_task: range) -> DataFrame:
    """Repartition into equal partitions, one per core within the limits of ``rows_per_task``.

    Spark sizes input partitions by bytes and files. That suits scans, but it can leave most of
    a compute-heavy job to a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks, min_tasks = (
        math.ceil(n_rows / n) for n in (rows_per_task.start, rows_per_task.stop)
    )
    return df.repartition(max(min(cores, max_tasks), min_tasks, 1))
