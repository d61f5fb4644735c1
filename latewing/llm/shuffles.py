"""Helpers for limiting Arrow batch size, handling join skew and cleaning up shuffle files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.operators.partitioning import get_shuffle_partitions
from latewing.session import configured, ship_package
from latewing.sources.storage import materialize
from latewing.sources.tables import create_local_df

MIN_ROWS_PER_SALT = 100

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size.

    Spark's default allows batches of up to 64 MB, and the JVM and Python each hold several copies
    off-heap. A limit already set on the session is left unchanged.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3m")


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a shared scratch table and immediately delete upstream shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``fact_df`` to a lookup table of any size with one row per bigint ``join_key``.

    A key with more rows than the average partition is salted by the ``spread_by`` column, and its
    lookup row is replicated for each salt. There are always fewer hot keys than partitions, which
    bounds the collect and broadcast. ``fact_df`` is read three times, so materialise it first if it
    is expensive to compute.
    """
    spark = fact_df.sparkSession
    skew_threshold = max(
        math.ceil(fact_df.count() / get_shuffle_partitions(spark)), MIN_ROWS_PER_SALT
    )
    hot_keys = (
        fact_df.groupBy(join_key)
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    )
    if not hot_keys:
        return fact_df.join(lookup_df, join_key, "left")
    salt_counts = [
        (value, math.ceil(4 * n_rows / skew_threshold)) for value, n_rows in hot_keys
    ]
    salt_counts = F.broadcast(
        create_local_df(spark, salt_counts, f"{join_key} bigint, _n_salts int")
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = fact_df.join(salt_counts, join_key, "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), n_salts)
    )
    replicated_df = lookup_df.join(salt_counts, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop(
        "_salt", "_n_salts"
    )
