"""Hash clustering, so that key lookups read a few Parquet row groups instead of the full table.

Each key is hashed to a cluster ID, and rows with the same ID are stored together. Parquet
dictionary filtering then skips row groups that contain none of the requested IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTER_COLUMN = "cluster"
ROW_GROUP_BYTES = 8 << 20

_N_CLUSTERS = 1 << 20
_ROWS_PER_ROW_GROUP = 10_000
_IN_LIST_SIZE_RANGE = range(1_000, 10_000)


def cluster_id(*key_cols: Column | str) -> Column:
    return F.pmod(F.hash(*key_cols), F.lit(_N_CLUSTERS))


def sort_by_cluster(df: DataFrame, cluster_expr: Column) -> DataFrame:
    """Add the ``cluster`` column, then repartition and sort within partitions by it for writing."""
    return (
        df.withColumn(CLUSTER_COLUMN, cluster_expr)
        .repartition(CLUSTER_COLUMN)
        .sortWithinPartitions(CLUSTER_COLUMN)
    )


def build_cluster_filter(
    df: DataFrame, cluster_expr: Column, n_table_rows: int
) -> Column:
    """Build a predicate that prunes a table of ``n_table_rows`` rows to the clusters in ``df``.

    Falls back to matching all rows when there are too many clusters for row group pruning to help.
    """
    id_limit = min(
        max(n_table_rows // _ROWS_PER_ROW_GROUP, _IN_LIST_SIZE_RANGE.start),
        _IN_LIST_SIZE_RANGE.stop,
    )
    cluster_ids = [
        str(n) for (n,) in df.select(cluster_expr).distinct().limit(id_limit).collect()
    ]
    if 0 < len(cluster_ids) < id_limit:
        return F.expr(f"{CLUSTER_COLUMN} IN ({', '.join(cluster_ids)})")
    return F.lit(bool(cluster_ids))
