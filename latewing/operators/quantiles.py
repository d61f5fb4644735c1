"""Distributed quantiles that never collect a column's values in a single task.

Spark's exact ``percentile`` holds all distinct values in one task. ``exact_quantiles`` instead
counts values per bucket and refines the buckets that contain the target ranks, which takes two
or three passes over a table of value counts. ``approx_quartiles`` estimates in a single scan.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.sources.storage import materialize
from latewing.sources.tables import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_BUCKETS_PER_DOUBLING = 8
_BUCKETS_PER_REFINEMENT = 1024
# Large enough to make the base-2 logarithm of every positive double positive.
_EXPONENT_OFFSET = 1100
_SKETCH_MERGE_GROUPS = 64


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with its column's ``position`` in ``columns``."""
    stack_args = ", ".join(
        f"{position}, double(`{name}`)" for position, name in enumerate(columns)
    )
    stacked_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (position, value)"
    )
    return stacked_df.filter(F.col("value").isNotNull())


@dataclass(frozen=True)
class CountedColumns:
    """Precomputed value counts of several columns, reusable by summaries of any of them."""

    counts: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "CountedColumns":
        return cls(compute_value_counts(df, columns), tuple(columns))


type Values = DataFrame | CountedColumns


def compute_value_counts(data: Values, columns: Sequence[str]) -> DataFrame:
    """Return the materialized count ``n`` of each ``position`` and ``value``.

    Measures have many repeated values, so this is usually far smaller than the input and cheap
    to rescan.
    """
    if isinstance(data, CountedColumns):
        indices = list(map(data.columns.index, columns))
        position = F.array_position(F.lit(indices), F.col("position")).cast("int") - 1
        return data.counts.filter(F.col("position").isin(indices)).withColumn(
            "position", position
        )
    counts = (
        unpivot_values(data, columns)
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    return materialize(counts)


@dataclass(frozen=True)
class _Bucket:
    """A range of ``size`` values of a column, ``low`` to ``high``, beginning at rank ``start``."""

    position: int
    start: int
    size: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.start <= rank < self.start + self.size

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


def exact_quantiles(
    counts: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Return linearly interpolated quantiles for each column position in the value counts."""
    buckets = _build_log_buckets(counts)
    ranks = {
        position: [
            p * (sum(bucket.size for bucket in column_buckets) - 1)
            for p in probabilities
        ]
        for position, column_buckets in buckets.items()
    }
    pending = {
        (position, rank)
        for position in ranks
        for fractional_rank in ranks[position]
        for rank in (math.floor(fractional_rank), math.ceil(fractional_rank))
    }
    values = {}
    while pending:
        enclosing = {
            (position, rank): next(
                bucket for bucket in buckets[position] if bucket.holds(rank)
            )
            for position, rank in pending
        }
        values |= {
            (position, rank): bucket.value_at(rank)
            for (position, rank), bucket in enclosing.items()
        }
        pending = {target for target in pending if values[target] is None}
        if pending:
            buckets = _refine_buckets(counts, {enclosing[target] for target in pending})

    def interpolate(position: int, rank: float) -> float:
        lower = values[position, math.floor(rank)]
        upper = values[position, math.ceil(rank)]
        return lower if lower == upper else lower + (upper - lower) * (rank % 1)

    return {
        position: [interpolate(position, r) for r in ranks[position]]
        for position in ranks
    }


def exact_median(counts: DataFrame) -> float | None:
    """Return the median from a single column's value counts, or None if it has no values."""
    return exact_quantiles(counts, [0.5]).get(0, [None])[0]


def _build_log_buckets(counts: DataFrame) -> dict[int, list[_Bucket]]:
    """Bucket values on a log scale, which needs no known range and copes with heavy tails."""
    value = F.col("value")
    magnitude = F.floor(
        (F.log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING
    )
    return _count_buckets(
        counts.withColumn("start", F.lit(0)), F.signum(value) * magnitude
    )


def _refine_buckets(
    counts: DataFrame, parents: set[_Bucket]
) -> dict[int, list[_Bucket]]:
    """Split the given buckets, at most two per column and quantile, into equal-width buckets."""
    ranges_df = create_local_df(
        counts.sparkSession,
        [
            (parent.position, parent.start, parent.low, parent.high)
            for parent in parents
        ],
        "position int, start bigint, low double, high double",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    in_range = counts.join(F.broadcast(ranges_df), "position").filter(
        value.between(low, high)
    )
    return _count_buckets(
        in_range, F.floor((value - low) / (high - low) * _BUCKETS_PER_REFINEMENT)
    )


def _count_buckets(counts: DataFrame, bucket_id: Column) -> dict[int, list[_Bucket]]:
    """Collect each bucket's bounds and size. ``start`` is the first rank of the parent range."""
    totals_df = counts.groupBy("position", "start", bucket_id.alias("bucket")).agg(
        F.min("value"), F.max("value"), F.sum("n")
    )
    buckets = defaultdict(list)
    offsets = defaultdict(int)
    for position, start, low, high, size in sorted(totals_df.drop("bucket").collect()):
        buckets[position].append(
            _Bucket(position, start + offsets[position, start], size, low, high)
        )
        offsets[position, start] += size
    return buckets


def approx_quartiles(df: DataFrame, group_col: str, sketch_size: int) -> DataFrame:
    """Return the exact count, min and max and approximate quartiles of ``value`` per group.

    Nulls are ignored. The quartiles come from KLL sketches, with a normalized rank error of at
    most about 3 / ``sketch_size``. Sketches are merged in two stages, so no task receives one
    from every other task.
    """
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
    partial_df = (
        df.withColumn("merge_group", merge_group)
        .groupBy(group_col, "merge_group")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )
    sketch = F.kll_merge_agg_double("sketch", sketch_size)
    return partial_df.groupBy(group_col).agg(
        F.sum("n").alias("n"),
        F.min("low").alias("min_value"),
        *(
            F.kll_sketch_get_quantile_double(sketch, F.lit(p)).alias(name)
            for name, p in QUARTILES.items()
        ),
        F.max("high").alias("max_value"),
    )
