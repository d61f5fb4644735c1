"""Skew-tolerant window functions over ordered groups of any size.

A plain window sorts each group in one task, which fails for a hub airport or for a table that is
a single series. Here an oversized group is range-partitioned into blocks by its sort order, and
the window runs per block. The state a block needs from the preceding ones (their row count or
their last rows) is propagated separately. Block boundaries are sampled and only affect load
balancing: results are exact for any choice of boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from latewing.operators.partitioning import get_shuffle_partitions

MIN_BLOCK_ROWS = 10_000
# Without groups, blocks are the only source of parallelism, so the split threshold is lower.
MIN_UNGROUPED_BLOCK_ROWS = 500
MAX_BLOCKS = 65_536

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 16
_BLOCK = "_block"


@dataclass(frozen=True)
class BlockBoundary:
    """The start of a block: a row's sort key as JSON, and the hash of its group."""

    key: str
    group_hash: int


@dataclass(frozen=True)
class Sequences:
    """Window operations over ``rows``, partitioned by ``group`` and sorted by ``order``.

    The sort is ascending with nulls last. ``order`` must be unique within a group, and ``rows``
    must be deterministic across reads. ``cuts`` holds the block boundaries, sorted by group and
    order; if it is empty, the methods fall back to a plain window.
    """

    rows: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[BlockBoundary, ...] = ()

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> "Sequences":
        """Choose block boundaries for every group larger than an average shuffle partition.

        Only the key columns are read, and the sample holds 16 keys per block regardless of input
        size. Pass ``n_rows`` to skip the count.
        """
        unsplit = cls(rows, tuple(group), tuple(order))
        n_rows = rows.count() if n_rows is None else n_rows
        min_block_rows = MIN_BLOCK_ROWS if group else MIN_UNGROUPED_BLOCK_ROWS
        if n_rows <= min_block_rows * _BLOCKS_PER_PARTITION:
            return unsplit

        n_partitions = get_shuffle_partitions(rows.sparkSession)
        n_blocks = min(
            n_rows / min_block_rows, n_partitions * _BLOCKS_PER_PARTITION, MAX_BLOCKS
        )
        sample = unsplit._sample_keys(min(1.0, n_blocks * _SAMPLES_PER_BLOCK / n_rows))
        boundaries = []
        for _, group_sample in groupby(sample, lambda boundary: boundary.group_hash):
            candidates = list(group_sample)
            if len(candidates) > _SAMPLES_PER_BLOCK * _BLOCKS_PER_PARTITION:
                boundaries += candidates[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
        return replace(unsplit, cuts=tuple(boundaries))

    @cached_property
    def is_cut(self) -> Column:
        """True for rows whose group is split into multiple blocks."""
        return self._group_hash.isin(
            sorted({boundary.group_hash for boundary in self.cuts})
        )

    def numbered(self, name: str) -> DataFrame:
        """Add the 1-based row number within each group as the bigint column ``name``."""
        if not self.cuts:
            return self.rows.withColumn(
                name, F.row_number().over(self._window()).cast("bigint")
            )

        blocked_df = self._placed(self.rows).withColumn(
            "_group", F.struct(F.lit(0), *self.group)
        )
        running_count = F.sum("count").over(
            Window.partitionBy("_group").orderBy(_BLOCK)
        )
        # One row per block of the split groups, so at most twice ``MAX_BLOCKS``.
        offsets_df = (
            blocked_df.filter(self.is_cut)
            .groupBy("_group", _BLOCK)
            .count()
            .select("_group", _BLOCK, (running_count - F.col("count")).alias("_offset"))
        )
        return (
            blocked_df.withColumn(name, F.row_number().over(self._window(_BLOCK)))
            .join(F.broadcast(offsets_df), ["_group", _BLOCK], "left")
            .select(
                *self.rows.columns, (F.zeroifnull("_offset") + F.col(name)).alias(name)
            )
        )

    def look_back(
        self,
        input_cols: Sequence[str],
        n_lags: int,
        derive: Callable[[list[Column]], dict[str, Column]],
        target_df: DataFrame | None = None,
        counted: Column | None = None,
    ) -> DataFrame:
        """Add columns derived from the ``n_lags`` preceding rows in each row's group.

        ``derive`` receives one struct of ``input_cols`` per lag, nearest first and null where no
        such row exists. Pass ``target_df``, the same rows with extra columns, to keep those in the
        result. Rows where ``counted`` is false get lags, but are skipped in later rows' lags.
        """
        rows = self.rows if target_df is None else target_df
        payload = (
            F.struct(*input_cols)
            if counted is None
            else F.when(counted, F.struct(*input_cols))
        )
        rows = rows.withColumns({"_seen": payload, "_is_copy": F.lit(False)})
        window = self._window()
        if self.cuts:
            overlap_df = self._overlaps(payload, n_lags)
            rows = self._placed(rows).unionByName(overlap_df, allowMissingColumns=True)
            window = self._window(_BLOCK)
        lag_cols = {
            f"_earlier_{offset}": F.expr(f"lag(_seen, {offset}) IGNORE NULLS").over(
                window
            )
            for offset in range(1, n_lags + 1)
        }
        return (
            rows.withColumns(lag_cols)
            .filter(~F.col("_is_copy"))
            .withColumns(derive([F.col(name) for name in lag_cols]))
            .drop("_seen", "_is_copy", _BLOCK, *lag_cols)
        )

    def _overlaps(self, payload: Column, n_lags: int) -> DataFrame:
        """Replicate each block's last rows into the later blocks that need them as lags."""
        desc_window = Window.partitionBy(*self.group, _BLOCK).orderBy(
            *map(F.desc_nulls_first, self.order)
        )
        # Spark also applies the rank limit before the shuffle, so each task shuffles few rows.
        tail_df = (
            self._placed(self.rows.filter(self.is_cut & payload.isNotNull()))
            .select(*self.group, *self.order, payload.alias("_seen"), _BLOCK)
            .withColumn("_from_end", F.row_number().over(desc_window))
            .filter(F.col("_from_end") <= n_lags)
        )
        # A row is needed by the next ``n_lags`` rows, which may span several blocks.
        end_block = F.coalesce(
            F.lead(_BLOCK, n_lags).over(self._window()), self._last_block()
        )
        return (
            tail_df.withColumn("_reach", end_block)
            .filter(F.col("_reach") > F.col(_BLOCK))
            .select(
                *self.group,
                *self.order,
                "_seen",
                F.explode(F.sequence(F.col(_BLOCK) + 1, "_reach")).alias(_BLOCK),
                F.lit(True).alias("_is_copy"),
            )
        )

    def _sample_keys(self, fraction: float) -> list[BlockBoundary]:
        sample = self.rows.select(*self.group, *self.order).sample(fraction, seed=0)
        keys = sample.select(
            self._sort_key, F.to_json(self._sort_key), self._group_hash
        ).collect()
        return [
            BlockBoundary(key_json, group_hash)
            for _, key_json, group_hash in sorted(keys)
        ]

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add each row's block ID: the number of boundaries at or before its sort key.

        The binary search is unrolled into one projection per step, because Spark generates code
        for projections but interprets a loop written with ``aggregate``. Each step determines one
        bit of the ID and embeds only the boundaries it may compare against.
        """
        df = rows.withColumns({"_key": self._sort_key, _BLOCK: F.lit(0)})
        keys = [boundary.key for boundary in self.cuts]
        key_type = df.schema["_key"].dataType
        for bit in reversed(range(len(keys).bit_length())):
            pivots_json = f"[{','.join(keys[(1 << bit) - 1 :: 2 << bit])}]"
            pivot = F.get(
                F.from_json(F.lit(pivots_json), ArrayType(key_type)), F.col(_BLOCK)
            )
            bit_value = F.when(pivot <= F.col("_key"), 1).otherwise(0)
            df = df.withColumn(_BLOCK, 2 * F.col(_BLOCK) + bit_value)
        return df.drop("_key")

    def _last_block(self) -> Column:
        """Return the ID of the last block of the row's group. Only defined for split groups."""
        ends = {
            boundary.group_hash: block
            for block, boundary in enumerate(self.cuts, start=1)
        }
        return F.map_from_arrays(F.lit(list(ends)), F.lit(list(ends.values())))[
            self._group_hash
        ]

    def _window(self, *subkeys: str) -> WindowSpec:
        return Window.partitionBy(*self.group, *subkeys).orderBy(
            *map(F.asc_nulls_last, self.order)
        )

    @cached_property
    def _sort_key(self) -> Column:
        """Group and order columns as one struct, with null flags as structs sort nulls first."""
        fields = [
            field
            for name in (*self.group, *self.order)
            for field in (F.isnull(name), F.col(name))
        ]
        return F.struct(
            *(field.alias(f"f{index}") for index, field in enumerate(fields))
        )

    @cached_property
    def _group_hash(self) -> Column:
        """Hash of the group key. Colliding groups both count as split, which only costs time."""
        return F.xxhash64(F.lit(0), *self.group)
