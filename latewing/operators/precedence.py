"""Deduplication and upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.lookup import BROADCAST_LIMIT_BYTES, BYTES_PER_VALUE

# Above this ratio of updates to base rows, a second scan costs more than the shuffle it saves.
_SMALL_UPDATE_RATIO = 0.25


@dataclass(frozen=True)
class DeduplicationRule:
    """Keep the last row by ``order`` per ``key``, with the max of each ``remembered`` column."""

    key: Sequence[str]
    order: Sequence[str]
    remembered: Sequence[str] = ()

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key.

        This is an aggregation, so it is idempotent and independent of row order and batching,
        and skewed keys are partially aggregated before the shuffle.
        """
        value_cols = [
            name for name in df.columns if name not in (*self.key, *self.remembered)
        ]
        latest = F.max_by(F.struct(*value_cols), F.struct(*self.order)).alias("winner")
        return (
            df.groupBy(*self.key)
            .agg(latest, *(F.max(name).alias(name) for name in self.remembered))
            .select(*self.key, "winner.*", *self.remembered)
        )

    def overlay(
        self, base_df: DataFrame, n_base: int, updates_df: DataFrame, n_updates: int
    ) -> DataFrame:
        """Upsert ``updates_df`` into the deduplicated ``base_df``. For a small batch, only the
        updates and the matching base rows are shuffled.
        """
        if n_updates > min(
            _SMALL_UPDATE_RATIO * n_base, BROADCAST_LIMIT_BYTES / BYTES_PER_VALUE
        ):
            return self.resolve(base_df.unionByName(updates_df))
        # A 32-bit hash is enough: a row matched by collision has no duplicate, so it is kept.
        key_hash = F.hash(*self.key)
        updated_keys = F.broadcast(updates_df.select(key_hash.alias("changed")))
        matched_df, unmatched_df = (
            base_df.join(updated_keys, key_hash == F.col("changed"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self.resolve(matched_df.unionByName(updates_df))
        )
