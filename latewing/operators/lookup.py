"""Size-aware joins against a lookup table that is usually small but grows with the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from latewing.operators.partitioning import get_shuffle_partitions
from latewing.sources.storage import materialize

BROADCAST_LIMIT_BYTES = 64 << 20
BYTES_PER_VALUE = 16
MAX_SALTS = 1_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with an upper bound on its size, used to choose the join strategy."""

    table: DataFrame
    max_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame, **aggregates: Column) -> tuple["Lookup", Row]:
        """Materialize a flat DataFrame, then compute its size and any extra ``aggregates``."""
        table = materialize(rows)
        str_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        row_bytes = F.octet_length(F.concat_ws("", *str_cols)) + BYTES_PER_VALUE * len(
            rows.columns
        )
        # An Observation would save this pass, but it leaves the session unserializable in Spark
        # 4.1, which breaks MLlib's classification models from then on.
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        stats = table.agg(F.sum(row_bytes).alias("n_bytes"), *agg_exprs).first()
        return cls(table, stats["n_bytes"] or 0), stats

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        return cls.measure(rows)[0]

    def narrowed(self, table: DataFrame) -> "Lookup":
        """Return a lookup for a subset of this one's rows or columns, keeping its size bound."""
        return replace(self, table=table)

    def keys(self, *columns: str) -> "Lookup":
        """Return a lookup of the distinct values of ``columns``."""
        return self.narrowed(self.table.select(*columns).distinct())

    def join(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``fact_df`` (left side) to the table, by broadcast if it is small, else by shuffle.

        If the join key may be skewed, pass columns that vary within a key as ``spread_by``; the
        shuffle join then uses them to salt the hot keys.
        """
        if self.max_bytes <= BROADCAST_LIMIT_BYTES:
            return fact_df.join(F.broadcast(self.table), list(on), how)
        if not spread_by:
            return fact_df.join(self.table, list(on), how)
        return _salted_join(fact_df, self.table, on, how, spread_by)


def _salted_join(
    fact_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with the most frequent keys salted, replicating lookup rows for those keys only."""
    n_salts = min(get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS)
    key_hash = F.xxhash64(*on)
    hot_keys = (
        fact_df.groupBy(key_hash)
        .count()
        .orderBy(F.desc("count"))
        .limit(n_salts)
        .collect()
    )
    salts_per_key = F.when(
        key_hash.isin([row[0] for row in hot_keys]), n_salts
    ).otherwise(1)
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(*spread_by), salts_per_key))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
