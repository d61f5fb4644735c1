"""Point-in-time lookup of the three stored history rows that precede each query row.

Each group's history is sorted once and packed into small chunks. A lookup then sorts the query
rows among the chunks, which are far fewer than the history rows. Adjacent chunks overlap by three
rows, so a single chunk contains all the lags of any query row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.operators.history import (
    N_LAGS,
    ROLLING_INPUTS,
    DEFAULT_TIE_BREAK,
    lags_from,
    means_from,
)
from latewing.operators.sequences import Sequences
from latewing.schema import LABEL, ROUTE_KEY
from latewing.sources.clusters import cluster_id, sort_by_cluster, build_cluster_filter

CHUNK_ROWS = 32

_DATE = "flight_date"


@dataclass(frozen=True)
class ChunkedWindowFeatures:
    """Window features that ``derive`` computes from the ``inputs`` of a group's preceding rows."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    inputs: tuple[str, ...]
    derive: Callable[[list[Column], Sequence[str]], dict[str, Column]]

    def pack(self, panel: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Return one row per chunk, ready to write, with the ``order`` values of its third row."""
        fields = [*self.order, *self.inputs]
        df = panel.dropna(subset=self.group).select(
            *self.group, *fields, *DEFAULT_TIE_BREAK
        )
        sequences = Sequences.plan(
            df, self.group, [*self.order, *DEFAULT_TIE_BREAK], n_rows
        )
        first, last = (
            F.expr(f"(place - {offset}) DIV {CHUNK_ROWS}") for offset in (N_LAGS + 1, 1)
        )
        chunks_df = (
            sequences.numbered("place")
            .withColumn("stretch", F.explode(F.sequence(first, last)))
            .groupBy(*self.group, "stretch")
            .agg(F.sort_array(F.collect_list(F.struct("place", *fields))).alias("rows"))
            .filter(F.size("rows") >= N_LAGS)
            .select(
                *self.group,
                "stretch",
                *(F.get("rows", N_LAGS - 1)[name].alias(name) for name in self.order),
                F.get("rows", CHUNK_ROWS + N_LAGS - 1)[_DATE].alias("until"),
                F.struct(*(F.col("rows")[name].alias(name) for name in fields)).alias(
                    "columns"
                ),
            )
        )
        return sort_by_cluster(chunks_df, cluster_id(*self.group))

    def look_back(
        self, chunks_df: DataFrame, n_chunks: int, query_df: DataFrame
    ) -> DataFrame:
        """Add the features to a materialized ``query_df``, using only strictly earlier history."""
        min_date, max_date = query_df.agg(F.min(_DATE), F.max(_DATE)).first()
        pruned_df = chunks_df.filter(
            build_cluster_filter(
                query_df, cluster_id(*self.group), n_chunks * CHUNK_ROWS
            )
            & (F.col(_DATE) <= F.lit(max_date))
            & (F.isnull("until") | (F.col("until") >= F.lit(min_date)))
        )
        keys = [*self.group, *self.order]
        # A query row sorts before chunks with the same key, whose third rows are not earlier.
        keyed_df = query_df.select(
            *keys,
            (F.hash("*") - F.lit(1 << 31)).alias("stretch"),
            F.struct("*").alias("row"),
        )
        union_df = keyed_df.unionByName(
            pruned_df.select(*keys, "stretch", "columns"), True
        )
        matched = Sequences.plan(
            union_df, self.group, [*self.order, "stretch"]
        ).look_back(
            ["columns"],
            1,
            lambda prev: {"past": prev[0]["columns"]},
            counted=F.col("stretch") >= 0,
        )
        key = F.struct(*self.order)
        chunk_keys = F.arrays_zip(
            *(F.col("past")[name].alias(name) for name in self.order)
        )
        prior_keys = F.filter(
            chunk_keys, lambda x: self._nulls_last(x) < self._nulls_last(key)
        )
        lags = [
            self._inputs_at(F.col("n_before") - offset)
            for offset in range(1, N_LAGS + 1)
        ]
        features = [
            expr.alias(name) for name, expr in self.derive(lags, self.group).items()
        ]
        matched = matched.filter(F.col("stretch") < 0).withColumn(
            "n_before", F.array_size(prior_keys)
        )
        return matched.select("row.*", *features)

    def _nulls_last(self, key: Column) -> Column:
        fields = [
            field for name in self.order for field in (key[name].isNull(), key[name])
        ]
        return F.struct(
            *(field.alias(f"f{index}") for index, field in enumerate(fields))
        )

    def _inputs_at(self, index: Column) -> Column:
        return F.struct(
            *(F.get(F.col("past")[name], index).alias(name) for name in self.inputs)
        )


ROUTE_LAGS = ChunkedWindowFeatures(ROUTE_KEY, (_DATE,), (LABEL,), lags_from)
AIRPORT_MEANS = ChunkedWindowFeatures(
    ("airport",), (_DATE, "carrier"), ROLLING_INPUTS, means_from
)
