"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each vector is assigned to the partition that the router ranks highest. A query probes its
top-ranked partitions and is compared exactly with the vectors in them. The number of probes is
calibrated against brute-force search, so poorly clustered data costs runtime rather than recall.

Input tables have ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows are dropped
if the id is null, or if the vector is null, all zeros, has a null or non-finite component, or does
not have the most common dimension. Rows are deduplicated by id, keeping the smallest vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.arrays import to_list_array, lengths_to_offsets
from latewing.llm.corpus import deterministic_rand
from latewing.llm.routing import Router, fit_router
from latewing.llm.shuffles import configure_executors, settle
from latewing.sources.tables import create_local_df

TILE_ROWS = 16_384

_MIN_SAMPLE_PER_PART = 64
_QUERIES_PER_PRODUCT = 256
_ROUNDING = 1e-12
_HITS = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class PartitionIndex:
    """Valid vectors with their ``part``, materialized in shared storage, and partition sizes."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray
    seed: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_size: int = 16_384, seed: int = 42
    ) -> Self:
        """Train the router on at most ``sample_size`` random vectors, then partition all rows.

        The number of partitions is about ``sqrt(n_rows) / 2``, capped so that the sample has at
        least 64 training vectors per partition.
        """
        configure_executors(embeddings.sparkSession)
        valid_df = settle(_filter_valid_vectors(embeddings))
        dimension_counts_df = valid_df.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimension, n_rows = dimension_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == dimension)
        sample = _sample_vectors(valid_df, n_rows, sample_size, seed)
        n_partitions = min(math.isqrt(n_rows) // 2, len(sample) // _MIN_SAMPLE_PER_PART)
        unit_vectors = _to_unit_vectors(sample["embedding"], dimension)
        router = fit_router(unit_vectors, max(n_partitions.bit_length() - 1, 0), seed)

        @F.arrow_udf("int")
        def assign_partition(vectors: pa.Array) -> pa.Array:
            return pa.array(
                router.ranked_parts(_to_unit_vectors(vectors, dimension))[:, 0]
            )

        indexed_df = settle(valid_df.withColumn("part", assign_partition("embedding")))
        return cls(
            indexed_df,
            router,
            _count_rows_per_partition(indexed_df, router.n_parts),
            seed,
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The row with the query's own id is excluded, and ties go to the smaller id. A query probes
        more than ``n_probes`` partitions if they hold too few rows, so it gets fewer than ``k``
        results only if the index is too small. Partitions and their queries are split into tiles of
        bounded size, so skew from duplicate vectors is spread across many tasks. Empty inputs
        produce no rows.
        """
        router = self.router
        sizes = self.sizes
        dimension = len(self.router.centre)

        @F.arrow_udf("array<int>")
        def select_partitions(vectors: pa.Array) -> pa.Array:
            ranked = router.ranked_parts(_to_unit_vectors(vectors, dimension))
            rows_before = sizes[ranked].cumsum(axis=1) - sizes[ranked]
            is_probed = (np.arange(router.n_parts) < n_probes) | (rows_before <= k)
            return to_list_array(
                ranked[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
            )

        routed_df = settle(
            self._matching(queries).withColumn("part", select_partitions("embedding"))
        )
        probes_df = routed_df.withColumn("part", F.explode("part"))
        n_slices = np.ceil(sizes / min(TILE_ROWS, 2 * sizes.mean() + 1)).astype(int)
        n_blocks = np.ceil(
            _count_rows_per_partition(probes_df, router.n_parts) / TILE_ROWS
        ).astype(int)
        grid = create_local_df(
            queries.sparkSession,
            [
                (p, *shape)
                for p, shape in enumerate(zip(n_slices, n_blocks))
                if all(shape)
            ],
            "part int, n_slices int, n_blocks int",
        )
        tile_keys = ["part", "slice", "block"]
        hits_df = (
            _assign_tiles(
                probes_df,
                grid,
                slice=_explode_buckets("n_slices"),
                block=_hash_bucket("n_blocks"),
            )
            .groupBy(*tile_keys)
            .cogroup(
                _assign_tiles(
                    self.vectors,
                    grid,
                    slice=_hash_bucket("n_slices"),
                    block=_explode_buckets("n_blocks"),
                ).groupBy(*tile_keys)
            )
            .applyInArrow(
                lambda tile_queries, filed: _knn_search(
                    tile_queries, filed, k, dimension
                ),
                _HITS,
            )
        )
        return _top_k(hits_df, k).drop("part")

    def search_exactly(self, queries: pa.Table, k: int) -> DataFrame:
        """Brute-force search a few local queries, returning the ``search`` columns plus ``part``."""
        search_batch = partial(
            _knn_search, queries, k=k, dimension=len(self.router.centre)
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search_batch(pa.table(batch)).to_batches()

        return _top_k(self.vectors.mapInArrow(scan, _HITS), k)

    def recall_by_probes(
        self, queries: DataFrame, k: int, n_samples: int = 512
    ) -> np.ndarray:
        """Return recall at 1, 2, ... probes, measured on at most ``n_samples`` random queries."""
        queries = settle(self._matching(queries))
        sample = _sample_vectors(
            queries, queries.count(), n_samples, self.seed
        ).sort_by("vec_id")
        ground_truth = self.search_exactly(sample, k).toArrow()
        if not len(ground_truth):
            return np.ones(self.router.n_parts)
        unit_vectors = _to_unit_vectors(sample["embedding"], len(self.router.centre))
        partition_ranks = np.argsort(self.router.ranked_parts(unit_vectors), axis=1)
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        probe_ranks = partition_ranks[query_indices, ground_truth["part"].to_numpy()]
        return np.bincount(probe_ranks, minlength=self.router.n_parts).cumsum() / len(
            probe_ranks
        )

    def probes_for(
        self, queries: DataFrame, k: int, target_recall: float = 0.96
    ) -> int:
        """Return the fewest probes that reach ``target_recall`` on a sample of ``queries``."""
        return 1 + int(
            np.searchsorted(self.recall_by_probes(queries, k), target_recall)
        )

    def _matching(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(self.router.centre)
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        embeddings.filter(
            F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    sort_key = deterministic_rand(seed, "vec_id")
    return (
        vectors.filter(sort_key * n_rows < 2 * size)
        .orderBy(sort_key)
        .limit(size)
        .toArrow()
    )


def _count_rows_per_partition(rows: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _assign_tiles(rows: DataFrame, grid: DataFrame, **tile_cols: Column) -> DataFrame:
    tiled_df = rows.join(F.broadcast(grid), "part").withColumns(tile_cols)
    return tiled_df.select(*rows.columns, *tile_cols)


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.hash("vec_id"), count)


def _explode_buckets(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = hits_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "part"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = values.astype(np.float64).reshape(-1, dimension)
    # Scale first to avoid overflow and underflow when squaring very large or small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _knn_search(queries: pa.Table, filed: pa.Table, k: int, dimension: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the indexed rows in ``filed``."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = filed["vec_id"].to_numpy()
    query_vectors, index_vectors = (
        _to_unit_vectors(rows["embedding"], dimension) for rows in (queries, filed)
    )
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.intp), np.zeros(0))]
    for start in range(
        0, len(query_vectors) if len(vec_ids) else 0, _QUERIES_PER_PRODUCT
    ):
        batch = slice(start, start + _QUERIES_PER_PRODUCT)
        similarities = query_vectors[batch] @ index_vectors.T
        for query_id, query, cosines in zip(
            query_ids[batch], query_vectors[batch], similarities
        ):
            n_candidates = min(k + 1, len(vec_ids))
            threshold = np.partition(cosines, -n_candidates)[-n_candidates] - _ROUNDING
            rows = np.flatnonzero((cosines >= threshold) & (vec_ids != query_id))
            # Rescore, since matmul can round identical rows differently and break ties arbitrarily.
            scores = (index_vectors[rows] * query).sum(axis=1)
            top_indices = np.lexsort((vec_ids[rows], -scores))[:k]
            hits.append(
                (
                    np.full(len(top_indices), query_id),
                    rows[top_indices],
                    scores[top_indices],
                )
            )
    hit_query_ids, rows, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": vec_ids[rows],
            "score": scores,
            "part": filed["part"].take(rows),
        }
    )
