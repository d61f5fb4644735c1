import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from latewing.llm import neighbours, queries
from latewing.llm.neighbours import PartitionIndex
from latewing.llm.routing import spectral_partition, build_knn_graph
from latewing.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(
        vectors_df.selectExpr("*", "0 AS part", "0 AS score")
    )


def brute_force_neighbours(vectors, query_ids, k=5):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        cosines = (matrix * matrix[ids.index(query_id)]).sum(axis=1).tolist()
        nearest = sorted(
            (-cosine, n) for cosine, n in zip(cosines, ids) if n != query_id
        )[:k]
        results += [
            (query_id, rank, n, -neg_cosine)
            for rank, (neg_cosine, n) in enumerate(nearest, start=1)
        ]
    return results


def recall(actual, expected):
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(16, 12)).repeat(80, axis=0) + rng.normal(
        0, 0.2, (1280, 12)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_query_meets_recall_target_with_exact_scores(spark, small_dir):
    columns = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    query_ids = [n for n in vectors if n % 50 == 0]
    actual = queries.nearest_neighbours(spark, small_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert recall(actual, brute_force_neighbours(vectors, query_ids)) >= 0.9
    cosines = {
        (q, n): cosine
        for q, _, n, cosine in brute_force_neighbours(vectors, query_ids, len(vectors))
    }
    assert [r.score for r in actual] == pytest.approx(
        [cosines[r[0], r[2]] for r in actual], abs=1e-12
    )


def test_partitions_are_balanced_with_low_edge_cut(clustered):
    graph = build_knn_graph(clustered, 10)
    partition_ids = spectral_partition(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {160}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.05


def test_clustered_vectors_need_few_probes(spark, clustered):
    vectors = dict(enumerate(clustered.tolist()))
    df = table(spark, vectors.items())
    index = PartitionIndex.build(df, sample_size=1100)
    query_df = df.filter("vec_id % 10 = 0")
    assert (
        index.router.n_parts == 16
        and index.sizes.sum() == 1280
        and index.sizes.max() <= 160
    )
    n_probes = index.probes_for(df.filter("vec_id % 10 = 1"), k=5)
    assert n_probes <= 2
    actual = index.search(query_df, 5, n_probes).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(0, 1280, 10))) >= 0.9


def test_skewed_partition_is_tiled_and_ties_break_by_smallest_id(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 25)
    vectors = {n: clustered[0 if n % 3 == 0 else 4 * n].tolist() for n in range(300)}
    df = table(spark, vectors.items())
    index = PartitionIndex.build(df)
    actual = index.search(
        df.filter("vec_id % 5 = 0"), 5, index.router.n_parts
    ).collect()
    assert_same_rows(actual, brute_force_neighbours(vectors, range(0, 300, 5)))
    assert index.search(df.filter("vec_id = 1"), 299, n_probes=1).count() == 299


def test_invalid_vectors_are_excluded(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [1.0, 1.0], 2: [-2.0, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, start=3),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [9.0, 1.0]),
    ]
    df = table(spark, [*valid_vectors.items(), *edge_case_rows])
    index = PartitionIndex.build(df)
    assert_same_rows(
        index.search(df, 5, 1).collect(),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    df = table(spark, vectors)
    index = PartitionIndex.build(df)
    assert index.search(df, 5, index.probes_for(df, 5)).collect() == []
