from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from latewing.llm import queries
from latewing.llm.components import connected_components
from latewing.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from latewing.session import configured
from latewing.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    lowercase_words,
    random_text,
    reference_connected_components,
)
from tests.support import inject_task_failures

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def simhash_by_definition(text):
    words = lowercase_words(text)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, radius=4):
    nodes = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    neighbor_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return reference_connected_components(
        nodes, ((nodes[a], nodes[b]) for a, b in neighbor_pairs)
    )


def test_simhash_groups_query_matches_brute_force(spark, small_dir, documents):
    fingerprints = {
        n: simhash_by_definition(row["text"]) for n, row in documents.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in brute_force_groups(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == expected


@pytest.mark.parametrize(
    "radius, fixed", [(0, 0), (2, 0), (4, 0), (4, -(1 << 20)), (6, -(1 << 7))]
)
def test_masks_cover_all_bit_differences_within_radius(radius, fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        list(map(sum, combinations(free_bits, radius))), np.uint64
    ).view(np.int64)
    masks = build_covering_masks(radius, fixed)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert all(mask & fixed == fixed and mask != fixed for mask in masks)


@pytest.mark.parametrize("radius, bucket_size", [(4, 4_096), (4, 30), (2, 3)])
def test_skewed_buckets_preserve_connectivity(spark, radius, bucket_size):
    rng = np.random.default_rng(5)
    bit_flips = (
        sum(1 << int(b) for b in set(rng.integers(0, 64, n % 9))) for n in range(600)
    )
    values = (
        np.array(list({0xF0E1D2C3B4A59687 ^ f for f in bit_flips}), np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = create_local_df(spark, zip(values), "fingerprint long")
    with configured(spark, SMALL_TASK_SETTINGS):
        result = dict(
            connected_components(find_hamming_edges(df, radius, bucket_size)).collect()
        )
    expected = brute_force_groups(dict(zip(values, values)), radius)
    assert result == {node: root for node, root in expected.items() if node != root}


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = np.random.default_rng(1).permutation(3_000).tolist()
    edges = [pair for n, pair in enumerate(zip(nodes, nodes[1:2_000])) if n % 700]
    edges += [(nodes[-1], node) for node in nodes[2_000:]]
    with configured(spark, SMALL_TASK_SETTINGS):
        result = connected_components(
            create_local_df(spark, edges, "a long, b long")
        ).collect()
    assert dict(result) == {
        n: root
        for n, root in reference_connected_components(nodes, edges).items()
        if n != root
    }


def test_grouping_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 100_000), "A b", "a\tB"]
    fingerprints = dict(enumerate(map(simhash_by_definition, texts)))
    result = sorted(find_near_duplicate_groups(make_corpus(spark, texts)).collect())
    assert {n: value % 2**64 for n, value, _ in result} == fingerprints
    assert {n: root for n, _, root in result} == brute_force_groups(fingerprints)
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_despite_task_failures(spark):
    text = random_text(1, 3_000)
    rows = [
        (3, text),
        (3, text),
        (9, f"{text} more"),
        (None, text),
        (3, "other"),
        (None, "alone"),
    ]
    rows += [(n, "a crowd") for n in range(100, 700)]
    ids, texts = zip(*rows)
    deduplicated = drop_near_duplicates(
        inject_task_failures(make_corpus(spark, texts, ids).drop("a.b"))
    ).collect()
    assert len(deduplicated) == 4 and deduplicated[0].key == "theirs"
    assert {row[:2] for row in deduplicated} == {
        (3, text),
        (3, "other"),
        (None, "alone"),
        (100, "a crowd"),
    }
