"""Near-duplicate detection by SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Two documents share an edge if their 64-bit fingerprints are within Hamming distance ``radius``.
Candidates are fingerprints that match under one of a family of bit masks, built to guarantee no
false negatives. Exact duplicates share a fingerprint and are searched once, and tasks drop
redundant edges before emitting them, so duplicate groups are never expanded into all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from latewing.llm.arrays import (
    to_list_array,
    by_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    to_utf8,
)
from latewing.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from latewing.llm.corpus import document_key, doc_id_from_key, sanitize_text
from latewing.llm.shuffles import configure_executors, settle, salted_join
from latewing.operators.partitioning import get_shuffle_partitions

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
MAX_BUCKET_SIZE = 4_096

_HASH_SEED = 42
_SLICE_BYTES = 1 << 20
_MAX_RADIUS = 6
_EDGES_PER_CONTRACTION = 1 << 19


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a bigint: the bits set in more than half of its shingle hashes.

    ASCII letters are lower-cased, and shingles are space-joined words hashed with XXH64. A text
    shorter than one shingle is treated as a single shingle. Null or wordless texts return 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return by_slices(
            partial(_compute_fingerprints, shingle_words), texts, _SLICE_BYTES
        )

    return simhash_udf(sanitize_text(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components of the near-duplicate graph. Texts without words form a
    group like any other. Rows with duplicate or null ids are grouped by their own texts;
    ``component_id`` is null only if no member has an id. Other columns are ignored, and empty input
    returns no rows.
    """
    return _with_group_representatives(documents, shingle_words, radius).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "fingerprint",
        doc_id_from_key(F.col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    members = _with_group_representatives(documents, shingle_words, radius)
    representatives = members.filter(F.col("key") == F.col("leader")).select("key")
    keyed_df = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["key"])
        .join(representatives.distinct(), "key")
        .select("row.*")
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks such that any ``radius`` bits outside ``fixed_mask`` are all unset in some mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and mask ``v`` sets
    the bits whose vector is not orthogonal to ``v``. The vectors of ``radius`` bits cannot span the
    space, so some ``v`` is orthogonal to all of them. Every mask includes ``fixed_mask``.
    """
    # In this order the first vectors span the space, and the first half splits the bits evenly.
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_vectors = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = {
        fixed_mask % 2**64
        | sum(
            ((vector & v).bit_count() & 1) << bit for bit, vector in bit_vectors.items()
        )
        for v in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values as all pairs within ``radius`` would.

    A bucket larger than ``max_bucket_size`` is split recursively with covering masks over its
    unmasked bits. Each level halves those bits, so this ends after a few levels and loses no edges.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"The radius must be between 0 and {_MAX_RADIUS}, not {radius}"
        )
    configure_executors(fingerprints.sparkSession)

    @F.arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        masks = masks.dictionary_encode()
        families = [
            build_covering_masks(radius, mask) for mask in masks.dictionary.to_pylist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(masks.indices)

    bucket_cols = ["mask", "masked"]
    is_splittable = 64 - F.bit_count("mask") > radius
    entries = _assign_buckets(fingerprints, F.lit(build_covering_masks(radius)))
    completed_levels = []
    while True:
        bucket_sizes = entries.filter(is_splittable).groupBy(*bucket_cols).count()
        oversized_buckets = settle(
            bucket_sizes.filter(F.col("count") > max_bucket_size)
        )
        if oversized_buckets.isEmpty():
            break
        flagged_df = _flag_oversized_buckets(entries, oversized_buckets, bucket_cols)
        completed_levels.append(
            flagged_df.filter(F.isnull("count")).select(entries.columns)
        )
        entries = _assign_buckets(
            flagged_df.filter(F.isnotnull("count")), refine_masks_udf("mask")
        )
    for level_df in completed_levels:
        entries = entries.union(level_df)
    sorted_df = entries.repartition(*bucket_cols).sortWithinPartitions(*bucket_cols)
    return sorted_df.mapInArrow(
        partial(_find_edges_within_buckets, radius), EDGE_SCHEMA
    )


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select(
        "fingerprint", F.explode(masks.cast("array<long>")).alias("mask")
    )
    return entries.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _flag_oversized_buckets(
    entries: DataFrame, oversized_buckets: DataFrame, bucket_cols: list[str]
) -> DataFrame:
    """Set a non-null ``count`` on entries in oversized buckets, salting the join to avoid skew."""
    counts = oversized_buckets.groupBy(F.xxhash64(*bucket_cols).alias("bucket")).count()
    keyed_df = entries.withColumn("bucket", F.xxhash64(*bucket_cols))
    return settle(salted_join(keyed_df, counts, "bucket", spread_by="fingerprint"))


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the smallest key in its group)."""
    configure_executors(documents.sparkSession)
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = settle(documents.select(document_key().alias("key"), fingerprint))
    # Each fingerprint is exploded next, so Spark must not coalesce these small partitions.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    distinct_df = (
        members.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.hash("fingerprint"))
    )
    roots = connected_components(find_hamming_edges(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    members = salted_join(members, roots, "fingerprint", spread_by="key")
    members = settle(members.withColumn("root", F.coalesce("root", "fingerprint")))
    representatives = members.groupBy("root").agg(F.min("key").alias("leader"))
    return salted_join(members, representatives, "root", spread_by="key")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8(pc.ascii_lower(texts))
    words, word_starts = split_words(data, offsets)
    word_offsets = np.searchsorted(word_starts, offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)

    space = pa.scalar(" ", words.type)
    joined = to_utf8(
        pc.binary_join(to_list_array(words, np.array([0, len(words)])), space)
    )[0].tobytes()
    byte_offsets = to_utf8(words)[1] + np.arange(len(words) + 1)
    shingle_starts = concat_ranges(word_offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = zip(
        byte_offsets[shingle_starts].tolist(), (byte_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], _HASH_SEED) for a, b in spans], np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(n_shingles)
    hash_offsets = lengths_to_offsets(n_shingles)[nonempty_rows]
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, hash_offsets)
        fingerprints[nonempty_rows] |= (
            2 * bit_counts > n_shingles[nonempty_rows]
        ).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _find_edges_within_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each entry with the preceding entries in its bucket, including across batches."""
    carryover = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        fingerprints = entries[0]
        bucket_keys = entries[1:]
        bucket_starts = np.flatnonzero(
            np.r_[True, (bucket_keys[:, 1:] != bucket_keys[:, :-1]).any(axis=0)]
        )
        n_preceding = (
            np.arange(len(fingerprints))
            - bucket_starts[
                offsets_to_segment_ids(np.r_[bucket_starts, len(fingerprints)])
            ]
        )
        rows = np.arange(carryover.shape[1], len(fingerprints))
        edges = [entries[:2, :0]]
        n_edges = 0
        for lag in range(1, n_preceding.max() + 1):
            rows = rows[n_preceding[rows] >= lag]
            pairs = np.stack([fingerprints[rows], fingerprints[rows - lag]])
            hamming_distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            edges.append(pairs[:, hamming_distances <= radius])
            if (n_edges := n_edges + edges[-1].shape[1]) > _EDGES_PER_CONTRACTION:
                edges = [np.stack(contract_to_stars(*np.hstack(edges)))]
                n_edges = 0
        yield pa.record_batch(
            list(contract_to_stars(*np.hstack(edges))), ["node", "root"]
        )
        carryover = entries[:, bucket_starts[-1] :]
