"""Score texts with a hierarchical Pitman-Yor bigram model of the whole corpus.

Tokens are the words, with A to Z lower-cased, plus one end token. Nothing is pruned: the model
stores every word and bigram in a sharded table that is never collected or broadcast. A token's
probability is its predictive probability averaged over several sampled seating arrangements; see
``latewing.llm.seating``. All out-of-vocabulary words are treated as a single unknown word.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm import seating
from latewing.llm.arrays import (
    mark_group_starts,
    lookup_sorted,
    coalesce_batches,
    lengths_to_offsets,
    iter_slices,
)
from latewing.llm.corpus import sanitize_text
from latewing.llm.parcels import (
    PARCEL_SCHEMA,
    ShardInbox,
    Parcel,
    ShuffleRoute,
    to_record_batches,
    to_arrow_table,
    shuffle_and_apply,
    scatter,
)
from latewing.llm.seating import FranchiseConfig, PitmanYorPrior
from latewing.llm.shuffles import configure_executors, settle
from latewing.llm.word_codes import END, WordCodes, WordIndex
from latewing.sources.storage import create_scratch_folder, scratch_scope

TEXT_BYTES_PER_CELL = 16 << 20
MAX_GRID_SIZE = 2_048

_SLICE_BYTES = 12 << 20
_TOKENS_PER_CHUNK = 1 << 17
_PAIR_KINDS = ("single pairs", "repeated pairs")
# Log probabilities are summed in fixed point so that the result is independent of summation order.
_FIXED_POINT_RESOLUTION = 2.0**-32


class GibbsSample(NamedTuple):
    """A Gibbs sample retained for prediction, with the totals of its parent restaurant."""

    sweep: int
    customers: float
    tables: float


@dataclass(frozen=True)
class ModelSummary:
    """Model configuration and global statistics needed by every task."""

    franchise: FranchiseConfig
    n_tokens: int
    n_words: int
    samples: list[GibbsSample]


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model whose counts and seating arrangements are kept as parcels in shared storage."""

    shards: DataFrame
    codes: Broadcast
    summary: ModelSummary

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log probability and perplexity of each document.

        Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``,
        ``score`` and ``perplexity``. ``score`` is the log10 probability of the whole text, and
        ``base_score`` is the same under a baseline unigram model with add-0.5 smoothing.
        ``n_known`` counts the tokens seen in training. Null or empty text is scored as the end
        token alone. Rows with duplicate or null ids are scored independently, other columns are
        ignored, and empty input yields no rows.
        """
        texts = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        n_rows, n_ids, text_bytes = texts.agg(
            F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text") + 1)
        ).first()
        # The variant disambiguates rows that share an id, and is odd for a null id. When ids are
        # unique it is set to zero, which compresses to almost nothing.
        variant = F.shiftleft(F.xxhash64("text"), 1) + F.isnull("doc_id").cast("long")
        keyed_df = texts.select(
            "text",
            F.zeroifnull("doc_id").alias("id"),
            (F.lit(0) if n_ids == n_rows else variant).alias("variant"),
        ).withColumn("draw", F.hash("id", "variant"))
        summary = self.summary
        lanes = self._lanes(text_bytes or 0)
        n_lanes = int(lanes.sum())
        token_route = ShuffleRoute.to(n_lanes, "tokens")
        totals_route = ShuffleRoute.to(n_lanes, "tallies")
        scatter_tokens = partial(
            _scatter_tokens, summary.franchise, self.codes, lanes, token_route
        )
        tokens = token_route.arrivals(
            keyed_df.mapInArrow(scatter_tokens, PARCEL_SCHEMA)
        )

        is_word = F.col("kind").startswith("word")
        requests = shuffle_and_apply(
            tokens, partial(_request_word_stats, summary.franchise)
        )
        word_stats = shuffle_and_apply(
            requests.union(self.shards.filter(is_word)),
            partial(_serve_word_stats, summary),
        )
        model_df = word_stats.union(
            _replicate_to_lanes(self.shards.filter(~is_word), lanes)
        )

        def score_cell(token_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
            return to_arrow_table(
                _score_cell(
                    summary,
                    totals_route,
                    n_lanes,
                    ShardInbox(token_rows),
                    ShardInbox(model_rows),
                )
            )

        cells = tokens.groupBy("shard").cogroup(model_df.groupBy("shard"))
        partial_sums = totals_route.arrivals(
            cells.applyInArrow(score_cell, PARCEL_SCHEMA)
        ).groupBy("shard")
        scores = partial_sums.applyInArrow(
            _aggregate_by_document,
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def _lanes(self, text_bytes: int) -> np.ndarray:
        """Return the number of salted partitions (lanes) per cell, based on training data skew."""
        n_cells = self.summary.franchise.grid**2
        cell_counts = self.shards.filter(F.col("kind") == _PAIR_KINDS[0])
        cell_counts = cell_counts.select(
            "shard", F.col("sums")[0].alias("n_tokens")
        ).toArrow()
        n_tokens = np.bincount(cell_counts["shard"], cell_counts["n_tokens"], n_cells)
        fractions = n_tokens / max(self.summary.n_tokens, 1)
        n_tasks = max(n_cells, text_bytes / TEXT_BYTES_PER_CELL) / 2
        return np.ceil(np.maximum(fractions, 1 / n_cells) * n_tasks).astype(np.int32)


def fit_pitman_yor(
    documents: DataFrame,
    context_prior: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=100.0),
    parent_prior: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=10.0),
    burn_in: int = 4,
    n_samples: int = 4,
    min_grid: int = 8,
    seed: int = 42,
) -> PitmanYorModel:
    """Count bigrams, run ``burn_in`` Gibbs sweeps, and retain the next ``n_samples`` as samples.

    The model depends on the texts and these settings, but not on the partitioning or the cluster.
    A model fitted on no documents assigns probability 1 to every token.
    """
    if burn_in < 1 or n_samples < 1:
        raise ValueError("At least one sweep must precede the samples, and one be kept")
    spark = documents.sparkSession
    configure_executors(spark)
    texts = documents.select(sanitize_text().alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    grid_size = min(
        max(math.ceil((text_bytes / TEXT_BYTES_PER_CELL) ** 0.5), min_grid),
        MAX_GRID_SIZE,
    )
    franchise = FranchiseConfig(context_prior, parent_prior, grid_size, seed)
    model_dir = create_scratch_folder(spark)
    codes = spark.sparkContext.broadcast(WordCodes.learn(texts, text_bytes))
    with scratch_scope():
        route = ShuffleRoute.to(grid_size**2, "counts")
        counts = texts.mapInArrow(
            partial(_count_pairs, franchise, codes, route), PARCEL_SCHEMA
        )
        cells = settle(
            shuffle_and_apply(
                route.arrivals(counts), partial(seating.open_cell, franchise)
            )
        )
        words = settle(
            shuffle_and_apply(_filter_by_kind(cells, "word totals"), seating.open_words)
        )
        repeated_pairs = settle(_filter_by_kind(cells, "repeated pairs"))
        n_tokens, n_words = _aggregate_sums(words, 2)

        rng = np.random.default_rng(seed)
        state, tables, mass, samples, sample_dfs = (
            repeated_pairs.limit(0),
            n_words,
            1.0,
            [],
            [],
        )
        for sweep in range(burn_in + n_samples):
            base_rate = parent_prior.draw_rate(tables, rng) / (n_words + 1)
            resample_cell = partial(seating.reseat_cell, franchise, sweep, mass)
            resample_parent = partial(
                seating.reseat_parent, franchise, sweep, base_rate
            )
            cell_updates = shuffle_and_apply(
                repeated_pairs.union(_filter_by_kind(state, "weights")), resample_cell
            )
            state = settle(
                shuffle_and_apply(cell_updates.union(words), resample_parent)
            )
            customers, tables, mass = _aggregate_sums(state, 3)
            mass += rng.gamma(base_rate)
            if sweep >= burn_in:
                samples.append(GibbsSample(sweep, customers, tables))
                sample_dfs.append(state.filter(F.col("kind") != "weights"))
        shards = reduce(
            DataFrame.union, [_filter_by_kind(cells, *_PAIR_KINDS), words, *sample_dfs]
        )
        shards.write.mode("append").parquet(model_dir)
    summary = ModelSummary(franchise, int(n_tokens), int(n_words), samples)
    return PitmanYorModel(
        spark.read.schema(PARCEL_SCHEMA).parquet(model_dir), codes, summary
    )


def _filter_by_kind(parcels: DataFrame, *kinds: str) -> DataFrame:
    return parcels.filter(F.col("kind").isin(*kinds))


def _aggregate_sums(parcels: DataFrame, n_sums: int) -> list[float]:
    totals = parcels.agg(*(F.sum(F.get("sums", i)) for i in range(n_sums))).first()
    return [total or 0.0 for total in totals]


def _replicate_to_lanes(cells: DataFrame, lanes: np.ndarray) -> DataFrame:
    """Replicate each cell to all its lanes. ``MAX_GRID_SIZE`` bounds the broadcast table's size."""
    offsets = lengths_to_offsets(lanes)
    lane_ranges = np.int32([np.arange(len(lanes)), offsets[:-1], offsets[1:] - 1])
    lane_ranges = cells.sparkSession.createDataFrame(
        pa.table(list(lane_ranges), ["shard", "first", "last"])
    )
    lane_id = F.explode(F.sequence("first", "last"))
    return (
        cells.join(F.broadcast(lane_ranges), "shard")
        .withColumn("shard", lane_id)
        .drop("first", "last")
    )


def _count_pairs(
    franchise: FranchiseConfig,
    codes: Broadcast,
    route: ShuffleRoute,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for batch in coalesce_batches(batches, _SLICE_BYTES * 3 // 4):
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            words = codes.value.tokens(batch["text"][row_slice])[0]
            index = WordIndex(words)
            words = index.places(words)
            keys, counts = np.unique(
                np.roll(words, 1) * len(index) + words, return_counts=True
            )
            contexts = keys // max(len(index), 1)
            pairs = index.codes[contexts], index.codes[keys - contexts * len(index)]
            yield from to_record_batches(
                route.send(partition_id, franchise.cell_of(*pairs), [*pairs, counts])
            )


def _scatter_tokens(
    franchise: FranchiseConfig,
    codes: Broadcast,
    lanes: np.ndarray,
    route: ShuffleRoute,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    lane_offsets = lengths_to_offsets(lanes)
    for batch in coalesce_batches(batches, _SLICE_BYTES * 3 // 4):
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            words, lengths = codes.value.tokens(batch["text"][row_slice])
            *doc_keys, salt = (
                column[row_slice].to_numpy().repeat(lengths)
                for column in batch.columns[1:]
            )
            contexts = np.roll(words, 1)
            cell = franchise.cell_of(contexts, words)
            lane = lane_offsets.take(cell) + salt % lanes.take(cell)
            yield from to_record_batches(
                route.send(partition_id, lane, [contexts, words, *doc_keys])
            )


def _request_word_stats(
    franchise: FranchiseConfig, delivery: ShardInbox
) -> Iterator[Parcel]:
    chunks = delivery.in_portions("tokens", 4 * _TOKENS_PER_CHUNK)
    words = WordIndex(
        np.concatenate([WordIndex(tokens[:2]).codes for tokens in chunks])
    ).codes
    return scatter(
        franchise.shard_of(words),
        "questions",
        [words, np.full(len(words), delivery.shard)],
    )


def _serve_word_stats(summary: ModelSummary, delivery: ShardInbox) -> Iterator[Parcel]:
    """Send each requesting shard the counts and seatings of its words, skipping unknown words."""
    seatings = [
        delivery.all(f"word seating {sample.sweep}", 3) for sample in summary.samples
    ]
    word_stats = np.vstack([delivery.all("words", 5)[:3], *seatings])
    requested_words, requesters = delivery.all("questions", 2)
    word_idx = WordIndex(word_stats[0]).places(requested_words)
    return scatter(
        requesters[word_idx >= 0],
        "facts",
        word_stats.take(word_idx[word_idx >= 0], axis=1),
    )


class _CellLookup:
    """Lookup tables for one cell's bigrams and the words it requested.

    Every table ends with a default entry for unknown keys, which index -1 selects.
    """

    def __init__(self, summary: ModelSummary, model_inbox: ShardInbox):
        context_prior = summary.franchise.contexts
        parent_prior = summary.franchise.parent
        sweeps, total_customers, total_tables = (
            np.c_[list(values)] for values in zip(*summary.samples)
        )
        word_stats = model_inbox.all("facts", 3 + 3 * len(sweeps))
        self._index = WordIndex(word_stats[0])
        word_stats = np.pad(
            word_stats.take(np.argsort(word_stats[0]), axis=1), [(0, 0), (0, 1)]
        )
        (_, counts, context_counts), context_tables = word_stats[:3], word_stats[3::3]
        self._is_known = counts > 0
        self._base = _to_fixed_point_log10(
            (counts + 0.5) / (summary.n_tokens + 0.5 * (summary.n_words + 1))
        )

        uniform_weight = parent_prior.for_new_tables(total_tables) / (
            summary.n_words + 1
        )
        parent_weight = (
            word_stats[4::3] - parent_prior.discount * word_stats[5::3] + uniform_weight
        )
        self._in_parent = (
            parent_weight / (parent_prior.strength + total_customers)
        ).T.copy()
        self._to_parent = (
            context_prior.for_new_tables(context_tables) / len(sweeps)
        ).T.copy()
        self._all_weight = context_prior.strength + context_counts

        single, repeated = (model_inbox.all(kind, 3) for kind in _PAIR_KINDS)
        mean_tables = np.mean(
            [model_inbox.all(f"pair seating {sweep}", 1)[0] for (sweep,) in sweeps],
            axis=0,
        )
        weights = np.r_[
            single[2] - context_prior.discount,
            repeated[2] - context_prior.discount * mean_tables,
        ]
        context_idx, word_idx, keys = self._places(
            *np.hstack([single[:2], repeated[:2]])
        )
        order = np.flatnonzero((context_idx >= 0) & (word_idx >= 0))
        order = order[np.argsort(keys[order], kind="stable")]
        self._keys = keys[order]
        self._own_weight = np.r_[weights[order], 0]

    def tallies(self, tokens: np.ndarray) -> np.ndarray:
        """Sum the end, total and known token counts and both fixed-point scores by (id, variant)."""
        context_idx, word_idx, keys = self._places(*tokens[:2])
        order = np.argsort(keys)
        weight = np.empty(len(keys))
        weight[order] = self._own_weight.take(lookup_sorted(self._keys, keys[order]))
        per_sample = self._to_parent.take(context_idx, axis=0), self._in_parent.take(
            word_idx, axis=0
        )
        weight += np.einsum("ij,ij->i", *per_sample)
        score = _to_fixed_point_log10(weight / self._all_weight.take(context_idx))
        metrics = [
            tokens[1] == END,
            np.ones_like(word_idx),
            self._is_known[word_idx],
            self._base[word_idx],
            score,
        ]
        return _sum_by_document(tokens[2:], metrics)

    def _places(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        context_idx = self._index.places(contexts)
        word_idx = self._index.places(words)
        return context_idx, word_idx, context_idx * (len(self._index) + 1) + word_idx


def _score_cell(
    summary: ModelSummary,
    route: ShuffleRoute,
    n_shards: int,
    token_inbox: ShardInbox,
    model_inbox: ShardInbox,
) -> Iterator[Parcel]:
    """Score a cell's tokens, pre-aggregate by document, and hash-partition the sums by document."""
    if "tokens" in token_inbox:
        chunks = token_inbox.in_portions("tokens", _TOKENS_PER_CHUNK)
        partial_sums = np.hstack(
            list(map(_CellLookup(summary, model_inbox).tallies, chunks))
        )
        doc_hash = (partial_sums[0] ^ partial_sums[1]) * 0x1E3779B97F4A7C15 >> 32
        yield from route.send(token_inbox.shard, doc_hash % n_shards, partial_sums)


def _aggregate_by_document(parcels: pa.Table) -> pa.Table:
    """Merge partial sums into one result per input row.

    Duplicate rows are summed together, so their end-token count gives the number of copies.
    """
    totals = ShardInbox(parcels).all("tallies", 7)
    totals = totals.take(np.lexsort(totals[:2]), axis=1)
    totals = _sum_by_document(totals[:2], totals[2:])
    ids, variants, n_copies, *sums = totals.repeat(totals[2], axis=1)
    n_tokens, n_known, base_score, score = (total // n_copies for total in sums)
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=variants % 2 == 1),
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": base_score * _FIXED_POINT_RESOLUTION,
            "score": score * _FIXED_POINT_RESOLUTION,
        }
    )


def _sum_by_document(doc_keys: np.ndarray, metrics: Iterable[np.ndarray]) -> np.ndarray:
    group_starts = np.flatnonzero(mark_group_starts(*doc_keys))
    sums = [np.add.reduceat(values, group_starts, dtype=np.int64) for values in metrics]
    return np.vstack([doc_keys[:, group_starts], *sums])


def _to_fixed_point_log10(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _FIXED_POINT_RESOLUTION).astype(np.int64)
