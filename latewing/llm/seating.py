"""Distributed Gibbs sampling for a hierarchical Pitman-Yor bigram model, over sharded counts.

In the Chinese restaurant franchise representation, each context word is a restaurant whose
customers are the words that follow it. Each of its tables sends a customer to a shared parent
restaurant with a uniform base distribution (Teh, 2006). Predictions depend on the seating only
through the table count of each dish (word type), so those counts are sampled and the seating
arrangements are marginalised out (Buntine and Hutter, 2010).

Table counts are coupled through their restaurant's total and through the parent. Two auxiliary
variables decouple them: a gamma-distributed rate per restaurant, and the parent distribution
itself. Given both, all counts can be resampled in parallel. A sweep therefore has two steps, each
a shuffle of ``Parcel`` messages: ``reseat_cell`` samples the bigram table counts, and
``reseat_parent`` samples the remaining per-word variables.

Words are partitioned into ``grid`` groups, and a bigram is assigned to the cell indexed by its two
words' groups. This limits skew, as even the most frequent word's bigrams are spread over a whole
row and column of cells. A model stores:

================================  ==============================================================
``single pairs``                  context, word and count (1) of a cell's singleton bigrams
``repeated pairs``                the same fields for the cell's other bigrams
``pair seating <sweep>``          table counts of the repeated bigrams
``words``                         a shard's words; their counts as a word and as a context; and
                                  their singleton-bigram table counts as a word and as a context
``word seating <sweep>``          the table count of each word's restaurant; the word's customer
                                  and table counts in the parent
================================  ==============================================================
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from latewing.llm.parcels import ShardInbox, Parcel, pack_records, scatter
from latewing.llm.word_codes import WordIndex

MAX_EXACT_CUSTOMERS = 512


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters: the per-table ``discount`` and the concentration, ``strength``."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def for_new_tables(self, total_tables: np.ndarray | float) -> np.ndarray:
        """Return the unnormalised probability of opening a new table (backing off to the parent)."""
        return self.strength + self.discount * total_tables

    def draw_rate(
        self, total_tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        return self.discount * rng.gamma(
            self.for_new_tables(total_tables) / self.discount
        )


@dataclass(frozen=True)
class FranchiseConfig:
    """Settings shared by all sampler steps: the priors of both levels, the grid size and the seed."""

    contexts: PitmanYorPrior
    parent: PitmanYorPrior
    grid: int
    seed: int

    def shard_of(self, words: np.ndarray) -> np.ndarray:
        return words % self.grid**2

    def cell_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        # Avoid %: in NumPy, floor division by a constant is many times faster than modulo.
        rows, columns = (
            codes - codes // self.grid * self.grid for codes in (contexts, words)
        )
        return rows * self.grid + columns


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to ``rate**t S(c, t)``.

    ``S`` are the generalised Stirling numbers, the total weight of all ways to seat ``c`` customers
    at ``t`` tables. Above ``MAX_EXACT_CUSTOMERS``, a binomial matched to the saddle-point mean and
    variance is used instead; at that size, being off by one table barely affects a probability.
    """
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates, 1e-300)
    remaining = np.flatnonzero(customers > 1)
    for max_count in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        in_bucket = customers[remaining] <= max_count
        bucket = remaining[in_bucket]
        remaining = remaining[~in_bucket]
        weights = (
            _log_stirling(discount)[: max_count + 1, 1 : max_count + 1]
            .T[:, customers[bucket]]
            .copy()
        )
        weights += np.arange(max_count)[:, None] * np.log(rates[bucket])
        weights -= weights.max(axis=0)
        weights = np.exp(np.maximum(weights, -50)).cumsum(axis=0)
        tables[bucket] += (weights < weights[-1] * rng.random(len(bucket))).sum(axis=0)
    if not len(remaining):
        return tables
    mean, variance = _table_moments(customers[remaining], rates[remaining], discount)
    trials = np.maximum(
        np.rint(mean / np.clip(1 - variance / mean, 1e-6, 1)), np.ceil(mean)
    )
    tables[remaining] += rng.binomial(trials.astype(np.int64), mean / trials)
    return np.minimum(tables, customers)


@cache
def _log_stirling(discount: float) -> np.ndarray:
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0
    for n_customers in range(1, MAX_EXACT_CUSTOMERS):
        log_s[n_customers + 1, 1:] = log_s[n_customers, :-1]
        n_tables = np.arange(1, n_customers + 1)
        existing_table_term = log_s[n_customers, n_tables] + np.log(
            n_customers - discount * n_tables
        )
        log_s[n_customers + 1, n_tables] = np.logaddexp(
            log_s[n_customers + 1, n_tables], existing_table_term
        )
    return log_s


def _table_moments(customers: np.ndarray, rates: np.ndarray, discount: float) -> tuple:
    """Approximate the mean and variance of ``tables - 1``, finding the saddle point by bisection."""
    logit = np.zeros(len(customers))
    for step in 256 / 2.0 ** np.arange(36):
        log_expected = (
            np.log(rates)
            - np.logaddexp(0, -logit)
            + (1 - discount) * np.logaddexp(0, logit)
        )
        logit += np.where(log_expected < np.log(customers), step, -step)
    log_complement = -np.logaddexp(0, logit)
    mean = -rates / discount * np.expm1(discount * log_complement)
    odds = np.exp(np.minimum(logit, 100))
    dispersion = 1 + (1 - discount) * odds
    # Next-order term of the expansion, damped where one table holds nearly all customers.
    correction = (dispersion - 1) * (1 + odds) / dispersion**2 / 2 - 1
    damping = -np.expm1(-np.sqrt(2 * rates * np.exp(discount * log_complement)))
    return mean + damping * correction, mean - customers / dispersion


def open_cell(franchise: FranchiseConfig, delivery: ShardInbox) -> Iterator[Parcel]:
    """Aggregate a cell's bigram counts. Singletons always have one table and are never sampled."""
    partial_counts = delivery.all("counts", 3)
    index = WordIndex(partial_counts[:2])
    keys = index.places(partial_counts[0]) * len(index) + index.places(
        partial_counts[1]
    )
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    customers = np.add.reduceat(partial_counts[2][order], group_starts)
    (context_idx, word_idx), is_singleton = (
        np.divmod(keys[order[group_starts]], len(index)),
        customers == 1,
    )
    bigrams = np.stack([index.codes[context_idx], index.codes[word_idx], customers])
    yield pack_records(
        delivery.shard,
        "single pairs",
        bigrams.compress(is_singleton, axis=1),
        [customers.sum()],
    )
    yield pack_records(
        delivery.shard, "repeated pairs", bigrams.compress(~is_singleton, axis=1)
    )
    totals = [
        index.sums(idx, values)
        for values in (customers, is_singleton)
        for idx in (word_idx, context_idx)
    ]
    yield from scatter(
        franchise.shard_of(index.codes), "word totals", [index.codes, *totals]
    )


def open_words(delivery: ShardInbox) -> Iterator[Parcel]:
    """Aggregate the per-cell totals for a shard's words."""
    codes, *totals = delivery.all("word totals", 5)
    index = WordIndex(codes)
    word_idx = index.places(codes)
    totals = [index.sums(word_idx, values) for values in totals]
    yield pack_records(
        delivery.shard, "words", [index.codes, *totals], [totals[0].sum(), len(index)]
    )


def reseat_cell(
    franchise: FranchiseConfig, sweep: int, parent_mass: float, delivery: ShardInbox
) -> Iterator[Parcel]:
    """Draw the tables of a cell's repeated pairs, and report them to their words' shards."""
    bigrams = delivery.all("repeated pairs", 3)
    discount = franchise.contexts.discount
    index = WordIndex(bigrams[:2])
    context_idx = index.places(bigrams[0])
    word_idx = index.places(bigrams[1])
    customers = bigrams[2]
    if "weights" in delivery:
        codes, *weights = delivery.all("weights", 3)
        rate, mass = (_decode_float24(field[np.argsort(codes)]) for field in weights)
        rng = np.random.default_rng([franchise.seed, sweep, delivery.shard, 1])
        tables = sample_table_counts(
            customers, rate[context_idx] * mass[word_idx] / parent_mass, discount, rng
        )
    else:
        tables = (customers**discount).astype(np.int64)
    yield pack_records(delivery.shard, f"pair seating {sweep}", [tables])
    source_cells = np.full(len(index), delivery.shard)
    table_totals = [
        index.codes,
        source_cells,
        index.sums(word_idx, tables),
        index.sums(context_idx, tables),
    ]
    yield from scatter(franchise.shard_of(index.codes), "tables", table_totals)


def reseat_parent(
    franchise: FranchiseConfig, sweep: int, base_rate: float, delivery: ShardInbox
) -> Iterator[Parcel]:
    """Sample a shard's parent table counts, then send new word weights back to the source cells.

    ``base_rate`` is the parent's auxiliary rate times the uniform probability of a word. It also
    serves as the word's share of the mass that the parent reserves for new tables.
    """
    yield from delivery.forward(f"pair seating {sweep}")
    words, _, _, customers, context_tables = delivery.all("words", 5)
    received_codes, source_cells, cell_customers, cell_tables = delivery.all(
        "tables", 4
    )
    index = WordIndex(words)
    word_idx = index.places(received_codes)
    customers += index.sums(word_idx, cell_customers)
    context_tables += index.sums(word_idx, cell_tables)

    rng = np.random.default_rng([franchise.seed, sweep, delivery.shard, 2])
    discount = franchise.parent.discount
    parent_tables = sample_table_counts(
        customers, np.full(len(words), base_rate), discount, rng
    )
    mass = rng.gamma(customers - discount * parent_tables + base_rate)
    rate = franchise.contexts.draw_rate(context_tables, rng)
    totals = [customers.sum(), parent_tables.sum(), mass.sum()]
    yield pack_records(
        delivery.shard,
        f"word seating {sweep}",
        [context_tables, customers, parent_tables],
        totals,
    )
    yield from scatter(
        source_cells,
        "weights",
        [
            received_codes,
            _encode_float24(rate[word_idx]),
            _encode_float24(mass[word_idx]),
        ],
    )


def _encode_float24(weights: np.ndarray) -> np.ndarray:
    """Quantise positive floats to 24 bits (five significant digits), which parcels pack best."""
    return weights.astype(np.float32).view(np.int32) >> 7


def _decode_float24(encoded: np.ndarray) -> np.ndarray:
    return (encoded.astype(np.int32) << 7 | 64).view(np.float32).astype(np.float64)
