import math
import time
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latewing.llm import queries, seating, word_codes
from latewing.llm.parcels import (
    ShardInbox,
    ShuffleRoute,
    to_arrow_table,
    pack_records,
    scatter,
)
from latewing.llm.pitman_yor import fit_pitman_yor
from latewing.llm.seating import FranchiseConfig, PitmanYorPrior, sample_table_counts
from latewing.llm.word_codes import END
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, lowercase_words, random_text
from tests.support import assert_same_rows, inject_task_failures

FAST_FIT_OPTIONS = {"burn_in": 1, "n_samples": 2, "min_grid": 2}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(n, 200, "ab") for n in range(8)),
    "again " * 20_000,
]


def tokens(text):
    return [*lowercase_words(text), ""]


def log_stirling(customers, discount):
    """Return the log generalised Stirling numbers for 1, 2, ..., ``customers`` tables."""
    row = np.zeros(1)
    for n_seated in range(1, customers):
        log_join_weights = row + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        row = np.logaddexp(np.r_[log_join_weights, -np.inf], np.r_[-np.inf, row])
    return row


def group_messages_by_shard(messages):
    shards = sorted({msg["shard"] for msg in messages})
    return [
        ShardInbox(to_arrow_table(msg for msg in messages if msg["shard"] == n))
        for n in shards
    ]


@pytest.fixture(scope="module")
def few_common_words():
    """Cap the common-word vocabulary so most words get no small code, as in a large corpus."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_codes, "MAX_COMMON_WORDS", 30)
        yield


@pytest.fixture(scope="module")
def model(spark, few_common_words):
    return fit_pitman_yor(make_corpus(spark, TEXTS), **FAST_FIT_OPTIONS)


@given(
    st.lists(st.tuples(st.integers(0, 1 << 24), st.integers(-(2**63), 2**63 - 1))),
    st.integers(1, 99),
)
def test_packed_records_round_trip(records, n_repeats):
    matrix = np.array(records * n_repeats, np.int64).reshape(-1, 2).T
    assert np.array_equal(
        group_messages_by_shard([pack_records(0, "any", matrix)])[0].all("any", 2),
        matrix,
    )


def test_scatter_to_many_shards_has_similar_cost_in_either_memory_layout():
    records = np.random.default_rng(0).integers(0, 1_000, (7, 200_000))

    def time_scatter(matrix):
        start = time.process_time()
        return list(scatter(records[0], "any", matrix)), time.process_time() - start

    (expected, c_order_time), (actual, f_order_time) = time_scatter(
        records
    ), time_scatter(np.asfortranarray(records))
    assert actual == expected and f_order_time < 4 * c_order_time


def test_relays_route_each_record_to_its_shard_with_bounded_fan_out():
    route = ShuffleRoute.to(4_900, "any")
    shards = np.random.default_rng(0).permutation(4_900)
    sent = list(route.send(123, shards, [shards]))
    assert len(sent) == 70
    repacked = [
        msg for relay in group_messages_by_shard(sent) for msg in route.repack(relay)
    ]
    received = {
        msg["shard"]: group_messages_by_shard([msg])[0].all("any", 1).item()
        for msg in repacked
    }
    assert (
        received == {shard: shard for shard in range(4_900)} and len(repacked) == 4_900
    )


def test_relayed_shuffle_matches_direct_shuffle_scores(spark, model, monkeypatch):
    direct_scores = model.score(make_corpus(spark, TEXTS)).collect()
    monkeypatch.setattr("latewing.llm.parcels.MAX_FAN_OUT", 1)
    relayed_model = fit_pitman_yor(make_corpus(spark, TEXTS), **FAST_FIT_OPTIONS)
    monkeypatch.setattr("latewing.llm.pitman_yor.TEXT_BYTES_PER_CELL", 2_000)
    assert sorted(relayed_model.score(make_corpus(spark, TEXTS)).collect()) == sorted(
        direct_scores
    )


@pytest.mark.parametrize("customers", [2, 7, 512, 513, 3_000])
@pytest.mark.parametrize("rate", [0.01, 3, 200, 9_000])
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    tables = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, 0.8) + tables * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    std = math.sqrt(probs @ (tables - mean) ** 2)
    samples = sample_table_counts(
        np.full(8_000, customers), np.full(8_000, rate), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.08 * std + 0.001)
    assert samples.std() == pytest.approx(std, rel=0.08, abs=0.02)


def test_gibbs_sweeps_match_exact_posterior_on_tiny_corpus():
    counts = [(1, 1, 5), (1, -2, 3), (-2, 1, 4), (-2, -2, 1)]
    prior = PitmanYorPrior(0.5, 2.0)

    def restaurant_log_prob(customers, tables):
        log_new_tables = np.log(
            prior.strength + prior.discount * np.arange(sum(tables))
        ).sum()
        log_seatings = sum(
            log_stirling(c, prior.discount)[t - 1] for c, t in zip(customers, tables)
        )
        return (
            log_new_tables
            + log_seatings
            - np.log(prior.strength + np.arange(sum(customers))).sum()
        )

    posterior = Counter()
    for aa, ab, ba in product(range(1, 6), range(1, 4), range(1, 5)):
        context_log_prob = restaurant_log_prob([5, 3], [aa, ab]) + restaurant_log_prob(
            [4, 1], [ba, 1]
        )
        for parent_tables in product(range(1, aa + ba + 1), range(1, ab + 2)):
            parent_log_prob = restaurant_log_prob(
                [aa + ba, ab + 1], parent_tables
            ) - sum(parent_tables) * math.log(3)
            posterior[aa + ab + ba + 1] += math.exp(context_log_prob + parent_log_prob)

    franchise = FranchiseConfig(prior, prior, grid=1, seed=0)
    rng = np.random.default_rng(0)
    (counts_inbox,) = group_messages_by_shard(
        [pack_records(0, "counts", np.transpose(counts))]
    )
    cell_messages = list(seating.open_cell(franchise, counts_inbox))
    word_messages, state, totals = (
        list(seating.open_words(*group_messages_by_shard(cell_messages))),
        [],
        [],
    )
    tables, mass = 2, 1.0
    for sweep in range(700):
        base_rate = prior.draw_rate(tables, rng) / 3
        cell_updates = list(
            seating.reseat_cell(
                franchise, sweep, mass, *group_messages_by_shard(cell_messages + state)
            )
        )
        state = list(
            seating.reseat_parent(
                franchise,
                sweep,
                base_rate,
                *group_messages_by_shard(cell_updates + word_messages),
            )
        )
        ((customers, tables, mass),) = [msg["sums"] for msg in state if msg["sums"]]
        mass += rng.gamma(base_rate)
        totals.append(customers)
    expected = np.average(list(posterior), weights=list(posterior.values()))
    assert np.mean(totals) == pytest.approx(expected, abs=0.35)


def reference_score(model, text):
    """Score ``text`` token by token, applying the predictive rule to the model's stored seatings."""

    def encode_bigrams(text):
        codes = model.codes.value.tokens(pa.array([text or ""]))[0].tolist()
        assert (
            len(set(zip(codes, tokens(text), strict=True)))
            == len(set(codes))
            == len({*tokens(text)})
        )
        return pairwise([END, *codes])

    summary, probs = model.summary, []
    context_prior = summary.franchise.contexts
    parent_prior = summary.franchise.parent
    shards = group_messages_by_shard(model.shards.toArrow().to_pylist())
    for sweep, *_ in summary.samples:
        customers, tables, parent_tables = Counter(), Counter(), Counter()
        for shard in shards:
            table_counts = shard.all(f"word seating {sweep}", 3)[2]
            parent_tables.update(dict(zip(shard.all("words", 5)[0], table_counts)))
            pairs = [*shard.all("repeated pairs", 3).T, *shard.all("single pairs", 3).T]
            table_counts = [
                *shard.all(f"pair seating {sweep}", 1)[0],
                *[1] * len(pairs),
            ]
            for (u, w, n), t in zip(pairs, table_counts):
                assert 1 <= t <= n
                customers.update({(u, w): n, (u, None): n})
                tables.update({(u, w): t, (u, None): t, (None, w): t, None: t})
        assert {
            pair: n for pair, n in customers.items() if pair[1] is not None
        } == Counter(pair for text in TEXTS for pair in encode_bigrams(text))
        base_mass = (
            parent_prior.strength + parent_prior.discount * parent_tables.total()
        )
        base_mass /= len(parent_tables) + 1
        probs.append([])
        for u, w in encode_bigrams(text):
            backoff_mass = (
                tables[None, w] - parent_prior.discount * parent_tables[w] + base_mass
            )
            backoff_mass /= parent_prior.strength + tables[None]
            backoff_mass *= (
                context_prior.strength + context_prior.discount * tables[u, None]
            )
            discounted_count = customers[u, w] - context_prior.discount * tables[u, w]
            probs[-1].append(
                (discounted_count + backoff_mass)
                / (context_prior.strength + customers[u, None])
            )
    return float(np.log10(np.mean(probs, axis=0)).sum())


def test_scores_average_predictions_over_stored_samples(spark, model):
    texts = [
        TEXTS[-1],
        TEXTS[-2],
        random_text(99, 300, "abc"),
        "never seen",
        None,
        None,
        "x",
        "X y",
    ]
    ids = [1, 2, 3, 4, 5, 5, None, None]
    actual = (
        model.score(make_corpus(spark, texts, ids))
        .select("doc_id", "n_tokens", "score")
        .collect()
    )
    expected = [
        (n, len(tokens(t)), reference_score(model, t)) for n, t in zip(ids, texts)
    ]
    assert_same_rows(actual, expected, tolerance=1e-5)


def test_scores_are_unaffected_by_partitioning_and_task_failures(spark, model):
    df = make_corpus(spark, TEXTS).select("doc_id", "text")
    flaky_df = inject_task_failures(df.repartition(2))
    expected = sorted(model.score(df).collect())
    assert (
        sorted(fit_pitman_yor(flaky_df, **FAST_FIT_OPTIONS).score(flaky_df).collect())
        == expected
    )


def test_fit_and_score_handle_empty_input(spark, model):
    assert model.score(make_corpus(spark, [])).collect() == []
    untrained_model = fit_pitman_yor(make_corpus(spark, []), **FAST_FIT_OPTIONS)
    assert untrained_model.score(make_corpus(spark, ["a b"])).collect() == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_learned_word_order_scores_higher_than_reversed(spark):
    phrases = [random_text(n, 6) for n in range(30)]
    texts = [" ".join(np.random.default_rng(n).choice(phrases, 10)) for n in range(61)]
    trained_model = fit_pitman_yor(
        make_corpus(spark, texts[1:]), PitmanYorPrior(0.8, 1.0), **FAST_FIT_OPTIONS
    )
    held_out_texts = [texts[0], " ".join(reversed(texts[0].split()))]
    forward_row, reversed_row = sorted(
        trained_model.score(make_corpus(spark, held_out_texts)).collect()
    )
    assert (
        reversed_row.score
        < reversed_row.base_score
        == forward_row.base_score
        < 2 * forward_row.score
    )


def test_query_counts_match_brute_force(spark, small_dir, documents):
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n in documents}
    counts = Counter(
        t for n, d in documents.items() if not held_out[n] for t in tokens(d["text"])
    )
    total, expected = counts.total(), []
    for doc_id, document in documents.items():
        token_counts = [counts[token] for token in tokens(document["text"])]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                base_score,
            )
        )
    actual = sorted(queries.language_model_scores(spark, small_dir).collect())
    assert np.array(actual)[:, :6] == pytest.approx(np.array(expected), rel=1e-9)
    held_out_totals = np.sum(
        [(r.score, r.base_score, r.n_tokens) for r in actual if r.held_out], axis=0
    )
    assert (
        held_out_totals[0] / held_out_totals[2]
        > held_out_totals[1] / held_out_totals[2]
    )
