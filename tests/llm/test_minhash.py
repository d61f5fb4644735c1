import numpy as np
import pytest

from latewing.llm.minhash import (
    MinHashConfig,
    fingerprint_to_hex,
    fingerprint_documents,
)
from latewing.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support import get_executed_plan


def jaccard(left, right):
    a, b = (
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))} for w in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, config, pairs):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        config.fingerprint("a").alias("a"), config.fingerprint("b").alias("b")
    )
    return np.array(
        fingerprints_df.select(config.similarity("a", "b")).collect()
    ).ravel()


@pytest.mark.parametrize("n_words", [12, 60, 2_000])
@pytest.mark.parametrize(
    "shape", [MinHashConfig(), MinHashConfig(n_bins=512, bits_per_bin=1)], ids=str
)
def test_estimates_are_unbiased_even_if_most_bins_are_empty(spark, shape, n_words):
    pairs = []
    for seed in range(60):
        words = random_text(seed, n_words).split()
        n_shared = int(n_words * (0.6 + seed / 160))
        pairs.append(
            (
                words,
                words[:n_shared]
                + random_text(seed, n_words - n_shared, "uvwxyz").split(),
            )
        )
    texts = [(" ".join(a), " ".join(b)) for a, b in pairs]
    errors = estimate_similarities(spark, shape, texts) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.05


def test_similarity_of_equal_and_unrelated_texts(spark):
    long_text = random_text(1, 100_000)
    equal_pairs = [
        (long_text, long_text),
        ("One  two\nthree", "one two three"),
        (None, " "),
        ("", None),
    ]
    unrelated_pairs = [
        (long_text, random_text(2, 100_000)),
        ("one", "two"),
        ("a b", "b a"),
        ("", "one"),
    ]
    assert list(estimate_similarities(spark, MinHashConfig(), equal_pairs)) == [1.0] * 4
    assert all(
        0 <= value < 0.03
        for value in estimate_similarities(spark, MinHashConfig(), unrelated_pairs)
    )


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(1, 50_000)
    pair = (f"{prefix} {random_text(2, 25_000)}", f"{prefix} {random_text(3, 25_000)}")
    assert estimate_similarities(spark, MinHashConfig(), [pair])[0] == pytest.approx(
        0.5, abs=0.1
    )


def test_every_row_gets_packed_fingerprint_without_python_udf_or_shuffle(spark):
    df = fingerprint_documents(
        make_corpus(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS))
    )
    assert not any(
        operator in get_executed_plan(df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    actual = df.select(fingerprint_to_hex("fingerprint"), "key").collect()
    assert {(len(hex_digits), key) for hex_digits, key in actual} == {(512, "theirs")}
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="powers of two"):
        MinHashConfig(n_bins=100)
