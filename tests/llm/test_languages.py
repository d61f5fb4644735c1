import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from latewing.llm import queries
from latewing.llm.kneser_ney import (
    ALPHABET_SIZE,
    extract_char_ngrams,
    fit_kneser_ney,
    compute_surprisals,
)
from latewing.llm.languages import fit_language_identifier
from latewing.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)

# Synthetic languages with different, partly overlapping alphabets.
ALPHABETS = {"one": "abcdefg", "two": "efghijk"}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


def predict_languages(spark, identifier, texts):
    rows = (
        make_corpus(spark, texts)
        .select("doc_id", identifier.identify("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def training():
    rows = [
        (lang, random_text(n, 60, letters))
        for lang, letters in ALPHABETS.items()
        for n in range(150)
    ]
    return [
        *rows,
        *rows[:1] * 50,
        (None, "unlabelled"),
        ("none", None),
        ("none", "1 2"),
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    return fit_language_identifier(make_labelled_df(spark, training))


def reference_kneser_ney(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_surprisals_match_reference_interpolated_kneser_ney():
    def trigrams(text):
        return [f"  {text}"[n : n + 3] for n in range(len(text))]

    ngrams, ngram_indices, _ = extract_char_ngrams(
        pa.array(["The cat, the HAT;", "", "that thatch"]), 3
    )
    model = fit_kneser_ney(ngrams, np.bincount(ngram_indices))
    counts = Counter(trigrams("the cat the hat ") + trigrams("that thatch "))
    ngrams, ngram_indices, _ = extract_char_ngrams(pa.array(["1 the chat, é"]), 3)
    expected = [
        -math.log2(reference_kneser_ney(counts, g)) for g in trigrams("the chat é ")
    ]
    assert compute_surprisals([model], ngrams)[0][ngram_indices] == pytest.approx(
        expected, rel=1e-5
    )


def test_query_is_accurate_on_held_out_documents(spark, small_dir, documents):
    predictions = queries.language_predictions(spark, small_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(documents)
        and 0.28 < len(held_out) / len(predictions) < 0.38
    )
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in held_out])
        > 0.99
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02
    assert all(0 <= row.score <= 1 for row in predictions)


def test_accepts_known_languages_and_rejects_unknown_ones(spark, identifier):
    texts = [
        random_text(999, 100_000, ALPHABETS["one"]),
        random_text(999, 8, ALPHABETS["two"]).upper(),
    ]
    predictions = predict_languages(
        spark,
        identifier,
        [*texts, random_text(999, 40, "abcxyzq"), random_text(999, 9, "бвгд")],
    )
    assert [prediction.rejected for prediction in predictions] == [
        False,
        False,
        True,
        True,
    ]
    assert [prediction.lang_pred for prediction in predictions[:3]] == [
        "one",
        "two",
        "one",
    ]


def test_ambiguous_text_gets_low_score(spark, identifier):
    (prediction,) = predict_languages(spark, identifier, ["fe"])
    assert prediction.score < 0.95


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == ["one", "two"]
    texts = [*EDGE_CASE_TEXTS, "́"]
    for text, prediction in zip(texts, predict_languages(spark, identifier, texts)):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang_pred in ALPHABETS
        else:
            assert prediction == ("und", 0.0, None, True)


def test_training_sample_is_bounded_but_keeps_every_language(
    spark, training, identifier
):
    small_identifier = fit_language_identifier(
        make_labelled_df(spark, training), sample_chars=1
    )
    assert small_identifier.languages == ["one", "two"]
    assert (
        len(small_identifier.models[0][-1].grams)
        < 400
        < len(identifier.models[0][-1].grams)
    )


def test_empty_training_set_predicts_undetermined(spark):
    identifier = fit_language_identifier(make_labelled_df(spark, []))
    assert predict_languages(spark, identifier, ["text"]) == [("und", 0.0, None, True)]
    assert predict_languages(spark, identifier, []) == []
