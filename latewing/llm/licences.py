"""Licence notice detection with a trained paragraph classifier.

A logistic regression on word n-grams classifies each paragraph as a known licence family, an
unknown licence or ordinary text. It is trained on standard notices, both standalone and embedded in
corpus paragraphs. A family is assigned only above a calibrated probability threshold, and is
confirmed only if the paragraph also matches one of the family's templates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from latewing.llm import arrays
from latewing.llm.corpus import LINE_BREAKS, deterministic_rand, sanitize_text
from latewing.llm.licence_texts import (
    LICENCE_CLAUSES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    LICENCE_NAMES,
    UNKNOWN_NAME_TEMPLATES,
    VERSION_SUFFIXES,
)
from latewing.llm.shuffles import configure_executors
from latewing.llm.softmax import fit_temperature, descend, softmax

UNKNOWN = "unknown"
MIN_TEMPLATE_OVERLAP = 0.8

_CLASSES = (*LICENCE_NAMES, UNKNOWN, None)
_WILDCARD_TOKEN = "anyword"
_MAX_NGRAM = 3
_SLICE_BYTES = 2 << 20
_NOTICES_PER_CLASS = 300
_MAX_BACKGROUND_CHARS = 2_000
# Paragraphs with these keywords might be notices, so they are not used as negative examples.
_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|\brights\b|permission|public domain|redistribut|gpl|\bcc[ 0-]"
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LicenceClassifier:
    """Fixed-size linear model; ``weights`` has a row per known n-gram and a column per class."""

    vocabulary: pa.Array
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.5

    def features(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct n-gram feature ids as a flat array with offsets."""
        flat_indices = []
        for paragraph_ids, keys in _ngram_keys(self.vocabulary, words, offsets):
            feature_ids = arrays.lookup_sorted(self.ngrams, keys)
            known = np.flatnonzero(feature_ids >= 0)
            flat_indices.append(
                paragraph_ids[known] * len(self.ngrams) + feature_ids[known]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        paragraph_ids, feature_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self.ngrams)
        )
        return feature_ids, np.searchsorted(paragraph_ids, np.arange(len(offsets)))

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits = np.tile(self.bias, (len(offsets) - 1, 1))
        has_features = np.diff(offsets) > 0
        logits[has_features] += np.add.reduceat(
            self.weights[features], offsets[:-1][has_features]
        )
        return logits

    def findings(self, texts: pa.Array, line_breaks: int) -> pa.Array:
        data, offsets, words, word_starts = _tokenize(texts)
        text_word_offsets = np.searchsorted(word_starts, offsets)
        unit_offsets = arrays.compute_unit_offsets(
            data, word_starts, text_word_offsets, line_breaks
        )
        probs = softmax(
            self.logits(*self.features(words, unit_offsets)) / self.temperature
        )
        notice_indices = np.flatnonzero(probs[:, -1] < 0.5)

        first_words = unit_offsets[notice_indices]
        last_words = unit_offsets[notice_indices + 1] - 1
        rows = np.searchsorted(text_word_offsets, first_words, "right") - 1
        ends = (
            word_starts[last_words]
            + pc.binary_length(words.take(last_words)).to_numpy()
        )
        char_offsets = arrays.byte_to_char_offsets(
            data, np.array([offsets[rows], word_starts[first_words], ends])
        )
        spans = (char_offsets[1:] - char_offsets[0]).T.tolist()
        records = [
            (*span, *self._verdict(class_probs, words[first : last + 1].to_pylist()))
            for span, class_probs, first, last in zip(
                spans, probs[notice_indices], first_words, last_words
            )
        ]
        row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return arrays.to_list_array(pa.array(records, _FINDING_TYPE), row_offsets)

    def _verdict(self, probs: np.ndarray, words: list[str]) -> tuple:
        best = probs[: len(LICENCE_NAMES)].argmax()
        if probs[best] <= self.min_probability:
            return UNKNOWN, 1 - probs[-1], None, False
        words = _normalise_spelling(pa.array(words)).to_pylist()
        ngrams = {*words, *pairwise(words)}
        overlap = max(
            len(template & ngrams) / len(template)
            for template in _template_bigrams(_CLASSES[best])
        )
        return _CLASSES[best], probs[best], overlap, overlap >= MIN_TEMPLATE_OVERLAP


def fit_licence_classifier(
    documents: DataFrame,
    n_background: int = 2_000,
    max_false_positive_rate: float = 0.01,
    seed: int = 42,
) -> LicenceClassifier:
    """Train on generated notices and a sample of at most ``n_background`` lines of the corpus.

    A 20% holdout set is used to calibrate the probabilities and choose the threshold for assigning
    a family, so that at most ``max_false_positive_rate`` of unknown-licence notices exceed it.
    """
    rng = np.random.default_rng(seed)
    notices = [
        (_generate_notice(label, rng), label)
        for label in _CLASSES
        for _ in range(_NOTICES_PER_CLASS)
    ]
    classifier = _init_classifier([text for text, _ in notices])
    background = _sample_background_lines(documents, n_background, seed) or [
        _WILDCARD_TOKEN
    ]

    def add_context(text: str) -> str:
        before, after = (background[i] for i in rng.integers(len(background), size=2))
        return " ".join([before, text, after][rng.integers(2) : rng.integers(2, 4)])

    examples = [*notices, *((add_context(text), label) for text, label in notices)]
    examples += [(text, None) for text in (*background, *[""] * _NOTICES_PER_CLASS)]
    examples += [
        (_sample_fragment(text, rng), None)
        for text in (*background, *HARD_NEGATIVES * 20)
    ]
    labels = np.array([_CLASSES.index(label) for _, label in examples])
    features, offsets = classifier.features(
        *_tokenize_paragraphs([text for text, _ in examples])
    )
    is_holdout = rng.random(len(labels)) < 0.2

    def compute_gradients(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = offsets[batch + 1] - offsets[batch]
        batch_features = features[arrays.concat_ranges(offsets[batch], sizes)]
        errors = softmax(
            classifier.logits(batch_features, arrays.lengths_to_offsets(sizes))
        )
        errors[np.arange(len(batch)), labels[batch]] -= 1
        weight_grads = [
            np.bincount(batch_features, e.repeat(sizes), len(classifier.ngrams))
            for e in errors.T
        ]
        return np.transpose(weight_grads) / len(
            batch
        ) + 1e-5 * classifier.weights, errors.mean(axis=0)

    batches = rng.choice(np.flatnonzero(~is_holdout), (400, 256))
    descend([classifier.weights, classifier.bias], compute_gradients, batches, rate=0.1)

    logits, labels = (
        classifier.logits(features, offsets)[is_holdout],
        labels[is_holdout],
    )
    temperature = fit_temperature(logits, labels)
    unknown_notice_probs = softmax(
        logits[labels == _CLASSES.index(UNKNOWN)] / temperature
    )[:, : len(LICENCE_NAMES)]
    threshold = max(
        np.quantile(unknown_notice_probs.max(axis=1), 1 - max_false_positive_rate),
        classifier.min_probability,
    )
    return replace(
        classifier, temperature=temperature, min_probability=float(threshold)
    )


def scan_licences(
    documents: DataFrame, classifier: LicenceClassifier, unit: str = "line"
) -> DataFrame:
    """Add ``findings`` and ``licences`` columns, replacing existing columns with those names.

    Every paragraph is classified. Set ``unit`` to "line" for texts with one paragraph per line, or
    "paragraph" for wrapped paragraphs separated by blank lines. Each finding has the paragraph's
    ``start`` and ``end`` in code points, the predicted ``family`` or "unknown", its
    ``probability``, the fraction of the closest template's bigrams present (``template_share``),
    and whether that fraction reaches ``MIN_TEMPLATE_OVERLAP`` (``confirmed``). ``licences`` lists
    the distinct confirmed families, sorted. Null and empty texts get empty lists.
    """
    configure_executors(documents.sparkSession)
    scan_slice = partial(classifier.findings, line_breaks=LINE_BREAKS[unit])

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def detect_notices(texts: pa.Array) -> pa.Array:
        return arrays.by_slices(scan_slice, texts, _SLICE_BYTES)

    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    scanned_df = documents.withColumn(
        "findings", detect_notices.asNondeterministic()(sanitize_text())
    )
    return scanned_df.withColumn(
        "licences", F.sort_array(F.array_distinct(confirmed_families))
    )


def _sample_background_lines(
    documents: DataFrame, sample_size: int, seed: int
) -> list[str]:
    fraction = sample_size / max(documents.count(), 1)
    sampled_df = documents.select(sanitize_text().alias("text")).where(
        deterministic_rand(seed, "text") < fraction
    )
    lines_df = sampled_df.select(F.explode(F.split("text", "\n")).alias("line"))
    background_df = lines_df.where(
        (F.length("line") <= _MAX_BACKGROUND_CHARS)
        & ~F.col("line").rlike(_KEYWORD_PATTERN)
    )
    return [
        line
        for (line,) in background_df.distinct()
        .orderBy(deterministic_rand(seed, "line"))
        .take(sample_size)
    ]


def _generate_notice(family: str | None, rng: np.random.Generator) -> str:
    def choose(options: Sequence[str]) -> str:
        return options[rng.integers(len(options))]

    if family is None:
        return choose(HARD_NEGATIVES)
    if family in LICENCE_CLAUSES and rng.random() < 0.4:
        notice = choose(LICENCE_CLAUSES[family])
    else:
        name = choose(LICENCE_NAMES.get(family, UNKNOWN_NAME_TEMPLATES)).replace(
            "{}", _WILDCARD_TOKEN
        )
        notice = choose(NOTICE_TEMPLATES).format(name + choose(VERSION_SUFFIXES))
    # Even open licences are often preceded by an "All rights reserved" line.
    copyright_line = f"Copyright (c) {_WILDCARD_TOKEN} {_WILDCARD_TOKEN}. "
    return (
        choose(["", "", "", copyright_line, copyright_line + "All rights reserved. "])
        + notice
    )


def _sample_fragment(text: str, rng: np.random.Generator) -> str:
    """Sample a short negative example, so having few known words does not imply a notice."""
    words = text.split()
    return " ".join(words[rng.integers(len(words) + 1) :][: rng.integers(1, 5)])


def _init_classifier(notices: list[str]) -> LicenceClassifier:
    words, offsets = _tokenize_paragraphs(notices)
    vocabulary = pc.unique(words.filter(pc.not_equal(words, _WILDCARD_TOKEN)))
    keys = np.concatenate([keys for _, keys in _ngram_keys(vocabulary, words, offsets)])
    ngrams = np.unique(keys)
    return LicenceClassifier(
        vocabulary,
        ngrams,
        np.zeros((len(ngrams), len(_CLASSES))),
        np.zeros(len(_CLASSES)),
    )


def _ngram_keys(
    vocabulary: pa.Array, words: pa.Array, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the paragraph ids and keys of n-grams with a known word.

    Out-of-vocabulary words are encoded as 0.
    """
    words = words.dictionary_encode()
    token_ids = (
        pc.index_in(_normalise_spelling(words.dictionary), vocabulary)
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    token_ids = token_ids[words.indices.to_numpy()]
    paragraph_ids = arrays.offsets_to_segment_ids(offsets)
    keys = np.zeros(len(token_ids) + 1, np.int64)
    for shift in range(_MAX_NGRAM):
        keys = keys[:-1] * (len(vocabulary) + 1) + token_ids[shift:]
        valid = np.flatnonzero(
            (keys > 0) & (paragraph_ids[: len(keys)] == paragraph_ids[shift:])
        )
        yield paragraph_ids[valid], keys[valid]


def _normalise_spelling(words: pa.Array) -> pa.Array:
    return pc.replace_substring(words, "licenc", "licens")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return the UTF-8 bytes, text offsets, lower-cased words and word start offsets."""
    data, offsets = arrays.to_utf8(pc.ascii_lower(texts))
    is_word_byte = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    # Two-byte letters, such as accented ones, are word characters; typographic marks are not.
    lead_positions = np.flatnonzero((data >= 0xC3) & (data < 0xE0))
    is_word_byte[lead_positions] = is_word_byte[lead_positions + 1] = True
    return data, offsets, *arrays.extract_runs(data, is_word_byte, offsets)


def _tokenize_paragraphs(paragraphs: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    _, offsets, words, word_starts = _tokenize(pa.array(paragraphs))
    return words, np.searchsorted(word_starts, offsets)


@cache
def _template_bigrams(family: str) -> list[set]:
    """Return the bigram set of each name and clause in a family, or the unigram if single-word."""
    templates = arrays.to_list_array(
        *_tokenize_paragraphs(
            [*LICENCE_NAMES[family], *LICENCE_CLAUSES.get(family, ())]
        )
    )
    return [set(pairwise(words)) or set(words) for words in templates.to_pylist()]
