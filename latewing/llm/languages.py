"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy in bits per character. Held-out
labelled texts provide a baseline for each language. A text whose lowest cross-entropy is far above
the baseline is rejected as being in an unknown language or not natural language at all.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm.arrays import to_list_array, by_slices, flatten_lists, iter_slices
from latewing.llm.corpus import deterministic_rand, sanitize_text
from latewing.llm.kneser_ney import (
    ALPHABET_SIZE,
    NgramLevel,
    extract_char_ngrams,
    fit_kneser_ney,
    compute_surprisals,
)
from latewing.llm.shuffles import configure_executors, settle
from latewing.llm.softmax import fit_temperature, softmax
from latewing.sources.storage import scratch_scope
from latewing.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MAX_NGRAMS = 8_000_000

_SLICE_BYTES = 1_600_000
_CALIBRATION_FRACTION = 0.2
_MIN_CALIBRATION_TEXTS = 20
# Above roughly this many characters, variance from content outweighs sampling noise.
_STABLE_TEXT_LENGTH = 300
# Texts within this many bits per character of the baseline are never rejected as outliers.
_TOLERANCE_BITS = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their baseline bits per character and a rejection threshold."""

    languages: list[str]
    models: list[list[NgramLevel]]
    usual_bits: np.ndarray
    max_misfit: float = np.inf
    temperature: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected`` per text.

        ``score`` is the calibrated probability of ``lang_pred`` among the trained languages; ties
        are broken alphabetically. Null texts and texts without letters are labelled "und" with
        score 0 and null bits, and are rejected. The same applies to all texts if no language was
        trained.
        """
        broadcast_identifier = self._shared(SparkSession.active())

        @F.arrow_udf(
            "lang_pred string, score double, bits_per_char double, rejected boolean"
        )
        def predict_udf(texts: pa.Array) -> pa.Array:
            return by_slices(broadcast_identifier.value._verdicts, texts, _SLICE_BYTES)

        # Mark as nondeterministic so that a filter on the result does not evaluate the UDF again.
        return predict_udf.asNondeterministic()(sanitize_text(text))

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per symbol under each language model, and its symbol count."""
        ngrams, ngram_ids, offsets = extract_char_ngrams(
            texts, order=len(self.models[0])
        )
        lengths = np.diff(offsets)
        non_empty = np.flatnonzero(lengths)
        bits = np.zeros((len(texts), len(self.models)))
        for lang_idx, surprisals in enumerate(compute_surprisals(self.models, ngrams)):
            bits[non_empty, lang_idx] = np.add.reduceat(
                surprisals.take(ngram_ids), offsets[non_empty]
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 1))
        lengths = np.zeros(len(texts))
        if self.models:
            bits, lengths = self.cross_entropies(texts)
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_empty = lengths == 0
        confidence = softmax(-bits * lengths[:, None] / self.temperature).max(axis=1)
        rejected = is_empty | (min_bits > np.log2(ALPHABET_SIZE) * 3 / 4)
        excess_bits = min_bits[~is_empty] - self.usual_bits[best_idx[~is_empty]]
        rejected[~is_empty] |= (
            _outlier_score(excess_bits, lengths[~is_empty]) > self.max_misfit
        )
        return pc.make_struct(
            pa.array([UNDETERMINED, *self.languages]).take((best_idx + 1) * ~is_empty),
            confidence * ~is_empty,
            pa.array(min_bits, mask=is_empty),
            rejected,
            field_names=["lang_pred", "score", "bits_per_char", "rejected"],
        )

    def _shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast this identifier to the executors. ``MAX_NGRAMS`` bounds its size."""
        configure_executors(spark)
        return spark.sparkContext.broadcast(self)


def fit_language_identifier(
    documents: DataFrame,
    order: int = 5,
    sample_chars: int = 4_000_000,
    false_rejection_rate: float = 0.005,
    seed: int = 42,
) -> LanguageIdentifier:
    """Fit on documents with a non-null ``lang`` and a ``text`` containing at least one letter.

    For each language, whole texts totalling about ``sample_chars`` characters are randomly sampled
    and deduplicated. 80% of the sample trains the model. The rest calibrates the scores and sets
    the threshold so that at most ``false_rejection_rate`` of such texts would be rejected. With
    fewer than 20 calibration texts, the threshold rejects only texts in an unknown script.
    """
    configure_executors(documents.sparkSession)
    with scratch_scope():
        sample_df = settle(_sample_documents(documents, sample_chars, seed))
        counts = settle(
            sample_df.filter("trains")
            .mapInArrow(
                partial(_count_ngrams, order), "lang string, gram array<int>, n long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        if counts.count() > MAX_NGRAMS:
            raise ValueError(
                f"Over {MAX_NGRAMS} n-grams: lower the order or the sample's size"
            )
        counts = counts.toArrow()
        languages = sorted(pc.unique(counts["lang"]).to_pylist())
        models = []
        for language in languages:
            lang_counts = counts.filter(pc.equal(counts["lang"], language))
            ngrams = (
                flatten_lists(lang_counts["gram"].combine_chunks())[0]
                .astype(np.uint32)
                .reshape(-1, order)
            )
            models.append(fit_kneser_ney(ngrams, lang_counts["n"].to_numpy()))
        identifier = LanguageIdentifier(languages, models, np.zeros(len(languages)))
        return _calibrate(
            identifier, sample_df.filter("NOT trains"), false_rejection_rate
        )


def _sample_documents(documents: DataFrame, sample_chars: int, seed: int) -> DataFrame:
    """Sample ``lang`` and ``text`` with a ``trains`` flag. Every language gets a training text."""
    labelled_df = (
        documents.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", deterministic_rand(seed, "text"))
    )
    sample_fraction = F.least(sample_chars / F.sum(F.length("text")), F.lit(1.0))
    train_fraction = F.greatest(
        sample_fraction * (1 - _CALIBRATION_FRACTION), F.min("draw")
    )
    fractions = (
        labelled_df.groupBy("lang")
        .agg(sample_fraction, train_fraction)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    fractions = create_local_df(
        documents.sparkSession, fractions, "lang string, share double, train double"
    )
    return (
        labelled_df.join(F.broadcast(fractions), "lang")
        .filter(F.col("draw") <= F.greatest("share", "train"))
        .select("lang", "text", (F.col("draw") <= F.col("train")).alias("trains"))
        .distinct()
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                ngrams, ngram_ids, _ = extract_char_ngrams(texts[row_slice], order)
                ngram_lists = to_list_array(
                    ngrams.astype(np.int32).ravel(), order * np.arange(len(ngrams) + 1)
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngram_lists)),
                        "gram": ngram_lists,
                        "n": np.bincount(ngram_ids),
                    }
                )


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    if holdout_df.count() < _MIN_CALIBRATION_TEXTS:
        return identifier
    broadcast_identifier = identifier._shared(holdout_df.sparkSession)

    def compute_stats(texts: pa.Array) -> pa.Array:
        stats = np.column_stack(broadcast_identifier.value.cross_entropies(texts))
        return to_list_array(stats.ravel(), stats.shape[1] * np.arange(len(texts) + 1))

    @F.arrow_udf("array<double>")
    def bits_and_length(texts: pa.Array) -> pa.Array:
        return by_slices(compute_stats, texts, _SLICE_BYTES)

    scored_rows = holdout_df.select("lang", bits_and_length("text")).collect()
    labels = np.array(
        [identifier.languages.index(language) for language, _ in scored_rows]
    )
    stats = np.array([row_stats for _, row_stats in scored_rows])
    bits = stats[:, :-1]
    lengths = np.maximum(stats[:, -1], 1)

    true_lang_bits = bits[np.arange(len(labels)), labels]
    baseline_bits = np.full(len(identifier.languages), np.inf)
    for language in np.unique(labels):
        baseline_bits[language] = np.median(true_lang_bits[labels == language])
    outlier_scores = _outlier_score(true_lang_bits - baseline_bits[labels], lengths)
    threshold = np.quantile(outlier_scores, 1 - false_rejection_rate, method="higher")
    return replace(
        identifier,
        usual_bits=baseline_bits,
        max_misfit=max(threshold, _outlier_score(_TOLERANCE_BITS, np.inf)),
        temperature=fit_temperature(-bits * lengths[:, None], labels),
    )


def _outlier_score(
    excess_bits: np.ndarray | float, lengths: np.ndarray | float
) -> np.ndarray:
    """Normalize excess bits for text length, since shorter texts have higher variance."""
    return excess_bits / np.sqrt(1 / lengths + 1 / _STABLE_TEXT_LENGTH)
