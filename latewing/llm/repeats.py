"""Corpus-wide exact substring deduplication by hashing lines or paragraphs.

Texts are split into units, which are normalised (NFKC, lower case, all whitespace treated alike),
hashed to 128 bits and grouped by digest across the corpus. The first occurrence of each digest is
kept, and the others are removed from their documents.

Line hashing misses a passage pasted into the middle of a line, so fixed-length word n-grams
(anchors) are also treated as units. Their positions are content-defined (winnowing; Schleimer,
Wilkerson and Aiken, 2003), so a passage yields the same anchors wherever it appears. The outermost
matching anchors are then extended word by word and regrouped to find the passage boundaries.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from latewing.llm.arrays import (
    mark_group_starts,
    flatten_lists,
    offsets_to_segment_ids,
    iter_slices,
    split_words,
    hash_strings,
    compute_unit_offsets,
    to_utf8,
)
from latewing.llm.corpus import LINE_BREAKS, WORD_PATTERN, document_key, sanitize_text
from latewing.llm.shuffles import configure_executors, settle, salted_join

# Winnowing window size: the maximum distance, in words, between consecutive anchor starts.
ANCHOR_SPACING = 12

# Given that spacing, a passage extends at most this far beyond its outermost anchors.
_MAX_EXTENSION_WORDS = ANCHOR_SPACING - 1
_KEY_COLUMNS = ["unnamed", "id", "text_hash"]
_SLICE_BYTES = 4 << 20
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": _SPANS_TYPE})

# Parallel arrays: row index, first word index within the text, word count, digest, context hash.
type Units = tuple[np.ndarray, ...]
type UnitFinder = Callable[[pa.RecordBatch], Iterator[Units]]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings that define what counts as duplicate text.

    ``unit`` is "line" or "paragraph" (delimited by a blank line). Every occurrence of a unit after
    the first is removed, however short; raise ``min_words`` to keep duplicate runs with fewer words.
    A duplicate passage of at least ``passage_words`` words is removed in full, even if it contains
    no complete unit, as is a shorter one with a matching anchor. None compares whole units only.
    """

    unit: str = "line"
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.unit not in LINE_BREAKS:
            raise ValueError(f"The unit must be one of {', '.join(LINE_BREAKS)}")
        if self.passage_words is not None and self.passage_words < 2 * ANCHOR_SPACING:
            raise ValueError(f"A passage must have at least {2 * ANCHOR_SPACING} words")

    @property
    def stretch_words(self) -> int:
        return self.passage_words - _MAX_EXTENSION_WORDS


def deduplicate_substrings(
    documents: DataFrame,
    rules: SubstringDedupConfig = SubstringDedupConfig(),
    spans_as: str = "removed",
) -> DataFrame:
    """Remove duplicate spans from each row's ``text`` and record them in the ``spans_as`` column.

    That column lists ``start`` and ``end`` (exclusive) in code points of the original text, and
    replaces any column of the same name. The occurrence kept is the first in the document with the
    smallest id; null ids sort last. Rows with the same id and text count as one document and get
    the same result. Null, empty and blank texts are unchanged; a fully duplicate text becomes empty.
    """
    configure_executors(documents.sparkSession)
    duplicates = settle(_find_duplicate_units(documents, rules))

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, units: pa.Array) -> pa.Array:
        rows = zip(texts, units.to_pylist())
        results = [
            units and _remove_spans(text.as_py(), units, rules.min_words)
            for text, units in rows
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    keyed_df = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    affected_text = F.when(F.isnotnull("units"), sanitize_text("row.text"))
    # Mark the UDF nondeterministic so a downstream filter does not evaluate it a second time.
    removal_result = remove_spans_udf.asNondeterministic()(affected_text, "units")
    joined_df = keyed_df.join(duplicates, "key", "left").withColumn(
        "cut", removal_result
    )
    cleaned_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField(spans_as, F.coalesce("cut.removed", F.array()))
    )
    return joined_df.select(cleaned_row.alias("row")).select("row.*")


def _find_duplicate_units(
    documents: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return, per document ``key``, the ``units`` that are not their digest's first occurrence."""
    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    texts = texts.select("key.*", "text")
    units = _find_shared_units(texts, partial(_extract_units, rules))
    if rules.passage_words:
        units, length = settle(units), rules.stretch_words
        boundaries = settle(_find_passage_boundaries(units, length))
        units = units.union(
            _find_shared_units(
                texts.join(boundaries, _KEY_COLUMNS), partial(_extend_anchors, length)
            )
        )
    return (
        units.where("is_later")
        .groupBy(F.struct(*_KEY_COLUMNS).alias("key"))
        .agg(
            F.sort_array(F.collect_set(F.array("first_word", "n_words"))).alias("units")
        )
    )


def _find_shared_units(texts: DataFrame, find_units: UnitFinder) -> DataFrame:
    """Return units whose digest occurs more than once, flagging all but the first as ``is_later``.

    Occurrences are first numbered within each batch. Only a batch's first occurrence can be the
    global first, and the other numbers act as a salt that spreads a hot digest over many tasks.
    """
    units = texts.mapInArrow(
        partial(_number_unit_occurrences, find_units),
        "unnamed boolean, id long, text_hash long, first_word int, n_words int, "
        "high long, low long, around long, n_earlier int, recurs boolean",
    )
    digest_window = Window.partitionBy("high", "low", "n_earlier").orderBy(
        *_KEY_COLUMNS, "first_word"
    )
    is_later = F.rank().over(digest_window) + F.col("n_earlier") > 1
    recurs = F.col("recurs") | F.isnotnull(F.lead("first_word").over(digest_window))
    return (
        units.withColumns({"is_later": is_later, "recurs": recurs})
        .where("is_later OR recurs")
        .select(*_KEY_COLUMNS, "first_word", "n_words", "high", "around", "is_later")
    )


def _find_passage_boundaries(units: DataFrame, length: int) -> DataFrame:
    """Return, per document, the starts of the anchors to extend ``leftward`` and ``rightward``.

    A duplicate anchor is a boundary on any side where no other covers its whole extension range.
    Its first occurrence is not necessarily the longest match, so it is compared with the first
    occurrence in each distinct context.
    """
    anchors = units.where(F.col("n_words") == length)
    doc_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("first_word")
    side_ranges = {
        "leftward": (-length, -_MAX_EXTENSION_WORDS),
        "rightward": (_MAX_EXTENSION_WORDS, length),
    }
    boundary_flags = {
        side: F.count("*").over(doc_window.rangeBetween(*side_ranges[side])) == 0
        for side in side_ranges
    }
    is_boundary = F.col("leftward") | F.col("rightward")
    boundary_anchors = (
        anchors.where("is_later").withColumns(boundary_flags).where(is_boundary)
    )
    sides_by_digest = boundary_anchors.groupBy("high").agg(
        *(F.bool_or(side).alias(side) for side in side_ranges)
    )
    first_occurrences = (
        salted_join(anchors, sides_by_digest, "high", spread_by="id")
        .where(is_boundary)
        .groupBy("high", "around", *side_ranges)
        .agg(F.min(F.struct(*_KEY_COLUMNS, "first_word")).alias("place"))
        .select("place.*", *side_ranges)
    )
    return (
        first_occurrences.union(boundary_anchors.select(first_occurrences.columns))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *(
                F.collect_set(F.when(F.col(s), F.col("first_word"))).alias(s)
                for s in side_ranges
            )
        )
    )


def _number_unit_occurrences(
    find_units: UnitFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
    ):
        keys = texts.select(_KEY_COLUMNS)
        key_ranks = _dense_ranks(keys)
        for rows, starts, n_words, digests, context_hashes in find_units(texts):
            order = np.lexsort((starts, key_ranks[rows], digests[:, 1], digests[:, 0]))
            rows, starts, n_words, digests = (
                a[order] for a in (rows, starts, n_words, digests)
            )
            is_new_digest = mark_group_starts(*digests.T)
            occurrence_ids = np.cumsum(
                is_new_digest | mark_group_starts(key_ranks[rows], starts)
            )
            n_earlier = occurrence_ids - np.maximum.accumulate(
                occurrence_ids * is_new_digest
            )
            starts, n_words, n_earlier = np.int32([starts, n_words, n_earlier])
            context_hashes = context_hashes[order]
            recurs = ~np.roll(is_new_digest, -1)
            yield pa.record_batch(
                [
                    *keys.take(rows).columns,
                    starts,
                    n_words,
                    *digests.T,
                    context_hashes,
                    n_earlier,
                    recurs,
                ],
                [
                    *_KEY_COLUMNS,
                    "first_word",
                    "n_words",
                    "high",
                    "low",
                    "around",
                    "n_earlier",
                    "recurs",
                ],
            )


def _dense_ranks(keys: pa.RecordBatch) -> np.ndarray:
    matrix = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in keys.columns]
    )
    return np.unique(matrix, axis=0, return_inverse=True)[1]


class _HashedWords:
    """A flat array of normalised word ``hashes`` for a batch of texts, with each word's ``row``."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = to_utf8(texts)
        words, self._starts = split_words(self._data, offsets)
        words = words.dictionary_encode()
        normalised = pc.utf8_lower(pc.utf8_normalize(words.dictionary, "NFKC"))
        self.hashes = hash_strings(normalised)[words.indices.to_numpy()]
        self.offsets = np.searchsorted(self._starts, offsets)
        self.row = offsets_to_segment_ids(self.offsets)
        self._packed = self.hashes.tobytes()

    def bounds(self, unit: str) -> np.ndarray:
        return compute_unit_offsets(
            self._data, self._starts, self.offsets, LINE_BREAKS[unit]
        )

    def units(
        self, starts: np.ndarray, ends: np.ndarray, context_hashes: np.ndarray
    ) -> Units:
        packed = self._packed
        spans = zip((8 * starts).tolist(), (8 * ends).tolist())
        digests = b"".join([xxh3_128_digest(packed[a:b]) for a, b in spans])
        rows = self.row[starts]
        digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
        return rows, starts - self.offsets[rows], ends - starts, digests, context_hashes

    def surroundings(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash each anchor together with its context: the extension range on both sides."""
        packed, rows = self._packed, self.row[starts]
        context_starts = np.maximum(starts - _MAX_EXTENSION_WORDS, self.offsets[rows])
        context_ends = np.minimum(
            starts + length + _MAX_EXTENSION_WORDS, self.offsets[rows + 1]
        )
        spans = zip(
            (8 * context_starts).tolist(),
            (8 * context_ends).tolist(),
            (starts - context_starts).tolist(),
        )
        hashes = [xxh3_64_intdigest(packed[a:b], n_before) for a, b, n_before in spans]
        return np.array(hashes, np.uint64).view(np.int64)


def _extract_units(
    rules: SubstringDedupConfig, texts: pa.RecordBatch
) -> Iterator[Units]:
    """Yield all lines or paragraphs in the batch, along with all anchors."""
    words = _HashedWords(texts["text"])
    bounds = words.bounds(rules.unit)
    starts, ends = bounds[:-1], bounds[1:]
    if rules.passage_words and len(words.hashes) >= rules.passage_words:
        anchor_starts = _select_anchor_starts(
            words.hashes, words.row, rules.passage_words
        )
        starts = np.r_[starts, anchor_starts]
        ends = np.r_[ends, anchor_starts + rules.stretch_words]
    context_hashes = np.zeros(len(starts), np.int64)
    if rules.passage_words:
        is_anchor = ends - starts == rules.stretch_words
        context_hashes[is_anchor] = words.surroundings(
            starts[is_anchor], rules.stretch_words
        )
    yield words.units(starts, ends, context_hashes)


def _extend_anchors(length: int, texts: pa.RecordBatch) -> Iterator[Units]:
    """Yield the boundary anchors extended by 1 to ``_MAX_EXTENSION_WORDS`` words."""
    words = _HashedWords(texts["text"])
    (left, left_offsets), (right, right_offsets) = flatten_lists(
        texts["leftward"]
    ), flatten_lists(texts["rightward"])
    rows = np.r_[
        offsets_to_segment_ids(left_offsets), offsets_to_segment_ids(right_offsets)
    ]
    anchor_starts = words.offsets[rows] + np.r_[left, right]
    is_leftward = np.arange(len(rows)) < len(left)
    for extension in range(1, _MAX_EXTENSION_WORDS + 1):
        starts = anchor_starts - extension * is_leftward
        ends = starts + length + extension
        in_bounds = (starts >= words.offsets[rows]) & (ends <= words.offsets[rows + 1])
        yield words.units(
            starts[in_bounds], ends[in_bounds], np.zeros(in_bounds.sum(), np.int64)
        )


def _select_anchor_starts(
    hashes: np.ndarray, word_rows: np.ndarray, passage_words: int
) -> np.ndarray:
    """Select anchors by winnowing: the minimum-hash bigram in each possible passage's first window."""
    bigram_hashes = hashes[:-1] * np.uint64(31) + hashes[1:]
    passage_starts = np.flatnonzero(
        word_rows[: 1 - passage_words] == word_rows[passage_words - 1 :]
    )
    min_offsets = sliding_window_view(
        bigram_hashes.astype(np.uint32), ANCHOR_SPACING
    ).argmin(axis=1)
    anchor_starts = passage_starts + min_offsets[passage_starts]
    return anchor_starts[mark_group_starts(anchor_starts)]


def _remove_spans(text: str, units: list[list[int]], min_words: int) -> dict | None:
    """Merge adjacent or overlapping units into runs and remove those of ``min_words`` or more."""
    runs = []
    for first_word, n_words in units:
        if runs and first_word <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], first_word + n_words)
        else:
            runs.append([first_word, first_word + n_words])
    if not (runs := [run for run in runs if run[1] - run[0] >= min_words]):
        return None
    char_offsets = [
        0,
        *(offset for word in re.finditer(WORD_PATTERN, text) for offset in word.span()),
        len(text),
    ]
    spans = []
    for first_word, end_word in runs:
        prev_end, start = char_offsets[2 * first_word : 2 * first_word + 2]
        end, next_start = char_offsets[2 * end_word : 2 * end_word + 2]
        # Between the remaining words, keep the whitespace from the side with more line breaks.
        if prev_end == 0 or next_start == len(text):
            spans.append((prev_end, next_start))
        elif text.count("\n", prev_end, start) >= text.count("\n", end, next_start):
            spans.append((start, next_start))
        else:
            spans.append((prev_end, end))
    retained_spans = zip(
        [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]
    )
    return {"text": "".join(text[a:b] for a, b in retained_spans), "removed": spans}
