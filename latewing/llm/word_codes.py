"""Encode words as 64-bit codes: small integers for common words, negative 63-bit hashes otherwise.

Every word gets a code. The small codes only serve to reduce shuffle size and allow direct indexing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.arrays import (
    lookup_sorted,
    non_whitespace_mask,
    find_run_bounds,
    iter_slices,
    hash_spans,
    to_utf8,
)
from latewing.llm.corpus import deterministic_rand

# End-of-text marker. Also serves as the context for the first word of the next text.
END = 0
MAX_COMMON_WORDS = 1 << 20

_SAMPLE_BYTES = 64 << 20
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class WordCodes:
    """Vocabulary of common words: ``hashes`` indexed by code, and a hash table of ``codes``.

    Codes start at 1 in descending order of frequency. The table is collision-free: when words map
    to the same slot, only the most frequent one is kept.
    """

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, text_bytes: int) -> Self:
        """Build a vocabulary of up to ``MAX_COMMON_WORDS`` words from a random 64 MB sample."""
        top_words = (
            texts.filter(deterministic_rand(0, "text") * text_bytes < _SAMPLE_BYTES)
            .mapInArrow(_count_words, "hash long, n long")
            .groupBy("hash")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "hash")
            .limit(MAX_COMMON_WORDS)
        )
        hashes = top_words.toArrow()["hash"].to_numpy()
        codes = np.zeros(2 << len(hashes).bit_length(), np.int32)
        hashes = hashes[np.sort(np.unique(hashes % len(codes), return_index=True)[1])]
        codes[hashes % len(codes)] = np.arange(1, len(hashes) + 1)
        return cls(np.r_[END, hashes], codes)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word codes and the code count per text, both including ``END``."""
        codes, lengths = [], []
        for hashes, text_offsets in _hash_words(texts):
            candidates = self.codes.take(hashes & len(self.codes) - 1)
            word_codes = np.where(
                self.hashes.take(candidates) == hashes, candidates, hashes
            )
            codes.append(np.insert(word_codes, text_offsets[1:], END))
            lengths.append(np.diff(text_offsets) + 1)
        return np.concatenate(codes), np.concatenate(lengths)


class WordIndex:
    """Sorted index of distinct word ``codes``, with a reverse lookup from code to position."""

    def __init__(self, codes: np.ndarray):
        rare_codes = np.sort(codes[codes < 0])
        self._rare = rare_codes[np.diff(rare_codes, append=0) != 0]
        is_present = np.zeros(codes.max(initial=0) + 2, bool)
        is_present[codes[codes >= 0]] = True
        common_codes = np.flatnonzero(is_present)
        self._places = np.full(len(is_present), -1, np.int32)
        self._places[common_codes] = len(self._rare) + np.arange(len(common_codes))
        self.codes = np.concatenate([self._rare, common_codes])

    def __len__(self) -> int:
        return len(self.codes)

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's position in the index, or -1 if it is missing."""
        positions = self._places.take(codes, mode="clip").astype(np.intp)
        rare_indices = np.flatnonzero(codes < 0)
        rare_indices = rare_indices[np.argsort(codes[rare_indices])]
        positions[rare_indices] = lookup_sorted(self._rare, codes[rare_indices])
        return positions

    def sums(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(places, values, len(self)).astype(np.int64)


def _hash_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per slice of texts, the word hashes and each text's offset into them."""
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        data, offsets = to_utf8(pc.ascii_lower(texts[row_slice]))
        starts, ends = find_run_bounds(non_whitespace_mask(data), offsets)
        yield hash_spans(data, starts, ends) | -(1 << 63), np.searchsorted(
            starts, offsets
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate([hashes for hashes, _ in _hash_words(batch["text"])])
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["hash", "n"]
        )
