"""Cache tokenisation per distinct word, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from latewing.llm.arrays import (
    to_list_array,
    flatten_lists,
    from_utf8,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    to_utf8,
)

SLICE_BYTES = 4 << 20
MAX_CACHED_IDS = 10_000_000

_N_SLOTS = 1 << 23


class WordwiseEncoder:
    """Encodes texts word by word, caching the int32 token ids returned by ``encode_words``.

    Texts are split before each of the ``separators`` that follows a non-whitespace character, and
    before each of the ``marks`` that follows a letter a-z. The result matches encoding the whole
    text as long as no token spans such a boundary. The cache key is a 64-bit hash of the word.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        separators: bytes,
        marks: bytes = b"",
    ):
        self._encode_words = encode_words
        self._separators, self._marks = separators, marks
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8(texts)
        boundaries = self._cuts(data, offsets)
        entries = self._entries(
            from_utf8(data, boundaries),
            hash_spans(data, boundaries[:-1], boundaries[1:]),
        )
        starts = self._offsets.take(entries)
        lengths = self._offsets[1:].take(entries) - starts
        ids = self._ids.take(concat_ranges(starts, lengths))
        return to_list_array(
            ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            is_boundary[:-1] |= data == separator
        # In UTF-8, non-ASCII whitespace is either C2 plus one byte or E1-E3 plus two bytes.
        is_boundary[1:] &= data > 0x20
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        for mark in self._marks:
            is_boundary[1:-1] |= after_letter & (data[1:] == mark)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cache entry index, encoding any cache misses.

        On a collision the slot keeps its first word, which is likely to be a frequent one.
        """
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        entries = self._slots.take(hashes & _N_SLOTS - 1)
        if len(misses := np.flatnonzero(self._hashes.take(entries) != hashes)):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            ids, offsets = flatten_lists(
                self._encode_words(words.take(misses[first_indices]))
            )
            new_entries = len(self._hashes) + np.arange(len(new_hashes))
            slots = new_hashes & _N_SLOTS - 1
            _extend_in_place(self._offsets, len(self._ids) + offsets[1:])
            _extend_in_place(self._ids, ids)
            _extend_in_place(self._hashes, new_hashes)
            self._slots[slots] = np.where(
                self._slots[slots], self._slots[slots], new_entries
            )
            entries[misses] = new_entries[inverse]
        return entries

    def _forget(self) -> None:
        """Reset the cache. Empty slots point to entry 0, a sentinel that holds no word."""
        self._slots, self._hashes = np.zeros(_N_SLOTS, np.int32), np.zeros(1, np.int64)
        self._offsets, self._ids = np.zeros(2, np.int32), np.zeros(0, np.int32)


def _extend_in_place(array: np.ndarray, values: np.ndarray) -> None:
    """Append ``values`` in place to avoid copying a large array."""
    size = len(array)
    array.resize(size + len(values), refcheck=False)
    array[size:] = values
