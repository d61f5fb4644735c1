"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latewing.llm.arrays import to_code_points, lookup_sorted, concat_ranges

# Approximate number of Unicode letters and marks. The base distribution is uniform over them.
ALPHABET_SIZE = 140_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class NgramLevel:
    """N-grams of a single order. The last entry of each weight array is used for unseen keys."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


def extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as rows, the index of the one ending at each symbol, and text offsets.

    Symbols are lowercased letters and marks, with the characters after each word collapsed into a
    single separator. A text without letters has no symbols.
    """
    prefix, suffix, empty = (pa.scalar(" " * n, texts.type) for n in (order - 1, 1, 0))
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(prefix, texts, suffix, empty)
    )
    symbol_table = np.full(code_points.max(initial=0) + 1, _SEPARATOR, np.uint32)
    is_letter = np.zeros(len(symbol_table), bool)
    for code_point in pc.unique(pa.array(code_points)).to_pylist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            symbol_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    symbols = symbol_table.take(code_points)
    is_scored = symbols != _SEPARATOR
    is_scored |= np.roll(is_scored, 1)
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    is_scored &= np.repeat(has_letter, np.diff(offsets))
    keep_mask = is_scored.copy()
    keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), order - 1))] = True
    symbols, ends = symbols[keep_mask], np.flatnonzero(is_scored[keep_mask])

    n_windows = max(len(symbols) - order + 1, 0)
    hashes = _hashes(
        [symbols[shift : shift + n_windows] for shift in range(order)], n_windows
    )
    ngram_ids = (
        pa.array(hashes.take(ends - (order - 1))).dictionary_encode().indices.to_numpy()
    )
    representative_ends = np.zeros(ngram_ids.max(initial=-1) + 1, np.intp)
    representative_ends[ngram_ids] = ends
    ngrams = symbols[representative_ends[:, None] + np.arange(1 - order, 1)]
    return (
        ngrams,
        ngram_ids,
        np.r_[0, np.add.reduceat(is_scored, offsets[:-1], dtype=np.intp).cumsum()],
    )


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Fit a model from the highest-order n-gram counts, returning one level per order from 1 up.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram. Each
    level's discount is Ney's estimate from the numbers of n-grams with counts of one and two.
    """
    levels = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1) + 1
        n2 = np.count_nonzero(counts == 2) + 1
        discount = n1 / (n1 + 2 * n2)
        keys = _hash_rows(ngrams)
        contexts, context_ids = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        sort_indices = np.argsort(keys)
        discounted = ((counts - discount) / totals[context_ids])[sort_indices]
        backoff_weights = discount * np.bincount(context_ids) / totals
        weights = np.float32(np.r_[discounted, 0]), np.float32(
            np.r_[backoff_weights, 1]
        )
        levels.append(NgramLevel(keys[sort_indices], weights[0], contexts, weights[1]))
        suffixes = np.unique_all(_hash_rows(ngrams[:, 1:]))
        ngrams = ngrams[suffixes.indices, 1:]
        counts = suffixes.counts
    return levels[::-1]


def compute_surprisals(
    models: Sequence[Sequence[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last symbol given its context, per model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for length, levels in enumerate(zip(*models), start=1):
        keys, key_ids = np.unique(_hash_rows(ngrams[:, -length:]), return_inverse=True)
        contexts, context_ids = np.unique(
            _hash_rows(ngrams[:, -length:-1]), return_inverse=True
        )
        for model_probs, level in zip(probs, levels):
            model_probs *= level.left_over[lookup_sorted(level.contexts, contexts)][
                context_ids
            ]
            model_probs += level.discounted[lookup_sorted(level.grams, keys)][key_ids]
    return -np.log2(probs)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    return _hashes(ngrams.T, len(ngrams))


def _hashes(columns: Sequence[np.ndarray], size: int) -> np.ndarray:
    hashes = np.ones(size, np.uint64)
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes
