"""Build the lattice of piece matches for a batch of words and find a model's segmentation."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from latewing.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Piece id of an edge that covers an out-of-vocabulary character.
UNKNOWN = -1

_PAIR_CACHE_SIZE = 1_048_573


@dataclass(frozen=True)
class Lattice:
    """Edges sorted by end offset within their word, so all words can be processed in lockstep."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    step_offsets: np.ndarray
    word_offsets: np.ndarray

    def steps(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, ends, piece ids and word-initial flags of the edges at each offset."""
        for step, (first, stop) in enumerate(pairwise(self.step_offsets.tolist())):
            start = self.start[first:stop]
            end = self.end[first:stop]
            yield start, end, self.piece[first:stop], end - start == step

    def trace(
        self, last_piece: np.ndarray, backpointers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers and return the starts and piece ids along the path."""
        on_path = np.zeros(len(last_piece), bool)
        positions = self.word_offsets
        while len(positions):
            on_path[positions] = True
            positions = backpointers[positions]
            positions = positions[~on_path[positions]]
        return backpointers[on_path][1:], last_piece[on_path][1:]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by at least their first ``depth`` symbols.

    ``symbols`` must be positive. Uses prefix doubling, except that each step packs as many ranks
    as fit into one integer.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        bits = int(ranks.max()).bit_length()
        n_packed = min(63 // bits, -(-depth // prefix_len))
        keys = np.zeros(len(symbols), np.int64)
        for part in range(n_packed):
            shifted_ranks = ranks[part * prefix_len :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        if (prefix_len := prefix_len * n_packed) >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def build_lattice(
    symbols: np.ndarray, word_offsets: np.ndarray, pieces: np.ndarray
) -> Lattice:
    """Find every occurrence of every piece within a word.

    ``pieces`` has one zero-padded row of symbols per id; an empty row matches nothing. The
    suffixes that begin with a piece are a range of the suffix array, found by two binary searches.
    """
    width = pieces.shape[1]
    lengths = np.count_nonzero(pieces, axis=1)
    order = build_suffix_array(symbols, width)
    # NumPy compares fixed-width strings as sequences of 32-bit symbols.
    padded = np.concatenate([symbols, np.zeros(width, np.uint32)])
    suffixes = np.ndarray(len(symbols), f"U{width}", padded, strides=(4,))[order]
    upper_bounds = np.where(pieces, pieces, symbols.max())
    low = suffixes.searchsorted(pieces.view(suffixes.dtype).ravel(), "left")
    high = suffixes.searchsorted(upper_bounds.view(suffixes.dtype).ravel(), "right")
    counts = (high - low) * (lengths > 0)

    unknown_starts = np.delete(order, concat_ranges(low, counts * (lengths == 1)))
    counts = np.r_[counts, len(unknown_starts)]
    start = np.r_[order[concat_ranges(low, counts[:-1])], unknown_starts]
    piece = np.repeat(np.int32([*range(len(pieces)), UNKNOWN]), counts)
    end = start + np.repeat(np.r_[lengths, 1], counts)

    offset_in_word = np.r_[
        0,
        np.arange(1, len(symbols) + 1)
        - word_offsets[offsets_to_segment_ids(word_offsets)],
    ]
    step = offset_in_word.astype(np.min_scalar_type(offset_in_word.max()))[end]
    within_word = np.flatnonzero(end - start <= step)
    step = step[within_word]
    edges = within_word[np.argsort(step, kind="stable")]
    step_offsets = lengths_to_offsets(np.bincount(step))
    return Lattice(start[edges], end[edges], piece[edges], step_offsets, word_offsets)


def likeliest_path(
    lattice: Lattice, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and piece ids of the highest-scoring (Viterbi) path of a unigram model."""
    last_piece, backpointers = np.zeros((2, lattice.word_offsets[-1] + 1), np.int32)
    best_score = np.full(len(last_piece), -np.inf)
    for start, end, piece, is_word_start in lattice.steps():
        totals = scores[piece] + np.where(is_word_start, 0, best_score[start])
        order = np.lexsort((start, -totals, end))
        best = order[np.diff(end[order], prepend=0) > 0]
        best_score[end[best]], last_piece[end[best]], backpointers[end[best]] = (
            totals[best],
            piece[best],
            start[best],
        )
    return lattice.trace(last_piece, backpointers)


def merge_path(
    lattice: Lattice, stay_apart: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and piece ids of the path produced by byte-pair encoding (BPE).

    BPE scores rank merges and are not additive. However, a path is the BPE segmentation if and
    only if re-encoding the text of any two adjacent pieces gives the same two pieces (Berglund and
    van der Merwe, 2023). Each position therefore has exactly one incoming edge that is compatible
    with the edge selected at that edge's start.
    """
    last_piece, backpointers = np.zeros((2, lattice.word_offsets[-1] + 1), np.int32)
    for start, end, piece, is_word_start in lattice.steps():
        selected = stay_apart(
            np.where(is_word_start, UNKNOWN, last_piece[start]), piece
        ).nonzero()[0]
        reached = end[selected]
        last_piece[reached], backpointers[reached] = piece[selected], start[selected]
    return lattice.trace(last_piece, backpointers)


class MergeRules:
    """The BPE merge sequence for each piece: highest score first, leftmost on ties."""

    def __init__(self, texts: Sequence[str], scores: np.ndarray):
        ids = {text: piece_id for piece_id, text in enumerate(texts) if text}
        get_score = dict(zip(texts, scores.tolist())).get
        states, first_states, complete = [], [], []
        for parts in map(list, [*texts, ""]):
            first_states.append(len(states))
            while True:
                merge_scores = [
                    get_score(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                best_score = max(merge_scores, default=-np.inf)
                states.append(
                    (
                        best_score,
                        *(ids[parts[i]] if parts else UNKNOWN for i in (0, -1)),
                    )
                )
                if best_score == -np.inf:
                    break
                merge_idx = merge_scores.index(best_score)
                parts[merge_idx] += parts.pop(merge_idx + 1)
            complete.append(len(parts) <= 1)
        self._next_score, self._first_part, self._last_part = map(
            np.array, zip(*states)
        )
        self._first_state = np.array(first_states)
        self._complete = np.array(complete)

        splits = (
            (ids.get(text[:split_idx]), ids.get(text[split_idx:]), ids[text])
            for text in ids
            for split_idx in range(1, len(text))
        )
        left, right, merged = (
            np.intp([row for row in splits if None not in row]).reshape(-1, 3).T
        )
        self._merges, order = np.unique(self._keys(left, right), return_index=True)
        self._merge_scores = np.r_[scores[merged[order]], -np.inf]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that BPE leaves unmerged.

        Replays the merges within both pieces and checks whether a merge across their boundary
        ever takes priority.
        """
        compatible = self._complete[right]
        active = np.arange(len(left))
        i = self._first_state[left]
        j = self._first_state[right]
        while len(active):
            left_score = self._next_score[i]
            right_score = self._next_score[j]
            boundary_keys = self._keys(self._last_part[i], self._first_part[j])
            boundary_score = self._merge_scores[
                lookup_sorted(self._merges, boundary_keys)
            ]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            compatible[active[merges_across]] = False
            pending = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            active = active[pending]
            i = (i + left_first)[pending]
            j = (j + ~left_first)[pending]
        return compatible

    def remembering(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Wrap ``stay_apart`` in a direct-mapped cache, since the same pairs recur frequently."""
        cache_keys = np.full(_PAIR_CACHE_SIZE, -1)
        cache_values = np.zeros(_PAIR_CACHE_SIZE, bool)

        def check_pairs_cached(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            keys = self._keys(left, right)
            slots = keys % _PAIR_CACHE_SIZE
            compatible = cache_values[slots]
            if len(misses := (cache_keys[slots] != keys).nonzero()[0]):
                compatible[misses] = cache_values[slots[misses]] = self.stay_apart(
                    left[misses], right[misses]
                )
                cache_keys[slots[misses]] = keys[misses]
            return compatible

        return check_pairs_cached

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.int64(len(self._complete)) * (left - UNKNOWN) + (right - UNKNOWN)
