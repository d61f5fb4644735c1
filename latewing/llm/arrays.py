"""Views of Arrow columns as flat NumPy arrays, for work on whole batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_SPANS_PER_CHUNK = 1 << 14
_LOW_BYTE_MASKS = np.uint64([256**n - 1 for n in range(9)])


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the offsets at which they start and the last ends."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8``, in code points."""
    data, offsets = to_utf8(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, byte_to_char_offsets(data, offsets)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """How many code points lie before each of these places in UTF-8 bytes."""
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists of numbers, end to end, and their offsets. A null list is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the segment that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row and those that differ from the row before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(
    wanted: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of ``wanted`` bytes within each text."""
    joined = np.zeros(len(wanted) + 1, bool)
    joined[1:-1] = wanted[:-1] & wanted[1:]
    joined[offsets] = False
    return (
        np.flatnonzero(wanted & ~joined[:-1]),
        np.flatnonzero(wanted & ~joined[1:]) + 1,
    )


def extract_runs(
    data: np.ndarray, wanted: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Those runs as strings, and where they start."""
    starts, ends = find_run_bounds(wanted, offsets)
    return from_utf8(data[wanted], lengths_to_offsets(ends - starts)), starts


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that are not ASCII white space."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    return extract_runs(data, non_whitespace_mask(data), offsets)


def compute_unit_offsets(
    data: np.ndarray, word_starts: np.ndarray, first_words: np.ndarray, line_breaks: int
) -> np.ndarray:
    """Offsets, counted in words, of the units that texts' ends or so many line breaks separate."""
    lines_before = np.searchsorted(np.flatnonzero(data == 0x0A), word_starts)
    return np.union1d(
        first_words, 1 + np.flatnonzero(np.diff(lines_before) >= line_breaks)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty spans: all at once by eight bytes, or singly beyond 24 bytes."""
    eight_bytes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = (ends - starts).astype(np.uint64) * 0x9E3779B97F4A7C15
    for step in range(0, len(starts), _SPANS_PER_CHUNK):
        unfinished = np.arange(step, min(step + _SPANS_PER_CHUNK, len(starts)))
        for done in (0, 8, 16):
            first = starts[unfinished] + done
            left = ends[unfinished] - first
            part = eight_bytes[first] & _LOW_BYTE_MASKS.take(left, mode="clip")
            hashes[unfinished] = _mix64(hashes[unfinished] ^ part)
            unfinished = unfinished.compress(left > 8)
        hashes[unfinished] = [
            xxh3_64_intdigest(data[starts[n] : ends[n]]) for n in unfinished
        ]
    return hashes.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def lookup_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.searchsorted(ordered[:-1], wanted)
    return np.where(ordered[places] == wanted, places, -1)


def iter_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Divide a column into stretches of about ``n_bytes``, to bound memory. No text is cut."""
    firsts = np.unique(to_utf8(texts)[1][:-1] // n_bytes, return_index=True)[1]
    for bounds in pairwise([0, *firsts[1:].tolist(), len(texts)]):
        yield slice(*bounds)
    # Workers outlive their tasks, and Arrow would keep the most memory that each ever needed.
    pa.default_memory_pool().release_unused()


def by_slices(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, n_bytes: int
) -> pa.Array:
    return pa.concat_arrays(
        [function(texts[part]) for part in iter_slices(texts, n_bytes)]
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches until they hold ``n_bytes``."""
    waiting, size = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            joined = pa.concat_batches(waiting)
            waiting = []
            size = 0
            yield joined
    if waiting:
        yield pa.concat_batches(waiting)
