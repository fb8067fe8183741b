"""Arrow and numpy helpers for the work inside a task.

Many short sequences are held as one flat array plus *offsets*: sequence ``i`` is ``flat[offsets[i]:offsets[i+1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from marketgauge.runtime.batches import Batches

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """The prefix sums of ``lengths``, from 0 to their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """0 to ``n - 1`` for every ``n`` in ``lengths``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flat_values(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, read as ``dtype`` without a copy, and their offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def balanced_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive sequences that hold about ``size`` values together. No sequence is cut."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``max_bytes`` in ``column``, which bounds a kernel's memory."""
    for batch in batches:
        for start, stop in balanced_ranges(flat_values(batch[column])[1], max_bytes):
            yield batch.slice(start, stop - start)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space or one of the controls from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def run_starts(flags: np.ndarray) -> np.ndarray:
    """True where a run of true flags begins."""
    starts = flags.copy()
    starts[1:] &= ~flags[:-1]
    return starts


def split_texts(
    data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before every flagged byte. Returns all parts, none empty, and each text's offsets into them."""
    bounds = np.append(cut_before, True)
    bounds[offsets] = True
    bounds = np.flatnonzero(bounds)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


def word_hashes(
    texts: pa.Array, number: Callable[[bytes], int] = xxh3_64_intdigest
) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit ``number`` of every run of bytes between ASCII white space, and each text's offsets into them."""
    data, offsets = flat_values(texts)
    parts, offsets = split_texts(data, offsets, run_starts(is_whitespace(data)))
    parts = parts.dictionary_encode()
    words = map(bytes.strip, parts.dictionary.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(map(number, words), np.uint64)[parts.indices.to_numpy()]
    blanks = np.flatnonzero(hashes == number(b""))
    return np.delete(hashes, blanks), offsets - np.searchsorted(blanks, offsets)


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes; the order matters."""
    mixed = first * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Fold every window of ``width`` values, by doubling.

    The two halves of a window may overlap, which suits a minimum or a hash, but not a sum.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are merged."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > reach[:-1]
    return starts[np.append(True, gaps)], reach[np.append(gaps, True)]
