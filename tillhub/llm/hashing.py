"""Vectorised hashing of the words of Arrow text columns.

All helpers work on the raw UTF-8 bytes of a slice of an Arrow batch, so no
Python object is made per word. Memory follows the slice, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
HASH_BITS = 52

_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most SLICE_ROWS rows and about
    SLICE_BYTES of text; a longer text gets a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            most = (ends[start - 1] if start else 0) + SLICE_BYTES
            stop = min(max(start + 1, int(np.searchsorted(ends, most, "right"))), start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes on end and the offset at which each text begins,
    with the total length last; a null text is empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finisher of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}  # of each base, as many as the longest slice so far needed


def _powers(size: int, base: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < size:
        out = np.full(1 << max(21, size.bit_length()), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _BASE)


class ByteHashes:
    """Hashes of any byte range of a text slice, from one running sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self._inverse = _powers(len(data) + 1, int(_INVERSE))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * _powers(len(data) + 1, int(_BASE))[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white
    space that do not cross from one text into the next."""
    space = np.zeros(256, bool)
    space[_SPACES] = True
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]])[: len(data)] | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[: len(data)] | edge[1:])) + 1
    return starts, ends


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and how many each text has.

    words: word hashes on end; counts: words of each text. A text of fewer
    words gives its whole sequence as one run, a text without words none.
    """
    firsts = np.cumsum(counts) - counts
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    owner = np.repeat(np.arange(len(counts)), made)
    start = firsts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
    length = np.minimum(counts[owner], size)
    out = mix(length.astype(np.uint64))
    for k in range(size):
        longer = length > k
        if longer.all():
            out = mix(out * _BASE + words[start + k])
        else:
            out[longer] = mix(out[longer] * _BASE + words[start[longer] + k])
    return out, made


def sorted_sets(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, on end, cut to their
    upper HASH_BITS bits, and how many each text has (SLICE_ROWS texts at most)."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keyed = np.sort((owner << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])[: len(keyed)]]
    sizes = np.bincount((keyed >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(counts))
    return keyed & np.uint64((1 << HASH_BITS) - 1), sizes


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum, modulo 2^64, of each text's values."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return running[ends] - running[ends - counts]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of `size` words (A-Z folded), hashed and
    sorted, on end, and how many each text has."""
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets)
    words = ByteHashes(data, fold_case=True).of(starts, ends)
    counts = np.diff(np.searchsorted(starts, offsets))
    return sorted_sets(*shingles(words, counts, size))
