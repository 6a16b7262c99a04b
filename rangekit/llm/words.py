"""Words and word shingles of whole Arrow string columns as 64-bit hashes, without a Python loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. The hash of a word depends on its bytes alone, so equal words have equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows are handled in slices of about this many bytes, so that the working arrays stay in the CPU's cache.
SLICE_BYTES = 1 << 20
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
_RADIX, _MIX1, _MIX2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_UNRADIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


_EXACT_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODE = _EXACT_CODE[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
#: Bytes between words: white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), list(BLANKS))
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the radix and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_RADIX, _UNRADIX)):
            steps = np.full(max(n, SLICE_BYTES + 1), base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def string_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each, one row at least."""
    offsets = string_buffers(batch.column(column))[1]
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each row's words begin in those two arrays."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    blank = between[data]
    inside = ~blank
    first, last = inside.copy(), inside.copy()
    first[1:] &= blank[:-1] | edge[1:-1]
    last[:-1] &= blank[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes from each start to its end; with `fold`, A-Z count as a-z."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_CODE if fold else _EXACT_CODE)[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column in order, and where each row's words begin."""
    data, offsets = string_buffers(column)
    starts, ends, rows = word_spans(data, offsets)
    return hash_spans(data, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words inside a row, and where each row's shingles begin.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(rows)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    first = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], made)
    width = np.repeat(np.minimum(counts, size), made)
    total = width.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        word = padded[first + i]
        total = total * _RADIX + (word if i == 0 else np.where(width > i, word, np.uint64(0)))
    return mix(total), bounds
