"""Array views of text columns: whole Arrow batches are tokenised and hashed at once.

Every function works on the UTF-8 bytes of a string column and its row offsets,
so no Python object is made per word.  Batches are cut into slices of rows to
bound memory; a single row is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Odd multiplier of the byte polynomial; its inverse exists modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_HASH_SPAN = 1 << 18


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about max_bytes each, one row at least."""
    if not len(column):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield start, end
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows and len(column) + 1 offsets; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if rows[-1] == rows[0]:
        return np.zeros(0, np.uint8), np.zeros(len(rows), np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """A-Z become a-z; all other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def spans(inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut where a row begins."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[rows] = True
    before = np.empty(len(inside), bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(len(inside), bool)
    after[-1], after[:-1] = False, inside[1:]
    return np.flatnonzero(inside & (cut[:-1] | ~before)), np.flatnonzero(inside & (cut[1:] | ~after)) + 1


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space."""
    return spans((data != 32) & ((data < 9) | (data > 13)), rows)


def counts_per_row(starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many of the ascending positions lie in each row."""
    return np.diff(np.searchsorted(starts, rows))


def ngram_buckets(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hash bucket of the size bytes from each position; the last size - 1 positions have none."""
    n = max(0, len(data) - size + 1)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = (value << np.uint64(8)) | data[k : k + n].astype(np.uint64)
    return ((value + np.uint64(size)) * np.uint64(_BASE) >> np.uint64(64 - bits)).astype(np.int32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    up, down, first = _powers(_BASE, _HASH_SPAN), _powers(_BASE_INVERSE, _HASH_SPAN), 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _HASH_SPAN - 1, "right")))
        length = int(ends[last - 1] - origin)
        if length >= len(up):
            up, down = _powers(_BASE, length + 1), _powers(_BASE_INVERSE, length + 1)
        total = np.zeros(length + 1, np.uint64)
        np.cumsum((data[origin : origin + length].astype(np.uint64) + np.uint64(1)) * up[:length], out=total[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (total[e] - total[s]) * down[s]
        first = last
    return mix(out)


def shingles(hashes: np.ndarray, per_row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of size words; a shorter row with words is one shingle."""
    first = np.concatenate([[0], np.cumsum(per_row)])
    n = np.where(per_row >= size, per_row - size + 1, (per_row > 0).astype(per_row.dtype))
    row = np.repeat(np.arange(len(per_row)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
    end = first[row + 1]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    value = np.zeros(len(row), np.uint64)
    for k in range(size):
        word = np.where(at + k < end, padded[at + k], np.uint64(k + 1))
        value = mix(value * np.uint64(_BASE) + word)
    return row, value


def distinct_per_row(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, value) pairs in ascending order; rows must ascend already."""
    if not len(row):
        return row, value
    value = value.copy()
    cuts = np.flatnonzero(row[1:] != row[:-1]) + 1
    for start, end in zip([0, *cuts], [*cuts, len(row)], strict=True):
        value[start:end].sort()
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[keep], value[keep]
