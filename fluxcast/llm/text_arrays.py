"""NumPy views of Arrow text columns: bytes, words and hashes without a Python loop per word.

Tasks work on slices of a megabyte of text, so memory stays level
whatever the batch size; one longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

#: Word breaks are the six ASCII white-space characters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z mapped to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, followed by eight zeros, and the offsets of its rows; null counts as empty."""
    column = pa.concat_arrays([pc.fill_null(column, "")]).cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    out = np.zeros(size + 8, np.uint8)
    if size:
        out[:size] = np.frombuffer(data, np.uint8, size, int(offsets[0]))
    return out, offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes that are no breaks, within one row), and each row's first word."""
    inside = ~breaks[data[: offsets[-1]]]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; `data` has eight spare bytes at its end."""
    loads = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    out = mixed(left.astype(np.uint64) * _MIX)
    long = np.flatnonzero(left > 64)
    todo = np.flatnonzero((left > 0) & (left <= 64)) if len(long) else np.arange(len(left))
    at = starts[todo].copy()
    rest = left[todo].copy()
    while len(todo):
        out[todo] = mixed(out[todo] ^ ((loads[at] & _MASK[np.minimum(rest, 8)]) * _MIX))
        more = rest > 8
        todo, at, rest = todo[more], at[more] + 8, rest[more] - 8
    view = memoryview(data)
    for i in long:
        out[i] = xxhash.xxh3_64_intdigest(view[starts[i] : ends[i]])
    return out


def counts_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's stretch of them."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def list_column(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column whose rows take so many of the values each, in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)
