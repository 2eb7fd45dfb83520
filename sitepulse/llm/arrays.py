"""Numpy views of Arrow text columns, and the hashes and windows computed on them.

Everything here works on one Arrow batch inside a task. Texts stay one flat
byte array with offsets, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Bytes of text handled at a time (one longer text is handled whole).
SLICE_BYTES = 4 << 20

#: Bytes of words that white space separates: all but space and \t \n \v \f \r.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of plain words: digits, a-z and every byte of a non-ASCII character.
PLAIN = np.zeros(256, bool)
PLAIN[48:58] = PLAIN[97:123] = PLAIN[128:] = True

#: Byte table that lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}
#: What tasks leave in a worker for the next ones.
kept: list[dict] = [_powers]


def release() -> None:
    """Free what earlier tasks left in this worker, for tasks that need the room and not the contents."""
    for found in kept:
        found.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory, and have this
    if trim:
        trim(0)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and len + 1 offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), pa.scalar(b"" if kind == pa.large_binary() else "", kind))
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def as_texts(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """Arrow array over flat bytes: the inverse of ``flat_text``."""
    return pa.Array.from_buffers(kind, len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def slices(batch: pa.RecordBatch | pa.Table, text: str, limit: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into row ranges of about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word number (len + 1 entries)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of units[start:end] for each span; equal spans get equal hashes wherever they lie."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * _power("up", _BASE, len(units)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(units) + 1)[starts] + (ends - starts).astype(np.uint64))


def byte_units(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for every byte."""
    return _BYTE_CODES[data]


def gram_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive units (empty if there are fewer)."""
    if len(units) < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * _power("up", _BASE, len(units)), out=sums[1:])
    found = sums[size:] - sums[:-size]
    found *= _power("down", _INVERSE, len(found))
    found += np.uint64(size)
    return mixed(found)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one span after the other."""
    whole = data.tobytes()
    return np.frombuffer(b"".join([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]), np.uint8)


def packed(values: np.ndarray, level: int = 3) -> bytes:
    return zstandard.ZstdCompressor(level=level).compress(np.ascontiguousarray(values).tobytes())


def unpacked(columns, dtype) -> np.ndarray:
    """The arrays of all rows of a binary column, one after the other."""
    reader = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(reader.decompress(x), dtype) for x in columns.to_pylist() if x is not None]
    return np.concatenate(parts) if parts else np.empty(0, dtype)
