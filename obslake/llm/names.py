"""Names for items and blocks of items in numpy arrays.

A name is a 64-bit hash of what it stands for, so every task gives equal blocks
the same name without exchanging a dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of each ``left`` item followed by its ``right`` item."""
    x = left * _A
    x += right
    x ^= x >> np.uint64(29)
    x *= _B
    x ^= x >> np.uint64(32)
    return x


#: A name for each byte value.
BYTES = pair(np.arange(1, 257, dtype=np.uint64), np.full(256, _B))


def block_names(items: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length`` items from each position on, by pairing names at
    growing offsets: lengths 1, 2, 4 and so on, the last pair overlapping."""
    size = 1
    while size < length:
        step = min(size, length - size)
        items = pair(items[:-step], items[step:]) if len(items) > step else items[:0]
        size += step
    return items


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind one another, and the bounds of each text;
    a null text is empty."""
    array = column.cast(pa.large_binary()).fill_null(b"").combine_chunks()
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(*columns: pa.Array) -> Iterator[list[pa.ChunkedArray]]:
    """The rows of a batch in slices of about a megabyte of text."""
    size = sum(pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    cuts = sorted({0, *np.flatnonzero(np.diff(np.cumsum(size) // (1 << 20), prepend=-1)), len(columns[0])})
    for a, b in zip(cuts[:-1], cuts[1:], strict=True) if len(cuts) > 1 else [(0, 0)]:
        yield [pa.chunked_array([c.slice(a, b - a)]) for c in columns]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and the
    bounds of each text in words; no word crosses a text's end."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_WHITE[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A name for each word from its bytes and their places in it."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _A | np.uint64(1))
    np.multiply.accumulate(powers, out=powers)
    out = np.empty(len(starts), np.uint64)
    step = 1 << 16  # words at a time, to stay in the processor's cache
    for a in range(0, len(starts), step):
        s, n = starts[a : a + step], lengths[a : a + step]
        begins = np.cumsum(n) - n
        place = np.arange(int(n.sum())) - np.repeat(begins, n)
        out[a : a + step] = np.add.reduceat(BYTES[data[place + np.repeat(s, n)]] * powers[place], begins)
    return pair(out, lengths.astype(np.uint64))
