"""Hashes of the words of whole Arrow columns of texts, by numpy.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z in lower case. A word's hash is a polynomial
over its bytes modulo 2**64, mixed afterwards, so a column is hashed in a few
passes over its bytes instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

FACTOR = 0x9E3779B97F4A7C15  # odd, so that powers can be inverted modulo 2**64
# Each byte takes several 64-bit numbers, so every Python worker needs many times this.
CHUNK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """factor**0 .. factor**(n-1) modulo 2**64."""
    steps = np.full(n, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = -(-n // CHUNK_BYTES) * CHUNK_BYTES
        _tables["up"] = powers(FACTOR, size)
        _tables["down"] = powers(pow(FACTOR, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def byte_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about this many bytes; null texts are empty."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each row (with one past the last)."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a chunk, and the first word of each row."""
    starts, ends, rows = word_bounds(data, offsets)
    up, down = power_tables(len(data) + 1)
    lower = data.astype(np.uint64)
    lower[(data >= 65) & (data <= 90)] += np.uint64(32)
    lower += np.uint64(1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(lower * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of each row, and the row of each.

    A row with fewer words gives its whole sequence as one shingle, a row
    without words none.
    """
    counts = np.diff(rows)
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(n, len(words))):
        # Words past a short row's end count as nothing, so they are masked below.
        total[: len(words) - k] += mixed(words[k:] + np.uint64(k + 1))
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
    full = place + n <= np.repeat(counts, counts)
    found, owner = mixed(total[full]), row[full]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.array(
            [mixed(words[rows[r] : rows[r + 1]] + np.arange(1, counts[r] + 1, dtype=np.uint64)).sum(dtype=np.uint64) for r in short],
            dtype=np.uint64,
        )
        found, owner = np.concatenate([found, mixed(whole + np.uint64(n))]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found, owner


def word_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a chunk as an Arrow array, and the first word of each row."""
    starts, ends, rows = word_bounds(data, offsets)
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    letters = lower[~((data == 32) | ((data >= 9) & (data <= 13)))]
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(letters)), rows
