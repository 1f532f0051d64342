"""Two-level word tries in memory-mapped files.

The first level holds contexts, the second the words seen after each, sorted
within their context. The keys ``context place * 2**32 + word`` therefore rise
monotonically, and Elias-Fano coding splits them: the low bits are stored as
they are, the high ones, which say where each context's words begin, as gaps in
a bit vector of about one bit an entry. To find a word, the bit vector gives
the entries of its context, and these are searched.
"""

from __future__ import annotations

import json
import os
import uuid

import numpy as np

POPCOUNT = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
# NTH_ONE[b, r]: place of the r-th one (from 0) of byte b, counted from the lowest bit.
NTH_ONE = np.array([([k for k in range(8) if b >> k & 1] + [0] * 8)[:8] for b in range(256)], dtype=np.uint8)

# Codes of counts: up to EXACT the count itself, above it steps of e**STEP.
EXACT, STEP = 128, 1 / 6
COUNT_OF = np.array([c if c <= EXACT else EXACT * np.exp((c - EXACT) * STEP) for c in range(256)])


class MonotoneKeys:
    """A rising sequence of integers, Elias-Fano coded."""

    def __init__(self, low: np.ndarray, gaps: np.ndarray, zeros: np.ndarray):
        self.low, self.gaps, self.zeros = low, gaps, zeros
        self.shift = np.int64(low.dtype.itemsize * 8)

    @staticmethod
    def arrays(keys: np.ndarray, low_type: type = np.uint8) -> dict[str, np.ndarray]:
        """What is stored; ``low_type`` sets how many low bits are kept as they are."""
        high = keys.astype(np.int64) >> np.dtype(low_type).itemsize * 8
        n_bits = len(keys) + (int(high[-1]) if len(keys) else 0) + 1
        bits = np.zeros(-(-n_bits // 64) * 64, dtype=np.uint8)
        bits[high + np.arange(len(keys))] = 1
        gaps = np.packbits(bits, bitorder="little")
        zeros = np.concatenate([[0], np.cumsum(8 - POPCOUNT[gaps].astype(np.int64))])
        return {"low": keys.astype(low_type), "gaps": gaps, "zeros": zeros[:-1:8]}

    def entries_below(self, high: np.ndarray) -> np.ndarray:
        """How many keys have a smaller high part: the ones before the high-th zero."""
        rank = np.maximum(high - 1, 0)
        at = np.searchsorted(self.zeros, rank, "right") - 1
        rest = rank - self.zeros[at]
        at *= 8
        for _ in range(7):
            here = 8 - POPCOUNT[self.gaps[at]].astype(np.int64)
            further = rest >= here
            rest -= here * further
            at += further
        place = at * 8 + NTH_ONE[~self.gaps[at], np.minimum(rest, 7)]
        return np.where(high > 0, place + 1 - high, 0)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.low):
            return np.full(len(keys), -1)
        high, low = keys >> self.shift, keys.astype(self.low.dtype)
        inside = (high >= 0) & (high < len(self.gaps) * 8 - len(self.low))
        high = np.where(inside, high, 0)
        start, end = self.entries_below(high), np.minimum(self.entries_below(high + 1), len(self.low))
        return np.where(inside, self.search(low, start, end), -1)

    def search(self, low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each low part among the keys from start to before end, or -1."""
        first, size = start.copy(), end - start
        open_ = np.flatnonzero(size > 1)
        at, left, wanted = first[open_], size[open_], low[open_]
        while len(open_):
            # The last key that is not above the wanted one stays in the range.
            half = left >> 1
            at = np.where(self.low[at + half] <= wanted, at + half, at)
            left = left - half
            going = left > 1
            if not going.all():
                first[open_[~going]] = at[~going]
                open_, at, left, wanted = open_[going], at[going], left[going], wanted[going]
        found = np.minimum(first, len(self.low) - 1)
        return np.where((size > 0) & (self.low[found] == low), found, -1)


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays into one file; a repeated task replaces it whole."""
    about, at = {}, 0
    for name, array in arrays.items():
        about[name] = (array.dtype.str, at, len(array))
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(about).encode()
    head += b" " * (-len(head) % 8)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        file.write(len(head).to_bytes(8, "little") + head)
        for array in arrays.values():
            file.write(array.tobytes() + bytes(-array.nbytes % 8))
    os.replace(part, path)


def mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    data = np.asarray(np.memmap(path, dtype=np.uint8, mode="r"))
    start = 8 + int(data[:8].view(np.uint64)[0])
    about = json.loads(data[8:start].tobytes())
    return {
        name: data[start + at : start + at + n * np.dtype(kind).itemsize].view(kind) for name, (kind, at, n) in about.items()
    }


def quantised(n: np.ndarray) -> np.ndarray:
    """Counts as codes of one byte: exact up to 128, above it the nearest of steps of about 18 %."""
    return np.where(n <= EXACT, n, EXACT + np.round(np.log(np.maximum(n, 1) / EXACT) / STEP)).clip(0, 255).astype(np.uint8)


def write_trie(path: str, contexts: np.ndarray, words: np.ndarray, n: np.ndarray) -> None:
    """Write pairs of context and word (under 2**32), sorted, with their counts.

    A context's total is that of its quantised counts, so that its words' shares
    add up exactly. Most totals fit a byte; the others are listed apart.
    """
    own, place, different = np.unique(contexts, return_inverse=True, return_counts=True)
    codes = quantised(n)
    totals = np.bincount(place, COUNT_OF[codes], len(own))
    large = np.flatnonzero(totals >= 255)
    levels = {"contexts": MonotoneKeys.arrays(own, np.uint16), "words": MonotoneKeys.arrays((place << 32) + words, np.uint32)}
    arrays = {f"{level}-{name}": array for level, found in levels.items() for name, array in found.items()}
    small = np.minimum(totals, 255).astype(np.uint8)
    write_arrays(path, arrays | {"codes": codes, "totals": small, "large": large, "large-totals": totals[large]})


class Trie:
    """The memory-mapped levels written by ``write_trie``."""

    def __init__(self, path: str):
        found = mapped(path)
        self.contexts, self.words = (
            MonotoneKeys(*(found[f"{level}-{name}"] for name in ("low", "gaps", "zeros"))) for level in ("contexts", "words")
        )
        self.codes, self.totals, self.large, self.large_totals = (found[x] for x in ("codes", "totals", "large", "large-totals"))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair its count, and its context's total and number of different words; 0 for what is absent.

        Contexts are sorted. A word is searched among the words of its context only.
        """
        new = np.append(True, contexts[1:] != contexts[:-1])
        distinct, back = contexts[new], np.cumsum(new) - 1
        place = self.contexts.find(distinct)
        known = np.flatnonzero(place >= 0)
        own = place[known]
        total = np.zeros(len(distinct))
        total[known] = self.totals[own]
        if len(self.large):
            at = np.minimum(np.searchsorted(self.large, own), len(self.large) - 1)
            total[known] = np.where(self.large[at] == own, self.large_totals[at], total[known])
        start, end = np.zeros(len(distinct), dtype=np.int64), np.zeros(len(distinct), dtype=np.int64)
        start[known], end[known] = self.words.entries_below(own), self.words.entries_below(own + 1)
        at = self.words.search(words.astype(self.words.low.dtype), start[back], end[back])
        n = np.where(at >= 0, COUNT_OF[self.codes[at]], 0.0)
        return n, total[back], (end - start)[back].astype(np.float64)
