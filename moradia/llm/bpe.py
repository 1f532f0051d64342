"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split by the vocabulary's pattern, and the distinct words of some
texts are merged together: in each round, every word joins its pair of
neighbours of lowest rank (the first one, if it occurs again), until no word has
a pair that the vocabulary knows. The ids of the distinct words are then put in
the places where they occur. All of this works on whole arrays of bytes; the
vocabulary, of fixed size, is broadcast. Decoding concatenates the bytes of the
ids.

Defined results for odd rows: a null or empty text has no ids and decodes to
empty bytes; ids outside the vocabulary decode to nothing. Repeated rows are
answered each time.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import documents, ship_to_tasks
from moradia.llm.words import byte_chunks, mixed, power_tables

# How texts are split before merging, which word_starts follows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"
OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
# Words whose bytes are compared at once.
WORDS_AT_ONCE = 1 << 15
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: one line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def kinds_of(points: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The kind of each character; ``known`` keeps the kinds of code points met before (else UNKNOWN)."""
    for point in np.unique(points[known[points] == UNKNOWN]):
        category = unicodedata.category(chr(point))[0]
        known[point] = SPACE if chr(point) in WHITE_SPACE else {"L": LETTER, "N": NUMBER}.get(category, OTHER)
    return known[points]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def word_starts(points: np.ndarray, text_starts: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Where the words of PATTERN begin in texts that follow each other, as places of characters."""
    n = len(points)
    first = np.zeros(n + 1, dtype=bool)  # of a text; one past the last counts
    first[text_starts] = first[n] = True
    starts = first[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands alone, or, if it is a blank, belongs to them.
    last_space = np.flatnonzero((kind == SPACE) & ~first[1:] & np.append(kind[1:] != SPACE, False))
    starts[last_space] = True
    starts[last_space[points[last_space] == 32] + 1] = False
    # An apostrophe that begins a word takes one of the ENDINGS behind it along.
    for at in np.flatnonzero((points == 39) & starts & ~first[1:] & np.append(kind[1:] == LETTER, False)):
        for ending in ENDINGS:
            end = at + 1 + len(ending)
            if end <= n and not first[at + 1 : end].any() and all(points[at + 1 + k] == ord(c) for k, c in enumerate(ending)):
                starts[at + 1] = False
                if end < n:
                    starts[end] = True
                break
    return np.flatnonzero(starts)


class Vocabulary:
    """A vocabulary as arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks.items(), key=lambda x: x[1])
        self.ids = np.array([r for _, r in tokens], dtype=np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        size = int(self.ids[-1]) + 1
        self.sizes = np.zeros(size, dtype=np.int64)
        self.sizes[self.ids] = [len(t) for t, _ in tokens]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(t for t, _ in tokens), dtype=np.uint8)
        pairs = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in tokens
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        keys, joined = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.pairs, self.joined = keys[order], joined[order]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two neighbours joined, or a number above all ranks."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), max(len(self.pairs) - 1, 0))
        return np.where(self.pairs[at] == keys, self.joined[at], len(self.sizes)) if len(self.pairs) else np.full(len(keys), len(self.sizes))


def merged(data: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words that follow each other in ``data``, and how many each has."""
    ids, word = vocabulary.of_byte[data], np.repeat(np.arange(len(sizes)), sizes)
    none = len(vocabulary.sizes)
    done: list[tuple[np.ndarray, np.ndarray]] = []

    def ranks_at(places: np.ndarray) -> np.ndarray:
        """The rank of each of these ids joined with the next one, if that is of the same word."""
        after = np.minimum(places + 1, len(ids) - 1)
        found = vocabulary.rank_of(ids[places], ids[after])
        return np.where((after > places) & (word[after] == word[places]), found, none)

    rank = ranks_at(np.arange(len(ids)))
    while len(ids):
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        # Rank and place in one number: the least is the first pair of lowest rank.
        least = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), begins)
        at, found = least % len(ids), least // len(ids) < none
        # Words without a pair to join are done.
        keep = np.repeat(found, np.diff(begins, append=len(ids)))
        done.append((ids[~keep], word[~keep]))
        at = at[found]
        ids[at] = rank[at]
        keep[at + 1] = False
        at = (np.cumsum(keep) - 1)[at]
        ids, word, rank = ids[keep], word[keep], rank[keep]
        # Only the joined ids and the ones before them have new neighbours.
        changed = np.concatenate([at, at[at > 0] - 1])
        rank[changed] = ranks_at(changed)
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    ids, word = (np.concatenate(x) for x in zip(*done))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))


def told_apart(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, example: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and which one stands at each place, after comparing the bytes of those with equal hashes.

    ``starts`` and ``sizes`` cover all of ``data``. A word that differs from the
    example of its hash becomes an example of its own.
    """
    first = example[word]
    differs = sizes != sizes[first]
    first = np.where(differs, np.arange(len(starts)), first)
    for k in range(0, len(starts), WORDS_AT_ONCE):
        block = slice(k, k + WORDS_AT_ONCE)
        begin, end = starts[k], starts[block][-1] + sizes[block][-1]
        other = begin + np.flatnonzero(data[begin:end] != data[ragged(starts[first[block]], sizes[block])])
        differs[np.searchsorted(starts, other, "right") - 1] = True
    own = np.flatnonzero(differs)
    word = word.copy()
    word[own] = len(example) + np.arange(len(own))
    return np.append(example, own), word


def places_of_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The first byte of each word of a chunk."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    first_byte = np.flatnonzero((data & 0xC0) != 0x80)  # of each character
    text_starts = np.searchsorted(first_byte, offsets[:-1][offsets[:-1] < len(data)])
    return first_byte[word_starts(points, text_starts, kinds_of(points, kinds))]


def hashes_of_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.add(data, np.uint64(1), out=sums[1:])
    sums[1:] *= up[: len(data)]
    np.cumsum(sums, out=sums)
    return mixed((sums[starts + sizes] - sums[starts]) * down[starts])


def encoded_chunk(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, kinds: np.ndarray) -> pa.Array:
    """The ids of each text of a chunk."""
    if not len(data):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(offsets)), pa.int32()), pa.array([], pa.int32()))
    starts = places_of_words(data, offsets, kinds)
    sizes = np.diff(starts, append=len(data))
    _, example, word = np.unique(hashes_of_words(data, starts, sizes), return_index=True, return_inverse=True)
    example, word = told_apart(data, starts, sizes, example, word)
    ids, n_ids = merged(data[ragged(starts[example], sizes[example])], sizes[example], vocabulary)
    first_id = np.cumsum(n_ids) - n_ids
    flat = ids[ragged(first_id[word], n_ids[word])]
    ends = np.concatenate([[0], np.cumsum(n_ids[word])])[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def encode_texts(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, the text, by its ids."""
    kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)
    for batch in batches:
        for first, data, offsets in byte_chunks(batch.column(batch.num_columns - 1)):
            ids = encoded_chunk(data, offsets, vocabulary, kinds)
            others = [c.slice(first, len(ids)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*others, ids], names=[*batch.schema.names[:-1], "ids"])


def decode_ids(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Appends the bytes of the last column, the ids."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = batch.slice(first, 1000)
            lists = rows.column(rows.num_columns - 1)
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ids = np.where((ids >= 0) & (ids < len(vocabulary.sizes)), ids, -1)
            sizes = np.where(ids >= 0, vocabulary.sizes[ids], 0)
            data = vocabulary.bytes[ragged(vocabulary.starts[ids], sizes)]
            n_ids = np.array(lists.value_lengths().fill_null(0))
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(n_ids)])].astype(np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.binary())], names=[*batch.schema.names, "decoded"])


def in_one_worker(ranks, *steps):
    """Task function: these steps one after the other, with one vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks.value)
        for step in steps:
            batches = step(batches, vocabulary)
        yield from batches

    return run


def with_last(rows: DataFrame, last: str, *added: str) -> tuple[DataFrame, str]:
    """The rows with column ``last`` at the end and without ``added``, and the schema of the others."""
    kept = [f for f in rows.schema if f.name.lower() not in (last, *added)]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return rows.select(*(F.col(f"`{f.name}`") for f in kept), last), schema


def encoded(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The columns of ``texts`` with ids (array of int) in place of text."""
    ship_to_tasks("moradia.llm.words", __name__)
    rows, schema = with_last(texts, "text", "ids")
    return rows.mapInArrow(in_one_worker(texts.sparkSession.sparkContext.broadcast(ranks), encode_texts), schema + "ids array<int>")


def decoded(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows with column decoded: the bytes that their ids stand for."""
    ship_to_tasks("moradia.llm.words", __name__)
    rows, schema = with_last(rows, "ids", "decoded")
    task = in_one_worker(rows.sparkSession.sparkContext.broadcast(ranks), decode_ids)
    return rows.mapInArrow(task, schema + "ids array<int>, decoded binary")


def encoded_and_decoded(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """What ``decoded`` makes of ``encoded``, by one Python worker a task instead of two that pass all ids on."""
    ship_to_tasks("moradia.llm.words", __name__)
    rows, schema = with_last(texts, "text", "ids", "decoded")
    task = in_one_worker(texts.sparkSession.sparkContext.broadcast(ranks), encode_texts, decode_ids)
    return rows.mapInArrow(task, schema + "ids array<int>, decoded binary")


def default_vocabulary() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count, and digests of ids and decoded bytes, in place of the text of each document."""
    return encoded_and_decoded(docs, ranks).select(
        *(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "n_tokens", "ids_sha256", "decoded_sha256")),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(documents(spark, folder).select("doc_id", "text"), read_ranks(default_vocabulary()))
