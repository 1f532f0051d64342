"""Language-model scores of documents.

The model is an interpolated trigram model with absolute discounting over words
in A-Z lower case; a text begins with a start and ends with an end, which counts
as a token. Words that the training texts lack share one entry. What the
discounts leave of a context's probability goes to the next shorter context, so
the probabilities of all words after a context sum to 1.

All levels grow with the corpus and live in the shared checkpoint folder: the
word counts as sorted hashes, the word pairs and triples as compact tries (see
``trie``) with counts quantised to a byte. They are split by context, so a file
has all that follows a context; tasks add up their counts first, so a common
context costs its different next words, not its occurrences. Scoring tasks map
the files into memory and read only the parts they need, so no task and not the
driver holds the model. The folder must therefore be mounted on every machine (a
``file:`` path).

Defined results for odd rows: a null or empty text is just the end; repeated
rows count and are scored each time; without training texts all counts are 0
and every token has probability 1 over the one entry for unknown words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.config import run_folder
from moradia.llm.tables import documents, ship_to_tasks
from moradia.llm.trie import Trie, mapped, write_arrays, write_trie
from moradia.llm.words import FACTOR, byte_chunks, mixed, word_hashes

START, END = np.uint64(0x5BD1E995A7C3F00D), np.uint64(0xC2B2AE3D27D4EB4F)
ENTRIES_A_SHARD = 1 << 21
# Tokens whose counts a task adds up before it passes them on.
TOKENS_AT_ONCE = 1 << 23
# Texts whose words are looked up together: more of them share words, and with them lookups.
BYTES_AT_ONCE = 4 << 20
DISCOUNT = 0.75
# A word with its context is one number. Its lower bits are the upper ones of the word's hash, this
# many for pairs and triples; the others are the upper ones of the context's hash.
WORD_BITS = {2: 28, 3: 24}


@dataclass(frozen=True)
class Model:
    """What a scoring task needs besides the files in ``folder``."""

    folder: str
    bits: int
    n_tokens: int
    n_words: int


def token_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the hashes of all words, each row between a START and an END, and the row's first."""
    for _, data, offsets in byte_chunks(texts, BYTES_AT_ONCE):
        words, rows = word_hashes(data, offsets)
        tokens = np.empty(len(words) + 2 * (len(rows) - 1), dtype=np.uint64)
        first = rows + 2 * np.arange(len(rows))
        tokens[np.arange(len(words)) + 2 * np.repeat(np.arange(len(rows) - 1), np.diff(rows)) + 1] = words
        tokens[first[:-1]], tokens[first[1:] - 1] = START, END
        yield tokens, first


def ngrams_of(tokens: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """Each token but the STARTs, with the one or two tokens before it; a START stands before the START."""
    place = places_of(tokens, first)
    context = tokens[place - 1]
    if order == 3:
        before = np.maximum(place - 2, np.repeat(first[:-1], np.diff(first) - 1))
        context = mixed(tokens[before] * np.uint64(FACTOR) + context)
    low = np.uint64((1 << WORD_BITS[order]) - 1)
    return (context & ~low) | (tokens[place] >> np.uint64(64 - WORD_BITS[order]))


def places_of(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The places of all tokens but the STARTs."""
    return np.delete(np.arange(len(tokens)), first[:-1])


def shard_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    """Integers by byte place, all lowest bytes first, without places that are 0 in all of them."""
    places = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    used = max(1, int(values.max()).bit_length() + 7 >> 3)
    return places[:used].tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    places = np.zeros((8, n), dtype=np.uint8)
    places[: len(data) // n] = np.frombuffer(data, dtype=np.uint8).reshape(-1, n)
    return np.ascontiguousarray(places.T).view(np.uint64).ravel()


def split_counts(hashes: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """(shard, n, gaps, counts): for each shard that occurs, the sorted distinct values and how often each occurs."""
    distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
    edges = np.searchsorted(distinct, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(distinct))
    filled = np.flatnonzero(np.diff(edges))
    gaps = np.diff(distinct, prepend=np.uint64(0))
    gaps[edges[filled]] = distinct[edges[filled]] - (filled.astype(np.uint64) << np.uint64(64 - bits))
    parts = [slice(edges[k], edges[k + 1]) for k in filled]
    columns = [
        pa.array(filled),
        pa.array(np.diff(edges)[filled]),
        pa.array([packed(gaps[x]) for x in parts], pa.binary()),
        pa.array([packed(counts[x]) for x in parts], pa.binary()),
    ]
    yield pa.RecordBatch.from_arrays(columns, names=["shard", "n", "gaps", "counts"])


def count_tokens(bits: int, order: int):
    """Task function: texts to the counts of their words, word pairs or triples.

    A task adds up what it can hold before it passes counts on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for tokens, first in token_hashes(batch.column(0)):
                waiting.append(ngrams_of(tokens, first, order) if order > 1 else tokens[tokens != START])
                size += len(waiting[-1])
                if size >= TOKENS_AT_ONCE:
                    yield from split_counts(waiting, bits)
                    waiting, size = [], 0
        if size:
            yield from split_counts(waiting, bits)

    return run


def added_up(table: pa.Table, bits: int) -> tuple[int, np.ndarray, np.ndarray]:
    """A shard's number, its distinct values in order, and their counts."""
    shard = table["shard"][0].as_py()
    start = np.uint64(shard << (64 - bits))
    rows = list(zip(*(table[x].to_pylist() for x in ("gaps", "counts", "n"))))
    values = np.concatenate([start + np.cumsum(unpacked(gaps, n), dtype=np.uint64) for gaps, _, n in rows])
    counts = np.concatenate([unpacked(counts, n) for _, counts, n in rows])
    distinct, place = np.unique(values, return_inverse=True)
    return shard, distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def write_words(folder: str, bits: int):
    """Group function: writes one shard's words; returns its numbers of tokens and of different words."""

    def run(table: pa.Table) -> pa.Table:
        shard, words, n = added_up(table, bits)
        write_arrays(f"{folder}/1-{shard}", {"hash": words, "count": n.astype(np.min_scalar_type(int(n.max())))})
        return pa.table({"n_tokens": [int(n.sum())], "n_words": [len(words)]})

    return run


def write_ngrams(folder: str, bits: int, order: int):
    """Group function: writes one shard's trie; returns its number of pairs or triples."""

    def run(table: pa.Table) -> pa.Table:
        shard, ngrams, n = added_up(table, bits)
        write_trie(f"{folder}/{order}-{shard}", *split_ngrams(ngrams, bits, order), n)
        return pa.table({"n_ngrams": [len(ngrams)]})

    return run


def split_ngrams(ngrams: np.ndarray, bits: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The contexts, without the bits that name their shard, and the words."""
    inside = ngrams & np.uint64((1 << 64 - bits) - 1)
    low = np.uint64((1 << WORD_BITS[order]) - 1)
    return (inside >> np.uint64(WORD_BITS[order])).astype(np.int64), (inside & low).astype(np.int64)


def by_shard(folder: str, bits: int, order: int, hashes: np.ndarray) -> Iterator[tuple[slice, str]]:
    """For sorted hashes, the range that lies in each shard that the model has, and the shard's file."""
    for k in np.unique(shard_of(hashes, bits)):
        path = f"{folder}/{order}-{k}"
        if Path(path).exists():
            start, end = np.searchsorted(shard_of(hashes, bits), [k, k + 1])
            yield slice(start, end), path


def counts_of(model: Model, hashes: np.ndarray) -> np.ndarray:
    """How often each word occurs in the training texts, for sorted hashes."""
    found = np.zeros(len(hashes), dtype=np.int64)
    for own, path in by_shard(model.folder, model.bits, 1, hashes):
        known = mapped(path)
        at = np.minimum(np.searchsorted(known["hash"], hashes[own]), len(known["hash"]) - 1)
        found[own] = np.where(known["hash"][at] == hashes[own], known["count"][at], 0)
    return found


class Level:
    """The pairs (order 2) or triples (order 3) of a model, mapped into memory when they are needed."""

    def __init__(self, model: Model, order: int):
        self.model, self.order, self.tries = model, order, {}

    def probabilities(self, tokens: np.ndarray, first: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """The probability of each token but the STARTs, given those after the next shorter context."""
        ngrams, back = np.unique(ngrams_of(tokens, first, self.order), return_inverse=True)
        contexts, words = split_ngrams(ngrams, self.model.bits, self.order)
        seen, rest = np.zeros(len(ngrams)), np.ones(len(ngrams))
        for own, path in by_shard(self.model.folder, self.model.bits, self.order, ngrams):
            if path not in self.tries:
                self.tries[path] = Trie(path)
            n, total, different = self.tries[path].find(contexts[own], words[own])
            known = total > 0
            seen[own][known] = np.maximum(n[known] - DISCOUNT, 0) / total[known]
            rest[own][known] = DISCOUNT * different[known] / total[known]
        return seen[back] + rest[back] * shorter


def token_probabilities(
    model: Model, levels: list[Level], tokens: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each token but the STARTs: its count in the training texts and its probability after the tokens before it."""
    total, types = model.n_tokens, model.n_words
    distinct, back = np.unique(tokens, return_inverse=True)
    counts = counts_of(model, distinct)[back][places_of(tokens, first)]
    if not total:
        return counts, np.ones(len(counts))
    # A known word keeps its share less a discount; the discounts are spread over all words and the unknown.
    p = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types / (types + 1)) / total
    for level in levels:
        p = level.probabilities(tokens, first, p)
    return counts, np.minimum(p, 1.0)


def levels_of(model: Model) -> list[Level]:
    return [Level(model, order) for order in WORD_BITS if model.n_tokens]


def mounted_folder(spark: SparkSession) -> str:
    """A new folder for the model's files in the shared checkpoint folder."""
    url = urlparse(run_folder(spark, "language-model"))
    if url.scheme not in ("", "file"):
        raise ValueError("spark.checkpoint.dir must be a mounted folder (file:) to map the model's files into memory")
    Path(url.path).mkdir(parents=True)
    return url.path


def trained_model(texts: DataFrame) -> Model:
    """Learn a model from the column ``text``."""
    ship_to_tasks("moradia.llm.words", "moradia.llm.trie", __name__)
    folder = mounted_folder(texts.sparkSession)
    size = texts.agg(F.sum(F.length("text")).alias("chars")).first()
    # A word and its blank take about six characters.
    bits = max(3, int((size["chars"] or 0) / 6 / ENTRIES_A_SHARD).bit_length())
    counts = "shard bigint, n bigint, gaps binary, counts binary"
    sums = (
        texts.select("text")
        .mapInArrow(count_tokens(bits, order=1), counts)
        .groupBy("shard")
        .applyInArrow(write_words(folder, bits), "n_tokens bigint, n_words bigint")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_words").alias("n_words"))
        .first()
    )
    for order in WORD_BITS:
        (
            texts.select("text")
            .mapInArrow(count_tokens(bits, order), counts)
            .groupBy("shard")
            .applyInArrow(write_ngrams(folder, bits, order), "n_ngrams bigint")
            .agg(F.sum("n_ngrams"))
            .first()
        )
    return Model(folder, bits, sums["n_tokens"] or 0, sums["n_words"] or 0)


def score_texts(model: Model):
    """Task function: replaces the last column, the text, by its scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, types = model.n_tokens, model.n_words
        levels = levels_of(model)
        for batch in batches:
            rows = []
            for tokens, first in token_hashes(batch.column(batch.num_columns - 1)):
                counts, p = token_probabilities(model, levels, tokens, first)
                base = np.log10((counts + 0.1) / (total + 0.1 * (types + 1)))
                text = np.repeat(np.arange(len(first) - 1), np.diff(first) - 1)
                add = lambda values: np.bincount(text, values, len(first) - 1)
                rows.append((np.diff(first) - 1, add(counts > 0).astype(np.int64), add(base), add(np.log10(p))))
            if rows:
                n_tokens, n_known, base_score, score = (np.concatenate(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:-1],
                        pa.array(n_tokens),
                        pa.array(n_known),
                        pa.array(np.full(len(n_tokens), total)),
                        pa.array(base_score),
                        pa.array(score),
                    ],
                    names=[*batch.schema.names[:-1], "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def scored(texts: DataFrame, model: Model) -> DataFrame:
    """The columns of ``texts`` but text, with the scores of each text.

    n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (a smoothed word frequency model, for comparison)
    and score (the decimal logarithm of the text's probability). Columns of
    ``texts`` with these names are replaced.
    """
    added = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    names = {x.split()[0] for x in added.split(", ")} | {"text"}
    kept = [f for f in texts.schema if f.name.lower() not in names]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return texts.select(*(F.col(f"`{f.name}`") for f in kept), "text").mapInArrow(score_texts(model), schema + added)


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document under a model of nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    return scored(docs, trained_model(docs.where("not held_out")))
