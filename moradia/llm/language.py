"""The languages of each document, by mixture inference.

A document is a mixture of languages: each of its character trigrams was drawn
from one of them. ``trigram_counts`` learns every language's trigram
distribution from labelled documents; ``language_shares`` then estimates each
document's language proportions by expectation-maximisation, for the best
language alone, the best two, the best three and so on, and stops where the
log-likelihood, less a penalty for each further language (half the logarithm of
the text's length, as in the Bayesian information criterion), no longer rises.

Trigrams are hashed to a fixed number of buckets, so the model's size depends
on the number of languages only.

Defined results for odd rows: a text that is null or has no letter is ``und``
with score 0 and no language shares; rows without text or label teach nothing;
with no labelled rows at all, every document is ``und``; ties between languages
go to the first in alphabetical order. Repeated rows count and are answered
each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import documents, ship_to_tasks

BUCKETS = 4096
UNKNOWN = "und"
# ASCII characters other than letters separate words.
TO_BLANK = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of each trigram of UTF-8 bytes in lower case, but of those across blanks only."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(TO_BLANK) + b" ", dtype=np.uint8)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    middle = data[1:-1]
    keep = middle != 32
    a, b, c = (x[keep].astype(np.uint32) for x in (data[:-2], middle, data[2:]))
    mixed = (a * np.uint32(65599) + b) * np.uint32(65599) + c
    return ((mixed * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def histogram(text: str) -> np.ndarray:
    return np.bincount(trigram_buckets(text), minlength=BUCKETS)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (text, lang) to counts summed over the task's rows."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            lang = lang.as_py()
            if lang not in totals:
                totals[lang] = np.zeros(BUCKETS, dtype=np.int64)
            totals[lang] += histogram(text.as_py())
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
            names=["lang", "bucket", "n"],
        )


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all rows that have both text and lang."""
    ship_to_tasks(__name__)
    return (
        labelled.where("text is not null and lang is not null")
        .select("text", F.col("lang").cast("string"))
        .mapInArrow(count_trigrams, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )


def fitted(counts: np.ndarray, model: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the shares; returns them and the log-likelihoods.

    A share that starts at 0 stays 0, which restricts a document to a set of languages.
    """
    total = counts.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        shares = shares * ((counts / (shares @ model)) @ model.T) / total
    return shares, (counts * np.log(shares @ model)).sum(axis=1)


def language_mixtures(counts: np.ndarray, model: np.ndarray, rounds: int) -> np.ndarray:
    """Shares of the languages (columns) for the documents (rows), 0 outside the selected sets."""
    n_languages = len(model)
    everything = np.full((len(counts), n_languages), 1 / n_languages, dtype=model.dtype)
    rank = np.argsort(np.argsort(-fitted(counts, model, everything, rounds)[0], axis=1, kind="stable"), axis=1)
    alone = np.argmax(counts @ np.log(model).T, axis=1)
    best = np.zeros_like(everything)
    best[np.arange(len(counts)), alone] = 1
    best_value = fitted(counts, model, best, 0)[1]
    # Neighbouring trigrams overlap: a text of n of them tells about as much as n/3 draws.
    penalty = 1.5 * np.log(np.maximum(counts.sum(axis=1), 2))
    growing = np.arange(len(counts))
    for size in range(2, n_languages + 1):
        start = (rank[growing] < size) / np.asarray(size, dtype=model.dtype)
        shares, value = fitted(counts[growing], model, start.astype(model.dtype), rounds)
        value = value - (size - 1) * penalty[growing]
        better = value > best_value[growing]
        growing = growing[better]
        if not len(growing):
            break
        best[growing], best_value[growing] = shares[better], value[better]
    return best


def infer_languages(languages: list[str], model: np.ndarray, rounds: int, chunk: int = 256):
    """Task function: appends the answer to batches whose last column is the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start in range(0, len(texts), chunk):
                part = [t or "" for t in texts.slice(start, chunk).to_pylist()]
                known = [k for k, t in enumerate(part) if languages and any(map(str.isalpha, t))]
                lang, score = [UNKNOWN] * len(part), [0.0] * len(part)
                mixture: list[list[tuple[str, float]]] = [[] for _ in part]
                if known:
                    counts = np.stack([histogram(part[k]) for k in known]).astype(np.float32)
                    shares = language_mixtures(counts, model, rounds)
                    for k, row in zip(known, shares):
                        top = int(np.argmax(row))
                        lang[k], score[k] = languages[top], min(1.0, float(row[top]))
                        mixture[k] = [(languages[j], float(row[j])) for j in np.argsort(-row, kind="stable") if row[j] > 0]
                kept = [batch.column(c).slice(start, chunk) for c in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *kept,
                        pa.array(lang, pa.string()),
                        pa.array(score, pa.float64()),
                        pa.array(mixture, pa.map_(pa.string(), pa.float64())),
                    ],
                    names=[*batch.schema.names[:-1], "lang_pred", "score", "lang_shares"],
                )

    return run


def language_shares(texts: DataFrame, labelled: DataFrame, rounds: int = 10, smoothing: float = 0.5) -> DataFrame:
    """The columns of ``texts`` but text, with lang_pred, score and lang_shares.

    ``labelled`` has text and lang. lang_pred is the language with the largest
    share, score that share, lang_shares all shares of the selected languages.
    Columns of ``texts`` with these names are replaced.
    """
    ship_to_tasks(__name__)
    counts = trigram_counts(labelled).toPandas()  # at most BUCKETS rows a language
    languages = sorted(counts["lang"].unique())
    model = np.full((len(languages), BUCKETS), smoothing)
    model[counts["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(int), counts["bucket"]] += counts["n"]
    model = (model / model.sum(axis=1, keepdims=True)).astype(np.float32)
    kept = [f for f in texts.schema if f.name.lower() not in ("text", "lang_pred", "score", "lang_shares")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return texts.select(*(F.col(f"`{f.name}`") for f in kept), "text").mapInArrow(
        infer_languages(languages, model, rounds),
        f"{schema}{', ' if kept else ''}lang_pred string, score double, lang_shares map<string,double>",
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, folder).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    found = language_shares(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")).select("text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")
