"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Components become integers, so distances and codebooks are exact and do not
depend on how the rows are spread over tasks. The codebooks are refined in a few
rounds over the whole table; they are small and of fixed size, so each round
sends them to the tasks and gets back sums of parts for each entry.

Most distances are never computed. A few entries of the first codebook serve as
fixed pivots, and the distance of every part to them is computed once and stored.
In each round the distances between pivots and entries bound from below how near
a part can be to an entry: by the triangle inequality, no nearer than its own
distance to a pivot and the entry's distance to the same pivot differ. Entries
are tried from the least bound up, until the bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import ship_to_tasks, stored
from moradia.operators.joins import broadcast_if_small

SCALE = 4096
PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
# Distances to pivots are stored as 32-bit floats; bounds are lowered by this share of them.
SLACK = 1e-6
ROWS_AT_ONCE = 16384


def integer_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are whole and finite; their components as integers in one array; their lengths."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    whole = np.ones(len(lengths), dtype=bool)
    whole[row[~np.isfinite(values)]] = False
    whole &= vectors.is_valid().to_numpy(zero_copy_only=False)
    scaled = np.floor(SCALE * values[whole[row]])
    if len(scaled) and np.abs(scaled).max() >= 1 << 28:
        raise ValueError(f"vector components must be below {(1 << 28) // SCALE} in size")
    return whole, scaled.astype(np.int32), lengths[whole]


def as_integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (id, label, vector) with integer vectors, without vectors that lack a finite component."""
    for batch in batches:
        whole, values, lengths = integer_vectors(batch.column(2))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        kept = batch.filter(pa.array(whole))
        yield pa.RecordBatch.from_arrays(
            [kept.column(0), kept.column(1), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=batch.schema.names
        )


def parts_of(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Integers by row, part and position within the part; short vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    parts = np.zeros((len(lengths), PARTS * width), dtype=np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    parts[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return parts.reshape(len(lengths), PARTS, width)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer arrays."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def chosen_pivots(codebook: np.ndarray) -> np.ndarray:
    """The entries farthest from each other, chosen one by one, for each part."""
    pivots = []
    for entries in codebook:
        apart, chosen = np.sqrt(distances(entries, entries)), [0]
        while len(chosen) < min(PIVOTS, len(entries)):
            chosen.append(int(apart[chosen].sum(axis=0).argmax()))
        pivots.append(entries[chosen])
    return np.stack(pivots)


def with_pivot_distances(pivots: np.ndarray):
    """Task function: appends each part's distances to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = parts_of(batch.column(2), pivots.shape[2])
            far = np.stack([np.sqrt(distances(parts[:, k], pivots[k])) for k in range(PARTS)], axis=1).astype(np.float32)
            offsets = np.arange(len(parts) + 1, dtype=np.int32) * (PARTS * pivots.shape[1])
            far = pa.ListArray.from_arrays(pa.array(offsets), pa.array(far.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, far], names=[*batch.schema.names, "far"])

    return run


def nearest(parts: np.ndarray, far: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of its nearest entry (the lowest of equal ones) and the squared distance.

    ``far`` holds the distances of the rows to the pivots.
    """
    of_entries = np.sqrt(distances(pivots, entries))
    bound = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        own = far[:, k, None].astype(np.float64)
        np.maximum(bound, np.abs(own - of_entries[k]) - SLACK * (own + of_entries[k]), out=bound)
    bound *= bound
    order = np.argsort(bound, axis=1)
    rows = np.arange(len(parts))
    best = order[:, 0].copy() if len(entries) else np.zeros(len(parts), dtype=np.int64)
    least = ((parts - entries[best]) ** 2).sum(axis=1)
    for k in range(1, len(entries)):
        # Bounds only rise from here, so a row that stops once is done.
        rows = rows[bound[rows, order[rows, k]] <= least[rows]]
        if not len(rows):
            break
        entry = order[rows, k]
        near = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (near < least[rows]) | ((near == least[rows]) & (entry < best[rows]))
        best[rows[better]], least[rows[better]] = entry[better], near[better]
    return best, least


def assigned(batch: pa.RecordBatch, codebook: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a stored batch, the entry nearest to each and its squared distance."""
    parts = parts_of(batch.column(2), codebook.shape[2])
    far = batch.column(3).flatten().to_numpy().reshape(len(parts), PARTS, pivots.shape[1])
    found = [nearest(parts[:, k], far[:, k], codebook[k], pivots[k]) for k in range(PARTS)]
    return parts, np.stack([x for x, _ in found], axis=1), np.stack([x for _, x in found], axis=1)


def part_sums(codebook: np.ndarray, pivots: np.ndarray):
    """Task function: for each component of each entry, the sum and number of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(codebook.shape[:2], dtype=np.int64), np.zeros(codebook.shape, dtype=np.int64)
        for batch in batches:
            parts, entry, _ = assigned(batch, codebook, pivots)
            for k in range(PARTS):
                np.add.at(sums[k], entry[:, k], parts[:, k])
                n[k] += np.bincount(entry[:, k], minlength=codebook.shape[1])
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(n.ravel(), codebook.shape[2]))], names=["place", "total", "n"]
        )

    return run


def refined(vectors: DataFrame, codebook: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebook with each used entry replaced by the floor of the mean of its parts."""
    sums = vectors.mapInArrow(part_sums(codebook, pivots), "place bigint, total bigint, n bigint")
    means = codebook.copy().ravel()
    for r in sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        means[r["place"]] = r["total"] // r["n"]
    return means.reshape(codebook.shape)


def encoded(codebook: np.ndarray, pivots: np.ndarray):
    """Task function: (id, label, code, error) of stored vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entry, error = assigned(batch, codebook, pivots)
            codes = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            columns = [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return run


def vector_codes(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Codes for all vectors, and how much each code is off.

    Columns: vec_id, label, code (two hex digits for each part), error (squared
    distance between the vector and its code's entries, in units of 1/4096
    squared), label_error (error summed over all vectors with the same label)
    and codebooks_sha256 (digest of the final codebooks).

    Defined results for odd rows: null vectors and those with a null or
    non-finite component are left out; vectors shorter than the longest one
    count as ending in zeros; repeated rows count each; vectors without a label
    form one group; with fewer vectors than codebook entries there are as many
    entries as vectors; without vectors there are no rows. Components of 65,536
    and more are refused.
    """
    ship_to_tasks(__name__)
    id_type, label_type = (vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    schema = f"vec_id {id_type}, label {label_type}"
    whole = vectors.select("vec_id", "label", vector).mapInArrow(as_integers, f"{schema}, vector array<int>")
    length = whole.agg(F.max(F.size("vector")).alias("n")).first()["n"]
    if length is None:
        return vectors.sparkSession.createDataFrame([], f"{schema}, code string, error bigint, label_error bigint, codebooks_sha256 string")
    width = -(-length // PARTS)
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow()
    codebook = parts_of(first.column(0).combine_chunks(), width).transpose(1, 0, 2)
    pivots = chosen_pivots(codebook)
    table = stored(whole.mapInArrow(with_pivot_distances(pivots), f"{schema}, vector array<int>, far array<float>"), "vectors")
    for _ in range(ROUNDS):
        codebook = refined(table, codebook, pivots)
    codes = stored(table.mapInArrow(encoded(codebook, pivots), f"{schema}, code string, error bigint"), "vector-codes")

    errors = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebook.ravel().tolist())).encode()).hexdigest()
    return (
        codes.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("same_label")))
        .drop("same_label")
        .withColumn("codebooks_sha256", F.lit(digest))
    )


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    codes = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
