"""Benchmark passages in documents, found by greedy string tiling.

A passage counts even when its parts are reordered: tiles (runs of at least
``shortest`` words that document and benchmark item share) are marked longest
first, without overlap, until none is left, and an item contaminates a document
when its tiles cover at least ``coverage`` of the item's words.

1. The seeds (``shortest``-word sequences) of all items set bits of a bitmap of
   fixed size, the only thing every task gets.
2. Documents keep the runs of words whose seeds hit the bitmap. All tiles lie in
   such runs, so the rest of the text is not needed again.
3. The seeds of these runs join the items' seeds, which gives the pairs of
   document and item to tile.
   An item needs many shared seeds to be covered, so of each item only the seeds
   that the fewest documents hold take part, as many as must include a shared
   one. Stock phrases thus pair nothing by themselves.
4. Each pair is tiled: for the longest length first, rolling hashes (Karp-Rabin)
   of the item's unmarked word sequences are met by those of the document.

Defined results for odd rows: null or empty texts match nothing; an item with
fewer words than ``shortest`` is one seed as a whole, and found wherever all its
words follow each other; repeated documents and
items are reported once per id; rows without id are left out; of items with the
same id but different text the best covered counts. Empty tables give an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moradia.llm.tables import documents, ship_to_tasks, stored
from moradia.llm.words import byte_chunks, mixed, shingle_hashes, word_hashes

BITMAP_BITS = 24


def bit_of(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def seeds_of(words: np.ndarray, rows: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of these lengths in each row of words: their hashes, first words and lengths."""
    found, counts = [], np.diff(rows)
    ends = np.repeat(rows[1:], counts)
    for length in lengths:
        seeds, owner = shingle_hashes(words, rows, length)
        if (counts < length).any():
            # Rows with fewer words give one shorter seed, which is met under its own length.
            seeds = seeds[counts[owner] >= length]
        at = np.flatnonzero(np.arange(len(words)) + length <= ends)
        found.append((seeds, at, np.full(len(at), length)))
    seeds, at, size = (np.concatenate(x) for x in zip(*found))
    return seeds, at, size


def seed_lists(shortest: int):
    """Task function: (item_id, text) to one row per item with its word hashes and seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in byte_chunks(batch.column(1)):
                words, rows = word_hashes(data, offsets)
                seeds, at, size = seeds_of(words, rows, list(range(1, shortest + 1)))
                owner = np.searchsorted(rows, at, "right") - 1
                own = np.flatnonzero(size == np.minimum(np.diff(rows)[owner], shortest))
                own = own[np.argsort(owner[own], kind="stable")]
                seeds, cuts = seeds[own], np.searchsorted(owner[own], np.arange(len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(offsets) - 1),
                        pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(words.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(seeds.view(np.int64))),
                    ],
                    names=["item_id", "item_words", "seeds"],
                )

    return run


def matching_runs(bitmap, lengths: list[int]):
    """Task function: (doc_id, text) to the words of each document that lie in hit seeds.

    ``words`` holds the runs with a 0 between them; words never hash to 0 in practice,
    and a 0 matches nothing because items hold none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(bitmap.value, dtype=np.uint8)).astype(bool)
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in byte_chunks(batch.column(1)):
                words, rows = word_hashes(data, offsets)
                seeds, at, size = seeds_of(words, rows, lengths)
                hit = np.flatnonzero(bits[bit_of(seeds)])
                hit = hit[np.argsort(at[hit], kind="stable")]
                seeds, at, size = seeds[hit], at[hit], size[hit]
                owner = np.searchsorted(rows, at, "right") - 1
                covered = np.cumsum(np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1))
                found_ids, found_words, found_seeds = [], [], []
                for row in np.unique(owner):
                    inside = rows[row] + np.flatnonzero(covered[rows[row] : rows[row + 1]])
                    breaks = np.flatnonzero(np.diff(inside) > 1) + 1
                    low, high = np.searchsorted(owner, [row, row + 1])
                    found_ids.append(ids[first + int(row)].as_py())
                    found_words.append(np.insert(words[inside], breaks, 0).view(np.int64))
                    found_seeds.append(np.unique(seeds[low:high]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found_ids, ids.type),
                        pa.array(found_words, pa.list_(pa.int64())),
                        pa.array(found_seeds, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "doc_words", "seeds"],
                )

    return run


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all word sequences of this length."""
    factor = 0xD6E8FEB86659FD93
    up = np.cumprod(np.full(len(words) + 1, factor, dtype=np.uint64))
    down = np.cumprod(np.full(len(words) + 1, pow(factor, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words) * up[:-1], dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * down[: len(words) - length + 1]


def common_sequences(
    doc: np.ndarray, item: np.ndarray, doc_free: np.ndarray, item_free: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where equal unmarked sequences of this length begin.

    Returns the places in the document that have any in the item; for each of
    these the number of its hash; and the places in the item, by that number.
    """
    none = np.zeros(0, dtype=np.int64)
    if length > min(len(doc), len(item)):
        return none, none, none
    whole = lambda free: np.flatnonzero(np.convolve(free, np.ones(length, dtype=np.int64), "valid") == length)
    at_item, at_doc = whole(item_free), whole(doc_free)
    if not len(at_item) or not len(at_doc):
        return none, none, none
    hashes, number = np.unique(rolling(item, length)[at_item], return_inverse=True)
    doc_hashes = rolling(doc, length)[at_doc]
    at = np.minimum(np.searchsorted(hashes, doc_hashes), len(hashes) - 1)
    same = hashes[at] == doc_hashes
    order = np.argsort(number, kind="stable")
    first = np.searchsorted(number[order], np.arange(len(hashes) + 1))
    return at_doc[same], at[same], np.split(at_item[order], first[1:-1])


def tiles(doc: np.ndarray, item: np.ndarray, shortest: int) -> list[int]:
    """Lengths of the tiles, longest first, that greedy string tiling marks."""
    shortest = min(shortest, len(item))
    doc_free, item_free = (doc != 0).astype(np.int64), np.ones(len(item), dtype=np.int64)
    found, longest = [], min(len(doc), len(item))
    while shortest and longest >= shortest:
        # The longest common length: if a length occurs, so do all shorter ones.
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(common_sequences(doc, item, doc_free, item_free, middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        longest = low
        at_doc, number, at_item = common_sequences(doc, item, doc_free, item_free, longest)
        # What is marked stays marked, so each place in the item is passed over once.
        passed, end = [0] * len(at_item), 0
        for start, k in zip(at_doc.tolist(), number.tolist()):
            if start < end:
                continue
            places = at_item[k]
            while passed[k] < len(places) and not item_free[places[passed[k]] : places[passed[k]] + longest].all():
                passed[k] += 1
            if passed[k] < len(places):
                other, end = places[passed[k]], start + longest
                doc_free[start:end] = item_free[other : other + longest] = 0
                found.append(longest)
    return found


def tile_pairs(shortest: int):
    """Task function: pairs of document and item words to their tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item in zip(batch.column(2), batch.column(3)):
                doc, item = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (doc, item))
                rows.append((tiles(doc, item, shortest), len(item)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(t) for t, _ in rows], pa.int64()),
                    pa.array([max(t, default=0) for t, _ in rows], pa.int64()),
                    pa.array([sum(t) for t, _ in rows], pa.int64()),
                    pa.array([n for _, n in rows], pa.int64()),
                ],
                names=["doc_id", "item_id", "n_tiles", "longest_tile", "n_shared", "n_words"],
            )

    return run


def rarest_seeds(items: DataFrame, seen: DataFrame, coverage: float, shortest: int) -> DataFrame:
    """(item_id, item_version, seed): of each item the seeds held by the fewest documents.

    To cover an item, tiles need at least ``coverage * words / shortest`` of its
    seeds. If all the others were missing from a document, too few would be left;
    so any document that covers the item holds one of these.
    """
    holders = seen.groupBy("seed").agg(F.count("*").alias("holders"))
    of_item = items.select("item_id", F.xxhash64("item_words").alias("item_version"), F.size("item_words").alias("n"), F.explode("seeds").alias("seed"))
    item = Window.partitionBy("item_id", "item_version")  # as many rows as the item has words
    ranked = of_item.join(holders, "seed", "left").withColumns(
        {
            "rank": F.row_number().over(item.orderBy(F.coalesce("holders", F.lit(0)), "seed")),
            "all": F.count("*").over(item),
            "needed": F.greatest(F.ceil(F.col("n") * coverage / shortest - 1e-9), F.lit(1)),
        }
    )
    return ranked.where("rank <= all - needed + 1").select("item_id", "item_version", "seed").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, shortest: int = 5) -> DataFrame:
    """(doc_id, item_id, n_tiles, longest_tile, n_shared, n_words, coverage) of each match.

    Takes doc_id and text of ``docs``, item_id and text of ``benchmark``.
    """
    ship_to_tasks("moradia.llm.words", __name__)
    spark = docs.sparkSession
    id_type = dict(docs.dtypes)["doc_id"]
    item_type = dict(benchmark.dtypes)["item_id"]
    items = stored(
        benchmark.where("item_id is not null")
        .select("item_id", "text")
        .distinct()
        .mapInArrow(
            seed_lists(shortest), f"item_id {item_type}, item_words array<bigint>, seeds array<bigint>"
        ),
        "benchmark-seeds",
    )
    seeds = items.select(F.explode("seeds").alias("seed"))
    bit = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    # Bytes of the bitmap that have a bit set: at most 2 MB, however large the benchmark is.
    set_bytes = seeds.groupBy(F.shiftright(bit, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(7 - shiftrightunsigned(seed, {64 - BITMAP_BITS}) % 8 as int))")).alias("bits")
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    table = set_bytes.toArrow()
    bitmap[table["byte"].to_numpy()] = table["bits"].to_numpy().astype(np.uint8)

    counted = items.select(F.size("item_words").alias("n")).where(f"n between 1 and {shortest - 1}").distinct()
    lengths = sorted(r["n"] for r in counted.collect()) + [shortest]  # at most ``shortest`` of them
    runs = stored(
        docs.where("doc_id is not null")
        .select("doc_id", "text")
        .mapInArrow(
            matching_runs(spark.sparkContext.broadcast(bitmap.tobytes()), lengths),
            f"doc_id {id_type}, doc_words array<bigint>, seeds array<bigint>",
        ),
        "matching-runs",
    )
    seen = runs.select("doc_id", F.xxhash64("doc_words").alias("version"), F.explode("seeds").alias("seed"))
    pairs = (
        seen.join(rarest_seeds(items, seen, coverage, shortest), "seed")
        .select("doc_id", "version", "item_id", "item_version")
        .distinct()
    )
    tiled = (
        pairs.join(runs.select("doc_id", F.xxhash64("doc_words").alias("version"), "doc_words").distinct(), ["doc_id", "version"])
        .join(items.select("item_id", F.xxhash64("item_words").alias("item_version"), "item_words"), ["item_id", "item_version"])
        .select("doc_id", "item_id", "doc_words", "item_words")
        .mapInArrow(
            tile_pairs(shortest),
            f"doc_id {id_type}, item_id {item_type}, n_tiles bigint, longest_tile bigint, n_shared bigint, n_words bigint",
        )
    )
    share = F.col("n_shared") / F.col("n_words")
    best = F.max(F.struct(share.alias("coverage"), "n_tiles", "longest_tile", "n_shared", "n_words")).alias("best")
    return (
        tiled.where(share >= coverage)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.n_tiles", "best.longest_tile", "best.n_shared", "best.n_words", "best.coverage")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passages."""
    return contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
