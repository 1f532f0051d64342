"""Removal of lines that many documents share.

How often each line occurs is kept in sorted runs of line hashes, like the
levels of a log-structured store: a batch of documents first drops what the
runs already settle (a merge anti-join), then adds its own counts as a new run,
and once a level holds ``fanout`` runs they are merged into one run of the next
level. New batches can be added at any time; each costs its own size, not the
size of the corpus.

A line counts by its key: white space stripped at both ends, A-Z in lower case.
Keys of at least ``min_chars`` characters that occur in at least ``min_docs``
documents are boilerplate: they go everywhere but in the largest doc_id that
holds them.

Defined results for odd rows: a null or empty text is one empty line; rows with
the same doc_id count as one document; a row without doc_id never keeps a
shared line unless no document has an id; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import documents, stored

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def text_lines(text: Column) -> Column:
    """All lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, at, line) for each line long enough to count.

    ``version`` tells apart rows that share a doc_id but not their text;
    ``line`` is a 128-bit hash of the line's key.
    """
    return (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))))
        .select("doc_id", "version", F.col("pos").alias("at"), line_key(F.col("col")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "version", "at", F.unhex(F.md5("key")).alias("line"))
    )


class LineRuns:
    """Counts of lines over all batches added so far, in levels of sorted runs."""

    def __init__(self, min_chars: int = 40, min_docs: int = 5, fanout: int = 4):
        self.min_chars, self.min_docs, self.fanout = min_chars, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, runs)
            .groupBy("line")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        )

    def _add_run(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._add_run(self._merged(runs), level + 1)

    def shared(self) -> DataFrame | None:
        """(line, last_doc) of the lines found in enough documents; None without any batch."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        counts = runs[0] if len(runs) == 1 else self._merged(runs)
        return counts.where(F.col("n_docs") >= self.min_docs).select("line", "last_doc")

    def add(self, batch: DataFrame) -> None:
        """Count the lines of new documents (doc_id, text).

        A line already found in enough documents, the last of them with a
        larger id, needs no further counting.
        """
        found = (
            long_lines(batch, self.min_chars)
            .groupBy("line", "doc_id")
            .agg(F.lit(1).alias("one"))
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        )
        settled = self.shared()
        if settled is not None:
            settled = settled.withColumnRenamed("last_doc", "settled_doc")
            same = (found["line"] == settled["line"]) & (
                F.coalesce(found["last_doc"] <= settled["settled_doc"], found["last_doc"].isNull())
            )
            found = found.join(settled, same, "left_anti")
        self._add_run(found, 0)

    def without_shared_lines(self, docs: DataFrame) -> DataFrame:
        """The documents with shared lines removed from their texts.

        Adds n_lines (before) and n_dropped; all other columns stay. Columns
        that already have these names are replaced.
        """
        shared = self.shared()
        if shared is None:
            raise ValueError("add a batch of documents first")
        drop = (
            long_lines(docs, self.min_chars)
            .join(shared, "line")
            .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("doc_id").alias("drop_doc"), F.col("version").alias("drop_version"))
            .agg(F.collect_set("at").alias("drop_at"))
        )
        rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("version"))
        joined = rows.join(
            drop,
            F.col("row.doc_id").eqNullSafe(F.col("drop_doc")) & (F.col("version") == F.col("drop_version")),
            "left",
        )
        lines = text_lines(F.col("row.text"))
        # The one-element array holds the lines, so that they are split once a row.
        kept = F.transform(
            F.array(lines),
            lambda all_lines: F.array_join(
                F.transform(
                    F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("drop_at")),
                    lambda at: F.get(all_lines, at),
                ),
                "\n",
            ),
        )
        row = (
            F.col("row")
            .withField("text", F.when(F.col("drop_at").isNull(), F.col("row.text")).otherwise(F.get(kept, F.lit(0))))
            .withField("n_lines", F.size(lines).cast("long"))
            .withField("n_dropped", F.coalesce(F.size("drop_at"), F.lit(0)).cast("long"))
        )
        return joined.select(row.alias("row")).select("row.*")


def remove_shared_lines(docs: DataFrame, batches: int = 4, **settings: int) -> DataFrame:
    """Count a whole table in batches of doc_id ranges, then clean it.

    The largest ids come first, so that later batches mostly meet settled lines.
    """
    ids = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    runs = LineRuns(**settings)
    low, high = ids["low"] or 0, ids["high"] or 0
    edges = [low + (high + 1 - low) * k // batches for k in range(batches + 1)]
    texts = docs.select("doc_id", "text")
    for k in reversed(range(batches)):
        inside = (F.col("doc_id") >= edges[k]) & (F.col("doc_id") < edges[k + 1])
        runs.add(texts.where(inside if k else inside | F.col("doc_id").isNull()))
    return runs.without_shared_lines(docs)


def line_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines removed, and the hash of what is left."""
    cleaned = remove_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
