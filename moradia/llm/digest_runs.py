"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Each input partition becomes a run: its rows' digests, sorted, with one entry
for each distinct digest that holds the row to keep and the number of rows. In
every round, groups of up to ``ways`` neighbouring runs are merged into one run,
so that after a few rounds a single run holds each digest once. The answers then
travel back down the same tree. However many rows share a text, no task ever
meets more than one entry of it for each of the ``ways`` runs it merges.

A digest is the SHA-256 of the text followed by a second, independent hash, so
entries merge only where both agree. Texts themselves are read once, where they
lie, and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import documents, stored

SMALLEST_ID = -(1 << 63)

# The same result in DuckDB's SQL, where ids are unique.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def text_digest(text: Column) -> Column:
    """40 bytes: the SHA-256 of the text in UTF-8 and its 64-bit xxHash; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.unhex(F.sha2(text, 256)), F.unhex(F.lpad(F.hex(F.xxhash64(text)), 16, "0")))


def merged(runs: DataFrame, run: Column) -> DataFrame:
    """Merge the runs that get the same number: one entry a digest, with the row to keep and the number of rows."""
    # Rows without an id come last, so they are kept only among themselves.
    order = F.coalesce("keep_id", F.lit(SMALLEST_ID))
    return runs.groupBy(run.alias("run"), "digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.max_by("keep_row", order).alias("keep_row"),
        F.sum("group_size").alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, ways: int = 16) -> DataFrame:
    """One row per document: which document of those with the same text stays.

    Columns: doc_id, keep_id (the largest doc_id with this text), group_size,
    kept, text_sha256. Exactly one row of each group is kept.

    Defined results for odd rows: null texts equal empty ones; repeated rows
    count each and one of them stays; a row without a doc_id stays only if no
    row of its group has one; an empty table gives no rows. Other columns of
    ``docs`` are ignored.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.spark_partition_id().alias("run"))
    rows = stored(rows.sortWithinPartitions("digest").withColumn("row", F.monotonically_increasing_id()), "digests")
    last_run = rows.agg(F.max("run").alias("run")).first()["run"] or 0

    single = rows.select("run", "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).alias("group_size"))
    levels = [stored(merged(single, F.col("run")), "digest-runs")]
    while last_run:
        last_run //= ways
        levels.append(stored(merged(levels[-1], F.floor(F.col("run") / ways).cast("int")), "digest-runs"))

    # Down again: each run learns the outcome of the digests that occur more than once.
    groups = levels.pop().where("group_size > 1")
    while levels:
        above = groups.withColumnRenamed("run", "above")
        below = levels.pop().select("run", "digest", F.floor(F.col("run") / ways).cast("int").alias("above"))
        groups = below.join(above, ["above", "digest"]).drop("above")
    return rows.join(groups, ["run", "digest"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates(documents(spark, folder))
