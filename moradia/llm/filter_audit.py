"""How text filters interact: what each removes, in every order they can run.

Each document is tested once against all filters. What a filter removes at its
place in an order depends only on which filters a document fails, so documents
are counted by that combination, and the orders are worked out from the counts.

The filters, by letter:

* A: fewer than 100 words
* B: fewer than 80 % of the words are distinct
* C: more than 10 % of the characters are capitals A-Z
* D: holds one of the signs ``#$%&*|``
* E: a document with a smaller doc_id has the same text
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.tables import documents, stored

FILTERS = "ABCDE"
BIT = {letter: 1 << k for k, letter in enumerate(FILTERS)}
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as a sum of bits."""
    # Each one-element array holds a value that is used several times.
    words = F.array(F.filter(F.split(text, WHITE_SPACE), lambda word: word != ""))
    counts = F.transform(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = F.transform(
        counts,
        lambda n: F.when(n["all"] < 100, BIT["A"]).otherwise(0)
        + F.when(F.lit(100) * n["distinct"] < F.lit(80) * n["all"], BIT["B"]).otherwise(0),
    )
    return (
        F.get(failed, F.lit(0))
        + F.when(F.lit(100) * capitals.cast("long") > F.lit(10) * F.length(text).cast("long"), BIT["C"]).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), BIT["D"]).otherwise(0)
    )


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, part, hash, text) whose text a document with a smaller doc_id also has.

    Only hashes that occur more than once take part. Of each, the document with
    the smallest doc_id stands for all that could come before another one, so
    a document meets one text, not all its copies, and Spark can split a hash
    with very many documents between tasks.
    """
    first = texts.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    shared = stored(texts.join(first.where("n > 1").drop("n"), "hash"), "shared-texts")
    earlier = shared.where("doc_id = first_doc").select("doc_id", "hash", "text").distinct().alias("earlier")
    later = shared.where("doc_id > first_doc").alias("later")
    same = (F.col("later.hash") == F.col("earlier.hash")) & (F.col("later.text") == F.col("earlier.text"))
    found = later.join(earlier, same & (F.col("earlier.doc_id") < F.col("later.doc_id")), "left_semi")
    return found.select("doc_id", "part", "hash")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each part and combination of failed filters: part, failed, good, toxic, n."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("hash"), text.alias("text"))
    row = ["doc_id", "part", "hash"]
    tested = texts.select(*row, text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(texts).distinct().select("*", F.lit(BIT["E"]).alias("failed"), F.lit(0).alias("n"))
    failures = tested.unionByName(copies).groupBy(*row).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failures.join(marks, "doc_id", "left").withColumns({m: F.coalesce(m, F.lit(False)) for m in ("good", "toxic")})
    return marked.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for each language.

    One row per part (a value of lang; null counts as an empty string),
    filter_order and step, with numbers of documents of the part: kept after the
    step, removed by it, redundant (failed its filter but were gone already),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed here
    and labelled so) and shapley (removed by the filter, summed over all orders).

    Defined results for odd rows: a null text counts as empty, and an empty one
    fails A only, or also E; repeated rows count each and are no copies of each
    other, as none has a smaller doc_id; a row without a doc_id fails E never
    and has no labels; of several labels of a document any 1 counts; without
    documents there are no rows.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    counted = (
        failure_counts(docs, labels)
        .withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    )
    bit = F.create_map(*[F.lit(x) for pair in BIT.items() for x in pair])
    bits = lambda letters: F.aggregate(F.split(letters, ""), F.lit(0), lambda sum_, x: sum_ + F.coalesce(bit[x], F.lit(0)))
    own = bits(F.substring("filter_order", F.col("step"), F.lit(1)))
    before = bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    counted = counted.withColumns({"own": F.col("failed").bitwiseAND(own) != 0, "before": F.col("failed").bitwiseAND(before) != 0})
    removed = F.col("own") & ~F.col("before")
    count = lambda condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(0)).cast("long")
    return counted.groupBy("part", "filter_order", "step").agg(
        count(~F.col("own") & ~F.col("before")).alias("kept"),
        count(removed).alias("removed"),
        count(F.col("own") & F.col("before")).alias("redundant"),
        count(F.col("own") & (F.bit_count("failed") == 1)).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"),
        count(removed & F.col("toxic")).alias("toxic_lost"),
        # Each of a document's failed filters is the first of them in an equal share of the orders.
        count(F.col("own"), F.expr(f"n * {len(orders)} div greatest(bit_count(failed), 1)")).alias("shapley"),
    )


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the five filters over all documents."""
    return filter_interactions(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
