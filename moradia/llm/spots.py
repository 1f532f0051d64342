"""Document fingerprints from spots: chains of words behind common words.

Articles, prepositions and the like occur all through running text and hardly
at all in menus or lists. Each is an anchor; with the next three words that are
not common it forms a spot, and a document's fingerprint is its set of spots,
as sorted 32-bit hashes. Replacing a passage changes only the spots in it, so
the Jaccard similarity of two fingerprints tells how much of their text two
documents share.

Where the last eight words hold no anchor (other languages, tables, code), every
word is one, so that such text has a fingerprint as well.

Defined results for odd rows: a null text, or one without letters and digits,
has an empty fingerprint; two empty fingerprints are alike (1), an empty and
another one are not (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moradia.llm.tables import stored

# Very common function words of English, German, French and Spanish.
ANCHORS = """
the of and to in is that it for on with as was be by at this from are an or
der die das und ist zu den von mit ein eine auf des dem im nicht
le la les et des un une du en est que pour dans au qui par
el los las y del se por con una su para al lo como
""".split()
CHAIN = 3
REACH = 8


def spots(text: Column) -> Column:
    """The fingerprint of a text: sorted distinct hashes of its spots."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Anchors are tied to the word behind them: "of the house" becomes "of^the^house".
    tied = F.split(
        F.rtrim(F.array_join(F.transform(words, lambda w: F.concat(w, F.when(w.isin(ANCHORS), "^").otherwise(" "))), "")), " "
    )
    plain = lambda w: F.substring_index(w, "^", -1)

    def found(all_words: Column) -> Column:
        def spot(word: Column, at: Column) -> Column:
            before = F.slice(all_words, F.greatest(at - REACH + 2, F.lit(1)), F.least(at + 1, F.lit(REACH)))
            anchored = word.contains("^") | ~F.exists(before, lambda w: w.contains("^"))
            return F.when(
                anchored & (word != ""), F.hash(word, *(plain(F.get(all_words, at + k)) for k in range(1, CHAIN)))
            )

        return F.transform(all_words, spot)

    # The one-element array holds the words, so that they are split once a row.
    hashes = F.get(F.transform(F.array(tied), found), F.lit(0))
    return F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h.isNotNull())))


def written(prints: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits a spot."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two fingerprints, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    united = F.size(a) + F.size(b) - shared
    return F.when(united == 0, 1.0).otherwise(shared / F.greatest(united, F.lit(1)))


def similar_documents(prints: DataFrame, percent: int = 80) -> DataFrame:
    """(a, b, likeness) of different fingerprints that are at least ``percent`` / 100 alike.

    ``prints`` has doc_id and spots; of documents with equal fingerprints only
    the smallest id is compared. Fingerprints are partitioned by length: only
    neighbouring partitions can hold similar ones. Within a partition they meet
    over their rarest spots alone, as many as two similar ones can differ in and
    one more, and only pairs of suitable length are compared exactly.
    """
    share = percent / 100
    sets = stored(
        prints.where("doc_id is not null and size(spots) > 0").groupBy("spots").agg(F.min("doc_id").alias("doc_id")),
        "different-fingerprints",
    ).withColumn("length", F.size("spots"))
    part = F.floor(F.log("length") / F.log(F.lit(1 / share)))
    rows = sets.select("doc_id", "length", part.alias("part"), F.explode("spots").alias("spot"))
    often = rows.groupBy("spot").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("doc_id").orderBy("n", "spot")
    rows = (
        rows.join(often, "spot")
        .withColumn("rank", F.row_number().over(rarest))
        .where((F.col("rank") <= F.col("length") - F.ceil(F.col("length") * share) + 1) & (F.col("n") > 1))
    )
    rows = stored(rows.select("doc_id", "length", "part", "spot"), "rare-spots")
    longer = rows.select(F.col("doc_id").alias("b"), F.col("length").alias("b_length"), "part", "spot")
    longer = longer.unionByName(longer.withColumn("part", F.col("part") - 1))
    pairs = rows.withColumnRenamed("doc_id", "a").join(longer, ["part", "spot"])
    fits = (F.col("b_length") * share <= F.col("length")) & (
        (F.col("length") < F.col("b_length")) | ((F.col("length") == F.col("b_length")) & (F.col("a") < F.col("b")))
    )
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("spots").alias(f"{name}_spots"))
    return (
        pairs.where(fits)
        .select("a", "b")
        .distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", likeness(F.col("a_spots"), F.col("b_spots")).alias("likeness"))
        .where(F.col("likeness") >= share)
    )
