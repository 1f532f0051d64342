"""The cleaning of a document table for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and applies its own
decisions: documents without text or letters go, boilerplate lines go, one
document of each group of near duplicates stays, documents that hold benchmark
passages go, and the rest is tokenised. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.bpe import default_vocabulary, read_ranks, token_digests
from moradia.llm.contamination import contaminated
from moradia.llm.language import UNKNOWN, language_shares
from moradia.llm.line_runs import remove_shared_lines
from moradia.llm.shingle_join import near_duplicates
from moradia.llm.tables import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters; fill in missing lang values, if any document has one to learn from."""
    own = docs.select(*COLUMNS)
    found = language_shares(own.select(*COLUMNS, F.col("text").alias("kept_text")), own.select("text", "lang"))
    known = F.col("lang_pred") != UNKNOWN
    lang = F.coalesce("lang", F.when(known, F.col("lang_pred"))).alias("lang")
    return found.where(known | F.col("kept_text").rlike(r"\p{L}")).select(
        "doc_id", F.col("kept_text").alias("text"), lang, "source", "n_chars"
    )


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines; a document of nothing else goes."""
    cleaned = remove_shared_lines(docs.select(*COLUMNS))
    kept = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates(docs)
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").select(*COLUMNS)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select(*COLUMNS).join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and decode them again: counts and digests for each document."""
    return token_digests(docs.select("doc_id", "lang", "source", "text"), read_ranks(default_vocabulary()))


STAGES = [
    ("language", known_language),
    ("shared_lines", shared_lines),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
