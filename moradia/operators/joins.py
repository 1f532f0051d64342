"""Joins with null-safe keys, checked broadcasts and salting of heavy keys.

The registry matches a missing family code to a missing family code, so
every join here compares keys with ``<=>``. Because of that, all rows with a
null key meet in one group; together with hot family codes (a shelter code
can hold a large share of the registry) this makes salting necessary where
one key's rows are multiplied with another side's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for broadcasting a side whose size is checked at run time.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Target number of output pairs one task produces for a single salted key.
DEFAULT_PAIRS_PER_TASK = 2_000_000
# Upper bound of the number of hot keys replicated through a broadcast.
DEFAULT_HOT_KEYS = 100_000


def null_safe_key_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on one key with null equal to null; the right key column is dropped.

    Both sides are shuffled, never broadcast: they grow with the registry, and a
    few columns of a well compressed table look far smaller to Spark than the
    rows that the driver would have to hold.
    """
    rkey = f"__r_{key}"
    r = right.withColumnRenamed(key, rkey).hint("merge")
    joined = left.join(r, left[key].eqNullSafe(r[rkey]), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(rkey)


def null_safe_semi(left: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``keys`` (null matching null)."""
    return null_safe_key_join(left, keys.select(key), key, "left_semi")


def null_safe_anti(left: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``keys`` (null matching null).

    Unlike SQL ``NOT IN``, a null among the keys does not empty the result.
    """
    return null_safe_key_join(left, keys.select(key), key, "left_anti")


def keyed_override(base: DataFrame, overrides: DataFrame, key: str) -> DataFrame:
    """Replace every base row of a key that has overrides by those overrides.

    Keys present only among the overrides are added. Applying the same
    overrides twice gives the same rows.
    """
    kept = null_safe_anti(base, overrides.select(key).distinct(), key)
    return kept.unionByName(overrides)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows, reading no more than needed."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count at run time.

    Beyond the bound the frame is returned unchanged and the join falls back
    to a shuffle (sort-merge or shuffled hash) join chosen by Spark.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def salted_full_outer_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_spread: str,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    max_hot_keys: int = DEFAULT_HOT_KEYS,
) -> DataFrame:
    """Full outer join on ``key`` (null equal null) that spreads heavy keys.

    A key with ``a`` rows on the left and ``b`` on the right yields ``a * b``
    rows. Keys where that product exceeds ``pairs_per_task`` get
    ``s = ceil(a * b / pairs_per_task)`` salts: left rows are split by
    ``left_spread % s`` (``left_spread`` must be a well-spread integer column,
    such as a dense row number) and right rows are replicated ``s`` times,
    so the product is produced by ``s`` tasks instead of one.

    The full outer join is assembled as matched pairs plus the left-only and
    right-only rows, each of which Spark can also split further with adaptive
    skew handling. The result has the key column once (coalesced) and every
    other column of both sides; the two sides must not share other names.
    """
    left_counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("__a"))
    right_counts = right.groupBy(key).agg(F.count(F.lit(1)).alias("__b"))
    lc = left_counts.withColumnRenamed(key, "__k")
    both = right_counts.join(lc.hint("merge"), right_counts[key].eqNullSafe(lc["__k"]), "inner").drop("__k")
    hot = both.where(F.col("__a") * F.col("__b") > F.lit(pairs_per_task)).select(
        key,
        F.least(
            F.col("__a"), F.ceil(F.col("__a") * F.col("__b") / F.lit(float(pairs_per_task)))
        ).cast("long").alias("__salts"),
    )
    hot = broadcast_if_small(hot, max_hot_keys)

    def with_salts(df: DataFrame) -> DataFrame:
        h = hot.withColumnRenamed(key, "__hk")
        return df.join(h, df[key].eqNullSafe(h["__hk"]), "left").drop("__hk").withColumn(
            "__salts", F.coalesce(F.col("__salts"), F.lit(1))
        )

    l_salted = with_salts(left).withColumn("__salt", F.pmod(F.col(left_spread).cast("long"), F.col("__salts"))).drop(
        "__salts"
    )
    r_salted = (
        with_salts(right)
        .withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__salts") - 1)))
        .drop("__salts")
        .withColumnRenamed(key, "__rk")
        .withColumnRenamed("__salt", "__rsalt")
    )
    matched = (
        l_salted.join(
            r_salted.hint("merge"),
            l_salted[key].eqNullSafe(r_salted["__rk"]) & (l_salted["__salt"] == r_salted["__rsalt"]),
            "inner",
        )
        .drop("__rk", "__salt", "__rsalt")
    )
    left_only = null_safe_anti(left, right.select(key).distinct(), key)
    right_only = null_safe_anti(right, left.select(key).distinct(), key)
    return matched.unionByName(left_only, allowMissingColumns=True).unionByName(
        right_only, allowMissingColumns=True
    )

