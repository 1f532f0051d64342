"""Dense, gap-free row numbers in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned on the full sort order, sorted within
each partition, and numbered by position; per-partition counts (one row per
partition, so their size is bounded by the partition count) give each
partition its starting offset. The positions are written before they are
counted: range bounds come from a sample, so computing them twice could deal the
rows out differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moradia.config import run_folder, shuffle_partitions
from moradia.sources.tables import write_table

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def dense_number(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (which should break all ties).

    Ties that remain are only between identical rows, which keeps the numbers
    reproducible when a lost partition is recomputed.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    positioned = ranged.withColumn("__mid", F.monotonically_increasing_id()).withColumns(
        {
            "__part": F.shiftright(F.col("__mid"), _POSITION_BITS),
            "__pos": F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    positioned = write_table(positioned, run_folder(df.sparkSession, "positions"))
    counts = positioned.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("__part", "__offset")
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + F.col("__pos") + 1).cast("long")
    )
    return numbered.drop("__mid", "__part", "__pos", "__offset")
