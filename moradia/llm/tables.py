"""Helpers shared by the operators: stored steps and code sent to the tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from moradia.config import run_folder

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove a query's shuffle files when it ends, not when the driver's heap is next collected."""
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step as Parquet to the cluster's shared folder and read it back.

    Later steps then start from files that survive the loss of an executor, and
    of which Spark knows the size. Nothing reads the step's shuffle files again, so
    they do not add up on the executors' disks.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def ship_to_tasks(*modules: str) -> None:
    """Send these modules' functions to the Python workers by value.

    The workers then need no copy of this package on their import path.
    """
    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])
