"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plaudit.session import fresh_dir


# Rows that are under way to a Python worker at once; Spark's own limit lets whole texts fill hundreds of megabytes.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of at most ``BATCH_BYTES`` from now on.

    For jobs that return a table whose Python step runs only when the caller writes it.
    """
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers in batches of ``BATCH_BYTES`` while a job runs."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage: what follows starts from files that every executor can
    reach, whichever machine is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
