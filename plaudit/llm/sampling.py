"""Samples of labelled documents for fitting models, and the held-out third."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# So many rows of each label value come before all others.
ROWS_PER_VALUE = 100


def held_out(id_column: str) -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, columns: list[str], rows: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, *columns) of at most ``rows`` labelled documents outside the held-out third.

    The same rows at every run: those whose ids hash lowest, first of each combination
    of label values, so that rare ones are among them, then of all.  Rows with a null
    label or no text are left out.  Only the chosen ids and labels, ``rows`` at
    most, are sent to all executors.
    """
    usable = (labels.filter(~held_out(id_column)).dropna(subset=columns).select(id_column, *columns)
              .groupBy(id_column).agg(F.min(F.struct(*columns)).alias("values")).select(id_column, "values.*"))
    order = [F.xxhash64(id_column), F.col(id_column)]
    place = F.row_number().over(Window.partitionBy(*columns).orderBy(*order))
    # Spark passes on so few rows of a value from each task that a common one stays small.
    first = usable.withColumn("place", place).filter(F.col("place") <= ROWS_PER_VALUE)
    others = usable.orderBy(*order).limit(rows).withColumn("place", F.lit(ROWS_PER_VALUE + 1))
    chosen = (first.unionByName(others).groupBy(id_column, *columns).agg(F.min("place").alias("place"))
              .orderBy("place", *order).limit(rows).drop("place"))
    return (documents.filter(F.col(text_column) != "").select(id_column, F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), id_column).select(F.col(id_column).cast("long").alias("id"), "text", *columns))
