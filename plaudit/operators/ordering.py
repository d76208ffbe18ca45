"""Dense positions in a global order without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.session import checkpointed

# monotonically_increasing_id holds the place within the partition in its lower 33 bits.
PLACE_BITS = (1 << 33) - 1


def ordered_positions(df: DataFrame, order_col: str, partitions: int, name: str = "position") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in ascending ``order_col`` order.

    ``order_col`` must be unique.  Rows are range-partitioned and sorted on it
    and checkpointed, which fixes each row's partition and place; partition
    sizes give running offsets over the small table of partitions, to which
    each row adds its place.  Every step is parallel, no task holds more than
    one range partition, and rows are shuffled once.
    """
    ranged = checkpointed(df.repartitionByRange(partitions, order_col).sortWithinPartitions(order_col))
    with_part = ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row").bitwiseAND(PLACE_BITS)
    return with_part.join(offsets, "_part", "inner") \
        .withColumn(name, (F.col("_offset") + within).cast("long")).drop("_part", "_row", "_offset")
