"""Keep the newest fetched version of each review in streaming state.

``newest_versions`` is a streaming aggregation keyed by ``review_uid`` whose
buffer is ``max(struct(fetched_at, ...))``: Spark's fault-tolerant state
store holds one newest row per review, entirely inside the JVM.  In update
mode every micro-batch emits the current newest version of each review it
touched; an older or repeated delivery leaves the maximum unchanged, so the
result does not depend on arrival order or redelivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_versions(stream: DataFrame, columns: list[str]) -> DataFrame:
    """(review_uid, fetched_at, columns...) of the newest version per review."""
    newest = F.max(F.struct(F.col("fetched_at"), *[F.col(c) for c in columns])).alias("_n")
    return stream.groupBy("review_uid").agg(newest).select(
        "review_uid", F.col("_n.fetched_at").alias("fetched_at"),
        *[F.col(f"_n.{c}").alias(c) for c in columns])
