"""The latest-state table: newest fetched version of each store review.

A merge adds the newest incoming row per review as a batch of its own, so its
cost follows the incoming rows, not the table; readers take the newest row per
review over all batches.  ``compact`` puts one batch in the place of those it has
read.  Rows merged meanwhile are in other batches and stay.  Merging the same or
older rows again leaves what readers see unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plaudit.operators import payloads as payload_ops
from plaudit.sources.versioned import VersionedTable


class LatestStateTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.columns = schema.fieldNames()
        self.versions = VersionedTable(spark, path, schema)

    def merge(self, latest_rows: DataFrame) -> None:
        """Upsert rows by review_uid."""
        self.versions.create().append(payload_ops.latest_versions(latest_rows))

    def read(self) -> DataFrame:
        return payload_ops.latest_versions(self.versions.create().read()).select(*self.columns)

    def compact(self) -> None:
        """Fold all batches into one."""
        self.versions.replace(self.read())
