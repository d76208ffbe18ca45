"""A single Parquet table with atomic appends and replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plaudit.sources.commits import CommittedTables

ROWS = "rows"


class VersionedTable:
    """One table of a ``CommittedTables`` folder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.tables = CommittedTables(spark, path, {ROWS: schema})

    def exists(self) -> bool:
        return self.tables.exists()

    def create(self) -> "VersionedTable":
        """Create an empty table when absent."""
        self.tables.create()
        return self

    def read(self) -> DataFrame:
        return self.tables.read(ROWS)

    def append(self, rows: DataFrame) -> None:
        """Add rows; only their own files are written."""
        self.tables.commit({ROWS: [self.tables.write(ROWS, rows)]})

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of what the table holds now; later appends stay."""
        before = self.tables.batches(ROWS)
        self.tables.commit({ROWS: [self.tables.write(ROWS, rows)]}, {ROWS: before})
