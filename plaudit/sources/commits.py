"""Parquet tables that change together, each state being a list of batches.

Layout: ``<path>/<table>/<batch>/`` holds the files of one write, and
``<path>/_commits/<number>`` is a JSON text that names the batches of every table.
Readers take the highest number.  A commit appears whole or not at all and may
change several tables, so readers never see half of a load.  An append writes only
its own rows.  A batch may also be a Parquet table elsewhere, which is then read in
place and never copied.

Two writers may work at once: the later commit is made on top of the earlier one.
It fails only when it takes out a batch that is already gone.  Old batches and
commits are kept; nothing is deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plaudit.sources import files


class CommittedTables:
    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = schemas

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the last commit (0 for none) and the batches of each table."""
        numbers = [name for name in files.names(self.spark, f"{self.path}/_commits") if name.isdigit()]
        if not numbers:
            return 0, {}
        return int(numbers[-1]), json.loads(files.read_text(self.spark, f"{self.path}/_commits/{numbers[-1]}"))

    def exists(self) -> bool:
        return self._latest()[0] > 0

    def batches(self, table: str) -> list[str]:
        """The batches that make up a table now."""
        return self._latest()[1].get(table, [])

    def create(self) -> "CommittedTables":
        """Make a first, empty state when there is none."""
        if not self.exists():
            files.publish_text(self.spark, f"{self.path}/_commits/{1:012d}", "{}")
        return self

    def read(self, table: str, batches: list[str] | None = None, extra: StructType = StructType()) -> DataFrame:
        """The rows of a table as of now, or those of the given batches, with columns beyond the schema."""
        if batches is None:
            number, state = self._latest()
            if not number:
                raise FileNotFoundError(f"no tables at {self.path}")
            batches = state.get(table, [])
        schema = StructType(self.schemas[table].fields + extra.fields)
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[batch if "/" in batch else f"{self.path}/{table}/{batch}" for batch in batches])

    def write(self, table: str, rows: DataFrame, extra: list[str] | None = None) -> str:
        """Write rows as a new batch, which no reader sees before a commit names it.

        ``extra`` names columns to keep in the batch's files beyond the table's own.
        """
        batch = f"batch-{uuid.uuid4().hex}"
        rows.select(*self.schemas[table].fieldNames(), *extra or []).write.mode("errorifexists").parquet(f"{self.path}/{table}/{batch}")
        return batch

    def commit(self, added: dict[str, list[str]], dropped: dict[str, list[str]] | None = None) -> None:
        """Add batches to tables and take others out, all in one step.

        ``added`` may hold paths of Parquet tables elsewhere.
        """
        dropped = dropped or {}
        while True:
            number, state = self._latest()
            gone = {batch for table in dropped for batch in set(dropped[table]) - set(state.get(table, []))}
            if gone:
                raise RuntimeError(f"another writer has replaced {', '.join(sorted(gone))} of {self.path}")
            after = {table: [batch for batch in state.get(table, []) if batch not in dropped.get(table, [])]
                     + added.get(table, []) for table in self.schemas}
            if files.publish_text(self.spark, f"{self.path}/_commits/{number + 1:012d}", json.dumps(after)):
                return
