"""The review warehouse in a relational database, reached over JDBC.

Same interface as ``plaudit.sources.warehouse.Warehouse``, so loads and
reports run unchanged against a database.  Tables are created when absent
with the column types of the warehouse (``VARCHAR(n)`` widths, DECIMAL(5,4)
scores); string columns are declared as VARCHAR so that filters on them can
be pushed to the database.  Reviews are read in parallel, split on ranges of
``review_id``.

Spark's JDBC writer commits each partition separately, so an append or a
replace is not all-or-nothing here; the constraint check before a load
still guarantees that nothing is written when a rule fails.  Keys and
constraints, if the database should enforce them, are declared by the
database owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.schemas import BANKS, REVIEWS
from plaudit.session import fresh_dir

BANK_TYPES = "bank_id INTEGER, bank_name VARCHAR(255), app_name VARCHAR(255)"
REVIEW_TYPES = ("review_id BIGINT, bank_id INTEGER, review_text VARCHAR(32000), rating INTEGER, "
                "review_date DATE, sentiment_label VARCHAR(50), sentiment_score DECIMAL(5,4), "
                "topic_cluster BIGINT, topic_label VARCHAR(255), source VARCHAR(100)")


class JdbcWarehouse:
    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 banks_table: str = "banks", reviews_table: str = "reviews", read_partitions: int = 8,
                 batch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.banks_table = banks_table
        self.reviews_table = reviews_table
        self.read_partitions = read_partitions
        self.batch_size = batch_size

    def _write(self, rows: DataFrame, table: str, types: str, mode: str, **options: str) -> None:
        (rows.write.format("jdbc").mode(mode).option("url", self.url).option("dbtable", table)
         .option("createTableColumnTypes", types).option("batchsize", str(self.batch_size))
         .options(**self.properties).options(**options).save())

    def create(self) -> "JdbcWarehouse":
        """Create empty bank and review tables when absent."""
        self._write(self.spark.createDataFrame([], BANKS), self.banks_table, BANK_TYPES, "append")
        self._write(self.spark.createDataFrame([], REVIEWS), self.reviews_table, REVIEW_TYPES, "append")
        return self

    def _read(self, table: str, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table) \
            .options(**self.properties)
        return reader.options(**{k: str(v) for k, v in options.items()}).load()

    def banks(self) -> DataFrame:
        table = self._read(self.banks_table)
        by_name = {c.lower(): c for c in table.columns}
        return table.select(*[F.col(by_name[f.name]).cast(f.dataType).alias(f.name) for f in BANKS.fields])

    def reviews(self) -> DataFrame:
        """The review table, read in ``read_partitions`` ranges of review_id."""
        # Spark creates columns as quoted lower-case names (ANSI double quotes).
        bounds = self._read(f'(SELECT MIN("review_id") AS lo, MAX("review_id") AS hi '
                            f'FROM {self.reviews_table}) b').first()
        lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
        if lo is None:
            table = self._read(self.reviews_table)
        else:
            table = self._read(self.reviews_table, partitionColumn="review_id", lowerBound=lo,
                               upperBound=int(hi) + 1, numPartitions=self.read_partitions)
        by_name = {c.lower(): c for c in table.columns}
        return table.select(*[F.col(by_name[f.name]).cast(f.dataType).alias(f.name) for f in REVIEWS.fields])

    def stage(self, table: str, rows: DataFrame, extra: list[str] | None = None) -> tuple[str, DataFrame]:
        """Write rows to a folder of the shared folder; its path, and the rows read back."""
        path = fresh_dir(self.spark, f"load-{table}")
        schema = {"banks": BANKS, "reviews": REVIEWS}[table]
        rows.select(*schema.fieldNames(), *extra or []).write.parquet(path)
        return path, self.spark.read.parquet(path)

    def publish(self, banks: str, reviews: str, replace: bool = False) -> None:
        """Send staged banks, then reviews, to the database."""
        self.append_banks(self.spark.read.schema(BANKS).parquet(banks))
        rows = self.spark.read.schema(REVIEWS).parquet(reviews)
        if replace:
            self.replace_reviews(rows)
        else:
            self.append_reviews(rows)

    def append_banks(self, rows: DataFrame) -> None:
        self._write(rows.select(*BANKS.fieldNames()), self.banks_table, BANK_TYPES, "append")

    def append_reviews(self, rows: DataFrame) -> None:
        self._write(rows.select(*REVIEWS.fieldNames()), self.reviews_table, REVIEW_TYPES, "append")

    def replace_reviews(self, rows: DataFrame) -> None:
        """Truncate the review table and write ``rows`` (not atomic over JDBC)."""
        self._write(rows.select(*REVIEWS.fieldNames()), self.reviews_table, REVIEW_TYPES, "overwrite",
                    truncate="true")
