"""Named Parquet tables in one folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.resources import Resources

# Tables of the review domain.
STORE_PAYLOADS = "store_payloads"
REVIEW_EXPORTS = "review_exports"
REVIEW_FACTS = "review_facts"
BANK_APPS = "bank_apps"
WAREHOUSE_BANKS = "warehouse_banks"
SENTIMENT_LEXICON = "sentiment_lexicon"
SENTIMENT_MODIFIERS = "sentiment_modifiers"
STOP_WORDS = "stop_words"
LEMMA_FORMS = "lemma_forms"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def resources(self) -> Resources:
        return Resources(lexicon=self.sentiment_lexicon,
                         modifiers=self.sentiment_modifiers,
                         stop_words=self.stop_words,
                         lemmas=self.lemma_forms)
