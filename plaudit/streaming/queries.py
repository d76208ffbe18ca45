"""Streaming payload queries.  Each ``start_*`` returns a running query.

Run them with a trigger of your choice; ``run_to_end`` processes everything
available and stops, which is how a scheduled incremental job runs them.
Results are read with the matching ``read_*`` function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from plaudit.functions.numeric import half_up_mean
from plaudit.functions.text import clean_text
from plaudit.operators import sentiment, topics
from plaudit.operators.banks import tag_bank
from plaudit.operators.resources import Resources
from plaudit.session import checkpointed, text_partitions
from plaudit.streaming.newest import newest_versions

# A row counts toward daily volume only when fetched within this window.
FRESH_WINDOW = "30 days"


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has taken all input that was there when it started."""
    query.awaitTermination()


# --- raw stage -----------------------------------------------------------


# --- scored rows ---------------------------------------------------------

SCORED_SCHEMA = StructType([
    StructField("review_uid", StringType(), True), StructField("fetched_at", TimestampNTZType(), True),
    StructField("bank", StringType(), True), StructField("compound_score", DoubleType(), True),
    StructField("sentiment_label", StringType(), True)])


def score_payloads(rows: DataFrame, apps: DataFrame, resources: Resources) -> DataFrame:
    """Clean and score payload rows of registered apps (batch operation).

    Rows whose cleaned text is empty are dropped; rows equal in review_uid
    and fetched_at are copies and give one row.
    """
    key = ["review_uid", "fetched_at"]
    tagged = tag_bank(rows, apps).repartition(text_partitions(rows.sparkSession), *key)
    cleaned = tagged.select(*key, "bank", clean_text(F.col("content")).alias("review"))
    # Copies are dropped within the partitioning above, so no further shuffle.
    distinct = cleaned.filter(F.col("review") != "").dropDuplicates(key)
    scored = sentiment.score_sentiment(distinct, resources, key, "review")
    return scored.select(*SCORED_SCHEMA.fieldNames())


# --- newest version per review -------------------------------------------
#
# The newest version per review lives in streaming state (see ``newest``).
# Each micro-batch appends the touched reviews' current newest rows to a log
# table; readers take the newest logged row per review, so the log is an
# upsert table keyed by review_uid.  Per-bank counts are aggregates over it,
# so a newer version moves its review to its new bank figures or label.


def _newest_logged(log: DataFrame, columns: list[str]) -> DataFrame:
    newest = F.max(F.struct(F.col("fetched_at"), *[F.col(c) for c in columns])).alias("_n")
    return log.groupBy("review_uid").agg(newest).select(
        "review_uid", F.col("_n.fetched_at").alias("fetched_at"), *[F.col(f"_n.{c}").alias(c) for c in columns])


RATING_LOG = StructType([StructField("review_uid", StringType(), True),
                         StructField("fetched_at", TimestampNTZType(), True),
                         StructField("bank", StringType(), True),
                         StructField("score", IntegerType(), True)])


LABEL_LOG = StructType([StructField("review_uid", StringType(), True),
                        StructField("fetched_at", TimestampNTZType(), True),
                        StructField("bank", StringType(), True),
                        StructField("sentiment_label", StringType(), True)])


def label_rows(rows: DataFrame, resources: Resources) -> DataFrame:
    """(review_uid, fetched_at, bank, sentiment_label) of newest versions.

    The label is null when the text cleans to empty: such a review counts
    nowhere, even if an older version had text.
    """
    cleaned = rows.select("review_uid", "fetched_at", "bank", clean_text(F.col("content")).alias("review"))
    text = cleaned.filter(F.col("review") != "").select("review_uid", "review") \
        .repartition(text_partitions(rows.sparkSession), "review_uid")
    scored = sentiment.score_sentiment(text, resources, "review_uid", "review") \
        .select("review_uid", "sentiment_label")
    return cleaned.join(scored, "review_uid", "left").select(*LABEL_LOG.fieldNames())


DAY_REVIEW = StructType([StructField("bank", StringType(), True),
                         StructField("review_day", DateType(), True),
                         StructField("review_uid", StringType(), True)])


# --- topics ----------------------------------------------------------------

TOPIC_SCHEMA = StructType([
    StructField("review_uid", StringType(), True), StructField("fetched_at", TimestampNTZType(), True),
    StructField("bank", StringType(), True), StructField("topic_cluster", LongType(), True),
    StructField("distance", DoubleType(), True)])
