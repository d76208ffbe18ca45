"""Comparison of an export with the history of the reviews it was made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.parsing import parse_rating, parse_timestamp
from plaudit.operators.banks import tag_bank


def _whole_seconds(at: Column) -> Column:
    return F.split_part(at.cast("string"), F.lit("."), F.lit(1))


def export_status(exports: DataFrame, payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """(review_uid, n_exported, status) of every review in the export or in the store.

    An export row matches a fetched version when text, rating, date (in whole seconds)
    and bank are equal.  The status is ``missing`` (never exported), ``unknown`` (not in
    the store), ``current`` (the newest version was exported), ``outdated`` (an earlier
    one was) or ``altered`` (no version matches).  Export rows without an id count as
    one review.

    Both sides are put under each other and counted per review and content, then per
    review, so no version is compared with any other and a row that was delivered or
    exported many times is counted where it is read.
    """
    exported = exports.select("review_uid", "review", parse_rating(F.col("rating")).alias("rating"),
                              _whole_seconds(parse_timestamp(F.col("date"))).alias("date"), "bank",
                              F.lit(1).alias("exported"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
    fetched = tag_bank(payloads, apps).select("review_uid", F.col("content").alias("review"), F.col("score").alias("rating"),
                                              _whole_seconds(F.col("at")).alias("date"), "bank",
                                              F.lit(0).alias("exported"), "fetched_at")
    contents = exported.unionByName(fetched).groupBy("review_uid", "review", "rating", "date", "bank").agg(
        F.sum("exported").alias("exported"), F.max("fetched_at").alias("fetched_at"))
    reviews = contents.groupBy("review_uid").agg(
        F.sum("exported").alias("n_exported"),
        F.max(F.struct("fetched_at", (F.col("exported") > 0).alias("exported"))).alias("newest"),
        F.max(F.col("fetched_at").isNotNull() & (F.col("exported") > 0)).alias("matched"))
    status = (F.when(F.col("n_exported") == 0, "missing").when(F.isnull("newest.fetched_at"), "unknown")
              .when(F.col("newest.exported"), "current").when(F.col("matched"), "outdated").otherwise("altered"))
    return reviews.select("review_uid", "n_exported", status.alias("status"))
