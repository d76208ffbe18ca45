"""Sentiment and ratings per app version, next to the version before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.numeric import half_up_mean
from plaudit.functions.text import clean_text
from plaudit.operators.resources import Resources
from plaudit.operators.sentiment import score_sentiment

NUMBERED_VERSION = r"^[0-9]+(\.[0-9]+)*\z"


def version_order(version: Column) -> Column:
    """Sort key of a dotted version: 5.9.3 before 5.10.0, and 5.1 equal to 5.1.0.

    Numbers compare by length and then by digits, so they may have any size.
    """
    numbers = F.split(F.regexp_replace(version, r"(\.0+)+\z", ""), r"\.")
    digits = F.transform(numbers, lambda n: F.regexp_replace(n, "^0+", ""))
    return F.transform(digits, lambda d: F.struct(F.length(d).alias("length"), d.alias("digits")))


def sentiment_by_version(latest: DataFrame, resources: Resources) -> DataFrame:
    """Reviews, labels and mean rating per app and version, and the change since the version before.

    ``latest`` holds one row per review_uid.  Versions that are not numbers
    joined by dots are left out; reviews without words after cleaning have no
    label and count in ``n_reviews`` only.
    """
    reviews = latest.filter(F.col("app_version").rlike(NUMBERED_VERSION)).select(
        "review_uid", "app_id", "app_version", "score", clean_text("content").alias("review"))
    label = F.when(F.col("review") != "", F.col("sentiment_label"))
    versions = (score_sentiment(reviews, resources, "review_uid").withColumn("label", F.lower(label))
                .groupBy("app_id", "app_version")
                .agg(F.count("*").alias("n_reviews"),
                     *(F.count_if(F.col("label") == name).alias(name) for name in ("positive", "negative", "neutral")),
                     half_up_mean(F.sum("score"), F.count("score")).alias("average_rating")))
    by_version = Window.partitionBy("app_id").orderBy(version_order(F.col("app_version")), "app_version")
    change = F.col("average_rating") - F.lag("average_rating").over(by_version)
    return versions.select("*", F.lag("app_version").over(by_version).alias("previous_version"),
                           change.cast("decimal(10,2)").alias("rating_change"))
