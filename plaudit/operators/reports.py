"""Customer-experience reports over the warehouse tables.

Every report is a scan of the review fact table, at most one join to the
small bank dimension and a partial + final aggregate, so it scales with the
fact table.  Windows used for ranking run only over aggregated rows (one per
bank, label or topic), never over review-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.formatting import pct_text, rating_text, thousands
from plaudit.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from plaudit.functions.numeric import half_up_mean, int_div, percent


def with_bank_names(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Inner join of reviews to banks on bank_id; orphans and idle banks drop."""
    return reviews.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")


def _label_counts():
    label = F.col("sentiment_label")
    return [F.count_if(label == POSITIVE).alias("positive"),
            F.count_if(label == NEGATIVE).alias("negative"),
            F.count_if(label == NEUTRAL).alias("neutral")]


def _mean_rating():
    return half_up_mean(F.sum("rating"), F.count("rating"))


def review_count(reviews: DataFrame) -> DataFrame:
    """n_reviews and has_data; reports stop when has_data is false."""
    return reviews.agg(F.count(F.lit(1)).alias("n_reviews")) \
        .select("n_reviews", (F.col("n_reviews") > 0).alias("has_data"))


def require_reviews(reviews: DataFrame) -> None:
    """Stop a report run when the review table is empty."""
    if reviews.isEmpty():
        raise RuntimeError("the review table holds no reviews; nothing to report")


def overall_metrics(reviews: DataFrame) -> DataFrame:
    """Total reviews and the exact half-up mean rating (two decimals)."""
    return reviews.agg(F.count(F.lit(1)).alias("total_reviews"),
                       F.sum("rating").alias("_sum"), F.count("rating").alias("_n")) \
        .select("total_reviews", half_up_mean(F.col("_sum"), F.col("_n")).alias("average_rating"))


def bank_metrics(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Review count and mean rating per bank, largest bank first (position)."""
    per_bank = with_bank_names(reviews, banks).groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("review_count"), _mean_rating().alias("average_rating"))
    order = Window.orderBy(F.desc("review_count"), F.asc("bank_name"))
    return per_bank.withColumn("position", F.row_number().over(order).cast("int"))


def sentiment_by_bank(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Reviews per bank and stored label; a null label is its own group."""
    counts = with_bank_names(reviews, banks).groupBy("bank_name", "sentiment_label") \
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    order = Window.partitionBy("bank_name").orderBy(
        F.desc("n_reviews"), F.asc_nulls_last("sentiment_label"))
    return counts.withColumn("position", F.row_number().over(order).cast("int"))


def sentiment_pivot(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Positive, negative and neutral counts per bank plus the bank's total.

    The total counts every row, so null or unexpected labels raise it
    without raising any of the three counts.
    """
    return with_bank_names(reviews, banks).groupBy("bank_name").agg(
        *_label_counts(), F.count(F.lit(1)).alias("total"))


def sentiment_percentages(pivot: DataFrame) -> DataFrame:
    def pct(c):
        return F.coalesce(percent(F.col(c), F.col("total")), F.lit(0.0)).alias(f"{c}_pct")
    return pivot.select("bank_name", pct("positive"), pct("negative"), pct("neutral"))


def negative_share_ranking(pivot: DataFrame) -> DataFrame:
    ranked = pivot.filter(F.col("total") > 0).select(
        "bank_name", "negative", "total",
        percent(F.col("negative"), F.col("total")).alias("negative_share"))
    order = Window.orderBy(F.desc("negative_share"), F.asc("bank_name"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def negative_topic_counts(reviews: DataFrame) -> DataFrame:
    """Negative reviews per topic label over all banks (no bank join)."""
    return reviews.filter(F.col("sentiment_label") == NEGATIVE) \
        .groupBy("topic_label").agg(F.count(F.lit(1)).alias("n_reviews"))


def top_negative_topics(counts: DataFrame, n: int = 5) -> DataFrame:
    """The n labels with most negative reviews; ties by label, nulls last."""
    order = [F.desc("n_reviews"), F.asc_nulls_last("topic_label")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "topic_label", "n_reviews")


# Stacking order of the sentiment chart, bottom segment first.
STACK = [("Positive", 1, "positive_pct"), ("Neutral", 2, "neutral_pct"),
         ("Negative", 3, "negative_pct")]


def sentiment_stack(percentages: DataFrame) -> DataFrame:
    """Stacked shares per bank: base of each segment, label height, visibility."""
    segments = []
    bottom = F.lit(0.0)
    for label, order, column in STACK:
        pct = F.col(column)
        segments.append(F.struct(F.lit(label).alias("label"), F.lit(order).alias("stack_order"),
                                 pct.alias("pct"), bottom.alias("bottom")))
        bottom = pct if order == 1 else bottom + pct
    stacked = percentages.select("bank_name", F.inline(F.array(*segments)))
    return stacked.select(
        "bank_name", "label", "stack_order", "pct", "bottom",
        (F.col("bottom") + F.col("pct") / 2).alias("label_y"),
        (F.col("pct") > 5).alias("show_label"))


def volume_series(metrics: DataFrame) -> DataFrame:
    """Bar-chart rows: position, count, its display text and label height."""
    top = F.max("review_count").over(Window.partitionBy())
    return metrics.select(
        "position", "bank_name", "review_count",
        thousands(F.col("review_count")).alias("label"),
        (F.col("review_count") + F.lit(0.01) * top).alias("label_y"))


def formatted_bank_metrics(metrics: DataFrame, pivot: DataFrame) -> DataFrame:
    """Display texts for the per-bank report table."""
    joined = metrics.join(pivot, "bank_name", "inner")

    def share(c):
        return pct_text(percent(F.col(c), F.col("total"))).alias(f"{c}_text")
    return joined.select(
        "bank_name",
        thousands(F.col("review_count")).alias("total_text"),
        rating_text(F.col("average_rating")).alias("rating_text"),
        share("positive"), share("negative"), share("neutral"))


def rating_distribution(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Count and share of each star rating per bank (null is a rating too)."""
    counts = with_bank_names(reviews, banks).groupBy("bank_name", "rating") \
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    bank_total = F.sum("n_reviews").over(Window.partitionBy("bank_name"))
    return counts.withColumn("share", F.col("n_reviews") / bank_total)


def monthly_bank_sentiment(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    month = F.trunc(F.col("review_date"), "month").alias("month")
    return with_bank_names(reviews, banks).groupBy("bank_name", month).agg(
        F.count(F.lit(1)).alias("n_reviews"), *_label_counts(),
        _mean_rating().alias("average_rating"))


def negative_topics_by_bank(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    counts = with_bank_names(reviews.filter(F.col("sentiment_label") == NEGATIVE), banks) \
        .groupBy("bank_name", "topic_label").agg(F.count(F.lit(1)).alias("n_reviews"))
    order = Window.partitionBy("bank_name").orderBy(
        F.desc("n_reviews"), F.asc_nulls_last("topic_label"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def rating_sentiment_crosstab(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("rating", "sentiment_label").agg(F.count(F.lit(1)).alias("n_reviews"))


def bank_topic_share(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """What each bank's reviews are about: reviews per stored topic and the
    topic's share of the bank's reviews, ranked within the bank."""
    counts = with_bank_names(reviews, banks).groupBy("bank_name", "topic_cluster", "topic_label") \
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    bank_total = F.sum("n_reviews").over(Window.partitionBy("bank_name"))
    order = Window.partitionBy("bank_name").orderBy(F.desc("n_reviews"), F.asc_nulls_last("topic_cluster"),
                                                    F.asc_nulls_last("topic_label"))
    return counts.withColumn("share", F.col("n_reviews") / bank_total) \
        .withColumn("rank", F.row_number().over(order).cast("int"))


def topic_sentiment_mix(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("topic_cluster").agg(
        F.count(F.lit(1)).alias("n_reviews"), *_label_counts(),
        _mean_rating().alias("average_rating"))


def sentiment_share(scored: DataFrame) -> DataFrame:
    """Share of each label over all scored rows, half up to one decimal."""
    counts = scored.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("n_rows"))
    everything = F.sum("n_rows").over(Window.partitionBy())
    # Tenths of a percent, rounded half up with integer arithmetic.
    tenths = int_div(F.col("n_rows") * 2000 + everything, everything * 2)
    pct = (tenths / 10.0).cast("double")
    return counts.select("sentiment_label", "n_rows", pct.alias("pct")) \
        .withColumn("pct_text", pct_text(F.col("pct")))
