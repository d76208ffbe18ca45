"""Most frequent words and terms among negative reviews.

Counts are exact: each review's distinct words (or terms) are counted once
with a partial + final aggregate, so a word found in a third of all reviews
costs one partial count per map task.  An exact count also meets any stated
error bound of an estimate, so no sketch is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.labels import NEGATIVE
from plaudit.operators import topics
from plaudit.operators.resources import Resources
from plaudit.operators.reports import with_bank_names
from plaudit.session import text_partitions


def _negative(reviews: DataFrame) -> DataFrame:
    return reviews.filter((F.col("sentiment_label") == NEGATIVE) & F.col("review_text").isNotNull())


def top_negative_words(reviews: DataFrame, resources: Resources, n: int = 20) -> DataFrame:
    """(rank, term, est_reviews): words in the most negative reviews.

    Words are topic tokens (no stop words or short words, lemmatised); a
    review counts once per word.  Ties break by word.
    """
    neg = _negative(reviews).select("review_id", "review_text") \
        .repartition(text_partitions(reviews.sparkSession), "review_id")
    tokens = topics.topic_tokens(neg, "review_id", "review_text", resources)
    words = tokens.select("review_id", F.explode(F.array_distinct("tokens")).alias("term"))
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("est_reviews"))
    order = [F.desc("est_reviews"), F.asc("term")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "est_reviews")


def bank_negative_terms(reviews: DataFrame, banks: DataFrame, resources: Resources, n: int = 10) -> DataFrame:
    """(bank_name, rank, term, n_reviews): each bank's n most frequent terms
    (unigrams and adjacent bigrams of topic tokens) among its negative
    reviews, a review counting once per term; ties by term.
    """
    neg = with_bank_names(_negative(reviews), banks).select("review_id", "bank_name", "review_text") \
        .repartition(text_partitions(reviews.sparkSession), "review_id")
    tokens = topics.topic_tokens(neg, "review_id", "review_text", resources)
    terms = topics.review_terms(tokens, "review_id") \
        .select("review_id", F.explode(F.array_distinct("terms")).alias("term"))
    with_bank = terms.join(neg.select("review_id", "bank_name"), "review_id", "inner")
    counts = with_bank.groupBy("bank_name", "term").agg(F.count(F.lit(1)).alias("n_reviews"))
    order = Window.partitionBy("bank_name").orderBy(F.desc("n_reviews"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("bank_name", "rank", "term", "n_reviews")


def monthly_negative_terms(reviews: DataFrame, banks: DataFrame, resources: Resources, n: int = 10) -> DataFrame:
    """Each bank's n most frequent terms of every month among its negative reviews.

    ``n_negative`` counts all negative reviews of the bank and month;
    ``n_previous`` and ``n_next`` are the term's counts in the calendar months
    beside it, whatever its rank there.  Reviews without a date are left out.
    """
    neg = with_bank_names(_negative(reviews).filter(F.col("review_date").isNotNull()), banks) \
        .select("review_id", "bank_name", F.trunc("review_date", "month").alias("month"), "review_text") \
        .repartition(text_partitions(reviews.sparkSession), "review_id")
    terms = topics.review_terms(topics.topic_tokens(neg, "review_id", "review_text", resources), "review_id") \
        .select("review_id", F.explode(F.array_distinct("terms")).alias("term"))
    placed = terms.join(neg.select("review_id", "bank_name", "month"), "review_id", "inner")
    counts = placed.groupBy("bank_name", "month", "term").agg(F.count(F.lit(1)).alias("n_reviews"))
    over_time = Window.partitionBy("bank_name", "term").orderBy("month")

    def beside(step: int) -> F.Column:
        row = F.lead if step > 0 else F.lag
        adjacent = row("month").over(over_time) == F.add_months("month", step)
        return F.when(adjacent, row("n_reviews").over(over_time)).otherwise(0).cast("long")

    order = Window.partitionBy("bank_name", "month").orderBy(F.desc("n_reviews"), F.asc("term"))
    ranked = counts.withColumn("n_previous", beside(-1)).withColumn("n_next", beside(1)) \
        .withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    totals = neg.groupBy("bank_name", "month").agg(F.count(F.lit(1)).alias("n_negative"))
    return ranked.join(totals, ["bank_name", "month"], "inner") \
        .select("bank_name", "month", "rank", "term", "n_reviews", "n_negative", "n_previous", "n_next")
