"""Approximate per-bank statistics with bounded error.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
``percentile_approx`` keep a fixed-size sketch per group, merged partially
on the map side, so a bank holding a third of all reviews costs the same
memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.reports import with_bank_names

# HLL++ relative standard deviation; 1% keeps 5% error at five sigma.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; rank error is about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def distinct_texts_per_bank(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    return with_bank_names(reviews, banks).groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("review_text", rsd=DISTINCT_RSD).alias("n_distinct_texts"))


def review_length_quantiles(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    texts = with_bank_names(reviews.filter(F.col("review_text").isNotNull()), banks)
    q = F.percentile_approx(F.char_length("review_text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return texts.groupBy("bank_name").agg(F.count(F.lit(1)).alias("n_texts"), q.alias("_q")) \
        .select("bank_name", "n_texts", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))
