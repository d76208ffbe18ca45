"""Declared schemas of the stages and tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampNTZType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


STORE_PAYLOAD = _s(("review_uid", StringType()), ("app_id", StringType()),
                   ("content", StringType()), ("score", IntegerType()),
                   ("at", TimestampNTZType()), ("thumbs_up", IntegerType()),
                   ("app_version", StringType()), ("reply_content", StringType()),
                   ("replied_at", TimestampNTZType()), ("fetched_at", TimestampNTZType()),
                   ("landing_batch", StringType()))

REVIEW_EXPORT = _s(("export_seq", LongType()), ("review", StringType()), ("rating", StringType()),
                   ("date", StringType()), ("bank", StringType()), ("source", StringType()))

RAW_STAGE = _s(("review_uid", StringType()), ("app_id", StringType()), ("review", StringType()),
               ("rating", IntegerType()), ("date", TimestampNTZType()), ("bank", StringType()),
               ("source", StringType()), ("fetched_at", TimestampNTZType()))

# Rows of the clean, scored and analyzed stages, known by one of two ids: that of the store, or the export's row number.
STAGE_ID = _s(("review_uid", StringType()), ("export_seq", LongType()))

CLEAN_STAGE = _s(("bank", StringType()), ("source", StringType()), ("date", TimestampNTZType()),
                 ("rating", IntegerType()), ("review", StringType()))

SCORED_STAGE = StructType(CLEAN_STAGE.fields + _s(
    ("sentiment_label", StringType()), ("compound_score", DoubleType()), ("positive_score", DoubleType()),
    ("negative_score", DoubleType()), ("neutral_score", DoubleType()), ("sentiment_numeric", IntegerType())).fields)

ANALYZED_STAGE = StructType(SCORED_STAGE.fields + _s(
    ("topic_cluster", LongType()), ("topic_label", StringType())).fields)

BANKS = _s(("bank_id", IntegerType()), ("bank_name", StringType()), ("app_name", StringType()))

REVIEWS = _s(("review_id", LongType()), ("bank_id", IntegerType()), ("review_text", StringType()),
             ("rating", IntegerType()), ("review_date", DateType()),
             ("sentiment_label", StringType()), ("sentiment_score", DecimalType(5, 4)),
             ("topic_cluster", LongType()), ("topic_label", StringType()), ("source", StringType()))

QUARANTINED = StructType(REVIEWS.fields + [StructField("broken_rules", ArrayType(StringType()), True)])

MANIFEST = StructType([
    StructField("parameters", _s(("K_clusters", IntegerType()), ("TFIDF_max_df", DoubleType()),
                                 ("TFIDF_min_df", IntegerType()), ("TFIDF_ngram_range", StringType()))),
    StructField("topics", MapType(StringType(), _s(("keywords", ArrayType(StringType())),
                                                   ("inferred_theme", StringType())))),
])
