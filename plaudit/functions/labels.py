"""Sentiment and topic label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"
# Compound-score thresholds of the three-way label; both are inclusive.
POSITIVE_FROM = 0.05
NEGATIVE_UPTO = -0.05


def sentiment_label(compound: Column) -> Column:
    return (F.when(compound >= POSITIVE_FROM, F.lit(POSITIVE))
            .when(compound <= NEGATIVE_UPTO, F.lit(NEGATIVE))
            .when(compound.isNotNull(), F.lit(NEUTRAL)))


def sentiment_numeric(label: Column) -> Column:
    return (F.when(label == POSITIVE, F.lit(1))
            .when(label == NEGATIVE, F.lit(-1))
            .when(label == NEUTRAL, F.lit(0)))


def stored_score(compound: Column) -> Column:
    """The compound score as stored in the fact table."""
    return compound.cast("decimal(5,4)")


def topic_name(cluster: Column) -> Column:
    """'Topic n' with clusters numbered from 0 and topics from 1."""
    return F.concat(F.lit("Topic "), (cluster + 1).cast("string"))


def topic_label(cluster: Column, keywords: Column) -> Column:
    """'Topic n: ' followed by the ranked keywords joined by ' | '."""
    return F.concat(topic_name(cluster), F.lit(": "), F.array_join(keywords, " | "))
