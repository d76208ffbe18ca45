"""Shared lazy DataFrames of the export flow and the warehouse topic model.

The clean stage is hash-partitioned on ``export_seq`` once and checkpointed
to the shared checkpoint folder: every later stage (sentiment scoring, topic
tokens, n-gram counts, TF-IDF norms) reads those files, which keep their
partitioning, so none of them shuffles review text again and nothing before
the checkpoint is computed twice, even when a job uses the stage in several
branches.  The checkpoint also cuts the lineage, so a lost executor
recomputes from it rather than from the raw exports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.staging import written
from plaudit.operators import banks as bank_ops
from plaudit.operators import cleaning, sentiment, topics
from plaudit.session import checkpointed, shared_dir, text_partitions
from plaudit.sources.tables import Tables

EXPORT_ID = "export_seq"
STORE_ID = "review_uid"
FACT_ID = "review_id"


class ExportFlow:
    """Raw export rows -> clean -> scored -> topic tokens -> TF-IDF.

    With ``scored`` the flow starts from rows of a scored stage, known by ``id_col``.
    """

    def __init__(self, tables: Tables, id_col: str = EXPORT_ID, scored: DataFrame | None = None):
        self.tables = tables
        self.resources = tables.resources()
        self.id_col = id_col
        if scored is not None:
            self.clean = self.scored = checkpointed(scored.repartition(text_partitions(tables.spark), id_col))

    @cached_property
    def raw(self) -> DataFrame:
        return self.tables.review_exports

    @cached_property
    def deduplicated(self) -> DataFrame:
        return cleaning.dedup_exports(self.raw)

    @cached_property
    def clean(self) -> DataFrame:
        spark = self.tables.spark
        shared_dir(spark)
        return checkpointed(cleaning.preprocess(self.raw, text_partitions(spark)))

    @cached_property
    def nonempty(self) -> DataFrame:
        return self.clean.filter(F.col("review") != "")

    @cached_property
    def scored(self) -> DataFrame:
        return sentiment.score_sentiment(self.nonempty, self.resources, self.id_col, "review")

    @cached_property
    def tokens(self) -> DataFrame:
        """(export_seq, tokens) for every non-empty clean review.

        Checkpointed: term counts, the review total, vectors and TF-IDF all
        read it, in several branches and jobs.
        """
        return checkpointed(topics.topic_tokens(self.nonempty, self.id_col, "review", self.resources))

    @cached_property
    def tokenized(self) -> DataFrame:
        return self.tokens.filter(F.size("tokens") > 0)

    @cached_property
    def ngram_counts(self) -> DataFrame:
        return topics.ngram_counts(self.tokens, self.id_col)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Checkpointed: it is joined, counted and read as model parameters."""
        return checkpointed(topics.vocabulary(self.ngram_counts, topics.review_total(self.tokens), self.id_col))

    @cached_property
    def tfidf(self) -> DataFrame:
        return topics.tfidf(self.ngram_counts, self.vocabulary, self.id_col)

    @cached_property
    def banks(self) -> DataFrame:
        """The bank dimension after upserting the registry banks."""
        return bank_ops.upserted_banks(self.tables.warehouse_banks, self.tables.bank_apps)


class FactTopics:
    """Topic vectors and centroids learned from the stored reviews.

    Training rows are review_facts rows with text and a topic id; rows whose
    text has no topic token are left out, rows without a kept term are zero
    vectors that still count toward their topic.
    """

    def __init__(self, tables: Tables):
        self.tables = tables
        self.resources = tables.resources()

    @cached_property
    def training(self) -> DataFrame:
        facts = self.tables.review_facts.select(FACT_ID, "review_text", "topic_cluster")
        spark = self.tables.spark
        shared_dir(spark)
        return checkpointed(
            facts.filter(F.col("review_text").isNotNull() & F.col("topic_cluster").isNotNull())
            .repartition(text_partitions(spark), FACT_ID))

    @cached_property
    def tokens(self) -> DataFrame:
        return checkpointed(topics.topic_tokens(self.training, FACT_ID, "review_text", self.resources))

    @cached_property
    def members(self) -> DataFrame:
        """(review_id, topic_cluster) of training rows with a token."""
        with_tokens = self.tokens.filter(F.size("tokens") > 0).select(FACT_ID)
        return self.training.select(FACT_ID, "topic_cluster").join(with_tokens, FACT_ID, "inner")

    @cached_property
    def ngram_counts(self) -> DataFrame:
        return topics.ngram_counts(self.tokens, FACT_ID)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Written like the centroids: Spark knows the size of a table and can broadcast it."""
        return written(topics.vocabulary(self.ngram_counts, topics.review_total(self.tokens), FACT_ID), "stored-vocabulary")

    @cached_property
    def tfidf(self) -> DataFrame:
        return topics.tfidf(self.ngram_counts, self.vocabulary, FACT_ID)

    @cached_property
    def centroids(self) -> DataFrame:
        """Written: k x vocabulary rows, read by several branches.

        Broadcast to the terms of new reviews, they leave those where they are.
        """
        return written(topics.centroids(self.tfidf, self.members, FACT_ID), "stored-centroids")

    @cached_property
    def keywords(self) -> DataFrame:
        return topics.top_terms(self.centroids)
