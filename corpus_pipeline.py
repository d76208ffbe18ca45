"""Prepare a training corpus from a table of documents.

Language identification, removal of near duplicates, decontamination, removal of
secrets, and mixing the sources to target weights, in this order.  Each stage
works on what the one before it kept and is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import decontamination, jaccard_join, language_mixture, secret_scan, source_mixing
from plaudit.llm.staging import bound_batches, written
from plaudit.sources.tables import read_table

# Share of a document's phrases that must be in its main language.
MIN_LANGUAGE_SHARE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or with hardly a phrase in a known language."""
    bound_batches(spark)
    found = language_mixture.identify_languages(docs, language_mixture.fit_languages(docs))
    rejected = found.filter((F.col("lang_pred") == language_mixture.UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SHARE))
    return docs.join(written(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id, and one row where ids are equal or null."""
    # Rows with the same key are equal in every column.
    keyed = docs.withColumn("key", F.xxhash64(*docs.columns))
    keys = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    groups = written(jaccard_join.similar_documents(keyed, id_column="key").distinct().join(keys, "key"), "groups")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("kept")).select("kept.key")
    # Texts move for equal rows only, of which one is chosen; all others stay where they are or go.
    repeated = written(groups.filter("n > 1").select("key").join(kept, "key", "left_semi"), "repeated")
    others = written(groups.select("key").join(kept, "key", "left_anti").union(repeated), "duplicates")
    single = keyed.join(others, "key", "left_anti")
    return single.union(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential; the documents stay, with their new length."""
    bound_batches(spark)
    return secret_scan.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: one row per piece of text, by output shard and slot."""
    bound_batches(spark)
    # Ids may be null or repeated; what has the same key has the same text.
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "source", "text"))
    return source_mixing.mixed_texts(keyed, source_mixing.mix_sources(keyed, id_column="key"), key_column="key")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_kind),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("source mixing", mixed_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages and return the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
