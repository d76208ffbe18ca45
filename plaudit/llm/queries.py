"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import (compression_rules, decontamination, html_extraction, jaccard_join, language_mixture,
                         line_dedup, quality_classifier, secret_scan, source_mixing, toxicity_chain)
from plaudit.llm.sampling import held_out
from plaudit.session import fresh_dir
from plaudit.sources.tables import read_table


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    return secret_scan.secret_digest(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, learning from the labels outside the held-out third."""
    documents = read_table(spark, root, "documents")
    model = quality_classifier.fit_quality(documents, read_table(spark, root, "labels"))
    return (quality_classifier.score_quality(documents, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def mix_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of all documents to target weights and report the words taken of each."""
    return source_mixing.words_taken(source_mixing.mix_sources(read_table(spark, root, "documents")))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 90 percent of their three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"), width=3, percent=90)


def compression_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by repetition and by how well it compresses."""
    return compression_rules.compression_rules(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Name the main language of every document, learning from the labels outside the held-out third."""
    documents = read_table(spark, root, "documents")
    model = language_mixture.fit_languages(documents)
    return (language_mixture.identify_languages(documents, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predict for every document whether it is of low quality and, with that, whether it is toxic."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    model = toxicity_chain.fit_toxicity(documents, labels, ["low_quality", "toxic"])
    return (toxicity_chain.classify_toxicity(documents, model)
            .select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("score"),
                    F.col("low_quality").alias("low_quality_score")))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """List the documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = html_extraction.extract_main_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines that a document shares with one of a smaller id, and report what is left."""
    documents = read_table(spark, root, "documents")
    index = line_dedup.LineIndex(spark, fresh_dir(spark, "line-index"))
    index.add(documents)
    return (index.deduplicated(documents)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
