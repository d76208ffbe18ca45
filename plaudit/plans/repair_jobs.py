"""Repairs of the stored tables and of what was exported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.reconcile import export_status
from plaudit.operators.warehouse import judge_reviews
from plaudit.plans.export_jobs import DATE_SQL, RATING_SQL
from plaudit.plans.load_jobs import stored_warehouse
from plaudit.session import fresh_dir
from plaudit.sources.tables import Tables
from plaudit.sources.warehouse import Warehouse


def repair_reviews(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Remove repeated reviews and set aside those that break a rule; returns every row with its outcome.

    The kept rows take the place of the stored ones and the broken ones join the
    quarantine in one step: a stop halfway changes nothing, and reviews appended
    meanwhile stay.  A second run keeps every row.
    """
    tables = warehouse.tables
    before, path = tables.batches("reviews"), fresh_dir(spark, "judged")
    judge_reviews(tables.read("reviews", before), warehouse.banks()).write.parquet(path)
    judged = spark.read.parquet(path)
    tables.commit({"reviews": [tables.write("reviews", judged.filter("outcome = 'kept'"))],
                   "quarantined": [tables.write("quarantined", judged.filter("outcome = 'quarantined'"))]},
                  {"reviews": before})
    return judged


def repair_review_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored reviews of a data folder, in a warehouse of its own."""
    judged = repair_reviews(spark, stored_warehouse(spark, Tables(spark, root)))
    return judged.select("review_id", "outcome", "broken_rules")


def reconcile_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    """Tell for every store review whether its export is current."""
    t = Tables(spark, root)
    return export_status(t.keyed_exports, t.store_payloads, t.bank_apps)


# Reference SQL (DuckDB dialect) over views named like the tables.
RECONCILE_RAW_EXPORTS_SQL = f"""
WITH e AS (SELECT k.review_uid AS uid, k.review, {RATING_SQL} AS rating, date_trunc('second', {DATE_SQL}) AS date, k.bank
           FROM keyed_exports k),
p AS (SELECT p.review_uid AS uid, p.content AS review, p.score AS rating, date_trunc('second', p."at") AS date,
             a.bank_code AS bank, p.fetched_at,
             p.fetched_at = max(p.fetched_at) OVER (PARTITION BY p.review_uid) AS newest
      FROM store_payloads p JOIN bank_apps a ON p.app_id = a.app_id),
m AS (SELECT p.uid, bool_or(p.newest) AS newest FROM p JOIN e ON p.uid = e.uid AND p.review IS NOT DISTINCT FROM e.review
        AND p.rating IS NOT DISTINCT FROM e.rating AND p.date IS NOT DISTINCT FROM e.date AND p.bank IS NOT DISTINCT FROM e.bank
      GROUP BY p.uid),
every AS (SELECT uid FROM e UNION SELECT uid FROM p)
SELECT u.uid AS review_uid, (SELECT count(*) FROM e WHERE e.uid IS NOT DISTINCT FROM u.uid) AS n_exported,
       CASE WHEN u.uid IS NULL OR u.uid NOT IN (SELECT uid FROM p WHERE uid IS NOT NULL) THEN 'unknown'
            WHEN u.uid NOT IN (SELECT uid FROM e WHERE uid IS NOT NULL) THEN 'missing'
            WHEN m.newest THEN 'current' WHEN m.uid IS NOT NULL THEN 'outdated' ELSE 'altered' END AS status
FROM every u LEFT JOIN m ON m.uid = u.uid
"""

REPAIR_REVIEW_WAREHOUSE_SQL = """
WITH judged AS (
  SELECT r.*, row_number() OVER (PARTITION BY bank_id, review_text, rating, review_date, sentiment_label, sentiment_score,
                                 topic_cluster, topic_label, source ORDER BY review_id) > 1 AS copy,
         list_sort(list_filter([
           CASE WHEN review_text IS NULL THEN 'reviews_text_null' END,
           CASE WHEN rating IS NULL THEN 'reviews_rating_null' END,
           CASE WHEN bank_id NOT IN (SELECT bank_id FROM warehouse_banks WHERE bank_id IS NOT NULL) THEN 'reviews_bank_orphan' END,
           CASE WHEN length(sentiment_label) > 50 THEN 'reviews_label_too_long' END,
           CASE WHEN length(topic_label) > 255 THEN 'reviews_topic_label_too_long' END,
           CASE WHEN length(source) > 100 THEN 'reviews_source_too_long' END], lambda x: x IS NOT NULL)) AS rules
  FROM review_facts r)
SELECT review_id, CASE WHEN copy THEN 'copy' WHEN len(rules) > 0 THEN 'quarantined' ELSE 'kept' END AS outcome,
       CASE WHEN copy THEN [] ELSE rules END AS broken_rules
FROM judged
"""
