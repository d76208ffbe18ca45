"""Report jobs over the stored warehouse tables (review_facts, warehouse_banks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import approx, keywords, reports
from plaudit.plans.export_jobs import TERMS_SQL_TEMPLATE, TOKENS_SQL_TEMPLATE
from plaudit.operators import warehouse as wh
from plaudit.sources.tables import Tables


def _t(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.review_facts, t.warehouse_banks


def bank_rating_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Review count and exact mean rating per bank, largest bank first."""
    facts, banks = _t(spark, root)
    return reports.bank_metrics(facts, banks).select(
        "bank_name", "review_count", "average_rating", "position")


def overall_rating_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.overall_metrics(Tables(spark, root).review_facts)


def warehouse_has_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_count(Tables(spark, root).review_facts)


def sentiment_by_bank(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return reports.sentiment_by_bank(facts, banks)


def sentiment_pivot(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return reports.sentiment_pivot(facts, banks)


def sentiment_percentages(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_percentages(sentiment_pivot(spark, root))


def negative_share_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_share_ranking(sentiment_pivot(spark, root))


def negative_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_topic_counts(Tables(spark, root).review_facts)


def top_negative_topics(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_negative_topics(negative_topic_counts(spark, root))


def sentiment_stack(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_stack(sentiment_percentages(spark, root))


def volume_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.volume_series(bank_rating_metrics(spark, root))


def formatted_bank_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.formatted_bank_metrics(bank_rating_metrics(spark, root), sentiment_pivot(spark, root))


def bank_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return reports.rating_distribution(facts, banks)


def monthly_bank_sentiment(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return reports.monthly_bank_sentiment(facts, banks)


def negative_topics_by_bank(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return reports.negative_topics_by_bank(facts, banks)


def rating_sentiment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_sentiment_crosstab(Tables(spark, root).review_facts)


def bank_topic_share(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return reports.bank_topic_share(facts, banks)


def topic_sentiment_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.topic_sentiment_mix(Tables(spark, root).review_facts)


def label_score_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return wh.label_mismatches(Tables(spark, root).review_facts)


def deduplicate_warehouse_reviews(spark: SparkSession, root: str) -> DataFrame:
    return wh.duplicate_loads(Tables(spark, root).review_facts)


def warehouse_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return wh.constraint_violations(banks, facts)


def approx_distinct_texts_per_bank(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return approx.distinct_texts_per_bank(facts, banks)


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    facts, banks = _t(spark, root)
    return approx.review_length_quantiles(facts, banks)


# Reference SQL (DuckDB dialect) for the reports above, over views named like
# the tables.  Tests compare each job with its statement.
_MEAN_SQL = ("CASE WHEN count(rating) > 0 THEN CAST(sign(sum(rating)) * floor((200 * abs(sum(rating)) "
             "+ count(rating)) / (2 * count(rating))) / 100 AS DECIMAL(10,2)) END")

BANK_RATING_METRICS_SQL = f"""
SELECT bank_name, review_count, average_rating,
       CAST(row_number() OVER (ORDER BY review_count DESC, bank_name) AS INTEGER) AS position
FROM (SELECT b.bank_name, count(*) AS review_count, {_MEAN_SQL} AS average_rating
      FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id
      GROUP BY b.bank_name)
"""

OVERALL_RATING_METRICS_SQL = f"""
SELECT count(*) AS total_reviews, {_MEAN_SQL} AS average_rating FROM review_facts
"""

WAREHOUSE_HAS_REVIEWS_SQL = """
SELECT count(*) AS n_reviews, count(*) > 0 AS has_data FROM review_facts
"""

SENTIMENT_BY_BANK_SQL = """
SELECT bank_name, sentiment_label, n_reviews,
       CAST(row_number() OVER (PARTITION BY bank_name
                               ORDER BY n_reviews DESC, sentiment_label NULLS LAST) AS INTEGER) AS position
FROM (SELECT b.bank_name, r.sentiment_label, count(*) AS n_reviews
      FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id
      GROUP BY b.bank_name, r.sentiment_label)
"""

SENTIMENT_PIVOT_SQL = """
SELECT b.bank_name,
       count(*) FILTER (WHERE r.sentiment_label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE r.sentiment_label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE r.sentiment_label = 'NEUTRAL') AS neutral,
       count(*) AS total
FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id
GROUP BY b.bank_name
"""

SENTIMENT_PERCENTAGES_SQL = f"""
SELECT bank_name,
       CASE WHEN total = 0 THEN 0.0 ELSE positive * 100.0 / total END AS positive_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE negative * 100.0 / total END AS negative_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE neutral * 100.0 / total END AS neutral_pct
FROM ({SENTIMENT_PIVOT_SQL})
"""

NEGATIVE_SHARE_RANKING_SQL = f"""
SELECT bank_name, negative, total, negative_share,
       CAST(row_number() OVER (ORDER BY negative_share DESC, bank_name) AS INTEGER) AS rank
FROM (SELECT bank_name, negative, total, negative * 100.0 / total AS negative_share
      FROM ({SENTIMENT_PIVOT_SQL}) WHERE total > 0)
"""

NEGATIVE_TOPIC_COUNTS_SQL = """
SELECT topic_label, count(*) AS n_reviews FROM review_facts
WHERE sentiment_label = 'NEGATIVE' GROUP BY topic_label
"""

TOP_NEGATIVE_TOPICS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, topic_label NULLS LAST) AS INTEGER) AS rank,
       topic_label, n_reviews
FROM ({NEGATIVE_TOPIC_COUNTS_SQL}) ORDER BY n_reviews DESC, topic_label NULLS LAST LIMIT 5
"""

SENTIMENT_STACK_SQL = f"""
WITH p AS ({SENTIMENT_PERCENTAGES_SQL}),
s AS (
  SELECT bank_name, 'Positive' AS label, 1 AS stack_order, positive_pct AS pct, 0.0 AS bottom FROM p
  UNION ALL SELECT bank_name, 'Neutral', 2, neutral_pct, positive_pct FROM p
  UNION ALL SELECT bank_name, 'Negative', 3, negative_pct, positive_pct + neutral_pct FROM p)
SELECT bank_name, label, CAST(stack_order AS INTEGER) AS stack_order, pct, bottom,
       bottom + pct / 2 AS label_y, pct > 5 AS show_label FROM s
"""

VOLUME_SERIES_SQL = f"""
SELECT position, bank_name, review_count,
       format('{{:,}}', review_count) AS label,
       review_count + 0.01 * max(review_count) OVER () AS label_y
FROM ({BANK_RATING_METRICS_SQL})
"""

FORMATTED_BANK_METRICS_SQL = f"""
SELECT m.bank_name, format('{{:,}}', m.review_count) AS total_text,
       CASE WHEN m.average_rating IS NOT NULL THEN format('{{:.2f}}', m.average_rating) || ' / 5.00' END
         AS rating_text,
       CASE WHEN p.total > 0 THEN format('{{:.1f}}', CAST(p.positive AS DOUBLE) * 100.0 / p.total) || '%' END
         AS positive_text,
       CASE WHEN p.total > 0 THEN format('{{:.1f}}', CAST(p.negative AS DOUBLE) * 100.0 / p.total) || '%' END
         AS negative_text,
       CASE WHEN p.total > 0 THEN format('{{:.1f}}', CAST(p.neutral AS DOUBLE) * 100.0 / p.total) || '%' END
         AS neutral_text
FROM ({BANK_RATING_METRICS_SQL}) m JOIN ({SENTIMENT_PIVOT_SQL}) p ON m.bank_name = p.bank_name
"""

BANK_RATING_DISTRIBUTION_SQL = """
SELECT bank_name, rating, n_reviews, n_reviews / sum(n_reviews) OVER (PARTITION BY bank_name) AS share
FROM (SELECT b.bank_name, r.rating, count(*) AS n_reviews
      FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id
      GROUP BY b.bank_name, r.rating)
"""

MONTHLY_BANK_SENTIMENT_SQL = f"""
SELECT b.bank_name, CAST(date_trunc('month', r.review_date) AS DATE) AS month, count(*) AS n_reviews,
       count(*) FILTER (WHERE r.sentiment_label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE r.sentiment_label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE r.sentiment_label = 'NEUTRAL') AS neutral,
       {_MEAN_SQL} AS average_rating
FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id
GROUP BY 1, 2
"""

NEGATIVE_TOPICS_BY_BANK_SQL = """
SELECT bank_name, topic_label, n_reviews,
       CAST(row_number() OVER (PARTITION BY bank_name
                               ORDER BY n_reviews DESC, topic_label NULLS LAST) AS INTEGER) AS rank
FROM (SELECT b.bank_name, r.topic_label, count(*) AS n_reviews
      FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id
      WHERE r.sentiment_label = 'NEGATIVE' GROUP BY 1, 2)
"""

BANK_TOPIC_SHARE_SQL = """
SELECT bank_name, topic_cluster, topic_label, n_reviews,
       n_reviews / sum(n_reviews) OVER (PARTITION BY bank_name) AS share,
       CAST(row_number() OVER (PARTITION BY bank_name ORDER BY n_reviews DESC, topic_cluster NULLS LAST,
                               topic_label NULLS LAST) AS INTEGER) AS rank
FROM (SELECT b.bank_name, r.topic_cluster, r.topic_label, count(*) AS n_reviews
      FROM review_facts r JOIN warehouse_banks b ON r.bank_id = b.bank_id GROUP BY 1, 2, 3)
"""

RATING_SENTIMENT_CROSSTAB_SQL = """
SELECT rating, sentiment_label, count(*) AS n_reviews FROM review_facts GROUP BY 1, 2
"""

TOPIC_SENTIMENT_MIX_SQL = f"""
SELECT topic_cluster, count(*) AS n_reviews,
       count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS neutral,
       {_MEAN_SQL} AS average_rating
FROM review_facts GROUP BY topic_cluster
"""

LABEL_SCORE_MISMATCHES_SQL = """
SELECT review_id, sentiment_label, sentiment_score, expected_label FROM (
  SELECT review_id, sentiment_label, sentiment_score,
         CASE WHEN sentiment_score >= 0.05 THEN 'POSITIVE'
              WHEN sentiment_score <= -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS expected_label
  FROM review_facts WHERE sentiment_score IS NOT NULL)
WHERE sentiment_label IS DISTINCT FROM expected_label
"""

DEDUPLICATE_WAREHOUSE_REVIEWS_SQL = """
SELECT review_id, kept_review_id FROM (
  SELECT review_id, min(review_id) OVER (PARTITION BY bank_id, review_text, rating, review_date,
         sentiment_label, sentiment_score, topic_cluster, topic_label, source) AS kept_review_id
  FROM review_facts)
WHERE review_id <> kept_review_id
"""

WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL = """
WITH b AS (SELECT * FROM warehouse_banks), r AS (SELECT * FROM review_facts),
counts AS (
  SELECT 'banks_id_null' AS rule, count(*) FILTER (WHERE bank_id IS NULL) AS n FROM b
  UNION ALL SELECT 'banks_id_duplicate', coalesce(sum(c), 0) FROM (SELECT count(*) c FROM b WHERE bank_id IS NOT NULL GROUP BY bank_id HAVING count(*) > 1)
  UNION ALL SELECT 'banks_name_null', count(*) FILTER (WHERE bank_name IS NULL) FROM b
  UNION ALL SELECT 'banks_name_duplicate', coalesce(sum(c), 0) FROM (SELECT count(*) c FROM b WHERE bank_name IS NOT NULL GROUP BY bank_name HAVING count(*) > 1)
  UNION ALL SELECT 'banks_name_too_long', count(*) FILTER (WHERE length(bank_name) > 255) FROM b
  UNION ALL SELECT 'banks_app_name_too_long', count(*) FILTER (WHERE length(app_name) > 255) FROM b
  UNION ALL SELECT 'reviews_id_null', count(*) FILTER (WHERE review_id IS NULL) FROM r
  UNION ALL SELECT 'reviews_id_duplicate', coalesce(sum(c), 0) FROM (SELECT count(*) c FROM r WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)
  UNION ALL SELECT 'reviews_text_null', count(*) FILTER (WHERE review_text IS NULL) FROM r
  UNION ALL SELECT 'reviews_rating_null', count(*) FILTER (WHERE rating IS NULL) FROM r
  UNION ALL SELECT 'reviews_bank_orphan', count(*) FROM r WHERE bank_id IS NOT NULL AND bank_id NOT IN (SELECT bank_id FROM b WHERE bank_id IS NOT NULL)
  UNION ALL SELECT 'reviews_label_too_long', count(*) FILTER (WHERE length(sentiment_label) > 50) FROM r
  UNION ALL SELECT 'reviews_topic_label_too_long', count(*) FILTER (WHERE length(topic_label) > 255) FROM r
  UNION ALL SELECT 'reviews_source_too_long', count(*) FILTER (WHERE length(source) > 100) FROM r)
SELECT rule, CAST(n AS BIGINT) AS n_rows, n = 0 AS passed FROM counts
"""


def approx_top_negative_terms(spark: SparkSession, root: str) -> DataFrame:
    """Twenty words found in the most negative stored reviews."""
    t = Tables(spark, root)
    return keywords.top_negative_words(t.review_facts, t.resources())


def bank_negative_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Per bank, the ten terms found in the most negative reviews."""
    t = Tables(spark, root)
    return keywords.bank_negative_terms(t.review_facts, t.warehouse_banks, t.resources())


def negative_terms_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per bank and month, the terms most frequent in negative reviews, with the months beside it."""
    t = Tables(spark, root)
    return keywords.monthly_negative_terms(t.review_facts, t.warehouse_banks, t.resources())


_NEGATIVE_TOKENS_SQL = TOKENS_SQL_TEMPLATE.format(
    id="review_id", text="review_text", word=r"\pL\pN_",
    rows="SELECT * FROM review_facts WHERE sentiment_label = 'NEGATIVE' AND review_text IS NOT NULL")

APPROX_TOP_NEGATIVE_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY est_reviews DESC, term) AS INTEGER) AS rank, term, est_reviews FROM (
  SELECT term, count(*) AS est_reviews
  FROM (SELECT DISTINCT review_id, unnest(tokens) AS term FROM ({_NEGATIVE_TOKENS_SQL}))
  GROUP BY term)
ORDER BY est_reviews DESC, term LIMIT 20
"""

BANK_NEGATIVE_KEYWORDS_SQL = f"""
WITH terms AS (SELECT DISTINCT review_id, term
               FROM ({TERMS_SQL_TEMPLATE.format(id="review_id", tokens=_NEGATIVE_TOKENS_SQL)})),
counts AS (SELECT b.bank_name, t.term, count(*) AS n_reviews FROM terms t
           JOIN review_facts r ON r.review_id = t.review_id JOIN warehouse_banks b ON r.bank_id = b.bank_id
           GROUP BY ALL)
SELECT bank_name, rank, term, n_reviews FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY bank_name ORDER BY n_reviews DESC, term) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""
