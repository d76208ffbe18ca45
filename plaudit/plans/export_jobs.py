"""Jobs over the raw export stage (``review_exports``) and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.parsing import parse_rating, parse_timestamp
from plaudit.functions.text import clean_text
from plaudit.operators import banks as bank_ops
from plaudit.operators import cleaning, reports, topics
from plaudit.operators.sentiment_sql import SENTIMENT_SQL_TEMPLATE
from plaudit.plans.flows import EXPORT_ID, ExportFlow
from plaudit.schemas import REVIEW_EXPORT
from plaudit.session import fresh_dir
from plaudit.sources.csv_stage import read_stage_csv, write_stage_csv
from plaudit.sources.tables import Tables
from plaudit.sources.warehouse import Warehouse

SCORED_COLUMNS = ["export_seq", "bank", "source", "date", "rating", "review", "sentiment_label",
                  "compound_score", "positive_score", "negative_score", "neutral_score",
                  "sentiment_numeric"]


def _flow(spark: SparkSession, root: str) -> ExportFlow:
    return ExportFlow(Tables(spark, root))


def coerce_review_types(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).review_exports
    return raw.select("export_seq", parse_rating(F.col("rating")).alias("rating"),
                      parse_timestamp(F.col("date")).alias("date"))


def dedup_review_exports(spark: SparkSession, root: str) -> DataFrame:
    return _flow(spark, root).deduplicated


def duplicate_review_groups(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duplicate_groups(Tables(spark, root).review_exports)


def clean_review_text(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).review_exports
    return raw.select("export_seq", clean_text(F.col("review")).alias("review_clean"))


def preprocess_review_exports(spark: SparkSession, root: str) -> DataFrame:
    return _flow(spark, root).clean


def missing_data_kpi(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.missing_data_kpi(_flow(spark, root).clean)


def score_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _flow(spark, root).scored.select(*SCORED_COLUMNS)


def sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_share(_flow(spark, root).scored)


def topic_tokens(spark: SparkSession, root: str) -> DataFrame:
    return topics.with_topic_text(_flow(spark, root).tokens)


def topicless_reviews(spark: SparkSession, root: str) -> DataFrame:
    flow = _flow(spark, root)
    empty = flow.tokens.filter(F.size("tokens") == 0).select(EXPORT_ID)
    return flow.nonempty.join(empty, EXPORT_ID, "inner").select(EXPORT_ID, "bank", "review")


def review_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    return _flow(spark, root).ngram_counts


def topic_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return _flow(spark, root).vocabulary.select("term", "term_index", "df")


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return _flow(spark, root).tfidf


def preprocess_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each stage, raw to loadable, from one pass of flags."""
    flow = _flow(spark, root)
    tables = flow.tables
    complete = flow.clean.select(EXPORT_ID, "bank", (F.col("review") != "").alias("_scored"))
    tokenized = flow.tokenized.select(EXPORT_ID, F.lit(True).alias("_tokenized"))
    resolvable = bank_ops.resolve_bank_ids(
        tables.bank_apps.select(F.col("bank_code").alias("bank")).distinct(),
        tables.bank_apps, flow.banks).filter(F.col("bank_id").isNotNull()) \
        .select("bank", F.lit(True).alias("_known"))
    flags = complete.join(tokenized, EXPORT_ID, "left").join(resolvable, "bank", "left")
    counts = flags.agg(
        F.count(F.lit(1)).alias("complete"),
        F.count_if(F.col("_scored")).alias("scored"),
        F.count_if(F.col("_scored") & F.col("_tokenized").isNotNull()).alias("tokenized"),
        F.count_if(F.col("_scored") & F.col("_tokenized").isNotNull()
                   & F.col("_known").isNotNull()).alias("loadable"))
    raw = flow.raw.agg(F.count(F.lit(1)).alias("n")).scalar()
    dedup = flow.deduplicated.agg(F.count(F.lit(1)).alias("n")).scalar()
    stages = counts.select(raw.alias("raw"), dedup.alias("deduplicated"), "complete", "scored",
                           "tokenized", "loadable")
    names = ["raw", "deduplicated", "complete", "scored", "tokenized", "loadable"]
    pairs = ", ".join(f"'{n}', {i + 1}, CAST({n} AS BIGINT)" for i, n in enumerate(names))
    return stages.selectExpr(f"stack({len(names)}, {pairs}) AS (stage, stage_order, n_rows)") \
        .withColumn("stage_order", F.col("stage_order").cast("int"))


def csv_stage_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write review_exports as a CSV folder and read it back with its schema.

    The folder is new for each run; writing replaces any output already in
    it, so a retried run leaves one copy.
    """
    path = fresh_dir(spark, "csv-stage")
    write_stage_csv(Tables(spark, root).review_exports, path, replace=True)
    return read_stage_csv(spark, path, REVIEW_EXPORT)


def unresolved_bank_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bank_ops.unresolved_codes(t.review_exports, t.bank_apps)


def upsert_bank_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write the registry banks missing from the bank table into it.

    The bank table is a copy of warehouse_banks in a new warehouse folder;
    the upsert appends only the missing banks, so running it again adds
    nothing.  Returns the bank table after the upsert.
    """
    t = Tables(spark, root)
    warehouse = Warehouse(spark, fresh_dir(spark, "banks")).create()
    warehouse.append_banks(t.warehouse_banks)
    upsert_bank_table(warehouse, t.bank_apps)
    return warehouse.banks()


def upsert_bank_table(warehouse: Warehouse, apps: DataFrame) -> int:
    """Append the registry banks missing from ``warehouse``; returns how many."""
    spark = warehouse.spark
    staged = fresh_dir(spark, "new-banks")
    bank_ops.upsert_banks(warehouse.banks(), apps).write.parquet(staged)
    new = spark.read.parquet(staged)
    warehouse.append_banks(new)
    return new.count()


def resolve_review_bank_ids(spark: SparkSession, root: str) -> DataFrame:
    flow = _flow(spark, root)
    rows = flow.raw.select("export_seq", "bank")
    return bank_ops.resolve_bank_ids(rows, flow.tables.bank_apps, flow.banks) \
        .select("export_seq", "bank", "bank_name", F.col("bank_id").cast("int"))


# Reference SQL (DuckDB dialect) over views named like the tables.  DuckDB
# regular expressions are RE2, which has the same Unicode classes.
_W = r"\pL\pN_"
_S = r"\t-\r\x1c-\x1f\x{85}\pZ"
RATING_SQL = (rf"CASE WHEN regexp_matches(regexp_replace(rating, '^[{_S}]+|[{_S}]+$', '', 'g'), "
               r"'^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(regexp_replace(rating, "
               rf"'^[{_S}]+|[{_S}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END")
DATE_SQL = (r"CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:"
             r"[0-9]{2}(\.[0-9]{1,6})?)?$') THEN TRY_CAST(replace(date, 'T', ' ') AS TIMESTAMP) END")


def clean_sql(column: str) -> str:
    """SQL expression cleaning ``column`` as clean_text does."""
    return (rf"trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce({column}, '')), "
            rf"'@[{_W}]+|#[{_W}]+|http[^{_S}]+|www[^{_S}]+', '', 'g'), '[^{_W}{_S}]', '', 'g'), "
            rf"'[{_S}]+', ' ', 'g'), ' ')")


_CLEAN_SQL = clean_sql("review")

COERCE_REVIEW_TYPES_SQL = f"SELECT export_seq, {RATING_SQL} AS rating, {DATE_SQL} AS date FROM review_exports"

CLEAN_REVIEW_TEXT_SQL = f"SELECT export_seq, {_CLEAN_SQL} AS review_clean FROM review_exports"

DEDUP_REVIEW_EXPORTS_SQL = f"""
SELECT export_seq, review, rating, date, bank, source FROM (
  SELECT *, row_number() OVER (PARTITION BY review, bank, {RATING_SQL} ORDER BY export_seq) AS rn
  FROM review_exports) WHERE rn = 1
"""

DUPLICATE_REVIEW_GROUPS_SQL = f"""
SELECT review, bank, rating, n_rows, kept_export_seq, n_rows - 1 AS dropped FROM (
  SELECT review, bank, {RATING_SQL} AS rating, count(*) AS n_rows, min(export_seq) AS kept_export_seq
  FROM review_exports GROUP BY ALL) WHERE n_rows >= 2
"""

PREPROCESS_REVIEW_EXPORTS_SQL = f"""
SELECT export_seq, bank, source, {DATE_SQL} AS date, {RATING_SQL} AS rating, {_CLEAN_SQL} AS review
FROM ({DEDUP_REVIEW_EXPORTS_SQL})
WHERE review IS NOT NULL AND {RATING_SQL} IS NOT NULL AND {DATE_SQL} IS NOT NULL
"""

MISSING_DATA_KPI_SQL = f"""
SELECT n_rows, null_cells, CASE WHEN n_rows > 0 THEN null_cells * 100.0 / (n_rows * 5) END AS missing_pct,
       coalesce(n_rows > 0 AND null_cells * 100.0 / (n_rows * 5) < 5, false) AS kpi_met
FROM (SELECT count(*) AS n_rows,
             CAST(count(*) FILTER (WHERE review IS NULL) + count(*) FILTER (WHERE rating IS NULL)
                  + count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE bank IS NULL)
                  + count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS null_cells
      FROM ({PREPROCESS_REVIEW_EXPORTS_SQL}))
"""

UNRESOLVED_BANK_CODES_SQL = r"""
WITH codes AS (SELECT DISTINCT bank_code FROM bank_apps),
norm AS (SELECT lower(regexp_replace(bank_code, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g')) AS k,
                count(*) AS n, min(bank_code) AS code FROM codes GROUP BY 1),
unknown AS (SELECT bank, count(*) AS n_rows FROM review_exports
            WHERE bank IS NULL OR bank NOT IN (SELECT bank_code FROM codes) GROUP BY bank)
SELECT u.bank, u.n_rows, CASE WHEN norm.n = 1 THEN norm.code END AS suggested_code
FROM unknown u LEFT JOIN norm
  ON norm.k = lower(regexp_replace(u.bank, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'))
"""

UPSERT_BANK_DIMENSION_SQL = """
SELECT bank_id, bank_name, app_name FROM warehouse_banks
UNION ALL
SELECT CAST((SELECT coalesce(max(bank_id), 0) FROM warehouse_banks)
            + row_number() OVER (ORDER BY listed_position, bank_name, bank_code) AS INTEGER),
       bank_name, bank_code
FROM (SELECT DISTINCT bank_code, bank_name, listed_position FROM bank_apps) m
WHERE bank_name NOT IN (SELECT bank_name FROM warehouse_banks)
"""

RESOLVE_REVIEW_BANK_IDS_SQL = f"""
SELECT e.export_seq, e.bank, m.bank_name, b.bank_id
FROM review_exports e
LEFT JOIN (SELECT DISTINCT bank_code, bank_name FROM bank_apps) m ON e.bank = m.bank_code
LEFT JOIN ({UPSERT_BANK_DIMENSION_SQL}) b ON m.bank_name = b.bank_name
"""

# Topic features.  Words are maximal runs of word characters in the lower-cased
# cleaned review; tokens drop stop words and words of two characters or fewer,
# then take their lemma; terms are tokens of two or more characters plus
# adjacent pairs of them.
TOKENS_SQL_TEMPLATE = """
WITH texts AS (SELECT {id} AS id, regexp_extract_all(lower({text}), '[{word}]+') AS words FROM ({rows})),
words AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts),
kept AS (SELECT w.id, w.pos, coalesce(l.lemma, w.word) AS token FROM words w
         LEFT JOIN lemma_forms l ON l.form = w.word
         WHERE length(w.word) > 2 AND w.word NOT IN (SELECT token FROM stop_words))
SELECT t.id AS {id}, coalesce(list(k.token ORDER BY k.pos) FILTER (WHERE k.token IS NOT NULL), []) AS tokens
FROM texts t LEFT JOIN kept k ON t.id = k.id GROUP BY t.id
"""

_TOKENS_SQL = TOKENS_SQL_TEMPLATE.format(
    id="export_seq", text="review", word=_W,
    rows=f"SELECT * FROM ({PREPROCESS_REVIEW_EXPORTS_SQL}) WHERE review <> ''")

EXPORT_TOKENS_SQL = _TOKENS_SQL

TOPIC_TOKENS_SQL = f"SELECT export_seq, tokens, array_to_string(tokens, ' ') AS topic_text FROM ({_TOKENS_SQL})"

TOPICLESS_REVIEWS_SQL = f"""
SELECT c.export_seq, c.bank, c.review FROM ({PREPROCESS_REVIEW_EXPORTS_SQL}) c
JOIN ({_TOKENS_SQL}) t ON c.export_seq = t.export_seq WHERE len(t.tokens) = 0
"""

TERMS_SQL_TEMPLATE = """
WITH t AS (SELECT {id}, list_filter(tokens, lambda x: length(x) >= 2) AS toks FROM ({tokens}) WHERE len(tokens) > 0)
SELECT {id}, unnest(list_concat(toks, list_transform(range(1, len(toks)),
                                                       lambda i: toks[i] || ' ' || toks[i + 1]))) AS term
FROM t
"""

_TERMS_SQL = TERMS_SQL_TEMPLATE.format(id="export_seq", tokens=_TOKENS_SQL)

REVIEW_NGRAM_COUNTS_SQL = f"SELECT export_seq, term, count(*) AS tf FROM ({_TERMS_SQL}) GROUP BY ALL"

_VOCABULARY_SQL = f"""
WITH counts AS ({REVIEW_NGRAM_COUNTS_SQL}),
total AS (SELECT count(DISTINCT export_seq) AS n FROM counts),
df AS (SELECT term, count(*) AS df FROM counts GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df, n
FROM df, total WHERE df >= 5 AND df <= 0.85 * n
"""

TOPIC_VOCABULARY_SQL = f"SELECT term, term_index, df FROM ({_VOCABULARY_SQL})"

REVIEW_TFIDF_SQL = f"""
WITH raw AS (SELECT c.export_seq, c.term, c.tf * (ln((1 + v.n) / (1 + v.df)) + 1) AS raw
             FROM ({REVIEW_NGRAM_COUNTS_SQL}) c JOIN ({_VOCABULARY_SQL}) v ON c.term = v.term)
SELECT export_seq, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY export_seq)) AS weight FROM raw
"""

PREPROCESS_STAGE_COUNTS_SQL = f"""
WITH clean AS ({PREPROCESS_REVIEW_EXPORTS_SQL}), toks AS ({_TOKENS_SQL}),
counts AS (
  SELECT 'raw' AS stage, 1 AS stage_order, (SELECT count(*) FROM review_exports) AS n_rows
  UNION ALL SELECT 'deduplicated', 2, (SELECT count(*) FROM ({DEDUP_REVIEW_EXPORTS_SQL}))
  UNION ALL SELECT 'complete', 3, (SELECT count(*) FROM clean)
  UNION ALL SELECT 'scored', 4, (SELECT count(*) FROM clean WHERE review <> '')
  UNION ALL SELECT 'tokenized', 5, (SELECT count(*) FROM toks WHERE len(tokens) > 0)
  UNION ALL SELECT 'loadable', 6, (SELECT count(*) FROM toks t JOIN clean c ON t.export_seq = c.export_seq
                                    WHERE len(t.tokens) > 0 AND c.bank IN (SELECT bank_code FROM bank_apps)))
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, CAST(n_rows AS BIGINT) AS n_rows FROM counts
"""

# The round trip loses nothing: the result equals the table.
CSV_STAGE_ROUND_TRIP_SQL = "SELECT export_seq, review, rating, date, bank, source FROM review_exports"

# Sentiment of the non-empty clean reviews (see plaudit.operators.sentiment_sql).
_SCORES_SQL = SENTIMENT_SQL_TEMPLATE.format(
    id="export_seq", text="review", rows=f"SELECT * FROM ({PREPROCESS_REVIEW_EXPORTS_SQL}) WHERE review <> ''")

SCORE_REVIEW_SENTIMENT_SQL = f"""
SELECT c.export_seq, c.bank, c.source, c.date, c.rating, c.review, s.sentiment_label, s.compound_score,
       s.positive_score, s.negative_score, s.neutral_score,
       CASE s.sentiment_label WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN -1 ELSE 0 END AS sentiment_numeric
FROM ({PREPROCESS_REVIEW_EXPORTS_SQL}) c JOIN ({_SCORES_SQL}) s ON c.export_seq = s.id
"""

SENTIMENT_SHARE_SQL = f"""
SELECT sentiment_label, n_rows, pct, format('{{:.1f}}', pct) || '%' AS pct_text FROM (
  SELECT sentiment_label, n_rows,
         floor((2000 * n_rows + sum(n_rows) OVER ()) / (2 * sum(n_rows) OVER ())) / 10 AS pct
  FROM (SELECT sentiment_label, count(*) AS n_rows FROM ({_SCORES_SQL}) GROUP BY sentiment_label))
"""

# Cleaned text of every payload row of a registered app (streamed scoring).
PAYLOAD_TEXT_SQL = f"""
SELECT p.review_uid, p.fetched_at, a.bank_code AS bank, {clean_sql("p.content")} AS review
FROM store_payloads p JOIN bank_apps a ON p.app_id = a.app_id
"""
