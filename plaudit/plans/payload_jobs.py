"""Jobs over landed store payloads: ingest, validation, latest state, resume."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plaudit.operators import payloads as payload_ops
from plaudit.operators.app_versions import sentiment_by_version
from plaudit.schemas import RAW_STAGE, STORE_PAYLOAD
from plaudit.session import fresh_dir
from plaudit.sources.latest_state import LatestStateTable
from plaudit.sources.tables import STORE_PAYLOADS, Tables, table_path
from plaudit.sources.versioned import VersionedTable


def ingest_store_payloads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payload_ops.ingest(t.store_payloads, t.bank_apps)


def raw_reviews_per_bank(spark: SparkSession, root: str) -> DataFrame:
    return payload_ops.reviews_per_bank(ingest_store_payloads(spark, root))


def validate_store_payloads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payload_ops.validate(t.store_payloads, t.bank_apps)


def latest_schema() -> StructType:
    """Schema of the latest-state table: payload columns plus the bank code."""
    fields = {f.name: f for f in STORE_PAYLOAD.fields}
    fields["bank"] = StructField("bank", StringType(), True)
    return StructType([fields[c] for c in payload_ops.LATEST_COLUMNS])


def refresh_latest(spark: SparkSession, state_path: str, payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Merge payload rows into the latest-state table at ``state_path``.

    Only the incoming rows are written (see ``LatestStateTable``); merging the
    same or older rows again leaves the table as read unchanged.
    """
    state = LatestStateTable(spark, state_path, latest_schema())
    state.merge(payload_ops.latest_payloads(payloads, apps))
    return state.read()


def refresh_latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refresh_latest(spark, fresh_dir(spark, "latest"), t.store_payloads, t.bank_apps)


def sentiment_by_app_version(spark: SparkSession, root: str) -> DataFrame:
    """Show which app update brought complaints."""
    t = Tables(spark, root)
    return sentiment_by_version(payload_ops.latest_payloads(t.store_payloads, t.bank_apps), t.resources())


LEDGER_SCHEMA = StructType([StructField("landing_batch", StringType(), True),
                            StructField("run_id", StringType(), True)])


def ingest_pending_batches(spark: SparkSession, payloads: DataFrame, apps: DataFrame,
                           raw_path: str, ledger_path: str, max_batches: int | None = None) -> int:
    """Ingest the landing batches not yet recorded as complete.

    One run writes the rows of all its pending batches into its own folder
    ``raw_path/run_id=<id>``; only after that write has committed does it
    append (landing_batch, run_id) to the ledger.  Readers see only runs
    named in the ledger, so each batch becomes visible all at once, exactly
    once: a run stopped before its ledger append leaves an unreferenced
    folder and its batches are redone by the next run, while a finished
    batch is never read again.  Batches are taken in name order;
    ``max_batches`` bounds one run.  Returns the number of batches the run
    completed.
    """
    ledger = VersionedTable(spark, ledger_path, LEDGER_SCHEMA).create()
    run_id = uuid.uuid4().hex
    pending = payloads.select("landing_batch").distinct() \
        .join(ledger.read().select("landing_batch"), "landing_batch", "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("landing_batch").limit(max_batches)
    pending_path = f"{ledger_path}/pending-{run_id}"
    pending.withColumn("run_id", F.lit(run_id)).write.parquet(pending_path)
    batches = spark.read.schema(LEDGER_SCHEMA).parquet(pending_path)
    rows = payload_ops.tag_bank(payloads.join(batches.select("landing_batch"), "landing_batch", "left_semi"),
                                apps)
    payload_ops.to_raw_stage(rows).write.parquet(f"{raw_path}/run_id={run_id}")
    ledger.append(batches)
    return batches.count()


def read_raw_stage(spark: SparkSession, raw_path: str, ledger_path: str) -> DataFrame:
    """The raw stage rows of every run the ledger records as complete.

    The few run ids are broadcast, however many batches the ledger lists: dealt by run,
    all rows of a run would go to one task.
    """
    runs = F.broadcast(VersionedTable(spark, ledger_path, LEDGER_SCHEMA).read().select("run_id").distinct())
    schema = StructType(RAW_STAGE.fields + [StructField("run_id", StringType(), True)])
    return spark.read.schema(schema).parquet(raw_path).join(runs, "run_id", "left_semi") \
        .select(*payload_ops.RAW_STAGE_COLUMNS)


def resume_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landing batch incrementally and return the raw table."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "resume-ingest")
    payloads = spark.read.schema(STORE_PAYLOAD).parquet(table_path(root, STORE_PAYLOADS))
    ingest_pending_batches(spark, payloads, t.bank_apps, f"{out}/raw", f"{out}/ledger")
    return read_raw_stage(spark, f"{out}/raw", f"{out}/ledger")


# Reference SQL (DuckDB dialect) over views named like the tables.
INGEST_STORE_PAYLOADS_SQL = """
SELECT p.review_uid, p.app_id, p.content AS review, p.score AS rating, p.at AS date,
       a.bank_code AS bank, 'Google Play' AS source, p.fetched_at
FROM store_payloads p JOIN bank_apps a ON p.app_id = a.app_id
"""

RAW_REVIEWS_PER_BANK_SQL = f"""
SELECT bank, n_reviews, CAST(row_number() OVER (ORDER BY n_reviews DESC, bank) AS INTEGER) AS position
FROM (SELECT bank, count(*) AS n_reviews FROM ({INGEST_STORE_PAYLOADS_SQL}) GROUP BY bank)
"""

VALIDATE_STORE_PAYLOADS_SQL = r"""
WITH p AS (SELECT p.*, a.app_id IS NOT NULL AS registered
           FROM store_payloads p LEFT JOIN (SELECT DISTINCT app_id FROM bank_apps) a ON p.app_id = a.app_id)
SELECT review_uid, app_id, fetched_at, landing_batch, reason FROM (
  SELECT *, 'unregistered_app' AS reason FROM p WHERE NOT registered
  UNION ALL SELECT *, 'null_content' FROM p WHERE content IS NULL
  UNION ALL SELECT *, 'blank_content' FROM p
    WHERE content IS NOT NULL AND regexp_matches(content, '^[\t-\r\x1c-\x1f\x{85}\pZ]*$')
  UNION ALL SELECT *, 'null_score' FROM p WHERE score IS NULL
  UNION ALL SELECT *, 'score_out_of_range' FROM p WHERE score IS NOT NULL AND (score < 1 OR score > 5)
  UNION ALL SELECT *, 'null_at' FROM p WHERE "at" IS NULL
  UNION ALL SELECT *, 'fetched_before_written' FROM p WHERE "at" IS NOT NULL AND fetched_at < "at")
"""

REFRESH_LATEST_PAYLOADS_SQL = """
SELECT review_uid, app_id, bank, content, score, "at", thumbs_up, app_version, reply_content, replied_at,
       fetched_at, landing_batch
FROM (SELECT p.*, a.bank_code AS bank,
             row_number() OVER (PARTITION BY p.review_uid ORDER BY p.fetched_at DESC) AS rn
      FROM store_payloads p JOIN bank_apps a ON p.app_id = a.app_id)
WHERE rn = 1
"""

# Once every batch is ingested, the raw table equals the plain ingest.
RESUME_PAYLOAD_INGEST_SQL = INGEST_STORE_PAYLOADS_SQL
