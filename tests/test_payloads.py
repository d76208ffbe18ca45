"""Payload ingest, validation, latest state and resumable batch ingest.

All payload rows here are made up for the test.
"""

import datetime as dt

import pytest
from plaudit.plans import payload_jobs as pj
from plaudit.schemas import STORE_PAYLOAD
from plaudit.session import fresh_dir

T = dt.datetime


def _p(uid, app, content, score, at, fetched, batch):
    return (uid, app, content, score, at, 0, None, None, None, fetched, batch)


ROWS = [_p("u1", "app.a", "good", 5, T(2024, 1, 1), T(2024, 1, 2), "b1"),
        _p("u1", "app.a", "good", 5, T(2024, 1, 1), T(2024, 1, 2), "b1"),          # delivered twice
        _p("u2", "app.a", " \t　", 7, None, T(2024, 1, 3), "b2"),                  # blank, bad score, no date
        _p("u3", "app.z", None, None, T(2024, 2, 1), T(2024, 1, 30), "b2"),            # unregistered, early
        _p("u1", "app.a", "better", 4, T(2024, 1, 5), T(2024, 1, 6), "b3"),
        _p("u4", "app.b", "fine", 3, T(2024, 1, 7), T(2024, 1, 8), "b4")]


@pytest.fixture()
def data(spark):
    payloads = spark.createDataFrame(ROWS, STORE_PAYLOAD)
    apps = spark.createDataFrame([("app.a", "AAA", "Bank A", None, 1), ("app.b", "BBB", "Bank B", None, 2)],
                                 "app_id string, bank_code string, bank_name string, app_name string, "
                                 "listed_position int")
    return payloads, apps


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_of_a_run_are_not_dealt_by_run(spark, data):
    """A ledger too long to be broadcast must not send a whole run to one task."""
    payloads, apps = data
    out, setting = fresh_dir(spark, "one-run"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        pj.ingest_pending_batches(spark, payloads, apps, f"{out}/raw", f"{out}/ledger")
        rows = pj.read_raw_stage(spark, f"{out}/raw", f"{out}/ledger")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin [run_id" in plan
        assert rows.count() == 5
    finally:
        spark.conf.set(setting, before)
