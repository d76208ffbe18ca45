"""Reviews from landed files and CSV exports on their way to the warehouse, stage by stage.

All reviews here are made up for the test.
"""

import csv
import datetime as dt
import json
import os
import shutil

import pytest

from plaudit.plans import repair_jobs
from plaudit.schemas import STORE_PAYLOAD
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_repair_and_reconciliation_equal_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(repair_jobs.reconcile_raw_exports(spark, root), duck(root), repair_jobs.RECONCILE_RAW_EXPORTS_SQL)
    if which == "small_root":    # elsewhere ids repeat, so a row can't be named by its id
        assert_same(repair_jobs.repair_review_warehouse(spark, root), duck(root), repair_jobs.REPAIR_REVIEW_WAREHOUSE_SQL)


def test_every_export_status(spark):
    at, text = dt.datetime(2024, 1, 1, 10, 0, 0, 500), "Good"

    def fetched(uid, content, day, score=5, app="app.a"):
        return (uid, app, content, score, at, 0, None, None, None, dt.datetime(2024, 2, day), "b")
    payloads = spark.createDataFrame(
        [fetched("current", text, 1), fetched("current", text, 1), fetched("outdated", text, 1), fetched("outdated", "Bad", 2),
         fetched("altered", text, 1), fetched("missing", text, 1), fetched("again", text, 1), fetched("again", "Bad", 2),
         fetched("again", text, 3), fetched("nulls", None, 1, None), fetched("unregistered", text, 1, app="app.x")], STORE_PAYLOAD)
    exported = [("current", text, "5.0"), ("current", text, "5"), ("outdated", text, "5"), ("altered", "good", "5"),
                ("again", text, "five"), ("again", text, "5"), ("nulls", None, None), ("gone", text, "5"), (None, text, "5"),
                (None, "x", "1"), ("unregistered", text, "5")]
    exports = spark.createDataFrame([(i, uid, "app.a", review, rating, "2024-01-01 10:00:00", "AAA", "x")
                                     for i, (uid, review, rating) in enumerate(exported)],
                                    "export_seq long, review_uid string, app_id string, review string, rating string, date string, "
                                    "bank string, source string")
    apps = spark.createDataFrame([("app.a", "AAA")], "app_id string, bank_code string")
    got = {r["review_uid"]: (r["n_exported"], r["status"]) for r in repair_jobs.export_status(exports, payloads, apps).collect()}
    assert got == {"current": (2, "current"), "outdated": (1, "outdated"), "altered": (1, "altered"), "missing": (0, "missing"),
                   "again": (2, "current"), "nulls": (1, "current"), "gone": (1, "unknown"), None: (2, "unknown"),
                   "unregistered": (1, "unknown")}
