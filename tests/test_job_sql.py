"""Payload and export jobs against their reference SQL."""

import pytest

from plaudit.plans import export_jobs as ej
from plaudit.plans import payload_jobs as pj
from tests.compare import assert_same, duck

PAIRS = [
    (pj.ingest_store_payloads, pj.INGEST_STORE_PAYLOADS_SQL),
    (pj.raw_reviews_per_bank, pj.RAW_REVIEWS_PER_BANK_SQL),
    (pj.validate_store_payloads, pj.VALIDATE_STORE_PAYLOADS_SQL),
    (pj.refresh_latest_payloads, pj.REFRESH_LATEST_PAYLOADS_SQL),
    (ej.coerce_review_types, ej.COERCE_REVIEW_TYPES_SQL),
    (ej.clean_review_text, ej.CLEAN_REVIEW_TEXT_SQL),
    (ej.dedup_review_exports, ej.DEDUP_REVIEW_EXPORTS_SQL),
    (ej.duplicate_review_groups, ej.DUPLICATE_REVIEW_GROUPS_SQL),
    (ej.preprocess_review_exports, ej.PREPROCESS_REVIEW_EXPORTS_SQL),
    (ej.missing_data_kpi, ej.MISSING_DATA_KPI_SQL),
    (ej.unresolved_bank_codes, ej.UNRESOLVED_BANK_CODES_SQL),
    (ej.upsert_bank_dimension, ej.UPSERT_BANK_DIMENSION_SQL),
    (ej.resolve_review_bank_ids, ej.RESOLVE_REVIEW_BANK_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
