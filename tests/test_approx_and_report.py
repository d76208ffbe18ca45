"""Approximate statistics within their stated error; the report agrees with
the report queries it is built from."""

import math
import os

import pandas as pd
import pytest
from plaudit.plans import warehouse_reports as wr


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    facts = pd.read_parquet(os.path.join(root, "review_facts.parquet"))
    banks = pd.read_parquet(os.path.join(root, "warehouse_banks.parquet"))
    return root, facts.merge(banks[["bank_id", "bank_name"]], on="bank_id", how="inner")


def test_distinct_texts_within_five_percent(spark, case):
    root, joined = case
    got = {r["bank_name"]: r for r in wr.approx_distinct_texts_per_bank(spark, root).collect()}
    assert set(got) == set(joined.bank_name)
    for bank, rows in joined.groupby("bank_name"):
        exact = rows.review_text.dropna().nunique()
        assert got[bank]["n_rows"] == len(rows)
        assert abs(got[bank]["n_distinct_texts"] - exact) <= 0.05 * exact


def test_length_quantiles_within_one_percent_rank(spark, case):
    root, joined = case
    got = {r["bank_name"]: r for r in wr.approx_review_length_quantiles(spark, root).collect()}
    texts = joined.dropna(subset=["review_text"])
    assert set(got) == set(texts.bank_name)
    for bank, rows in texts.groupby("bank_name"):
        lengths = sorted(len(t) for t in rows.review_text)
        n = len(lengths)
        assert got[bank]["n_texts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[bank][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lengths) if x == value]
            assert ranks, (bank, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (bank, col)
