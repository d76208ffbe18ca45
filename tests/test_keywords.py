"""Negative-review word and term rankings against brute-force counts."""

import datetime
import os
from collections import Counter

import pandas as pd
import pytest

from plaudit.operators.keywords import monthly_negative_terms
from plaudit.operators.resources import Resources
from plaudit.plans import warehouse_reports as wr
from tests import brute
from tests.test_export_flow import Expected


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    facts = pd.read_parquet(os.path.join(root, "review_facts.parquet"))
    banks = pd.read_parquet(os.path.join(root, "warehouse_banks.parquet"))
    neg = facts[(facts.sentiment_label == "NEGATIVE") & facts.review_text.notna()]
    return root, Expected(root), neg, dict(zip(banks.bank_id, banks.bank_name))


def test_top_negative_words(spark, case):
    root, exp, neg, _ = case
    counts = Counter(w for t in neg.review_text for w in set(brute.topic_tokens(t, exp.stop, exp.lemmas)))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = sorted(wr.approx_top_negative_terms(spark, root).collect(), key=lambda r: r["rank"])
    assert [(r["term"], r["est_reviews"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))


def test_bank_negative_keywords(spark, case):
    root, exp, neg, bank_names = case
    per_bank = {}
    for bank_id, text in zip(neg.bank_id, neg.review_text):
        if bank_id not in bank_names:
            continue
        terms = set(brute.terms(brute.topic_tokens(text, exp.stop, exp.lemmas)))
        per_bank.setdefault(bank_names[bank_id], Counter()).update(terms)
    want = {(b, rank): (t, n) for b, c in per_bank.items()
            for rank, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10], 1)}
    got = {(r["bank_name"], r["rank"]): (r["term"], r["n_reviews"])
           for r in wr.bank_negative_keywords(spark, root).collect()}
    assert got == want


def test_monthly_terms_know_the_months_beside_them(spark):
    """Made-up reviews of one bank: a complaint in January and February, another in April."""
    day = datetime.date
    rows = [(1, 1, "crash login", day(2024, 1, 5)), (2, 1, "crash", day(2024, 1, 9)), (3, 1, "crash", day(2024, 2, 1)),
            (4, 1, "crash", day(2024, 4, 1)), (5, 1, "the", day(2024, 4, 2)), (6, 1, "crash", None), (7, 9, "crash", day(2024, 1, 1))]
    reviews = spark.createDataFrame([(*row, "NEGATIVE") for row in rows],
                                    "review_id long, bank_id int, review_text string, review_date date, sentiment_label string")
    banks = spark.createDataFrame([(1, "Bank")], "bank_id int, bank_name string")
    resources = Resources(lexicon=None, modifiers=None, stop_words=spark.createDataFrame([("the",)], "token string"),
                          lemmas=spark.createDataFrame([(w, w) for w in ("crash", "login")], "form string, lemma string"))
    got = {(r["month"].month, r["term"]): (r["rank"], r["n_reviews"], r["n_negative"], r["n_previous"], r["n_next"])
           for r in monthly_negative_terms(reviews, banks, resources).collect()}
    assert got[1, "crash"] == (1, 2, 2, 0, 1)
    assert got[2, "crash"] == (1, 1, 1, 2, 0)
    assert got[4, "crash"] == (1, 1, 2, 0, 0)
