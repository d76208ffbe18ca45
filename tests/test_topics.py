"""Topic features and models against brute-force computations."""

import math
import os

import pandas as pd
import pytest

from plaudit.operators import topics
from tests import brute
from tests.test_export_flow import Expected


def _facts_expected(root):
    facts = pd.read_parquet(os.path.join(root, "review_facts.parquet"))
    exp = Expected(root)
    facts = facts[facts.review_text.notna() & facts.topic_cluster.notna()]
    tokens = {int(r.review_id): brute.topic_tokens(r.review_text, exp.stop, exp.lemmas)
              for r in facts.itertuples()}
    members = {k: int(c) for k, c in zip(facts.review_id, facts.topic_cluster) if tokens[int(k)]}
    weights, vocab_df, n = brute.tfidf({k: v for k, v in tokens.items() if v})
    cents = {}
    for k, c in members.items():
        for t, w in weights[k].items():
            cents.setdefault(c, {}).setdefault(t, 0.0)
            cents[c][t] += w
    sizes = pd.Series(list(members.values())).value_counts().to_dict()
    cents = {c: {t: w / sizes[c] for t, w in cents.get(c, {}).items()} for c in sizes}
    return exp, cents, vocab_df, n


@pytest.fixture(scope="module")
def facts_case(small_root):
    return small_root, _facts_expected(small_root)


def test_zero_centroid_is_a_candidate(spark):
    weights = spark.createDataFrame([(1, "fee", 1.0)], "id long, term string, weight double")
    reviews = spark.createDataFrame([(1,), (2,)], "id long")   # review 2 is a zero vector
    cents = spark.createDataFrame([(0, "fee", 0.5), (0, "otp", 0.5)], "topic_cluster long, term string, weight double")
    clusters = spark.createDataFrame([(0,), (1,)], "topic_cluster long")   # cluster 1 has a zero centroid
    got = {r["id"]: (r["topic_cluster"], r["distance"])
           for r in topics.nearest_centroid(weights, reviews, cents, "id", clusters).collect()}
    assert got[1][0] == 0 and got[1][1] == pytest.approx(math.sqrt(0.5))
    assert got[2] == (1, 0.0)


def test_vocabulary_limits_count_reviews_with_a_term(spark):
    # Made-up tokens: 20 reviews with terms, 5 whose tokens all have one character.
    reach = {"four": 4, "five": 5, "seventeen": 17, "eighteen": 18}
    rows = [(i, [term for term, n in reach.items() if i < n] or ["other"]) for i in range(20)]
    rows += [(i, ["a", "b"]) for i in range(20, 25)]
    tokens = spark.createDataFrame(rows, "id long, tokens array<string>")
    counts = topics.ngram_counts(tokens, "id").filter("term NOT LIKE '% %'")
    found = topics.vocabulary(counts, topics.review_total(tokens), "id").collect()
    assert [tuple(r) for r in sorted(found)] == [("five", 0, 5, 20), ("seventeen", 1, 17, 20)]
