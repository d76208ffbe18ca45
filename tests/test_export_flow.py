"""Export-stage jobs against the brute-force rules, on the small tables."""

import os

import pandas as pd
import pytest

from plaudit.plans import export_jobs as ej
from tests import brute


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


class Expected:
    """The export flow computed row by row in Python."""

    def __init__(self, root):
        ex = _table(root, "review_exports")
        self.rows = [{k: _none(v) for k, v in r.items()} for r in ex.to_dict("records")]
        groups = {}
        for r in sorted(self.rows, key=lambda r: r["export_seq"]):
            key = (r["review"], r["bank"], brute.parse_rating(r["rating"]))
            groups.setdefault(key, r)
        self.dedup = {r["export_seq"]: r for r in groups.values()}
        self.clean = {}
        for seq, r in self.dedup.items():
            rating, date = brute.parse_rating(r["rating"]), brute.parse_date(r["date"])
            if r["review"] is None or rating is None or date is None:
                continue
            self.clean[seq] = dict(bank=r["bank"], source=r["source"], date=date, rating=rating,
                                   review=brute.clean(r["review"]))
        lex = _table(root, "sentiment_lexicon")
        mods = _table(root, "sentiment_modifiers")
        self.lexicon = {t: v for t, v in zip(lex.token, lex.valence)}
        self.boosters = {t: i for t, k, i in zip(mods.token, mods.kind, mods.increment) if k == "booster"}
        self.negators = {t for t, k in zip(mods.token, mods.kind) if k == "negator"}
        self.stop = set(_table(root, "stop_words").token)
        lem = _table(root, "lemma_forms")
        self.lemmas = dict(zip(lem.form, lem.lemma))
        self.tokens = {seq: brute.topic_tokens(r["review"], self.stop, self.lemmas)
                       for seq, r in self.clean.items() if r["review"] != ""}


@pytest.fixture(scope="module", params=os.environ.get("EXPORT_FLOW_SETS", "sf0.001,odd").split(","))
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, Expected(root)


def test_dedup_and_preprocess(spark, case):
    root, exp = case
    got = {r["export_seq"] for r in ej.dedup_review_exports(spark, root).collect()}
    assert got == set(exp.dedup)
    clean = {r["export_seq"]: r.asDict() for r in ej.preprocess_review_exports(spark, root).collect()}
    assert set(clean) == set(exp.clean)
    for seq, want in exp.clean.items():
        row = clean[seq]
        assert (row["bank"], row["source"], row["date"], row["rating"], row["review"]) == \
            (want["bank"], want["source"], want["date"], want["rating"], want["review"]), seq


def test_clean_text_and_types(spark, case):
    root, exp = case
    text = {r["export_seq"]: r["review_clean"] for r in ej.clean_review_text(spark, root).collect()}
    typed = {r["export_seq"]: (r["rating"], r["date"]) for r in ej.coerce_review_types(spark, root).collect()}
    for r in exp.rows:
        assert text[r["export_seq"]] == brute.clean(r["review"])
        assert typed[r["export_seq"]] == (brute.parse_rating(r["rating"]), brute.parse_date(r["date"]))


def test_sentiment_scores(spark, case):
    root, exp = case
    got = {r["export_seq"]: r for r in ej.score_review_sentiment(spark, root).collect()}
    want_ids = {s for s, r in exp.clean.items() if r["review"] != ""}
    assert set(got) == want_ids
    for seq in want_ids:
        c, p, n, z = brute.score(exp.clean[seq]["review"], exp.lexicon, exp.boosters, exp.negators)
        row = got[seq]
        assert (row["compound_score"], row["positive_score"], row["negative_score"], row["neutral_score"]) \
            == pytest.approx((c, p, n, z), abs=1e-9), seq
        assert row["sentiment_label"] == brute.label(c)
        assert row["sentiment_numeric"] == {"POSITIVE": 1, "NEGATIVE": -1, "NEUTRAL": 0}[brute.label(c)]


def test_topic_tokens_terms_and_tfidf(spark, case):
    root, exp = case
    tokens = {r["export_seq"]: list(r["tokens"]) for r in ej.topic_tokens(spark, root).collect()}
    assert tokens == exp.tokens
    nonempty = {k: v for k, v in exp.tokens.items() if v}
    counts = {(r["export_seq"], r["term"]): r["tf"] for r in ej.review_ngram_counts(spark, root).collect()}
    want_counts = {(k, t): c for k, v in nonempty.items() for t, c in brute.Counter(brute.terms(v)).items()}
    assert counts == want_counts
    weights, vocab_df, _ = brute.tfidf(nonempty)
    vocab = {r["term"]: (r["term_index"], r["df"]) for r in ej.topic_vocabulary(spark, root).collect()}
    assert {t: d for t, (_, d) in vocab.items()} == vocab_df
    assert sorted(vocab, key=lambda t: vocab[t][0]) == sorted(vocab_df)
    got = {(r["export_seq"], r["term"]): r["weight"] for r in ej.review_tfidf(spark, root).collect()}
    want = {(k, t): w for k, ws in weights.items() for t, w in ws.items()}
    assert set(got) == set(want)
    for key, w in want.items():
        assert got[key] == pytest.approx(w, abs=1e-9)


def test_stage_counts_never_increase(spark, case):
    root, exp = case
    rows = sorted(ej.preprocess_stage_counts(spark, root).collect(), key=lambda r: r["stage_order"])
    counts = [r["n_rows"] for r in rows]
    assert [r["stage"] for r in rows] == ["raw", "deduplicated", "complete", "scored", "tokenized", "loadable"]
    assert counts == sorted(counts, reverse=True)
    assert counts[:5] == [len(exp.rows), len(exp.dedup), len(exp.clean),
                          sum(1 for r in exp.clean.values() if r["review"] != ""),
                          sum(1 for v in exp.tokens.values() if v)]
