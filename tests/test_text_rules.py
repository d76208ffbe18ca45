"""Edge cases of cleaning, parsing and sentiment, on rows built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from plaudit.functions.parsing import parse_rating, parse_timestamp
from plaudit.functions.text import clean_text, word_tokens
from plaudit.operators.resources import Resources
from plaudit.operators.sentiment import score_sentiment
from tests import brute

CLEANING = [
    ("  Great   APP!!! ", "great app"),
    ("Doesn't work", "doesnt work"),
    ("good,fast", "goodfast"),
    ("@help #fail see http://x.co/a now", "see now"),
    ("me@mail.com", "mecom"),
    ("awwww nice", "a nice"),
    ("በጣም ጥሩ።", "በጣም ጥሩ"),
    ("top_10 café", "top_10 café"),
    ("❤️👍", ""),
    ("tab\there\nnew line end", "tab here new line end"),
    (None, ""),
    ("", ""),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "id int, t string")
    got = {r["id"]: r["c"] for r in df.select("id", clean_text(F.col("t")).alias("c")).collect()}
    for i, (text, want) in enumerate(CLEANING):
        assert got[i] == want, text
        assert brute.clean(text) == want, text


RATINGS = [("4", 4), ("4.0", 4), ("04", 4), (" 5 ", 5), ("4.5", None), ("five", None), ("", None),
           ("  ", None), (None, None), ("0", 0), ("6", 6), ("-1", -1), ("\t3\n", 3)]
DATES = [("2024-01-05 10:11:12", datetime.datetime(2024, 1, 5, 10, 11, 12)),
         ("2024-01-05", datetime.datetime(2024, 1, 5)),
         ("2024-01-05T10:11:12.25", datetime.datetime(2024, 1, 5, 10, 11, 12, 250000)),
         ("2024-01-05T10:11:12.123456", datetime.datetime(2024, 1, 5, 10, 11, 12, 123456)),
         ("2024-02-30", None), ("2024-01-05 24:00:00", None), ("2024-1-5", None),
         ("2024-01-05 10:11", None), ("yesterday", None), ("", None), (None, None),
         ("2024-01-05T10:11:12.1234567", None)]


def test_parse_rating_and_date(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(RATINGS)], "id int, r string")
    got = {row["id"]: row["v"] for row in df.select("id", parse_rating(F.col("r")).alias("v")).collect()}
    assert [got[i] for i in range(len(RATINGS))] == [w for _, w in RATINGS]
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DATES)], "id int, d string")
    got = {row["id"]: row["v"] for row in df.select("id", parse_timestamp(F.col("d")).alias("v")).collect()}
    assert [got[i] for i in range(len(DATES))] == [w for _, w in DATES]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Easy to USE, the app! café_1 ጥሩ",), (None,)], "t string")
    got = [r[0] for r in df.select(word_tokens(F.col("t"))).collect()]
    assert got == [["easy", "to", "use", "the", "app", "café_1", "ጥሩ"], []]


@pytest.fixture(scope="module")
def toy_resources(spark):
    # A made-up four-word lexicon: 'good' = 2, 'bad' = -2; 'very' boosts, 'not' negates.
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double") \
        .select("token", F.col("valence").cast("decimal(3,2)").alias("valence"))
    modifiers = spark.createDataFrame([("very", "booster", 0.293), ("slightly", "booster", -0.293),
                                       ("not", "negator", None)],
                                      "token string, kind string, increment double") \
        .select("token", "kind", F.col("increment").cast("decimal(4,3)").alias("increment"))
    empty = spark.createDataFrame([], "token string")
    return Resources(lexicon, modifiers, empty, spark.createDataFrame([], "form string, lemma string"))


SENTIMENT = [
    ("good", 0.4588, "POSITIVE"),
    ("very good", 0.5095, "POSITIVE"),
    ("not good", -0.3570, "NEGATIVE"),
    ("not very good", -0.4013, "NEGATIVE"),
    ("good but bad", -0.4588, "NEGATIVE"),
    ("good bad", 0.0, "NEUTRAL"),
    ("", 0.0, "NEUTRAL"),
    ("a b c", 0.0, "NEUTRAL"),
    ("very bad", -0.5095, "NEGATIVE"),
    ("slightly good", 0.4033, "POSITIVE"),
    ("good good", 0.7184, "POSITIVE"),
]


def test_sentiment_worked_examples(spark, toy_resources):
    rows = [(i, t) for i, (t, _, _) in enumerate(SENTIMENT)]
    df = spark.createDataFrame(rows, "id long, review string")
    got = {r["id"]: r for r in score_sentiment(df, toy_resources, "id").collect()}
    lex, boost, neg = {"good": 2, "bad": -2}, {"very": "0.293", "slightly": "-0.293"}, {"not"}
    for i, (text, compound, lab) in enumerate(SENTIMENT):
        assert got[i]["compound_score"] == pytest.approx(compound, abs=1e-9), text
        assert got[i]["sentiment_label"] == lab, text
        want = brute.score(text, lex, boost, neg)
        assert (got[i]["compound_score"], got[i]["positive_score"], got[i]["negative_score"],
                got[i]["neutral_score"]) == pytest.approx(want), text


def test_sentiment_thresholds_are_inclusive(spark):
    from plaudit.functions.labels import sentiment_label
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (-0.0499,), (None,)], "c double")
    got = [r[0] for r in df.select(sentiment_label(F.col("c"))).collect()]
    assert got == ["POSITIVE", "NEGATIVE", "NEUTRAL", "NEUTRAL", None]


def test_dates_and_ratings_are_matched_to_their_very_end(spark):
    df = spark.createDataFrame([(".0", "2024-01-05\n"), ("-.00", "2024-01-05"), (".5", None)], "rating string, date string")
    rows = df.select(parse_rating("rating"), parse_timestamp("date").isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(0, False), (0, True), (None, False)]
