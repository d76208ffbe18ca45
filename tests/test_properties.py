"""Property tests on made-up rows: ordering, dedup laws, id numbering."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plaudit.operators import cleaning
from plaudit.operators.ordering import ordered_positions

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.sets(st.text(alphabet="abcé ጥ_z", min_size=1, max_size=6), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7))
def test_ordered_positions_match_sorted_rank(spark, terms, parts):
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r["term"]: r["position"] for r in ordered_positions(df, "term", parts).collect()}
    # Spark orders strings by UTF-8 bytes, which is code-point order.
    assert got == {t: i for i, t in enumerate(sorted(terms, key=lambda t: t.encode("utf-8")))}


ROW = st.tuples(st.sampled_from(["Good", "good", "Good ", None, "bad"]), st.sampled_from(["5", "5.0", "4", None, "x"]),
                st.sampled_from(["VLM", "vlm", None]))


@SLOW
@given(st.lists(ROW, min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
def test_dedup_is_idempotent_and_partition_free(spark, rows, parts):
    data = [(i, r, rating, "2024-01-01", bank, "Google Play") for i, (r, rating, bank) in enumerate(rows)]
    raw = spark.createDataFrame(data, "export_seq long, review string, rating string, date string, "
                                      "bank string, source string")
    once = cleaning.dedup_exports(raw)
    twice = cleaning.dedup_exports(once)
    shuffled = cleaning.dedup_exports(raw.repartition(parts))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
    keys = {}
    for seq, r, rating, _, bank, _ in data:
        keys.setdefault((r, bank, {"5": 5, "5.0": 5, "4": 4}.get(rating)), seq)
    assert sorted(x["export_seq"] for x in once.collect()) == sorted(keys.values())


WORDS = ["good", "bad", "not", "very", "slightly", "but", "ok", "app", "x", "never"]


@SLOW
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=10), min_size=1, max_size=12))
def test_sentiment_matches_the_rules(spark, texts):
    from pyspark.sql import functions as F

    from plaudit.operators.resources import Resources
    from plaudit.operators.sentiment import score_sentiment
    from tests import brute
    # A made-up lexicon: 'good' = 2, 'bad' = -2; boosters 'very', 'slightly'; negators 'not', 'never'.
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, v double") \
        .select("token", F.col("v").cast("decimal(3,2)").alias("valence"))
    modifiers = spark.createDataFrame(
        [("very", "booster", 0.293), ("slightly", "booster", -0.293), ("not", "negator", None),
         ("never", "negator", None)], "token string, kind string, i double") \
        .select("token", "kind", F.col("i").cast("decimal(4,3)").alias("increment"))
    res = Resources(lexicon, modifiers, spark.createDataFrame([], "token string"),
                    spark.createDataFrame([], "form string, lemma string"))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = {r["id"]: r for r in score_sentiment(spark.createDataFrame(rows, "id long, review string"),
                                               res, "id").collect()}
    for i, text in rows:
        want = brute.score(text, {"good": 2, "bad": -2}, {"very": "0.293", "slightly": "-0.293"},
                           {"not", "never"})
        r = got[i]
        assert -1 <= r["compound_score"] <= 1
        assert (r["compound_score"], r["positive_score"], r["negative_score"], r["neutral_score"]) == want


# Made-up review fragments: handles, tags, links, emoji, Ethiopic, accents,
# punctuation and several kinds of white space.
PIECES = ["@help", "#fail", "http://x.co/a", "www.bank.et", "me@mail.com", "awwww", "Good", "BAD", "café",
          "በጣም", "ጥሩ።", "👍", "❤️", "don't", "top_10", "!!!", ",", " ", "  ", "\t", "\n", " ", "　",
          " ", "\u0085", "ok", "x"]


@SLOW
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12), min_size=1, max_size=15))
def test_clean_text_matches_the_rules(spark, parts):
    from pyspark.sql import functions as F

    from plaudit.functions.text import clean_text
    from tests import brute
    texts = ["".join(p) for p in parts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r["id"]: r["c"] for r in df.select("id", clean_text(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == [brute.clean(t) for t in texts]
