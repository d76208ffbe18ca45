"""Sentiment per app version on small made-up reviews."""

from decimal import Decimal

from plaudit.operators.app_versions import sentiment_by_version
from plaudit.operators.resources import Resources


def test_versions_compare_with_the_one_before(spark):
    # Reviews made up for this test.
    rows = [("1", "a", "5.9.3", 4, "good"), ("2", "a", "5.9.3", 5, "good app"), ("3", "a", "5.10.0", 1, "bad"),
            ("4", "a", "5.10", None, None), ("5", "a", "5.10.0", 2, "!!!"), ("6", "a", "beta", 5, "good"),
            ("7", "a", "5.1\n", 5, "good"), ("8", "a", None, 5, "good"), ("9", "b", "05.0.1", 3, "an app")]
    latest = spark.createDataFrame(rows, "review_uid string, app_id string, app_version string, score int, content string")
    resources = Resources(
        spark.createDataFrame([("good", Decimal("1.90")), ("bad", Decimal("-2.50"))], "token string, valence decimal(3,2)"),
        spark.createDataFrame([], "token string, kind string, increment decimal(4,3)"),
        spark.createDataFrame([], "token string"), spark.createDataFrame([], "form string, lemma string"))
    found = {tuple(r) for r in sentiment_by_version(latest, resources).collect()}
    assert found == {
        ("a", "5.9.3", 2, 2, 0, 0, Decimal("4.50"), None, None),
        ("a", "5.10", 1, 0, 0, 0, None, "5.9.3", None),
        ("a", "5.10.0", 2, 0, 1, 0, Decimal("1.50"), "5.10", None),
        ("b", "05.0.1", 1, 0, 0, 1, Decimal("3.00"), None, None),
    }
