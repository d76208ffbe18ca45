"""Physical plans: no Python in the batch jobs, pushdown, no extra shuffles."""

import pytest

from plaudit.operators.cleaning import latest_of_equal_reviews
from plaudit.operators.ordering import ordered_positions
from plaudit.plans import export_jobs as ej
from plaudit.plans import warehouse_reports as wr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [wr.bank_rating_metrics, wr.sentiment_pivot, wr.negative_topics_by_bank,
                                 ej.preprocess_review_exports, ej.score_review_sentiment, ej.topic_tokens,
                                 ej.review_tfidf, ej.preprocess_stage_counts])
def test_batch_jobs_stay_in_the_jvm(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_label_filter_reaches_the_scan(spark, small_root):
    df = wr.negative_topic_counts(spark, small_root)
    df.explain()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sentiment_label), EqualTo(sentiment_label,NEGATIVE)]" in plan
    assert "ReadSchema: struct<sentiment_label:string,topic_label:string>" in plan


@pytest.mark.parametrize("job", [ej.score_review_sentiment, ej.topic_tokens, ej.review_ngram_counts,
                                 ej.review_tfidf])
def test_per_review_text_work_reuses_one_partitioning(spark, small_root, job):
    """Scoring, tokens, term counts and TF-IDF norms group by export_seq on
    the clean stage's checkpoint, which is already partitioned by it: no
    shuffle on export_seq follows, with adaptive execution on."""
    df = job(spark, small_root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(export_seq" not in plan
    assert "ExistingRDD" in plan


@pytest.mark.parametrize("job,partial", [(ej.dedup_review_exports, "partial_min"),
                                         (ej.duplicate_review_groups, "partial_count"),
                                         (wr.sentiment_pivot, "partial_count")])
def test_keep_first_aggregates_combine_on_the_map_side(spark, small_root, job, partial):
    """A key holding a large share of the rows is reduced before the shuffle."""
    assert partial in _plan(job(spark, small_root))


def test_equal_reviews_are_shuffled_once(spark):
    """Made-up reviews: undated ones give way, then the latest date and the smallest id win."""
    rows = spark.sql("""SELECT * FROM VALUES
        ('u1', 'good', 'A', 5, timestamp_ntz'2024-01-01 00:00:00'), ('u4', 'good', 'A', 5, timestamp_ntz'2024-01-02 00:00:00.000001'),
        ('u3', 'good', 'A', 5, timestamp_ntz'2024-01-02 00:00:00.000001'), ('u0', 'good', 'A', 5, NULL),
        ('u9', NULL, NULL, NULL, NULL), ('u8', NULL, NULL, NULL, NULL) AS t(review_uid, review, bank, rating, date)""")
    latest = latest_of_equal_reviews(rows)
    assert _plan(latest).count("Exchange hashpartitioning") == 1
    assert sorted(r["review_uid"] for r in latest.collect()) == ["u3", "u8"]


def test_numbered_rows_are_not_shuffled_again(spark):
    numbered = ordered_positions(spark.range(100).selectExpr("id", "id % 7 AS other"), "id", 5)
    # Only the sizes of the partitions are gathered.
    assert _plan(numbered).count("Exchange hashpartitioning(_part") == 1
    assert all(r["id"] == r["position"] for r in numbered.collect())
