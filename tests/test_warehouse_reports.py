import pytest

from plaudit.plans import warehouse_reports as wr
from tests.compare import assert_same, duck

PAIRS = [
    (wr.bank_rating_metrics, wr.BANK_RATING_METRICS_SQL),
    (wr.overall_rating_metrics, wr.OVERALL_RATING_METRICS_SQL),
    (wr.warehouse_has_reviews, wr.WAREHOUSE_HAS_REVIEWS_SQL),
    (wr.sentiment_by_bank, wr.SENTIMENT_BY_BANK_SQL),
    (wr.sentiment_pivot, wr.SENTIMENT_PIVOT_SQL),
    (wr.sentiment_percentages, wr.SENTIMENT_PERCENTAGES_SQL),
    (wr.negative_share_ranking, wr.NEGATIVE_SHARE_RANKING_SQL),
    (wr.negative_topic_counts, wr.NEGATIVE_TOPIC_COUNTS_SQL),
    (wr.top_negative_topics, wr.TOP_NEGATIVE_TOPICS_SQL),
    (wr.sentiment_stack, wr.SENTIMENT_STACK_SQL),
    (wr.volume_series, wr.VOLUME_SERIES_SQL),
    (wr.bank_rating_distribution, wr.BANK_RATING_DISTRIBUTION_SQL),
    (wr.monthly_bank_sentiment, wr.MONTHLY_BANK_SENTIMENT_SQL),
    (wr.negative_topics_by_bank, wr.NEGATIVE_TOPICS_BY_BANK_SQL),
    (wr.rating_sentiment_crosstab, wr.RATING_SENTIMENT_CROSSTAB_SQL),
    (wr.topic_sentiment_mix, wr.TOPIC_SENTIMENT_MIX_SQL),
    (wr.bank_topic_share, wr.BANK_TOPIC_SHARE_SQL),
    (wr.label_score_mismatches, wr.LABEL_SCORE_MISMATCHES_SQL),
    (wr.deduplicate_warehouse_reviews, wr.DEDUPLICATE_WAREHOUSE_REVIEWS_SQL),
    (wr.warehouse_constraint_violations, wr.WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_report_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
