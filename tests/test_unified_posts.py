"""unified_posts keeps every input row: its count is the sum of the four record tables."""

from forumflow.plans.analytics import unified_posts
from forumflow.plans.collect import collect_articles, collect_board, collect_posts, collect_questions
from forumflow.sources.tables import load_tables


def test_row_count_is_sum_of_inputs(spark, sf0001):
    t = load_tables(spark, sf0001)
    parts = [collect_articles(t), collect_board(t), collect_questions(t), collect_posts(t)]
    unified = unified_posts(load_tables(spark, sf0001))
    by_source = {r["source"]: r["count"] for r in unified.groupBy("source").count().collect()}
    counts = [p.count() for p in parts]
    assert unified.count() == sum(counts)
    assert [by_source.get(s, 0) for s in ("articles", "board", "questions", "posts")] == counts
