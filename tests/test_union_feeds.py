"""union_feeds: one row per article with the number of categories it was matched in."""

from forumflow.plans.collect import article_stages
from forumflow.plans.reports import union_feeds
from forumflow.sources.tables import load_tables


def test_union_feeds_counts_categories(spark, sf001):
    t = load_tables(spark, sf001)
    feeds = {}
    for r in article_stages(t, with_bodies=False).matched.select("crawl_id", "article_id", "feed").collect():
        feeds.setdefault((r["crawl_id"], r["article_id"]), set()).add(r["feed"])
    got = {(r["crawl_id"], r["article_id"]): r["n_feeds"] for r in union_feeds(load_tables(spark, sf001)).collect()}
    assert got == {k: len(v) for k, v in feeds.items()}
