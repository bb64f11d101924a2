"""order_first_seen: ranks built from page offsets equal a plain sort of each crawl's rows."""

from forumflow.plans.reports import dedup_first, order_first_seen
from forumflow.sources.tables import load_tables


def test_seq_matches_sorted_rank(spark, sf0001):
    t = load_tables(spark, sf0001)
    feed_ord = {r["feed"]: r["feed_ord"] for r in t.feeds.collect()}
    kept = dedup_first(t).collect()
    expected = {}
    by_crawl = {}
    for r in kept:
        by_crawl.setdefault(r["crawl_id"], []).append(r)
    for crawl_id, rows in by_crawl.items():
        rows.sort(key=lambda r: (feed_ord[r["feed"]], r["page"], r["pos"]))
        for i, r in enumerate(rows):
            expected[(crawl_id, r["item_key"])] = i + 1
    got = {(r["crawl_id"], r["item_key"]): r["seq"] for r in order_first_seen(t).collect()}
    assert got == expected and got
