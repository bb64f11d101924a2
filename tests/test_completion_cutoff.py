"""questions_completion_cutoff against a loop over pages in arrival order."""

from forumflow.plans.collect import question_stages
from forumflow.plans.reports import questions_completion_cutoff
from forumflow.sources.tables import load_tables


def test_completion_order_cutoff_matches_loop(spark, sf001):
    t = load_tables(spark, sf001)
    stage = question_stages(t)
    hits = {(r["crawl_id"], r["page"]): r["hits"] for r in stage.stats.collect()}
    arrived = {}
    for r in stage.items.select("crawl_id", "page", "fetched_at").collect():
        key = (r["crawl_id"], r["page"])
        arrived[key] = min(arrived.get(key, r["fetched_at"]), r["fetched_at"])
    got = {r["crawl_id"]: r for r in questions_completion_cutoff(t).collect()}
    for crawl_id in {c for c, _ in hits}:
        pages = sorted((arrived[(c, p)], p) for c, p in hits if c == crawl_id)
        streak, stop, counted = 0, None, 0
        for _, page in pages:
            counted += 1
            streak = 0 if hits[(crawl_id, page)] else streak + 1
            if streak >= 5:
                stop = page
                break
        row = got[crawl_id]
        assert row["stop_page"] == stop
        assert row["pages_counted"] == (counted if stop is not None else len(pages))
        assert row["pages_counted"] + row["pages_dropped"] == len(pages)
