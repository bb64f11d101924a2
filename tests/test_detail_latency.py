"""detail_latency agrees with the detail page selection: records counted and fetched."""

from forumflow.plans.reports import detail_latency, select_detail_pages
from forumflow.sources.tables import load_tables


def test_latency_counts_match_selected_pages(spark, sf001):
    t = load_tables(spark, sf001)
    latency = {r["crawl_id"]: r for r in detail_latency(t).collect()}
    selected = {}
    for r in select_detail_pages(t).collect():
        n, ok = selected.get(r["crawl_id"], (0, 0))
        selected[r["crawl_id"]] = (n + 1, ok + (r["outcome"] == "ok"))
    assert {k: (v["n_records"], v["n_fetched"]) for k, v in latency.items()} == selected
    for row in latency.values():
        if row["n_fetched"]:
            assert row["p50_delay"] <= row["p90_delay"] <= row["max_delay"]
