"""Cross-crawl analytics against plain Python over the same unified records."""

import math

from forumflow.plans.analytics import counter_deltas, new_posts_per_crawl, unified_records
from forumflow.sources.tables import load_tables


def test_counter_deltas_and_new_posts(spark, sf001):
    t = load_tables(spark, sf001)
    rows = [r.asDict() for r in unified_records(t, with_content=False)
            .select("source", "crawl_id", "item_id", "views", "comments", "as_of").collect()]
    by_item = {}
    for r in rows:
        if r["item_id"] is not None:
            by_item.setdefault((r["source"], r["item_id"]), []).append(r)
    expected = {}
    for key, seen in by_item.items():
        if len({r["crawl_id"] for r in seen}) < 2:
            continue
        first = min(seen, key=lambda r: (r["as_of"], r["crawl_id"]))
        last = max(seen, key=lambda r: (r["as_of"], r["crawl_id"]))
        delta = (lambda a, b: None if a is None or b is None else b - a)
        days = math.floor((last["as_of"] - first["as_of"]).total_seconds() / 86400)
        expected[key] = (first["crawl_id"], last["crawl_id"], delta(first["views"], last["views"]),
                         delta(first["comments"], last["comments"]), days)
    got = {(r["source"], r["item_id"]): (r["first_crawl_id"], r["last_crawl_id"], r["views_delta"],
                                         r["comments_delta"], r["days"])
           for r in counter_deltas(load_tables(spark, sf001)).collect()}
    assert got == expected

    firsts = {key: min((r["as_of"], r["crawl_id"]) for r in seen)[1] for key, seen in by_item.items()}
    new = {}
    for r in rows:
        if r["item_id"] is None:
            continue
        n_rows, n_new = new.get(r["crawl_id"], (0, 0))
        new[r["crawl_id"]] = (n_rows + 1, n_new + (firsts[(r["source"], r["item_id"])] == r["crawl_id"]))
    got_new = {r["crawl_id"]: (r["n_rows"], r["n_new"]) for r in new_posts_per_crawl(load_tables(spark, sf001)).collect()}
    assert got_new == new
