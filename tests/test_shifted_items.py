"""shifted_items against grouping the listed ids in plain Python."""

from forumflow.plans.reports import listing_ids, shifted_items
from forumflow.sources.tables import load_tables


def test_shifted_items_match_grouping(spark, sf001):
    t = load_tables(spark, sf001)
    seen = {}
    for r in listing_ids(t).collect():
        seen.setdefault((r["crawl_id"], r["feed"], r["item_id"]), set()).add((r["page"], r["pos"]))
    expected = {k: (len(v), min(p for p, _ in v), max(p for p, _ in v)) for k, v in seen.items() if len(v) >= 2}
    got = {(r["crawl_id"], r["feed"], r["item_id"]): (r["n_times"], r["first_page"], r["last_page"])
           for r in shifted_items(load_tables(spark, sf001)).collect()}
    assert got == expected and got
