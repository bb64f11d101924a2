"""limit_pages: the page cap replaces the discovered total; captured marks ok listing pages."""

from forumflow.operators.listing import list_pages, page_plan_links
from forumflow.plans.reports import limit_pages
from forumflow.sources.tables import load_tables


def test_limit_pages(spark, sf001):
    t = load_tables(spark, sf001)
    n_pages = {r["crawl_id"]: r["n_pages"] for r in page_plan_links(t).collect()}
    caps = {r["crawl_id"]: r["max_pages"] for r in t.crawls.collect()}
    ok = {(r["crawl_id"], r["page"]) for r in list_pages(t, ("board",)).select("crawl_id", "page").collect()}
    expected = {(c, p): (c, p) in ok for c, n in n_pages.items() for p in range(1, (caps[c] or n) + 1)}
    got = {(r["crawl_id"], r["page"]): r["captured"] for r in limit_pages(load_tables(spark, sf001)).collect()}
    assert got == expected
