"""detail_backlog: exactly the selected detail pages without an ok response, with their URL."""

from forumflow.operators.listing import extract_build_id
from forumflow.plans.reports import detail_backlog, select_detail_pages
from forumflow.sources.tables import load_tables


def test_backlog_from_selected_pages(spark, sf001):
    t = load_tables(spark, sf001)
    builds = {r["crawl_id"]: r["build_id"] for r in extract_build_id(t).collect()}
    expected = {}
    for r in select_detail_pages(t).collect():
        if r["outcome"] == "ok":
            continue
        if r["source"] == "articles":
            build = builds.get(r["crawl_id"])
            url = f"https://forum-a.example/_next/data/{build}/articles/{r['item_id']}.json" if build else None
        else:
            url = f"https://board-b.example/xe/index.php?mid=jobqna&document_srl={r['item_id']}"
        expected[(r["crawl_id"], r["item_id"])] = (r["source"], url, r["outcome"] or "not_captured")
    got = {(r["crawl_id"], r["item_id"]): (r["source"], r["url"], r["reason"])
           for r in detail_backlog(load_tables(spark, sf001)).collect()}
    assert got == expected and got
