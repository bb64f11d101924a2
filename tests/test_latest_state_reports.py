"""Reports on each post's latest state against plain Python over the same inputs."""

import datetime

from forumflow.plans.analytics import (author_activity, daily_post_counts, merge_latest_records, tag_frequency,
                                       top_viewed_posts, unified_records)
from forumflow.plans.collect import collect_board, collect_board_year
from forumflow.sources.tables import load_tables


def test_daily_counts_and_top_viewed(spark, sf001):
    latest = [r.asDict() for r in merge_latest_records(load_tables(spark, sf001)).collect()]
    daily = {}
    for r in latest:
        if r["post_date"] is not None:
            daily[(r["source"], r["post_date"])] = daily.get((r["source"], r["post_date"]), 0) + 1
    got = {(r["source"], r["post_date"]): r["n_posts"] for r in daily_post_counts(load_tables(spark, sf001)).collect()}
    assert got == daily
    groups = {}
    for r in latest:
        if r["views"] is not None and r["post_date"] is not None:
            groups.setdefault((r["source"], r["post_date"].replace(day=1)), []).append(r)
    expected = set()
    for (source, month), rows in groups.items():
        rows.sort(key=lambda r: (-r["views"], r["item_id"]))
        expected |= {(source, month, i + 1, r["item_id"]) for i, r in enumerate(rows[:10])}
    got = {(r["source"], r["month"], r["rank"], r["item_id"]) for r in top_viewed_posts(load_tables(spark, sf001)).collect()}
    assert got == expected


def test_author_activity(spark, sf001):
    rows = [r.asDict() for r in unified_records(load_tables(spark, sf001), with_content=False)
            .filter("source != 'board' AND item_id IS NOT NULL").collect()]
    latest = {}
    for r in rows:
        key = (r["source"], r["item_id"])
        if key not in latest or (r["as_of"], r["crawl_id"]) > (latest[key]["as_of"], latest[key]["crawl_id"]):
            latest[key] = r
    expected = {}
    for (source, _), r in latest.items():
        if r["author"] is None:
            continue
        n, views, first, last = expected.get((source, r["author"]), (0, 0, None, None))
        dates = [d for d in (first, last, r["post_date"]) if d is not None]
        expected[(source, r["author"])] = (n + 1, views + (r["views"] or 0), min(dates, default=None),
                                           max(dates, default=None))
    got = {(r["source"], r["author"]): (r["n_posts"], r["views"], r["first_post"], r["last_post"])
           for r in author_activity(load_tables(spark, sf001)).collect()}
    assert got == expected


def test_tag_frequency(spark, sf001):
    t = load_tables(spark, sf001)
    as_of = {r["crawl_id"]: r["as_of"] for r in t.crawls.collect()}
    rows = [r.asDict() for r in collect_board(t).unionByName(collect_board_year(t)).collect()]
    latest = {}
    for r in rows:
        key = r["document_srl"]
        if key is None:
            continue
        if key not in latest or (as_of[r["crawl_id"]], r["crawl_id"]) > (as_of[latest[key]["crawl_id"]],
                                                                          latest[key]["crawl_id"]):
            latest[key] = r
    expected = {}
    for srl, r in latest.items():
        if r["post_date"] is None:
            continue
        month = datetime.date(r["post_date"].year, r["post_date"].month, 1)
        tags = [x for x in r["tags"] if x]
        for tag in set(tags):
            n_posts, n_uses = expected.get((month, tag), (0, 0))
            expected[(month, tag)] = (n_posts + 1, n_uses + tags.count(tag))
    got = {(r["month"], r["tag"]): (r["n_posts"], r["n_uses"]) for r in tag_frequency(load_tables(spark, sf001)).collect()}
    assert got == expected
