"""feed_counts: kept rows summed over a crawl's feeds equal that crawl's output rows."""

from collections import Counter

from forumflow.plans.collect import all_stages
from forumflow.plans.reports import crawl_report, empty_page_cutoff, feed_counts, feed_counts_of, page_hits, zero_hit_cutoff
from forumflow.sources.tables import load_tables


def test_kept_sums_to_output_rows(spark, sf0001):
    t = load_tables(spark, sf0001)
    for name, stage in all_stages(t, with_bodies=False).items():
        kept = Counter()
        matched = Counter()
        for r in feed_counts_of(stage).collect():
            kept[r["crawl_id"]] += r["kept"]
            matched[r["crawl_id"]] += r["matched"]
        rows = Counter(r["crawl_id"] for r in stage.records.select("crawl_id").collect())
        assert {k: v for k, v in kept.items() if v} == dict(rows), name
        assert all(matched[k] >= v for k, v in rows.items()), name


def test_every_feed_with_an_ok_page_is_counted(spark, sf001, odd):
    for folder in (sf001, odd):
        keys = lambda df: {tuple(r) for r in df.select("crawl_id", "feed").collect()}
        counts = feed_counts(load_tables(spark, folder))
        assert keys(counts) == keys(page_hits(load_tables(spark, folder)))


def test_report_stops_where_the_cutoffs_do(spark, sf001):
    stops = {(r["crawl_id"], r["feed"]): r["stop_page"] for r in zero_hit_cutoff(load_tables(spark, sf001)).collect()}
    stops |= {(r["crawl_id"], r["feed"]): r["stop_page"] for r in empty_page_cutoff(load_tables(spark, sf001)).collect()}
    report = {(r["crawl_id"], r["feed"]): r["stop_page"] for r in crawl_report(load_tables(spark, sf001)).collect()}
    assert {k: v for k, v in report.items() if v is not None} == {k: v for k, v in stops.items() if v is not None}
