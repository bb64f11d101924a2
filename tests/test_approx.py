"""Approximate aggregates against exact ones over the same listing items."""

from pyspark.sql import functions as F

from forumflow.plans.analytics import approx_distinct_authors, approx_view_quantiles, listing_authors_and_views
from forumflow.sources.tables import load_tables


def test_distinct_authors_within_bound(spark, sf001):
    t = load_tables(spark, sf001)
    exact = listing_authors_and_views(t).filter("source != 'board' AND post_date IS NOT NULL") \
        .groupBy("source", F.trunc("post_date", "month").alias("month")).agg(F.count_distinct("author").alias("n"))
    exact = {(r["source"], r["month"]): r["n"] for r in exact.collect()}
    approx = {(r["source"], r["month"]): r["authors"] for r in approx_distinct_authors(load_tables(spark, sf001)).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 40 else 0.05 * n), key


def test_view_quantiles_ranks_within_one_percent(spark, sf001):
    t = load_tables(spark, sf001)
    values = {}
    for r in listing_authors_and_views(t).filter("views IS NOT NULL").select("feed", "views").collect():
        values.setdefault(r["feed"], []).append(r["views"])
    for row in approx_view_quantiles(load_tables(spark, sf001)).collect():
        data = sorted(values[row["feed"]])
        n = len(data)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lo = sum(1 for x in data if x < v)
            hi = sum(1 for x in data if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row["feed"], name)
