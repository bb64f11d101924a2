"""Page statistics and the early-stop points a crawler would have reached.

A crawler stops a feed after K consecutive listing pages without a match (and the board
also after 3 consecutive pages without rows). Only ok pages count: failed pages neither
extend nor reset a streak; empty pages extend it. The streak runs in page order and does
not wait for a first match.

The windows run over page-level rows (one per listing page, not per item), partitioned
by (crawl_id, feed); the streak length is ``row index - index of the last breaking
page``, so K can come from the feed table rather than a fixed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def page_stats(items: DataFrame) -> DataFrame:
    """Per listing page: raw rows (n_rows, 0 for an empty page) and matching rows (hits)."""
    return items.groupBy("crawl_id", "source", "feed", "feed_ord", "page").agg(
        F.expr("count(pos)").alias("n_rows"), F.expr("count_if(hit)").alias("hits"))


def streak_stop(pages: DataFrame, breaks: str, k: str, name: str) -> DataFrame:
    """First page per (crawl_id, feed) ending a run of ``k`` consecutive non-breaking pages."""
    w = "PARTITION BY crawl_id, feed ORDER BY page"
    marked = pages.selectExpr("crawl_id", "feed", "page", f"{k} AS k", f"row_number() OVER ({w}) AS idx",
                              f"{breaks} AS breaks")
    streaks = marked.selectExpr(
        "crawl_id", "feed", "page", "k",
        f"idx - coalesce(max(CASE WHEN breaks THEN idx END) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND "
        f"CURRENT ROW), 0) AS streak")
    return streaks.groupBy("crawl_id", "feed").agg(
        F.expr("min(CASE WHEN streak >= k THEN page END)").alias(name), F.expr("first(k, true)").alias("k"))


def zero_hit_stop(stats: DataFrame, feeds: DataFrame) -> DataFrame:
    """zero_hit_cutoff: (crawl_id, feed, stop_page, k) with K = feeds.stop_after."""
    with_k = stats.join(feeds.select("feed", "stop_after"), "feed")
    return streak_stop(with_k, "hits > 0", "stop_after", "stop_page") \
        .selectExpr("crawl_id", "feed", "stop_page", "CAST(k AS INT) AS k")


def empty_page_stop(stats: DataFrame, feeds: DataFrame) -> DataFrame:
    """empty_page_cutoff: (crawl_id, feed, empty_stop_page, stop_page); stop_page is the
    earlier of the empty-page stop and the zero-hit stop."""
    with_k = stats.join(feeds.select("feed", "stop_after", "empty_stop"), "feed")
    w = "PARTITION BY crawl_id, feed ORDER BY page"
    running = f"{w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    marked = with_k.selectExpr("crawl_id", "feed", "page", "stop_after", "empty_stop", "hits", "n_rows",
                               f"row_number() OVER ({w}) AS idx")
    streaks = marked.selectExpr(
        "crawl_id", "feed", "page", "stop_after", "empty_stop",
        f"idx - coalesce(max(CASE WHEN hits > 0 THEN idx END) OVER ({running}), 0) AS zero_streak",
        f"idx - coalesce(max(CASE WHEN n_rows > 0 THEN idx END) OVER ({running}), 0) AS empty_streak")
    stops = streaks.groupBy("crawl_id", "feed").agg(
        F.expr("min(CASE WHEN zero_streak >= stop_after THEN page END)").alias("zero_stop"),
        F.expr("min(CASE WHEN empty_streak >= empty_stop THEN page END)").alias("empty_stop_page"))
    return stops.selectExpr("crawl_id", "feed", "empty_stop_page", "least(empty_stop_page, zero_stop) AS stop_page")


def feed_stops(stats: DataFrame, feeds: DataFrame) -> DataFrame:
    """Stop page per (crawl_id, feed): the earlier of both cutoffs where a feed has both."""
    return empty_page_stop(stats, feeds).select("crawl_id", "feed", "stop_page")


def apply_cut(items: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop items on pages after their feed's stop page."""
    joined = items.join(stops, ["crawl_id", "feed"], "left")
    return joined.filter("stop_page IS NULL OR page <= stop_page").drop("stop_page")
