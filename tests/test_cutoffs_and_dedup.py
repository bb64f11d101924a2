"""Page cutoffs against a sequential model of the crawler loop; first-wins dedup laws."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumflow.operators.cutoffs import empty_page_stop, zero_hit_stop
from forumflow.operators.dedup import first_wins


def sequential_stop(pages, k):
    """The crawler loop: walk ok pages in order, count zero-hit pages, stop at the k-th in a row."""
    streak = 0
    for page, hits, _ in pages:
        streak = 0 if hits else streak + 1
        if streak >= k:
            return page
    return None


def feeds_frame(spark):
    return spark.createDataFrame([("f", 4, None), ("b", 5, 3)], "feed string, stop_after int, empty_stop int")


def stats_frame(spark, feed, pages):
    rows = [(1, feed, p, n, h) for p, h, n in pages]
    return spark.createDataFrame(rows, "crawl_id long, feed string, page int, n_rows long, hits long")


def test_zero_hit_examples(spark):
    feeds = feeds_frame(spark)
    # hits 0,0,0,0,9: the feed stops at the 4th page, before the match.
    stop = zero_hit_stop(stats_frame(spark, "f", [(0, 0, 20), (1, 0, 20), (2, 0, 20), (3, 0, 20), (4, 9, 20)]), feeds)
    assert stop.collect()[0]["stop_page"] == 3
    # hits 0,0,(failed page 2 absent),0,2: failed pages neither extend nor reset the streak.
    stop = zero_hit_stop(stats_frame(spark, "f", [(0, 0, 20), (1, 0, 20), (3, 0, 20), (4, 2, 20)]), feeds)
    assert stop.collect()[0]["stop_page"] is None


def test_empty_page_stop(spark):
    feeds = feeds_frame(spark)
    pages = [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 5, 20)]
    out = empty_page_stop(stats_frame(spark, "b", pages), feeds).collect()[0]
    assert out["empty_stop_page"] == 3 and out["stop_page"] == 3


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 3)), min_size=1, max_size=25))
def test_zero_hit_matches_sequential_model(spark, spec):
    pages = [(p, hits, 20) for p, (present, hits) in enumerate(spec) if present or p == 0]
    expected = sequential_stop(pages, 4)
    got = zero_hit_stop(stats_frame(spark, "f", pages), feeds_frame(spark)).collect()[0]["stop_page"]
    assert got == expected


def test_first_wins_keeps_lowest_order_and_is_idempotent(spark):
    # Made-up records: id "a" listed twice (second feed and next page), two items without id.
    rows = [(1, "a", 2, 0, 5, "late"), (1, "a", 1, 1, 3, "first"), (1, "a", 1, 1, 4, "later"),
            (1, None, 1, 0, 0, "n1"), (1, None, 1, 0, 1, "n2"), (2, "a", 1, 0, 0, "other crawl")]
    df = spark.createDataFrame(rows, "crawl_id long, id string, feed_ord int, page int, pos int, title string")
    once = first_wins(df, ["crawl_id", "id"])
    got = {(r["crawl_id"], r["id"]): r["title"] for r in once.collect()}
    assert got == {(1, "a"): "first", (1, None): "n1", (2, "a"): "other crawl"}
    twice = first_wins(once, ["crawl_id", "id"])
    assert sorted(map(tuple, twice.select(*df.columns).collect()), key=repr) == \
        sorted(map(tuple, once.select(*df.columns).collect()), key=repr)


def test_first_wins_does_not_depend_on_partitioning(spark):
    rows = [(1, str(i % 7), i % 3, i // 5, i) for i in range(200)]
    df = spark.createDataFrame(rows, "crawl_id long, id string, feed_ord int, page int, pos int")
    a = first_wins(df.repartition(1), ["crawl_id", "id"]).collect()
    b = first_wins(df.repartition(13, F.col("pos")), ["crawl_id", "id"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
