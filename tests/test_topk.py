"""Salted top-k per group against a plain sort, including a group that holds most rows."""

import random

from pyspark.sql import functions as F

from forumflow.operators.topk import top_k


def test_top_k_matches_sort(spark):
    # Made-up view counts: group "hot" holds most rows, ties on views are broken by id.
    rng = random.Random(3)
    rows = [("hot" if i % 5 else f"g{i % 4}", f"id{i:04d}", rng.choice([None, *range(50)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "grp string, item_id string, views int").filter("views IS NOT NULL")
    got = top_k(df, ["grp"], [F.col("views").desc(), F.col("item_id").asc()], 10, F.col("item_id"), buckets=16)
    got = sorted((r["grp"], r["rank"], r["item_id"]) for r in got.collect())
    expected = []
    for grp in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == grp and r[2] is not None), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(grp, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)
