"""Source mixing: counts follow the Poisson distribution and meet the target weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumflow.llm.mixing import balanced_mix, mix_sources, repetition_rates, source_sizes


@pytest.mark.parametrize("rate", [0.3, 2.5, 40.0])
def test_counts_follow_the_poisson_distribution(spark, rate):
    n = 20_000
    documents = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("s").alias("source"))
    mixed = mix_sources(documents, spark.createDataFrame([("s", rate)], "source string, rate double"), seed=4)
    counts = Counter(r["count"] for r in mixed.groupBy("doc_id").count().collect())
    counts[0] = n - sum(counts.values())
    mean = sum(k * c for k, c in counts.items()) / n
    assert abs(mean - rate) < 5 * math.sqrt(rate / n)
    assert abs(sum((k - mean) ** 2 * c for k, c in counts.items()) / n - rate) < 0.06 * max(rate, 1)
    for k in range(int(rate) + 3):
        chance = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        assert abs(counts[k] / n - chance) < 5 * math.sqrt(chance / n) + 1e-4


def test_shares_meet_the_weights_and_order_is_new(spark):
    documents = spark.range(30_000).selectExpr("id AS doc_id", "repeat('x', int(id % 50)) AS text", "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN 'mid' END AS source", "'c' AS row_key")
    weights = spark.createDataFrame([("big", 1.0), ("mid", 2.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    sizes = source_sizes(documents)
    mixed = mix_sources(documents, repetition_rates(sizes, weights, epochs=2), seed=1)
    assert mixed.columns == ["doc_id", "text", "source", "row_key", "copy"]
    got = {r.source: r.size for r in source_sizes(mixed).collect()}
    total = sum(r["size"] for r in sizes.collect())
    assert {s: round(v / total, 1) for s, v in got.items()} == {"big": 0.5, "mid": 1.0, None: 0.5}
    rows = mixed.collect()
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    ids = [r.doc_id for r in rows]
    ascending = sum(a < b for a, b in zip(ids, ids[1:], strict=False)) / len(ids)
    assert 0.47 < ascending < 0.53
    assert rows == mix_sources(documents.repartition(3), repetition_rates(sizes, weights, epochs=2), seed=1).collect()


def test_odd_rows(spark):
    rows = [(1, None, "a", 9), (1, None, "a", 9), (None, "", None, 9), (3, "long " * 50_000, "b", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    rates = spark.createDataFrame([("a", 3.0), (None, 3.0), ("b", 3.0), ("c", 1.0), ("d", None)], "source string, rate double")
    mixed = Counter(r.source for r in mix_sources(documents, rates, seed=2).collect())
    assert set(mixed) <= {"a", "b", None} and mixed["a"] % 2 == 0 and sum(mixed.values()) > 0
    assert balanced_mix(documents.limit(0)).count() == 0
