"""First-wins dedup: keep the whole row with the smallest (feed_ord, page, pos) per key.

Implemented as a grouped ``min_by`` rather than a window, so partial aggregation runs
before the shuffle: a key that repeats across many rows (a post listed in every crawl
page, or all items without an id, which share the NULL key) is reduced map-side instead
of landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ["feed_ord", "page", "pos"]


def first_wins(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    order = order or ORDER
    rest = [c for c in df.columns if c not in keys]
    fields = ", ".join(f"`{c}`" for c in rest)
    picked = df.groupBy(*keys).agg(F.expr(f"min_by(struct({fields}), struct({', '.join(order)}))").alias("_first"))
    return picked.selectExpr(*keys, *[f"_first.`{c}` AS `{c}`" for c in rest])
