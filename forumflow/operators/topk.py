"""Top-k rows per group without a window over a whole group.

Rows are first ranked inside (group, salt) buckets, where the salt spreads one group's
rows over ``buckets`` tasks; only each bucket's best k rows survive to the final window
per group, which therefore sees at most ``buckets * k`` rows per group however large the
group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, salt_of: Column,
          buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    best = salted.withColumn("_local", F.row_number().over(local)).filter(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return best.withColumn(rank_name, F.row_number().over(final).cast("int")) \
        .filter(F.col(rank_name) <= k).drop("_salt", "_local")
