"""Settings that the jobs rely on."""

import pandas as pd
from pyspark.sql import functions as F

from forumflow.session import apply_required_conf


def test_python_workers_get_large_texts_in_small_batches(spark):
    @F.pandas_udf("long")
    def rows_in_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    apply_required_conf(spark)
    texts = spark.range(0, 2000, 1, 1).selectExpr("concat(id, repeat('x', 20000)) AS text")
    largest, rows = texts.select(rows_in_batch("text").alias("n")).agg(F.max("n"), F.count("*")).first()
    assert rows == 2000
    assert largest < 500
