"""ingest_captures: returned plus quarantined rows equal the distinct capture ids."""

import os
import tempfile

from pyspark.sql import functions as F

from forumflow.sources.ingest import ingest_captures, read_ingested
from forumflow.sources.tables import load_tables


def test_ingest_row_law_on_odd_rows(spark, odd):
    t = load_tables(spark, odd)
    out = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    clean = ingest_captures(spark, t.captures_path, t.feeds, out)
    quarantined = read_ingested(spark, out, "quarantine")
    distinct = spark.read.parquet(t.captures_path).select("capture_id").distinct().count()
    assert clean.count() + quarantined.count() == distinct
    assert clean.select("capture_id").distinct().count() == clean.count()
    assert quarantined.filter("reason IS NULL").count() == 0
    assert any(name.startswith("source=") for name in os.listdir(os.path.join(out, "state=clean")))


def test_tables_without_rows_or_without_good_rows(spark, odd, tmp_path):
    t = load_tables(spark, odd)
    for name, rows in (("none", t.captures.limit(0)), ("bad", t.captures.limit(5).withColumn("attempt", F.lit(0)))):
        rows.write.parquet(str(tmp_path / name))
        assert ingest_captures(spark, str(tmp_path / name), t.feeds, str(tmp_path / f"{name}-out")).collect() == []
    assert read_ingested(spark, str(tmp_path / "bad-out"), "quarantine").count() > 0
