"""Ingest raw captures into a clean capture table.

Repeated deliveries of one capture (identical rows sharing a capture_id) collapse to
one row by a grouped aggregation, which reduces copies map-side before the shuffle.
Rows failing validation are set apart with their reason; all are written
partitioned by source and kind, so that jobs reading one profile or one kind prune
whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumflow.functions.sql import case, lit
from forumflow.functions.text import has_text
from forumflow.profiles import KINDS
from forumflow.schemas import CAPTURES_SCHEMA
from forumflow.sources.tables import read_captures

CAPTURE_COLUMNS = [f.name for f in CAPTURES_SCHEMA.fields]


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per capture_id (copies are identical, so any of them stands for all)."""
    rest = [c for c in CAPTURE_COLUMNS if c != "capture_id"]
    one = captures.groupBy("capture_id").agg(F.any_value(F.struct(*rest)).alias("r"))
    return one.select("capture_id", *[F.col("r")[c].alias(c) for c in rest])


def bad_reason(known_ord: str = "known_ord") -> str:
    """SQL for the first validation failure of a capture row, NULL for a good row.

    ``known_ord`` is the feed's rank from the feed table (NULL when source and feed form
    no feed row).
    """
    kinds = ", ".join(lit(k) for k in KINDS)
    return case(
        (f"kind IS NULL OR kind NOT IN ({kinds})", "'bad_kind'"),
        (f"{known_ord} IS NULL", "'unknown_feed'"),
        (f"feed_ord IS NULL OR feed_ord != {known_ord}", "'feed_ord_mismatch'"),
        ("kind = 'list' AND (page IS NULL OR item_id IS NOT NULL)", "'bad_list_row'"),
        (f"kind IN ('detail_json', 'detail_html') AND NOT coalesce({has_text('item_id')}, false)",
         "'bad_detail_row'"),
        ("attempt < 1", "'bad_attempt'"),
        ("status = 200 AND body IS NULL", "'ok_without_body'"))


def validate(captures: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct captures with ``reason`` (NULL when valid)."""
    ranks = feeds.select("source", "feed", F.col("feed_ord").alias("known_ord")).dropDuplicates(["source", "feed"])
    rows = distinct_captures(captures).join(ranks, ["source", "feed"], "left")
    return rows.selectExpr(*CAPTURE_COLUMNS, f"{bad_reason()} AS reason")


def ingest_captures(spark: SparkSession, captures_path: str, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Write all distinct captures under ``out_dir``: good rows to ``state=clean``, bad ones with their reason
    to ``state=quarantine``, both partitioned by source and kind. Returns the clean rows with ``is_ok``.

    One scan and one dedup feed a single write that splits the rows.
    """
    checked = validate(read_captures(spark, captures_path), feeds).selectExpr(
        "*", "coalesce(status = 200, false) AS is_ok", "CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantine' END AS state")
    checked.write.mode("overwrite").partitionBy("state", "source", "kind").parquet(out_dir)
    return read_ingested(spark, out_dir, "clean").select(*CAPTURE_COLUMNS, "is_ok")


def read_ingested(spark: SparkSession, out_dir: str, state: str) -> DataFrame:
    """Rows that ``ingest_captures`` wrote as ``clean`` or ``quarantine``."""
    schema = T.StructType([*CAPTURES_SCHEMA.fields, T.StructField("is_ok", T.BooleanType()),
                           T.StructField("reason", T.StringType()), T.StructField("state", T.StringType())])
    return spark.read.schema(schema).parquet(out_dir).filter(F.col("state") == state).drop("state")
