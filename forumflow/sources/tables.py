"""Input tables read with fixed schemas, so that no job depends on schema inference."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.schemas import CAPTURES_SCHEMA, CRAWLS_SCHEMA, FEEDS_SCHEMA


@dataclass(frozen=True)
class Tables:
    """The three inputs every job reads: captured responses, crawl runs and feed settings.

    ``shared`` holds intermediates that several parts of one job read (for example the
    parsed board listing pages), so that they are computed once per job.
    """

    captures: DataFrame
    crawls: DataFrame
    feeds: DataFrame
    captures_path: str | None = None
    shared: dict = field(default_factory=dict, compare=False, repr=False)


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """Captured responses with the fixed schema, from parquet or JSON-lines files.

    The rows stay as the scan splits them. ``partitions`` spreads them anew, which can help where
    few large row groups meet many cores; it moves all bodies once.
    """
    df = spark.read.schema(CAPTURES_SCHEMA).format(fmt).load(path)
    return df.repartition(partitions) if partitions else df


def read_crawls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CRAWLS_SCHEMA).parquet(path)


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEEDS_SCHEMA).parquet(path)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read ``captures``, ``crawls`` and ``feeds`` parquet data from one folder."""
    return Tables(
        captures=read_captures(spark, os.path.join(data_dir, "captures.parquet")),
        crawls=read_crawls(spark, os.path.join(data_dir, "crawls.parquet")),
        feeds=read_feeds(spark, os.path.join(data_dir, "feeds.parquet")),
        captures_path=os.path.join(data_dir, "captures.parquet"),
    )


def read_captures_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Captures with their storage position: ``file_path`` and 0-based ``row_index`` in the file."""
    df = spark.read.schema(CAPTURES_SCHEMA).parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.row_index").alias("row_index"))
