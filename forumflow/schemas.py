"""Schemas of the input tables and of the record tables the jobs write."""

from pyspark.sql import types as T

CAPTURES_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("feed_ord", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CRAWLS_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("target_year", T.IntegerType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("with_detail", T.BooleanType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("resumed_at", T.TimestampType()),
])

FEEDS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("feed_ord", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("page_base", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("list_url", T.StringType()),
    T.StructField("list_attempts", T.IntegerType()),
    T.StructField("detail_attempts", T.IntegerType()),
    T.StructField("stop_after", T.IntegerType()),
    T.StructField("empty_stop", T.IntegerType()),
])
