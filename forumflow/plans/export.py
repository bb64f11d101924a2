"""CSV export of the record tables in the column order and text form users open in a
spreadsheet: UTF-8 with a byte-order mark, header, no index column, quotes only where
needed (doubled inside), NULL as an empty field, values untrimmed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions.sql import lit
from forumflow.functions.text import normalize_date, wall_date
from forumflow.operators.filters import crawl_parameters
from forumflow.plans.collect import article_stages, board_stages, post_stages, question_stages
from forumflow.profiles import ARTICLES, BOARD, COUNTER_COLUMNS, EXPORT_COLUMNS, POSTS, QUESTIONS
from forumflow.session import materialize
from forumflow.sources.tables import Tables

BOM = "﻿"
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _text(source: str, name: str) -> Column:
    c = F.col(name)
    if name == "tags":
        return F.array_join(c, ", ") if source != ARTICLES else F.lit("")
    if name == "crawled_at":
        return F.date_format(c, ISO_MICROS)
    if name in COUNTER_COLUMNS[source]:
        as_text = c.cast("string")
        return F.when(c != 0, as_text) if source == ARTICLES else as_text
    return c.cast("string")


def header_of(columns: tuple[str, ...]) -> list[str]:
    """Column names as written: the first one starts with the byte-order mark."""
    return [BOM + columns[0], *columns[1:]]


def export_rows(source: str, records: DataFrame, *keep: str) -> DataFrame:
    """(source, crawl_id, feed_ord, page, pos, *keep, *export columns as strings, NULL as '')."""
    cols = EXPORT_COLUMNS[source]
    if source == ARTICLES and "tags" not in records.columns:
        records = records.withColumn("tags", F.array().cast("array<string>"))
    return records.select(F.lit(source).alias("source"), "crawl_id", "feed_ord", "page", "pos", *keep,
                          *[F.coalesce(_text(source, c), F.lit("")).alias(c) for c in cols])


def _all_records(t: Tables, include_board_year: bool = True) -> dict[str, list[DataFrame]]:
    boards = [board_stages(t, "range").records]
    if include_board_year:
        boards.append(board_stages(t, "year").records)
    return {
        ARTICLES: [article_stages(t).records],
        BOARD: boards,
        QUESTIONS: [question_stages(t).records],
        POSTS: [post_stages(t).records],
    }


def project_export(t: Tables) -> DataFrame:
    """Every record of the four collect jobs as its export row, in discovery order."""
    parts = []
    for source, frames in _all_records(t, include_board_year=False).items():
        for records in frames:
            rows = export_rows(source, records)
            parts.append(rows.select("source", "crawl_id", "feed_ord", "page", "pos",
                                     F.array(*EXPORT_COLUMNS[source]).alias("row")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.orderBy("source", "crawl_id", "feed_ord", "page", "pos").select("source", "crawl_id", "row")


def folder_names(t: Tables) -> DataFrame:
    """Export name per crawl: <source>_<start>_to_<end>_<stamp>, <source>_<year>_<stamp>
    or <source>_<feed>_<stamp>, stamp = started_at as YYYYMMDD_HHMM. Where several crawls would
    share a name, all but the first one get their crawl_id added."""
    feed_of = t.feeds.groupBy("source").agg(F.min("feed").alias("feed"))
    p = crawl_parameters(t.crawls).join(feed_of, "source", "left")
    stamp = F.date_format("started_at", "yyyyMMdd_HHmm")
    name = (F.when(F.col("mode") == "year", F.concat_ws("_", "source", F.col("target_year").cast("string"), stamp))
            .when(F.col("source").isin(QUESTIONS, POSTS), F.concat_ws("_", "source", "feed", stamp))
            .otherwise(F.concat(F.col("source"), F.lit("_"), F.col("start_date").cast("string"), F.lit("_to_"),
                                F.col("end_date").cast("string"), F.lit("_"), stamp)))
    first = F.min("crawl_id").over(Window.partitionBy("folder"))
    return p.select("crawl_id", "source", name.alias("folder")).select(
        "crawl_id", "source", F.when(F.col("crawl_id") == first, F.col("folder")).otherwise(F.concat_ws("_", "folder", "crawl_id")).alias("folder"))


def export_csv(t: Tables, out_dir: str) -> DataFrame:
    """Write one CSV folder ``folder=<name>`` per crawl under ``out_dir``; returns (crawl_id, source, folder, n_rows).

    Articles and board crawls without rows write nothing; question and post crawls
    without rows get a header-only file. Rows are written in discovery order. Rows are counted
    on the table that the files are written from, and tasks write all files.
    """
    spark = t.captures.sparkSession
    names = materialize(folder_names(t), "export_names")
    written = []
    for source, frames in _all_records(t).items():
        own = names.filter(F.col("source") == source)
        rows = reduce(lambda a, b: a.unionByName(b), [export_rows(source, r) for r in frames])
        # Computed once: the range partitioning below samples its input before writing.
        rows = materialize(rows.join(own.drop("source"), "crawl_id"), f"export_{source}")
        cols = list(EXPORT_COLUMNS[source])
        header = header_of(cols)
        # Range partitioning keeps each folder's rows in discovery order across part files
        # (part-00000, part-00001, ...) and splits a large crawl over several tasks.
        parts = max(1, spark.sparkContext.defaultParallelism)
        (rows.repartitionByRange(parts, "folder", "feed_ord", "page", "pos")
         .sortWithinPartitions("folder", "feed_ord", "page", "pos")
         .select("folder", *[F.col(c).alias(h) for c, h in zip(cols, header)])
         .write.partitionBy("folder").options(**CSV_OPTIONS).mode("append").csv(out_dir))
        counts = rows.groupBy("crawl_id").agg(F.count("*").alias("n_rows"))
        if source in (QUESTIONS, POSTS):
            empty = own.join(counts, "crawl_id", "left_anti").select("folder", *[F.lit(h).alias(c) for c, h in zip(cols, header)])
            empty.write.partitionBy("folder").options(**CSV_OPTIONS | {"header": False}).mode("append").csv(out_dir)
        written.append(own.join(counts, "crawl_id", "left" if source in (QUESTIONS, POSTS) else "inner"))
    return reduce(lambda a, b: a.unionByName(b), written).select(
        "crawl_id", "source", "folder", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def file_system(spark: SparkSession, path: str):
    """Hadoop file system of a path, the path and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported folder back as strings (empty fields as '')."""
    df = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
          .option("emptyValue", "").option("nullValue", None).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8").csv(folder))
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM))


# Where the merged table's columns stand in each profile's files.
MERGED = {ARTICLES: ("url", "author", "created_at", "views", "comments", "content_text"), BOARD: ("url", "NULL", "date", "views", "comments", "content_text"),
          QUESTIONS: ("id", "author", "created_at", "view_count", "answer_count", "description"),
          POSTS: ("id", "author", "created_at", "view_count", "comment_count", "description")}


def merge_exports(spark: SparkSession, out_dir: str, names: DataFrame) -> DataFrame:
    """Read the exports under ``out_dir`` into one table that holds each post once, from the latest export that has it.

    ``names`` (crawl_id, source, folder) tells which crawl an export is from. Posts are told apart by source and
    ``post_key``, their URL or, for questions and posts, their id; rows without one are left out. Values come from the files alone.
    """
    fs, _, jvm = file_system(spark, out_dir)
    rows = None
    for source, (key, author, date, views, comments, content) in MERGED.items():
        pattern = f"{out_dir}/folder={source}_*"
        if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)):
            continue
        schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS[source])
        files = spark.read.schema(f"{schema}, folder string").options(**CSV_OPTIONS | {"multiLine": True, "basePath": out_dir}).csv(pattern)
        day = normalize_date(date) if source in (ARTICLES, BOARD) else wall_date(date)
        values = [f"nullif({c}, '')" if c != "NULL" else "CAST(NULL AS STRING)" for c in (key, "title", author, content)]
        part = files.selectExpr("folder", f"{lit(source)} AS source", f"{values[0]} AS post_key", f"{values[1]} AS title", f"{values[2]} AS author",
                                f"{day} AS post_date", f"try_cast({views} AS BIGINT) AS views", f"try_cast({comments} AS BIGINT) AS comments", f"{values[3]} AS content")
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        rows = spark.createDataFrame([], "folder string, source string, post_key string, title string, author string, post_date date, "
                                         "views long, comments long, content string")
    stamped = rows.filter("post_key IS NOT NULL").join(names.select("crawl_id", "folder"), "folder") \
        .withColumn("stamp", F.regexp_extract("folder", r"_([0-9]{8}_[0-9]{4})(_[0-9]+)?$", 1))
    return stamped.groupBy("source", "post_key").agg(
        F.expr("max_by(struct(title, author, post_date, views, comments, content), struct(stamp, crawl_id))").alias("r"),
        F.count_distinct("crawl_id").alias("n_exports")).select("source", "post_key", "r.*", "n_exports")
