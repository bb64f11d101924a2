"""A whole request: every post between two dates, from all crawls, as a table and one CSV file per profile."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.sql import lit
from forumflow.functions.text import normalize_date
from forumflow.operators.content import detail_fallback
from forumflow.operators.listing import board_pages_of, board_rows, json_items, list_pages
from forumflow.operators.records import (BOARD_ROW_KEPT, article_fields, article_id, board_row_fields, post_fields,
                                         question_fields, with_post_description)
from forumflow.plans.collect import details_of
from forumflow.plans.export import CSV_OPTIONS, export_rows, file_system, header_of
from forumflow.profiles import ARTICLES, BOARD, EXPORT_COLUMNS, POSTS, QUESTIONS
from forumflow.session import materialize
from forumflow.sources.tables import Tables

REQUEST_COLUMNS = ["source", "item_id", "title", "author", "post_date", "url", "content"]
PLACE = ["crawl_id", "source", "feed_ord", "page", "pos", "fetched_at"]


def typed_bounds(spark: SparkSession, start: str, end: str) -> tuple[datetime.date, datetime.date]:
    """Both dates as typed (2026-01-05, 2026.01.05, 2026/01/05), the earlier one first; ValueError if one can't be read."""
    days = spark.sql(f"SELECT {normalize_date(lit(start))} AS s, {normalize_date(lit(end))} AS e").first()
    for text, day in zip((start, end), days):
        if day is None:
            raise ValueError(f"not a date: {text!r}")
    return min(days), max(days)


def _listed(t: Tables, source: str) -> DataFrame:
    """Typed records of every ok listing page of a profile, with ``item_id``."""
    if source == BOARD:
        rows = board_rows(board_pages_of(t)).filter(BOARD_ROW_KEPT).selectExpr(*PLACE, *board_row_fields())
        return rows.selectExpr("*", "document_srl AS item_id", f"{normalize_date('date')} AS post_date")
    items = json_items(list_pages(t, (source,)))
    if source == ARTICLES:
        return items.selectExpr(*PLACE, "item", f"{article_id()} AS item_id").selectExpr(*PLACE, "item_id", *article_fields(aid="item_id"))
    return items.selectExpr(*PLACE, *(question_fields() if source == QUESTIONS else [*post_fields(), "item"])).selectExpr("*", "id AS item_id")


def _latest(t: Tables, rows: DataFrame) -> DataFrame:
    """One row per item_id: the first listed one of the latest crawl."""
    rows = rows.join(t.crawls.select("crawl_id", "as_of"), "crawl_id")
    rest = ", ".join(c for c in rows.columns if c != "item_id")
    return rows.groupBy("item_id").agg(F.expr(
        f"max_by(struct({rest}), struct(as_of, crawl_id, -feed_ord AS f, -page AS p, -pos AS i))").alias("r")).select("item_id", "r.*")


def _with_bodies(t: Tables, source: str, rows: DataFrame) -> DataFrame:
    """Adds what the latest crawl with a non-empty body has: ``content_text``, for board posts also assent, dissent and tags."""
    ids = rows.select("item_id")
    if source == ARTICLES:
        found = detail_fallback(t, ids).selectExpr("crawl_id", "item_id", "struct(body AS content_text) AS d")
    else:
        found = details_of(t, ids).selectExpr("crawl_id", "item_id", "struct(d.content_text, d.assent, d.dissent, d.tags) AS d")
    latest = found.filter("length(d.content_text) > 0").join(t.crawls.select("crawl_id", "as_of"), "crawl_id") \
        .groupBy("item_id").agg(F.expr("max_by(d, struct(as_of, crawl_id))").alias("d"))
    return rows.join(latest, "item_id", "left").select(*rows.columns, "d.*")


def write_one_csv(rows: DataFrame, columns: tuple[str, ...], order: list, path: str) -> None:
    """Write ``columns`` of ``rows`` as a single CSV file; only this sort and write run in one task."""
    staged = f"{path}-{uuid.uuid4().hex}"
    header = header_of(columns)
    rows.repartition(1).sortWithinPartitions(*order).select(*[F.col(c).alias(h) for c, h in zip(columns, header)]) \
        .write.options(**CSV_OPTIONS).csv(staged)
    fs, folder, jvm = file_system(rows.sparkSession, staged)
    part = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(path)
    fs.delete(folder, True)


def collect_between(t: Tables, start: str, end: str, out_dir: str) -> DataFrame:
    """Every post of all profiles dated from ``start`` to ``end`` (either order), once, with its body.

    All crawls are read, whatever dates, pages or details they asked for. A post is shown as its latest crawl
    listed it, with the body of the latest crawl that has one. Writes ``<profile>.csv`` under ``out_dir``,
    newest posts first, and raises ValueError before any work if a date can't be read.
    """
    first, last = typed_bounds(t.captures.sparkSession, start, end)
    found = None
    for source in (ARTICLES, BOARD, QUESTIONS, POSTS):
        rows = _listed(t, source).filter(f"item_id IS NOT NULL AND post_date BETWEEN DATE'{first}' AND DATE'{last}'")
        rows = _latest(t, rows)
        if source == POSTS:
            rows = with_post_description(rows).drop("item")
        if source in (ARTICLES, BOARD):
            rows = _with_bodies(t, source, materialize(rows, f"{source}_between")).withColumn("crawled_at", F.col("fetched_at"))
        rows = materialize(rows, f"{source}_between")
        columns = EXPORT_COLUMNS[source]
        write_one_csv(export_rows(source, rows, "post_date", "item_id"), columns, [F.desc("post_date"), F.asc("item_id")],
                      os.path.join(out_dir, f"{source}.csv"))
        part = rows.selectExpr("source", "item_id", "title", "CAST(NULL AS STRING) AS author" if source == BOARD else "author", "post_date",
                               "url" if source in (ARTICLES, BOARD) else "CAST(NULL AS STRING) AS url",
                               "content_text AS content" if source in (ARTICLES, BOARD) else "description AS content")
        found = part if found is None else found.unionByName(part)
    return found.select(*REQUEST_COLUMNS)
