"""Watching the sites: which fields their responses hold, and how many items have each one, crawl by crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumflow.functions.json_fields import json_fields
from forumflow.functions.sql import lit
from forumflow.functions.text import has_text
from forumflow.operators.content import locate_content
from forumflow.operators.listing import embedded_states
from forumflow.plans.steps import extract_board_detail, extract_board_rows, project_articles, project_posts, project_questions
from forumflow.profiles import ARTICLES, BOARD, POSTS, QUESTIONS
from forumflow.sources.attempts import effective_ok, is_json_kind
from forumflow.sources.tables import Tables

# Columns that place a row instead of describing its post, and markup that goes with its text.
NO_FIELDS = {"crawl_id", "feed", "page", "pos", "item_id", "kind", "content_html"}


def _filled(column: T.StructField) -> str:
    if isinstance(column.dataType, T.StringType):
        return has_text(column.name)
    return f"size({column.name}) > 0" if isinstance(column.dataType, T.ArrayType) else f"{column.name} IS NOT NULL"


def _filled_counts(rows: DataFrame, part: str) -> tuple[list[str], DataFrame]:
    """The fields of ``rows``, and per crawl and field the number of rows and of those that have it."""
    fields = [c for c in rows.schema.fields if c.name not in NO_FIELDS]
    counts = rows.groupBy("crawl_id").agg(F.count("*").alias("n_items"), *[F.expr(f"count_if({_filled(c)})").alias(c.name) for c in fields])
    pairs = ", ".join(f"{lit(c.name)}, `{c.name}`" for c in fields)
    return [c.name for c in fields], counts.selectExpr("crawl_id", "n_items", f"stack({len(fields)}, {pairs}) AS (field, n_filled)") \
        .withColumn("part", F.lit(part))


def field_drift(t: Tables) -> DataFrame:
    """Share of parsed items that have each field, per crawl, beside the last earlier crawl with items.

    Every crawl has a row for every field of its profile: nothing parsed at all is the worst sign. Rows are
    counted before they are shuffled.
    """
    wanted, counts = [], None
    for source, part, rows in ((ARTICLES, "list", project_articles(t)), (BOARD, "list", extract_board_rows(t)), (QUESTIONS, "list", project_questions(t)),
                               (POSTS, "list", project_posts(t)), (ARTICLES, "detail", locate_content(t).drop("item_id")), (BOARD, "detail", extract_board_detail(t))):
        fields, found = _filled_counts(rows, part)
        wanted += [(source, part, f) for f in fields]
        counts = found if counts is None else counts.unionByName(found)
    names = t.captures.sparkSession.createDataFrame(wanted, "source string, part string, field string")
    earlier = Window.partitionBy("source", "part", "field").orderBy("as_of", "crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    shares = t.crawls.select("crawl_id", "source", "as_of").join(names, "source").join(counts, ["crawl_id", "part", "field"], "left") \
        .selectExpr("crawl_id", "source", "part", "field", "as_of", "coalesce(n_items, 0L) AS n_items", "n_filled / n_items AS share")
    return shares.withColumn("prev_share", F.last("share", ignorenulls=True).over(earlier)).drop("as_of")


def payload_fields(t: Tables) -> DataFrame:
    """Every path in the JSON that the sites send, with its types, how many responses and values have it, and since when.

    Paths are counted inside each response first; only counts are shuffled.
    """
    docs = effective_ok(t.captures, t.feeds, is_json_kind()).selectExpr("source", "kind", "fetched_at", "to_json(doc) AS doc")
    states = embedded_states(t).selectExpr(f"{lit(ARTICLES)} AS source", "'detail_html' AS kind", "fetched_at", "state AS doc")
    found = docs.unionByName(states).select("source", "kind", "fetched_at", F.explode(json_fields(F.col("doc"))).alias("f"))
    return found.groupBy("source", "kind", "f.path", "f.type").agg(
        F.count("*").alias("n_docs"), F.sum("f.n").alias("n_values"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
