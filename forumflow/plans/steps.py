"""Each cleaning and extraction step on its own, over the captured listings and pages.

These jobs expose one step of the collect jobs as a table (one row per input value), so
that a step can be inspected, tested and reused without running a whole collect job.
They read every ok page of every crawl (no page plan, no cutoff).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions import markup_udfs
from forumflow.functions.json_values import as_string, decode_author, field, number_counter, plain_counter
from forumflow.functions.sql import lit
from forumflow.functions.text import digits_counter, infer_year, normalize_date, strip_text, wall_date
from forumflow.operators.content import raw_bodies
from forumflow.operators.filters import crawl_parameters, date_hit, keyed, year_hit
from forumflow.operators.listing import board_pages_of, board_rows, json_items, list_pages
from forumflow.operators.records import (BOARD_DATE_TEXT, BOARD_ROW_KEPT, article_fields, article_id, board_details,
                                         board_row_fields, post_fields, question_fields, with_post_description)
from forumflow.profiles import ARTICLES, BOARD, COUNTER_COLUMNS, POSTS, QUESTIONS
from forumflow.sources.attempts import effective_ok
from forumflow.sources.tables import Tables

ARTICLE_COUNTER_KEYS = {"views": "viewCount", "assent": "assentCount", "dissent": "dissentCount",
                        "comments": "noteCount"}


def _items(t: Tables, *sources: str) -> DataFrame:
    return json_items(list_pages(t, sources)).filter("pos IS NOT NULL")


def project_articles(t: Tables) -> DataFrame:
    items = _items(t, ARTICLES).selectExpr("*", f"{article_id()} AS article_id").filter("article_id IS NOT NULL")
    return items.selectExpr("crawl_id", "feed", "page", "pos", "article_id", *article_fields(),
                            "fetched_at AS crawled_at")


def filter_numeric_id(t: Tables) -> DataFrame:
    return _items(t, ARTICLES).selectExpr("crawl_id", "feed", "page", "pos", f"{article_id()} AS article_id") \
        .filter("article_id IS NOT NULL")


def project_questions(t: Tables) -> DataFrame:
    return _items(t, QUESTIONS).selectExpr("crawl_id", "page", "pos", *question_fields())


def project_posts(t: Tables) -> DataFrame:
    cols = ["crawl_id", "page", "pos", "id", "title", "description", "author", "author_headline", "comment_count",
            "like_count", "view_count", "save_count", "created_at", "post_date"]
    recs = _items(t, POSTS).selectExpr("crawl_id", "page", "pos", "item", *post_fields())
    return with_post_description(recs).select(*cols)


def _params(t: Tables) -> DataFrame:
    return crawl_parameters(t.crawls).select("crawl_id", "mode", "start_date", "end_date", "valid", "target_year",
                                             "as_of", "with_detail")


def filter_date_closed(t: Tables) -> DataFrame:
    recs = project_articles(t).join(_params(t).filter("mode = 'range'"), "crawl_id")
    return recs.filter(date_hit("post_date")).select("crawl_id", "feed", "page", "pos", "article_id", "post_date")


def filter_date_open(t: Tables) -> DataFrame:
    from forumflow.functions.json_values import id_text
    items = _items(t, QUESTIONS, POSTS).selectExpr(
        "crawl_id", "source", "page", "pos", f"{id_text(field('item', '$.id'))} AS id",
        f"{wall_date(as_string('item', '$.createdat'))} AS post_date")
    recs = items.join(_params(t), "crawl_id")
    return recs.filter(date_hit("post_date")).select("crawl_id", "source", "page", "pos", "id", "post_date")


def _board_rows_all(t: Tables) -> DataFrame:
    return board_rows(board_pages_of(t))


def extract_board_rows(t: Tables) -> DataFrame:
    return _board_rows_all(t).filter(BOARD_ROW_KEPT).selectExpr("crawl_id", "page", "pos", *board_row_fields())


def filter_board_rows(t: Tables) -> DataFrame:
    return _board_rows_all(t).filter(BOARD_ROW_KEPT).select("crawl_id", "page", "pos")


def canonicalize_urls(t: Tables) -> DataFrame:
    rows = _board_rows_all(t).filter(BOARD_ROW_KEPT).selectExpr("crawl_id", "page", "pos", "link_href AS href",
                                                                *board_row_fields())
    return rows.select("crawl_id", "page", "pos", "href", "document_srl", "url")


def filter_keyed(t: Tables) -> DataFrame:
    recs = extract_board_rows(t).join(_params(t).select("crawl_id", "with_detail"), "crawl_id")
    return recs.filter(keyed()).select("crawl_id", "page", "pos", "document_srl", "url")


def infer_years(t: Tables) -> DataFrame:
    recs = extract_board_rows(t).join(t.crawls.select("crawl_id", "as_of"), "crawl_id")
    return recs.selectExpr("crawl_id", "page", "pos", "date", f"{infer_year('date', 'as_of')} AS year")


def filter_year(t: Tables) -> DataFrame:
    recs = extract_board_rows(t).join(_params(t).filter("mode = 'year'"), "crawl_id")
    return recs.filter(f"valid AND {year_hit('date')}").selectExpr(
        "crawl_id", "page", "pos", "document_srl", "date", f"{infer_year('date', 'as_of')} AS year")


def normalize_dates(t: Tables) -> DataFrame:
    arts = _items(t, ARTICLES).selectExpr("crawl_id", "feed", "page", "pos",
                                          f"{as_string('item', '$.dateCreated')} AS raw")
    board = _board_rows_all(t).filter("pos IS NOT NULL AND time_text IS NOT NULL") \
        .selectExpr("crawl_id", "feed", "page", "pos", f"{BOARD_DATE_TEXT} AS raw")
    return arts.unionByName(board).selectExpr("crawl_id", "feed", "page", "pos", "raw",
                                              f"{normalize_date('raw')} AS post_date")


def parse_wall_dates(t: Tables) -> DataFrame:
    items = _items(t, QUESTIONS, POSTS).selectExpr("crawl_id", "feed", "page", "pos",
                                                   f"{as_string('item', '$.createdat')} AS raw")
    return items.selectExpr("*", f"{wall_date('raw')} AS post_date")


def _counter_rows(items: DataFrame, keys: dict[str, str], rule) -> DataFrame:
    stacked = items.selectExpr(
        "crawl_id", "feed", "page", "pos",
        "explode(array(" + ", ".join(f"named_struct('counter', {lit(name)}, 'v', {field('item', '$.' + key)})"
                                     for name, key in keys.items()) + ")) AS c")
    return stacked.selectExpr("crawl_id", "feed", "page", "pos", "c.counter AS counter", "to_json(c.v) AS raw",
                              f"{rule('c.v')} AS value")


def clean_counters(t: Tables) -> DataFrame:
    arts = _counter_rows(_items(t, ARTICLES), ARTICLE_COUNTER_KEYS, plain_counter)
    qs = _counter_rows(_items(t, QUESTIONS), {c: c for c in COUNTER_COLUMNS[QUESTIONS]}, number_counter)
    ps = _counter_rows(_items(t, POSTS), {c: c for c in COUNTER_COLUMNS[POSTS]}, number_counter)
    rows = _board_rows_all(t).filter("pos IS NOT NULL")
    board = rows.selectExpr("crawl_id", "feed", "page", "pos",
                            "explode(array(named_struct('counter', 'views', 'raw', views_text), "
                            "named_struct('counter', 'comments', 'raw', reply_text))) AS c") \
        .filter("c.raw IS NOT NULL") \
        .selectExpr("crawl_id", "feed", "page", "pos", "c.counter AS counter", "c.raw AS raw",
                    f"{digits_counter('c.raw')} AS value")
    return reduce(lambda a, b: a.unionByName(b), [arts, qs, ps, board])


def clean_text_fields(t: Tables) -> DataFrame:
    def stacked(items: DataFrame, names: tuple[str, ...]) -> DataFrame:
        return items.selectExpr(
            "crawl_id", "feed", "page", "pos",
            "explode(array(" + ", ".join(f"named_struct('field', {lit(n)}, 'raw', {as_string('item', '$.' + n)})"
                                         for n in names) + ")) AS f") \
            .selectExpr("crawl_id", "feed", "page", "pos", "f.field AS field", f"{strip_text('f.raw')} AS value")
    json = stacked(_items(t, QUESTIONS, POSTS), ("title", "description", "author_name", "author_headline"))
    return json.unionByName(stacked(_items(t, ARTICLES), ("title",)))


def decode_authors(t: Tables) -> DataFrame:
    name, headline = decode_author(field("item", "$.author"))
    return _items(t, POSTS).selectExpr("crawl_id", "page", "pos", f"{name} AS author", f"{headline} AS author_headline")


def html_to_text(t: Tables) -> DataFrame:
    """Text of every post item's descriptionhtml (unguarded mode) and of every article body (guarded mode)."""
    items = _items(t, POSTS).selectExpr("crawl_id", "feed", "page", "pos",
                                        f"{as_string('item', '$.descriptionhtml')} AS html").filter("html IS NOT NULL")
    posts = items.selectExpr("crawl_id", "feed", "'list' AS kind", "page", "pos", "CAST(NULL AS STRING) AS item_id",
                             "CAST(NULL AS STRING) AS container", "'unguarded' AS mode", "html") \
        .withColumn("text", markup_udfs.html_text(F.col("html"))).drop("html")
    bodies = raw_bodies(t).selectExpr("crawl_id", "feed", "kind", "CAST(NULL AS INT) AS page", "CAST(NULL AS INT) AS pos",
                                      "item_id", "container", "'guarded' AS mode", "html") \
        .withColumn("text", markup_udfs.html_text_guarded(F.col("html"))).drop("html")
    return posts.unionByName(bodies)


def _board_detail_rows(t: Tables) -> DataFrame:
    pages = effective_ok(t.captures, t.feeds, f"source = {lit(BOARD)} AND kind = 'detail_html'")
    details = board_details(pages)
    rest = ", ".join(c for c in details.columns if c not in ("crawl_id", "item_id"))
    one = details.groupBy("crawl_id", "item_id").agg(
        F.expr(f"min_by(struct({rest}), struct(fetched_at, capture_id))").alias("d"))
    return one.selectExpr("crawl_id", "item_id", "d.*")


def extract_board_detail(t: Tables) -> DataFrame:
    return _board_detail_rows(t).select("crawl_id", "item_id", "content_text", "content_html", "category", "date",
                                        "views", "assent", "dissent", "comments", "tags")


def extract_main_content(t: Tables) -> DataFrame:
    return _board_detail_rows(t).select("crawl_id", "item_id", "content_text", "content_html")


def pivot_labelled_counters(t: Tables) -> DataFrame:
    return _board_detail_rows(t).select("crawl_id", "item_id", "views", "assent", "dissent", "comments")


def collect_tags(t: Tables) -> DataFrame:
    return _board_detail_rows(t).select("crawl_id", "item_id", "tags")
