"""Post analytics across crawls: a unified post shape, each post's latest state, and
counts, rankings and growth derived from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions.json_values import as_string, decode_author, field, is_object, number_counter, \
    plain_counter
from forumflow.functions.sql import case, lit
from forumflow.functions.text import normalize_date, strip_text, wall_date
from forumflow.operators.listing import board_pages_of, board_rows, json_items, list_pages
from forumflow.operators.records import BOARD_ROW_KEPT, board_row_fields
from forumflow.operators.topk import top_k
from forumflow.plans.collect import (article_stages, collect_articles, collect_board, collect_board_year, collect_posts,
                                     collect_questions)
from forumflow.profiles import ARTICLES, BOARD, POSTS, QUESTIONS
from forumflow.sources.tables import Tables

UNIFIED_COLUMNS = ["source", "crawl_id", "item_id", "title", "author", "post_date", "url", "content"]


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def unified_records(t: Tables, include_board_year: bool = False, with_content: bool = True,
                    sources: tuple[str, ...] = (ARTICLES, BOARD, QUESTIONS, POSTS)) -> DataFrame:
    """Rows of the collect jobs of ``sources`` in one shape with counters and the crawl's clock.

    Columns: source, crawl_id, item_id, title, author, post_date, url, content, views,
    comments, crawled_at (listing fetch time; NULL for questions and posts), as_of, tags.
    """
    frames = []
    if ARTICLES in sources:
        articles = collect_articles(t) if with_content else article_stages(t, with_bodies=False).records
        frames.append(articles.select(
            F.lit(ARTICLES).alias("source"), "crawl_id", F.col("article_id").alias("item_id"), "title", "author",
            "post_date", "url", F.col("content_text").alias("content"), "views", "comments", "crawled_at",
            F.array().cast("array<string>").alias("tags")))
    if BOARD in sources:
        frames += [rows.select(
            F.lit(BOARD).alias("source"), "crawl_id", F.col("document_srl").alias("item_id"), "title",
            _null("string").alias("author"), "post_date", "url", F.col("content_text").alias("content"), "views",
            "comments", "crawled_at", "tags")
            for rows in [collect_board(t), *([collect_board_year(t)] if include_board_year else [])]]
    for source, collect, comments in ((QUESTIONS, collect_questions, "answer_count"), (POSTS, collect_posts, "comment_count")):
        if source in sources:
            frames.append(collect(t).select(
                F.lit(source).alias("source"), "crawl_id", F.col("id").alias("item_id"), "title", "author", "post_date",
                _null("string").alias("url"), F.col("description").alias("content"), F.col("view_count").alias("views"),
                F.col(comments).alias("comments"), _null("timestamp").alias("crawled_at"),
                F.array().cast("array<string>").alias("tags")))
    rows = reduce(lambda a, b: a.unionByName(b), frames)
    return rows.join(t.crawls.select("crawl_id", "as_of"), "crawl_id", "left")


def unified_posts(t: Tables) -> DataFrame:
    return unified_records(t).select(*UNIFIED_COLUMNS)


def latest_state(records: DataFrame) -> DataFrame:
    """Per-(source, item_id) state rows of a set of records (one crawl's or many)."""
    keyed = records.filter(F.col("item_id").isNotNull())
    latest_order = F.struct(F.coalesce("crawled_at", "as_of").alias("ts"), F.col("crawl_id"))
    return keyed.groupBy("source", "item_id").agg(
        F.max_by(F.struct("title", "post_date", "views", "comments", F.col("crawl_id").alias("last_crawl_id")),
                 latest_order).alias("latest"),
        F.max(latest_order).alias("latest_order"),
        F.min(F.struct("as_of", "crawl_id")).alias("first"),
        F.array_sort(F.collect_set("crawl_id")).alias("crawl_ids"))


def merge_states(standing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge state rows into those of a standing table.

    The table keeps, per (source, item_id): the latest row by (crawled_at or
    the crawl's as_of, crawl_id), the first crawl by (as_of, crawl_id) and the set of
    crawls holding the id. Merging is a union followed by the same reduction, so merging
    a crawl that is already in the table changes nothing.
    """
    if standing is None:
        return new
    return standing.select(*new.columns).unionByName(new).groupBy("source", "item_id").agg(
        F.max_by("latest", "latest_order").alias("latest"), F.max("latest_order").alias("latest_order"),
        F.min("first").alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("crawl_ids")))).alias("crawl_ids"))


def merge_latest(standing: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert records into a table of latest states (the output of this function)."""
    return merge_states(standing, latest_state(records))


def latest_view(state: DataFrame) -> DataFrame:
    return state.select("source", "item_id", "latest.title", "latest.post_date", "latest.views",
                        "latest.comments", "latest.last_crawl_id", F.col("first.crawl_id").alias("first_crawl_id"),
                        F.size("crawl_ids").cast("long").alias("n_crawls"))


def merge_latest_records(t: Tables) -> DataFrame:
    """Each post's latest captured state over all crawls."""
    return latest_view(latest_state(unified_records(t, include_board_year=True, with_content=False)))


def daily_post_counts(t: Tables) -> DataFrame:
    latest = merge_latest_records(t).filter(F.col("post_date").isNotNull())
    return latest.groupBy("source", "post_date").agg(F.count_distinct("item_id").alias("n_posts"))


def _latest_crawl_rows(rows: DataFrame) -> DataFrame:
    """Per (source, item_id) the row of the crawl with the latest as_of (ties: larger crawl_id)."""
    keyed = rows.filter(F.col("item_id").isNotNull())
    picked = keyed.groupBy("source", "item_id").agg(
        F.max_by(F.struct(*[c for c in keyed.columns if c not in ("source", "item_id")]),
                 F.struct("as_of", "crawl_id")).alias("r"))
    return picked.select("source", "item_id", "r.*")


def author_activity(t: Tables) -> DataFrame:
    rows = unified_records(t, with_content=False, sources=(ARTICLES, QUESTIONS, POSTS))
    latest = _latest_crawl_rows(rows).filter(F.col("author").isNotNull())
    return latest.groupBy("source", "author").agg(
        F.count_distinct("item_id").alias("n_posts"),
        F.sum(F.coalesce("views", F.lit(0))).cast("long").alias("views"),
        F.min("post_date").alias("first_post"), F.max("post_date").alias("last_post"))


def tag_frequency(t: Tables) -> DataFrame:
    boards = collect_board(t).unionByName(collect_board_year(t)).join(t.crawls.select("crawl_id", "as_of"), "crawl_id")
    rows = boards.select(F.lit(BOARD).alias("source"), F.col("document_srl").alias("item_id"), "crawl_id", "as_of",
                         "post_date", "tags")
    latest = _latest_crawl_rows(rows).filter(F.col("post_date").isNotNull())
    tags = latest.select("item_id", F.trunc("post_date", "month").alias("month"), F.explode("tags").alias("tag")) \
        .filter(F.length("tag") > 0)
    return tags.groupBy("month", "tag").agg(F.count_distinct("item_id").alias("n_posts"),
                                            F.count("*").alias("n_uses"))


def top_viewed_posts(t: Tables, k: int = 10) -> DataFrame:
    latest = merge_latest_records(t).filter(F.col("views").isNotNull() & F.col("post_date").isNotNull()) \
        .withColumn("month", F.trunc("post_date", "month"))
    ranked = top_k(latest, ["source", "month"], [F.col("views").desc(), F.col("item_id").asc()], k,
                   F.col("item_id"))
    return ranked.select("source", "month", "rank", "item_id", "title", "views")


def counter_deltas(t: Tables) -> DataFrame:
    rows = unified_records(t, with_content=False).filter(F.col("item_id").isNotNull())
    snap = F.struct("crawl_id", "views", "comments", "as_of")
    order = F.struct("as_of", "crawl_id")
    agg = rows.groupBy("source", "item_id").agg(
        F.min_by(snap, order).alias("f"), F.max_by(snap, order).alias("l"),
        F.count_distinct("crawl_id").alias("n"))
    seconds = (F.unix_micros(F.col("l.as_of")) - F.unix_micros(F.col("f.as_of"))) / F.lit(86400 * 1_000_000)
    return agg.filter(F.col("n") >= 2).select(
        "source", "item_id", F.col("f.crawl_id").alias("first_crawl_id"), F.col("l.crawl_id").alias("last_crawl_id"),
        (F.col("l.views") - F.col("f.views")).alias("views_delta"),
        (F.col("l.comments") - F.col("f.comments")).alias("comments_delta"),
        F.floor(seconds).cast("int").alias("days"))


def new_posts_per_crawl(t: Tables) -> DataFrame:
    rows = unified_records(t, with_content=False)
    first = rows.filter("item_id IS NOT NULL").groupBy("source", "item_id").agg(
        F.min(F.struct("as_of", "crawl_id")).alias("first"))
    marked = rows.join(first, ["source", "item_id"], "left")
    return marked.groupBy("crawl_id", "source").agg(
        F.count("item_id").alias("n_rows"),
        F.count_if(F.col("first.crawl_id") == F.col("crawl_id")).alias("n_new"))


def listing_authors_and_views(t: Tables, with_board: bool = True) -> DataFrame:
    """Every ok listing item of all crawls: (source, feed, author, post_date, views). Board items have no author."""
    items = json_items(list_pages(t, (ARTICLES, QUESTIONS, POSTS))).filter("item IS NOT NULL")
    author = case((f"source = {lit(ARTICLES)}",
                   case((is_object(field("item", "$.displayAuthor")), as_string("item", "$.displayAuthor.nickname")))),
                  (f"source = {lit(QUESTIONS)}", strip_text(as_string("item", "$.author_name"))),
                  otherwise=decode_author(field("item", "$.author"))[0])
    post_date = case((f"source = {lit(ARTICLES)}", normalize_date(as_string("item", "$.dateCreated"))),
                     otherwise=wall_date(as_string("item", "$.createdat")))
    views = case((f"source = {lit(ARTICLES)}", plain_counter(field("item", "$.viewCount"))),
                 otherwise=number_counter(field("item", "$.view_count")))
    json_rows = items.selectExpr("source", "feed", f"{author} AS author", f"{post_date} AS post_date",
                                 f"{views} AS views")
    if not with_board:
        return json_rows
    board = board_rows(board_pages_of(t)).filter(BOARD_ROW_KEPT).selectExpr("source", "feed", *board_row_fields()) \
        .selectExpr("source", "feed", "CAST(NULL AS STRING) AS author", f"{normalize_date('date')} AS post_date",
                    "views")
    return json_rows.unionByName(board)


def approx_distinct_authors(t: Tables, rsd: float = 0.01) -> DataFrame:
    rows = listing_authors_and_views(t, with_board=False).filter(F.col("post_date").isNotNull())
    return rows.groupBy("source", F.trunc("post_date", "month").alias("month")).agg(
        F.approx_count_distinct("author", rsd).cast("long").alias("authors"))


def approx_view_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    rows = listing_authors_and_views(t).filter(F.col("views").isNotNull())
    agg = rows.groupBy("feed").agg(F.count("*").alias("n"),
                                   F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("feed", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


