"""What posts say: the words of each month, and bodies that changed between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions import markup_udfs
from forumflow.functions.sql import lit
from forumflow.operators.content import DETAIL_DOC, DETAIL_KINDS_SQL, KIND_RANK, detail_fallback, located
from forumflow.operators.topk import top_k
from forumflow.plans.collect import all_stages, details_of
from forumflow.profiles import ARTICLES, BOARD
from forumflow.session import materialize
from forumflow.sources.attempts import classified, effective
from forumflow.sources.tables import Tables

ID_COLUMNS = {"articles": "article_id", "board": "document_srl", "board_year": "document_srl", "questions": "id", "posts": "id"}
WORD = r"[\p{L}\p{Nd}]+"


def latest_posts(t: Tables) -> DataFrame:
    """Each dated post of the collect jobs once, as its latest crawl listed it, with its body:
    (source, item_id, title, post_date, content).

    The crawl is chosen on listing columns alone; detail pages are read only for the crawls chosen.
    """
    rows = None
    for name, stage in all_stages(t, with_bodies=False).items():
        listed = stage.records.selectExpr(
            "source", f"{ID_COLUMNS[name]} AS item_id", "crawl_id", "title", "post_date",
            "description" if name in ("questions", "posts") else "CAST(NULL AS STRING) AS description",
            "false AS with_detail" if name in ("questions", "posts") else "coalesce(with_detail, false) AS with_detail")
        rows = listed if rows is None else rows.unionByName(listed)
    latest = rows.filter("item_id IS NOT NULL AND post_date IS NOT NULL").join(t.crawls.select("crawl_id", "as_of"), "crawl_id") \
        .groupBy("source", "item_id").agg(F.expr(
            "max_by(struct(crawl_id, title, post_date, description, with_detail), struct(as_of, crawl_id))").alias("r")) \
        .select("source", "item_id", "r.*")
    latest = materialize(latest, "latest_posts")
    wanted = latest.filter("with_detail")
    articles = detail_fallback(t, wanted.filter(f"source = {lit(ARTICLES)}").select("crawl_id", "item_id")) \
        .selectExpr(f"{lit(ARTICLES)} AS source", "crawl_id", "item_id", "body")
    board = details_of(t, wanted.filter(f"source = {lit(BOARD)}").select("crawl_id", "item_id")) \
        .selectExpr(f"{lit(BOARD)} AS source", "crawl_id", "item_id", "d.content_text AS body")
    return latest.join(articles.unionByName(board), ["source", "crawl_id", "item_id"], "left") \
        .selectExpr("source", "item_id", "title", "post_date", "coalesce(description, body) AS content")


def words_of(*texts: str) -> str:
    """SQL for all words of some texts, in lower case: runs of Unicode letters and decimal digits, none across two texts."""
    return f"transform(regexp_extract_all(concat_ws('\\n', {', '.join(texts)}), {lit(WORD)}, 0), lv_w -> lower(lv_w))"


def word_trends(t: Tables) -> DataFrame:
    """Posts per source, month and word, and their share of the month's posts.

    A post's words are made distinct before they leave its row, and counted before they are shuffled.
    """
    posts = materialize(latest_posts(t).selectExpr("source", "trunc(post_date, 'month') AS month",
                                                   f"array_distinct({words_of('title', 'content')}) AS words"), "post_words")
    months = posts.groupBy("source", "month").agg(F.count("*").alias("n_all"))
    counts = posts.selectExpr("source", "month", "explode(words) AS word").groupBy("source", "month", "word").agg(F.count("*").alias("n_posts"))
    return counts.join(months, ["source", "month"]).selectExpr("source", "month", "word", "n_posts", "n_posts / n_all AS share")


def search_posts(t: Tables, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts that match each text of ``searches`` (search) best: (search, rank, source, item_id, title, score).

    A post matches if it holds every word of the text; a text without words matches nothing. Scores weigh rare
    words and frequent mentions higher and long posts lower (BM25). Only words that are searched for are
    counted and shuffled. The texts of ``searches`` are computed once, as they may come from a long job.
    """
    posts = materialize(latest_posts(t).selectExpr("source", "item_id", "title", f"{words_of('title', 'content')} AS words"), "post_words")
    n_all, mean = posts.agg(F.count("*"), F.avg(F.size("words"))).first()
    asked = materialize(searches.select("search").distinct().selectExpr("search", f"array_distinct({words_of('search')}) AS asked")
                        .selectExpr("search", "size(asked) AS n_words", "explode(asked) AS word"), "searches")
    held = posts.selectExpr("source", "item_id", "size(words) AS length", "explode(words) AS word") \
        .join(asked.select("word").distinct(), "word").groupBy("source", "item_id", "length", "word").agg(F.count("*").alias("f"))
    held = materialize(held, "searched_words")
    rarity = held.groupBy("word").agg(F.expr(f"ln(1 + ({n_all} - count(*) + 0.5D) / (count(*) + 0.5D))").alias("rarity"))
    gains = held.join(rarity, "word").selectExpr("source", "item_id", "word", f"rarity * 2.2D * f / (f + 0.3D + 0.9D * length / {mean or 1.0}D) AS gain")
    # Gains are added in a fixed order, so that posts with equal words have equal scores.
    matched = asked.join(gains, "word").groupBy("search", "n_words", "source", "item_id").agg(F.array_sort(F.collect_list("gain")).alias("gains")) \
        .filter("size(gains) = n_words").selectExpr("search", "source", "item_id", "aggregate(gains, 0D, (s, x) -> s + x) AS score")
    best = top_k(matched, ["search"], [F.desc("score"), F.asc("source"), F.asc("item_id")], k, F.col("item_id"))
    return best.join(posts.select("source", "item_id", "title"), ["source", "item_id"]).select("search", "rank", "source", "item_id", "title", "score")


def text_digest(text: str) -> str:
    """SQL for a digest of a text without its white space; NULL for a blank or missing one."""
    return f"sha2(nullif(regexp_replace({text}, {lit(r'(?U)[\s\x1c-\x1f]+')}, ''), ''), 256)"


def body_digests(t: Tables) -> DataFrame:
    """Digest of the body per (source, crawl_id, item_id) with an ok detail response, NULL where there is none.

    Bodies are read and digested next to the scan, before attempts are resolved, so only digests are shuffled.
    """
    keys = ["source", "crawl_id", "item_id", "url", "kind", "fetched_at", "capture_id", "outcome"]
    pages = classified(t.captures, t.feeds, DETAIL_KINDS_SQL).selectExpr(*keys, f"{DETAIL_DOC} AS doc")
    articles = located(pages).selectExpr(*keys, f"{text_digest('body')} AS digest")
    pages = classified(t.captures, t.feeds, f"source = {lit(BOARD)} AND kind = 'detail_html'")
    board = pages.withColumn("parsed", markup_udfs.board_detail(F.col("body"))).selectExpr(*keys, f"{text_digest('parsed.content_text')} AS digest")
    ok = effective(articles.unionByName(board), by_item=True).filter("outcome = 'ok'")
    # An article's first usable body counts, JSON before HTML; a board post has the body of its first response.
    order = f"CASE WHEN digest IS NOT NULL OR source = {lit(BOARD)} THEN struct({KIND_RANK}, fetched_at, capture_id) END"
    return ok.groupBy("source", "crawl_id", "item_id").agg(F.expr(f"min_by(digest, {order})").alias("digest"))


def body_changes(t: Tables) -> DataFrame:
    """Per post with a captured detail page: whether its body differs between the first and the last crawl that has one.

    NULL where only one crawl has it or either body is missing. White space is left out of the comparison.
    """
    seen = body_digests(t).join(t.crawls.select("crawl_id", "as_of"), "crawl_id")
    ends = seen.groupBy("source", "item_id").agg(
        F.expr("min_by(struct(crawl_id, digest), struct(as_of, crawl_id))").alias("f"),
        F.expr("max_by(struct(crawl_id, digest), struct(as_of, crawl_id))").alias("l"))
    return ends.selectExpr("source", "item_id", "f.crawl_id AS first_crawl_id", "l.crawl_id AS last_crawl_id",
                           "CASE WHEN f.crawl_id != l.crawl_id THEN f.digest != l.digest END AS changed")
