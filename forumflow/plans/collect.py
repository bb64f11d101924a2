"""The collect jobs: captured listings of one profile to one row per post and crawl.

Every job follows the same plan:

    effective ok listing pages -> items with a hit flag -> page plan
      -> page stats -> stop pages -> cut -> first-wins dedup -> [detail join]

The page plan, the stop pages and the dedup run on compact rows; detail pages are parsed
only for the posts that survive dedup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions.json_values import as_string
from forumflow.functions.sql import lit
from forumflow.functions.text import normalize_date
from forumflow.operators.content import detail_fallback
from forumflow.operators.cutoffs import apply_cut, feed_stops, page_stats
from forumflow.operators.dedup import first_wins
from forumflow.operators.filters import crawl_parameters, date_hit, keyed, row_hit
from forumflow.operators.listing import board_pages_of, board_rows, first_page_plan, json_items, links_plan, list_pages, \
    pages_by_count, pages_by_total
from forumflow.operators.records import (BOARD_ROW_KEPT, article_fields, article_id, board_details,
                                         board_row_fields, post_fields, question_fields, with_post_description)
from forumflow.profiles import ARTICLES, BOARD, POSTS, QUESTIONS
from forumflow.session import materialize
from forumflow.sources.attempts import effective_ok
from forumflow.sources.tables import Tables

ITEM_COLUMNS = ["crawl_id", "source", "feed", "feed_ord", "page", "pos", "fetched_at"]

ARTICLE_COLUMNS = ["crawl_id", "article_id", "title", "url", "category", "author", "created_at", "post_date",
                   "views", "assent", "dissent", "comments", "content_text", "crawled_at"]
BOARD_COLUMNS = ["crawl_id", "document_srl", "title", "url", "category", "date", "post_date", "views", "assent",
                 "dissent", "comments", "tags", "content_text", "crawled_at"]
QUESTION_COLUMNS = ["crawl_id", "id", "title", "description", "author", "author_headline", "answer_count",
                    "like_count", "view_count", "created_at", "post_date"]
POST_COLUMNS = ["crawl_id", "id", "title", "description", "author", "author_headline", "comment_count",
                "like_count", "view_count", "save_count", "created_at", "post_date"]


@dataclass
class Stages:
    """Intermediate results of a collect job, kept for reports.

    listed: every listing row of all ok pages with its hit flag (an empty page keeps one
    row); items: those of the pages the crawler planned; stats: their counts per page; stops: stop page per feed; matched: hits that survive the cut (before dedup);
    records: the job's output rows with their discovery order (feed_ord, page, pos).
    """

    listed: DataFrame
    items: DataFrame
    stats: DataFrame
    stops: DataFrame
    matched: DataFrame
    records: DataFrame
    plan: DataFrame


def _params(t: Tables, source: str, mode: str | None = None) -> DataFrame:
    p = crawl_parameters(t.crawls).filter(f"source = {lit(source)}")
    if mode is not None:
        p = p.filter(f"mode = {lit(mode)}")
    return p.select("crawl_id", "mode", "start_date", "end_date", "valid", "target_year", "as_of", "max_pages",
                    "with_detail")


def _planned(pages: DataFrame, plan: DataFrame, first: int) -> DataFrame:
    joined = pages.join(plan, ["crawl_id", "feed"])
    return joined.filter(f"page >= {first} AND page <= n_pages + {first - 1}").drop("n_pages")


def _cut(items: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    stats = page_stats(items)
    stops = feed_stops(stats, t.feeds)
    matched = apply_cut(items.filter("hit"), stops)
    return stats, stops, matched


def article_stages(t: Tables, with_bodies: bool = True) -> Stages:
    params = _params(t, ARTICLES, "range")
    items = json_items(list_pages(t, (ARTICLES,)), f"{pages_by_total()} AS stated_pages").join(params, "crawl_id")
    items = items.selectExpr(*ITEM_COLUMNS, "stated_pages", "with_detail", "item", "valid", "start_date", "end_date",
                             f"{article_id()} AS article_id")
    items = items.selectExpr(*ITEM_COLUMNS, "stated_pages", "with_detail", "article_id", *article_fields(),
                             f"article_id IS NOT NULL AND {date_hit(normalize_date(as_string('item', '$.dateCreated')))}"
                             " AS hit")
    listed = materialize(items, "article_items")
    plan = first_page_plan(listed, 0, "stated_pages")
    items = _planned(listed.drop("stated_pages"), plan, 0)
    stats, stops, matched = _cut(items, t)
    records = first_wins(matched.drop("hit"), ["crawl_id", "article_id"])
    if with_bodies:
        wanted = records.filter("with_detail").selectExpr("crawl_id", "article_id AS item_id")
        bodies = detail_fallback(t, wanted).selectExpr("crawl_id", "item_id AS article_id", "body AS content_text")
        records = records.join(bodies, ["crawl_id", "article_id"], "left") \
            .withColumn("content_text", F.expr("CASE WHEN with_detail THEN content_text END"))
    else:
        records = records.withColumn("content_text", F.lit(None).cast("string"))
    records = records.withColumn("crawled_at", F.col("fetched_at"))
    return Stages(listed, items, stats, stops, matched, records, plan)


def collect_articles(t: Tables) -> DataFrame:
    return article_stages(t).records.select(*ARTICLE_COLUMNS)


def board_stages(t: Tables, mode: str = "range", with_details: bool = True) -> Stages:
    params = _params(t, BOARD, mode)
    parsed = parsed_board_pages(t)
    plan = links_plan(t, parsed).join(params.select("crawl_id", "max_pages"), "crawl_id") \
        .selectExpr("crawl_id", "feed", "coalesce(max_pages, n_pages) AS n_pages")
    rows = board_rows(parsed).join(params, "crawl_id")
    recs = rows.selectExpr(*ITEM_COLUMNS, "with_detail", "mode", "valid", "start_date", "end_date", "target_year",
                           "as_of", f"{BOARD_ROW_KEPT} AS kept", *board_row_fields())
    listed = recs.selectExpr(*ITEM_COLUMNS, "with_detail", "document_srl", "title", "url", "category", "date",
                             f"{normalize_date('date')} AS post_date", "views", "comments",
                             f"kept AND {row_hit(normalize_date('date'), 'date')} AS hit")
    items = _planned(listed, plan, 1)
    stats, stops, matched = _cut(items, t)
    records = first_wins(board_keys(matched).drop("hit"), ["crawl_id", "item_key"])
    if with_details:
        records = merge_board_details(t, records)
    else:
        records = records.selectExpr("*", "CAST(NULL AS STRING) AS content_text", "CAST(NULL AS STRING) AS content_html",
                                     "CAST(NULL AS BIGINT) AS assent", "CAST(NULL AS BIGINT) AS dissent",
                                     "CAST(array() AS ARRAY<STRING>) AS tags")
    records = records.withColumn("post_date", F.expr(normalize_date("date"))) \
        .withColumn("crawled_at", F.col("fetched_at"))
    return Stages(listed, items, stats, stops, matched, records, plan)


def board_keys(rows: DataFrame) -> DataFrame:
    """Board rows that can be told apart, with the key that does it."""
    return rows.filter(keyed()).selectExpr("*", "coalesce(document_srl, url) AS item_key")


def parsed_board_pages(t: Tables) -> DataFrame:
    """Parsed board listing pages, computed once per job and shared by its branches."""
    if "board_pages" not in t.shared:
        t.shared["board_pages"] = materialize(board_pages_of(t), "board_pages")
    return t.shared["board_pages"]


def details_of(t: Tables, wanted: DataFrame) -> DataFrame:
    """Parsed detail page ``d`` per (crawl_id, item_id) of the board posts in ``wanted`` (crawl_id and
    item_id, or item_id alone), from the first ok response."""
    captures = t.captures.filter(f"source = {lit(BOARD)} AND kind = 'detail_html'").join(wanted, wanted.columns, "left_semi")
    details = board_details(effective_ok(captures, t.feeds, by_item=True))
    rest = ", ".join(c for c in details.columns if c not in ("crawl_id", "item_id"))
    return details.groupBy("crawl_id", "item_id").agg(
        F.expr(f"min_by(struct({rest}), struct(fetched_at, capture_id))").alias("d"))


def merge_board_details(t: Tables, records: DataFrame) -> DataFrame:
    """merge_detail: detail body and tags overwrite when non-empty; detail counters,
    category and date only fill the record's NULLs. Records of crawls that want no
    details keep their listing values, with empty tags."""
    wanted = records.filter("with_detail AND document_srl IS NOT NULL") \
        .selectExpr("crawl_id", "document_srl AS item_id")
    one = details_of(t, wanted).withColumnRenamed("item_id", "document_srl")
    merged = records.join(one, ["crawl_id", "document_srl"], "left")
    keep = [c for c in records.columns if c not in ("category", "date", "views", "comments")]
    return merged.selectExpr(
        *keep,
        "coalesce(category, d.category) AS category",
        "coalesce(date, d.date) AS date",
        "coalesce(views, d.views) AS views",
        "d.assent AS assent",
        "d.dissent AS dissent",
        "coalesce(comments, d.comments) AS comments",
        "CASE WHEN coalesce(size(d.tags) > 0, false) THEN d.tags ELSE CAST(array() AS ARRAY<STRING>) END AS tags",
        "CASE WHEN coalesce(length(d.content_text) > 0, false) THEN d.content_text END AS content_text",
        "CASE WHEN coalesce(length(d.content_html) > 0, false) THEN d.content_html END AS content_html",
    )


def collect_board(t: Tables) -> DataFrame:
    return board_stages(t, "range").records.select(*BOARD_COLUMNS)


def collect_board_year(t: Tables) -> DataFrame:
    return board_stages(t, "year").records.select(*BOARD_COLUMNS)


def _feed_stages(t: Tables, source: str) -> tuple[Stages, DataFrame]:
    params = _params(t, source)
    items = json_items(list_pages(t, (source,)), f"{pages_by_count()} AS stated_pages").join(params, "crawl_id")
    fields = question_fields() if source == QUESTIONS else post_fields()
    # Posts keep the item: the HTML of a blank description is read after dedup.
    items = items.selectExpr(*ITEM_COLUMNS, "stated_pages", *fields, "valid", "start_date", "end_date", *(["item"] if source == POSTS else []))
    items = items.selectExpr("*", f"{date_hit('post_date')} AS hit").drop("valid", "start_date", "end_date")
    listed = materialize(items, f"{source}_items")
    plan = first_page_plan(listed, 1, "stated_pages")
    items = _planned(listed.drop("stated_pages"), plan, 1)
    stats, stops, matched = _cut(items, t)
    records = first_wins(matched.drop("hit"), ["crawl_id", "id"])
    return Stages(listed, items, stats, stops, matched, records, plan), records


def question_stages(t: Tables) -> Stages:
    stages, records = _feed_stages(t, QUESTIONS)
    stages.records = records
    return stages


def post_stages(t: Tables) -> Stages:
    """Posts: the description's HTML fallback is computed after dedup, for kept rows only."""
    stages, records = _feed_stages(t, POSTS)
    stages.records = with_post_description(records).drop("item")
    return stages


def collect_questions(t: Tables) -> DataFrame:
    return question_stages(t).records.select(*QUESTION_COLUMNS)


def collect_posts(t: Tables) -> DataFrame:
    return post_stages(t).records.select(*POST_COLUMNS)


def all_stages(t: Tables, with_bodies: bool = True) -> dict[str, Stages]:
    """Stages of every collect job, keyed by job name. Each profile reads its own listing pages, once."""
    return {
        "articles": article_stages(t, with_bodies=with_bodies),
        "board": board_stages(t, "range", with_details=with_bodies),
        "board_year": board_stages(t, "year", with_details=with_bodies),
        "questions": question_stages(t),
        "posts": post_stages(t),
    }


# Reference SQL (DuckDB) for collect_questions over tables named captures, crawls and feeds.
# White space stripped like Python's str.strip(): ASCII and Unicode spaces.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]"
COLLECT_QUESTIONS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM captures WHERE source = 'questions' AND kind = 'list'),
k AS (
  SELECT c.* FROM c JOIN feeds f ON f.source = c.source AND f.feed = c.feed
  WHERE f.list_attempts IS NULL OR c.attempt <= f.list_attempts
),
t AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at, capture_id) AS rn
  FROM k WHERE status = 200 AND coalesce(json_valid(body), false)
),
pages AS (SELECT crawl_id, feed, page, body FROM t WHERE rn = 1),
plan AS (
  SELECT crawl_id, feed,
    max(ceil(coalesce(CASE WHEN json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                           THEN CAST(json_extract(body, '$.count') AS DOUBLE) END, 0)
             / greatest(coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                                      THEN json_array_length(body, '$.results') END, 0), 1))) AS n
  FROM pages WHERE page = 1 GROUP BY crawl_id, feed
),
planned AS (
  SELECT p.* FROM pages p JOIN plan USING (crawl_id, feed) WHERE p.page >= 1 AND p.page <= plan.n
),
items AS (
  SELECT crawl_id, feed, page, pos, json_extract(body, '$.results[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                                    THEN json_array_length(body, '$.results') ELSE 0 END AS BIGINT))) AS pos FROM planned)
),
bounds AS (
  SELECT crawl_id, replace(replace(trim(start_text), '.', '-'), '/', '-') AS s, replace(replace(trim(end_text), '.', '-'), '/', '-') AS e
  FROM crawls WHERE source = 'questions'
),
params AS (
  SELECT crawl_id,
    CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN try_strptime(s, '%Y%m%d')::DATE
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END AS sd,
    CASE WHEN regexp_full_match(e, '[0-9]{8}') THEN try_strptime(e, '%Y%m%d')::DATE
         WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d')::DATE END AS ed,
    s, e
  FROM bounds
),
params2 AS (
  SELECT *, (coalesce(s, '') = '' OR sd IS NOT NULL) AND (coalesce(e, '') = '' OR ed IS NOT NULL) AS valid FROM params
),
strs AS (
  SELECT i.*,
    json_extract_string(item, '$.createdat') AS createdat_raw,
    regexp_extract(json_extract_string(item, '$.createdat'), '([0-9]{4})[-/.]?([0-9]{2})[-/.]?([0-9]{2})', ['y', 'm', 'd']) AS ymd
  FROM items i
),
recs AS (
  SELECT s.crawl_id, s.feed, s.page, s.pos,
    CASE json_type(item, '$.id')
      WHEN 'VARCHAR' THEN nullif(regexp_replace(json_extract_string(item, '$.id'), '^@WS@+|@WS@+$', '', 'g'), '')
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(item, '$.id') = 'true' THEN '1' ELSE '0' END
      WHEN 'UBIGINT' THEN json_extract_string(item, '$.id')
      WHEN 'BIGINT' THEN json_extract_string(item, '$.id')
      WHEN 'DOUBLE' THEN CAST(CAST(trunc(CAST(json_extract(item, '$.id') AS DOUBLE)) AS BIGINT) AS VARCHAR) END AS id,
    nullif(regexp_replace(json_extract_string(item, '$.title'), '^@WS@+|@WS@+$', '', 'g'), '') AS title,
    nullif(regexp_replace(json_extract_string(item, '$.description'), '^@WS@+|@WS@+$', '', 'g'), '') AS description,
    nullif(regexp_replace(json_extract_string(item, '$.author_name'), '^@WS@+|@WS@+$', '', 'g'), '') AS author,
    nullif(regexp_replace(json_extract_string(item, '$.author_headline'), '^@WS@+|@WS@+$', '', 'g'), '') AS author_headline,
    @COUNTER(answer_count)@ AS answer_count,
    @COUNTER(like_count)@ AS like_count,
    @COUNTER(view_count)@ AS view_count,
    regexp_replace(createdat_raw, '^@WS@+|@WS@+$', '', 'g') AS created_at,
    CASE WHEN ymd.y != '' THEN try_strptime(ymd.y || '-' || ymd.m || '-' || ymd.d, '%Y-%m-%d')::DATE END AS post_date
  FROM strs s
),
hits AS (
  SELECT r.*, coalesce(p.valid AND r.post_date IS NOT NULL AND (p.sd IS NULL OR r.post_date >= p.sd)
                       AND (p.ed IS NULL OR r.post_date <= p.ed), false) AS hit
  FROM recs r JOIN params2 p USING (crawl_id)
),
stats AS (
  SELECT pl.crawl_id, pl.feed, pl.page, count(h.pos) AS n_rows, count(*) FILTER (WHERE h.hit) AS hits
  FROM planned pl JOIN params2 USING (crawl_id)
  LEFT JOIN hits h ON h.crawl_id = pl.crawl_id AND h.feed = pl.feed AND h.page = pl.page
  GROUP BY pl.crawl_id, pl.feed, pl.page
),
streak AS (
  SELECT *, idx - coalesce(max(CASE WHEN hits > 0 THEN idx END) OVER (PARTITION BY crawl_id, feed ORDER BY page
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, feed ORDER BY page) AS idx FROM stats)
),
stops AS (
  SELECT s.crawl_id, s.feed, min(CASE WHEN s.run >= f.stop_after THEN s.page END) AS stop_page
  FROM streak s JOIN feeds f ON f.feed = s.feed GROUP BY s.crawl_id, s.feed
),
kept AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.crawl_id, h.id ORDER BY h.page, h.pos) AS first
  FROM hits h JOIN stops s USING (crawl_id, feed)
  WHERE h.hit AND (s.stop_page IS NULL OR h.page <= s.stop_page)
)
SELECT crawl_id, id, title, description, author, author_headline, answer_count, like_count, view_count,
       created_at, post_date
FROM kept WHERE first = 1
"""
_COUNTER = (r"CASE json_type(item, '$.NAME') "
            r"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(item, '$.NAME'), '^@WS@+|@WS@+$', '', 'g'), '[+-]?[0-9]+') "
            r"THEN TRY_CAST(regexp_replace(json_extract_string(item, '$.NAME'), '^@WS@+|@WS@+$', '', 'g') AS BIGINT) END "
            r"WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(item, '$.NAME') = 'true' THEN 1 ELSE 0 END "
            r"WHEN 'UBIGINT' THEN CAST(json_extract(item, '$.NAME') AS BIGINT) "
            r"WHEN 'BIGINT' THEN CAST(json_extract(item, '$.NAME') AS BIGINT) "
            r"WHEN 'DOUBLE' THEN CAST(trunc(CAST(json_extract(item, '$.NAME') AS DOUBLE)) AS BIGINT) END")
for _name in ("answer_count", "like_count", "view_count"):
    COLLECT_QUESTIONS_SQL = COLLECT_QUESTIONS_SQL.replace(f"@COUNTER({_name})@", _COUNTER.replace("NAME", _name))
COLLECT_QUESTIONS_SQL = COLLECT_QUESTIONS_SQL.replace("@WS@", _WS)


# Reference SQL (DuckDB) for the article records of collect_articles before bodies are
# attached (every column but content_text), over tables captures, crawls and feeds.
ARTICLE_RECORDS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM captures WHERE source = 'articles' AND kind = 'list'),
k AS (
  SELECT c.* FROM c JOIN feeds f ON f.source = c.source AND f.feed = c.feed
  WHERE f.list_attempts IS NULL OR c.attempt <= f.list_attempts
),
t AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at, capture_id) AS rn
  FROM k WHERE (status = 200 AND coalesce(json_valid(body), false)) OR status IN (403, 404)
),
pages AS (SELECT crawl_id, feed, feed_ord, page, body, fetched_at FROM t WHERE rn = 1 AND status = 200),
plan AS (
  SELECT crawl_id, feed, max(CASE WHEN json_type(body, '$.totalPages') IN ('UBIGINT', 'BIGINT')
                                  THEN CAST(json_extract(body, '$.totalPages') AS BIGINT)
                                  WHEN json_type(body, '$.totalPages') = 'DOUBLE'
                                  THEN CAST(trunc(CAST(json_extract(body, '$.totalPages') AS DOUBLE)) AS BIGINT) END) AS n
  FROM pages WHERE page = 0 GROUP BY crawl_id, feed
),
planned AS (SELECT p.* FROM pages p JOIN plan USING (crawl_id, feed) WHERE p.page >= 0 AND p.page <= plan.n - 1),
items AS (
  SELECT crawl_id, feed, feed_ord, page, fetched_at, pos, json_extract(body, '$.content[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.content') = 'ARRAY'
                                         THEN json_array_length(body, '$.content') ELSE 0 END AS BIGINT))) AS pos
        FROM planned)
),
params AS (
  SELECT crawl_id,
    try_strptime(nullif(regexp_extract(replace(replace(start_text, '.', '-'), '/', '-'), '(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS a,
    try_strptime(nullif(regexp_extract(replace(replace(end_text, '.', '-'), '/', '-'), '(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS b
  FROM crawls WHERE source = 'articles' AND mode = 'range'
),
recs AS (
  SELECT i.*,
    CASE WHEN json_type(item, '$.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
              AND regexp_full_match(regexp_replace(json_extract_string(item, '$.id'), '^@WS@+|@WS@+$', '', 'g'), '[0-9]+')
         THEN regexp_replace(json_extract_string(item, '$.id'), '^@WS@+|@WS@+$', '', 'g') END AS article_id,
    nullif(regexp_replace(json_extract_string(item, '$.title'), '^@WS@+|@WS@+$', '', 'g'), '') AS title,
    CASE WHEN json_type(item, '$.category') = 'OBJECT' THEN json_extract_string(item, '$.category.defaultLabel') END AS category,
    CASE WHEN json_type(item, '$.displayAuthor') = 'OBJECT' THEN json_extract_string(item, '$.displayAuthor.nickname') END AS author,
    regexp_replace(json_extract_string(item, '$.dateCreated'), '^@WS@+|@WS@+$', '', 'g') AS created_at,
    try_strptime(nullif(regexp_extract(replace(replace(json_extract_string(item, '$.dateCreated'), '.', '-'), '/', '-'),
                                       '(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS post_date,
    @COUNTER(viewCount)@ AS views,
    @COUNTER(assentCount)@ AS assent,
    @COUNTER(dissentCount)@ AS dissent,
    @COUNTER(noteCount)@ AS comments
  FROM items i
),
hits AS (
  SELECT r.*, (r.article_id IS NOT NULL AND p.a IS NOT NULL AND p.b IS NOT NULL AND r.post_date IS NOT NULL
               AND r.post_date BETWEEN least(p.a, p.b) AND greatest(p.a, p.b)) AS hit
  FROM recs r JOIN params p USING (crawl_id)
),
stats AS (
  SELECT pl.crawl_id, pl.feed, pl.page, count(*) FILTER (WHERE h.hit) AS hits
  FROM planned pl JOIN params USING (crawl_id)
  LEFT JOIN hits h ON h.crawl_id = pl.crawl_id AND h.feed = pl.feed AND h.page = pl.page
  GROUP BY pl.crawl_id, pl.feed, pl.page
),
streak AS (
  SELECT *, idx - coalesce(max(CASE WHEN hits > 0 THEN idx END) OVER (PARTITION BY crawl_id, feed ORDER BY page
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, feed ORDER BY page) AS idx FROM stats)
),
stops AS (
  SELECT s.crawl_id, s.feed, min(CASE WHEN s.run >= f.stop_after THEN s.page END) AS stop_page
  FROM streak s JOIN feeds f ON f.feed = s.feed GROUP BY s.crawl_id, s.feed
),
kept AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.crawl_id, h.article_id ORDER BY h.feed_ord, h.page, h.pos) AS first
  FROM hits h JOIN stops s USING (crawl_id, feed)
  WHERE h.hit AND (s.stop_page IS NULL OR h.page <= s.stop_page)
)
SELECT crawl_id, article_id, title, 'https://forum-a.example/articles/' || article_id AS url, category, author,
       created_at, post_date, views, assent, dissent, comments, fetched_at AS crawled_at
FROM kept WHERE first = 1
"""
_PLAIN = (r"CASE json_type(item, '$.NAME') "
          r"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(item, '$.NAME'), '^@WS@+|@WS@+$', '', 'g'), '[+-]?[0-9]+') "
          r"THEN TRY_CAST(regexp_replace(json_extract_string(item, '$.NAME'), '^@WS@+|@WS@+$', '', 'g') AS BIGINT) END "
          r"WHEN 'UBIGINT' THEN CAST(json_extract(item, '$.NAME') AS BIGINT) "
          r"WHEN 'BIGINT' THEN CAST(json_extract(item, '$.NAME') AS BIGINT) "
          r"WHEN 'DOUBLE' THEN CAST(trunc(CAST(json_extract(item, '$.NAME') AS DOUBLE)) AS BIGINT) END")
for _name in ("viewCount", "assentCount", "dissentCount", "noteCount"):
    ARTICLE_RECORDS_SQL = ARTICLE_RECORDS_SQL.replace(f"@COUNTER({_name})@", _PLAIN.replace("NAME", _name))
ARTICLE_RECORDS_SQL = ARTICLE_RECORDS_SQL.replace("@WS@", _WS)


# Reference SQL (DuckDB) for the post records of collect_posts (every column but
# description, whose HTML fallback has no SQL form), over captures, crawls and feeds.
POST_RECORDS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM captures WHERE source = 'posts' AND kind = 'list'),
k AS (
  SELECT c.* FROM c JOIN feeds f ON f.source = c.source AND f.feed = c.feed
  WHERE f.list_attempts IS NULL OR c.attempt <= f.list_attempts
),
t AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at, capture_id) AS rn
  FROM k WHERE status = 200 AND coalesce(json_valid(body), false)
),
pages AS (SELECT crawl_id, feed, page, body FROM t WHERE rn = 1),
plan AS (
  SELECT crawl_id, feed,
    max(ceil(coalesce(CASE WHEN json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                           THEN CAST(json_extract(body, '$.count') AS DOUBLE) END, 0)
             / greatest(coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                                      THEN json_array_length(body, '$.results') END, 0), 1))) AS n
  FROM pages WHERE page = 1 GROUP BY crawl_id, feed
),
planned AS (
  SELECT p.* FROM pages p JOIN plan USING (crawl_id, feed) WHERE p.page >= 1 AND p.page <= plan.n
),
items AS (
  SELECT crawl_id, feed, page, pos, json_extract(body, '$.results[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                                    THEN json_array_length(body, '$.results') ELSE 0 END AS BIGINT))) AS pos FROM planned)
),
bounds AS (
  SELECT crawl_id, replace(replace(trim(start_text), '.', '-'), '/', '-') AS s, replace(replace(trim(end_text), '.', '-'), '/', '-') AS e
  FROM crawls WHERE source = 'posts'
),
params AS (
  SELECT crawl_id,
    CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN try_strptime(s, '%Y%m%d')::DATE
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END AS sd,
    CASE WHEN regexp_full_match(e, '[0-9]{8}') THEN try_strptime(e, '%Y%m%d')::DATE
         WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d')::DATE END AS ed,
    s, e
  FROM bounds
),
params2 AS (
  SELECT *, (coalesce(s, '') = '' OR sd IS NOT NULL) AND (coalesce(e, '') = '' OR ed IS NOT NULL) AS valid FROM params
),
strs AS (
  SELECT i.*,
    json_extract_string(item, '$.createdat') AS createdat_raw,
    regexp_extract(json_extract_string(item, '$.createdat'), '([0-9]{4})[-/.]?([0-9]{2})[-/.]?([0-9]{2})', ['y', 'm', 'd']) AS ymd
  FROM items i
),
recs AS (
  SELECT s.crawl_id, s.feed, s.page, s.pos,
    CASE json_type(item, '$.id')
      WHEN 'VARCHAR' THEN nullif(regexp_replace(json_extract_string(item, '$.id'), '^@WS@+|@WS@+$', '', 'g'), '')
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(item, '$.id') = 'true' THEN '1' ELSE '0' END
      WHEN 'UBIGINT' THEN json_extract_string(item, '$.id')
      WHEN 'BIGINT' THEN json_extract_string(item, '$.id')
      WHEN 'DOUBLE' THEN CAST(CAST(trunc(CAST(json_extract(item, '$.id') AS DOUBLE)) AS BIGINT) AS VARCHAR) END AS id,
    nullif(regexp_replace(json_extract_string(item, '$.title'), '^@WS@+|@WS@+$', '', 'g'), '') AS title,
    nullif(regexp_replace(json_extract_string(item, '$.description'), '^@WS@+|@WS@+$', '', 'g'), '') AS description,
    @AUTHOR(name)@ AS author,
    @AUTHOR(headline)@ AS author_headline,
    @COUNTER(comment_count)@ AS comment_count,
    @COUNTER(like_count)@ AS like_count,
    @COUNTER(view_count)@ AS view_count,
    @COUNTER(save_count)@ AS save_count,
    regexp_replace(createdat_raw, '^@WS@+|@WS@+$', '', 'g') AS created_at,
    CASE WHEN ymd.y != '' THEN try_strptime(ymd.y || '-' || ymd.m || '-' || ymd.d, '%Y-%m-%d')::DATE END AS post_date
  FROM strs s
),
hits AS (
  SELECT r.*, coalesce(p.valid AND r.post_date IS NOT NULL AND (p.sd IS NULL OR r.post_date >= p.sd)
                       AND (p.ed IS NULL OR r.post_date <= p.ed), false) AS hit
  FROM recs r JOIN params2 p USING (crawl_id)
),
stats AS (
  SELECT pl.crawl_id, pl.feed, pl.page, count(h.pos) AS n_rows, count(*) FILTER (WHERE h.hit) AS hits
  FROM planned pl JOIN params2 USING (crawl_id)
  LEFT JOIN hits h ON h.crawl_id = pl.crawl_id AND h.feed = pl.feed AND h.page = pl.page
  GROUP BY pl.crawl_id, pl.feed, pl.page
),
streak AS (
  SELECT *, idx - coalesce(max(CASE WHEN hits > 0 THEN idx END) OVER (PARTITION BY crawl_id, feed ORDER BY page
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, feed ORDER BY page) AS idx FROM stats)
),
stops AS (
  SELECT s.crawl_id, s.feed, min(CASE WHEN s.run >= f.stop_after THEN s.page END) AS stop_page
  FROM streak s JOIN feeds f ON f.feed = s.feed GROUP BY s.crawl_id, s.feed
),
kept AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.crawl_id, h.id ORDER BY h.page, h.pos) AS first
  FROM hits h JOIN stops s USING (crawl_id, feed)
  WHERE h.hit AND (s.stop_page IS NULL OR h.page <= s.stop_page)
)
SELECT crawl_id, id, title, author, author_headline, comment_count, like_count, view_count, save_count,
       created_at, post_date
FROM kept WHERE first = 1
"""
_AUTHOR = (r"CASE WHEN json_type(item, '$.author') = 'OBJECT' "
           r"THEN nullif(regexp_replace(json_extract_string(item, '$.author.FIELD'), '^@WS@+|@WS@+$', '', 'g'), '') "
           r"WHEN json_type(item, '$.author') = 'VARCHAR' THEN CASE "
           r"WHEN json_valid(trim(json_extract_string(item, '$.author'))) "
           r"THEN CASE WHEN json_type(trim(json_extract_string(item, '$.author'))) = 'OBJECT' "
           r"THEN nullif(regexp_replace(json_extract_string(trim(json_extract_string(item, '$.author')), '$.FIELD'), '^@WS@+|@WS@+$', '', 'g'), '') END "
           r"ELSE PLAIN END END")
for _field, _plain in (("name", r"nullif(regexp_replace(json_extract_string(item, '$.author'), '^@WS@+|@WS@+$', '', 'g'), '')"),
                       ("headline", "NULL")):
    POST_RECORDS_SQL = POST_RECORDS_SQL.replace(f"@AUTHOR({_field})@", _AUTHOR.replace("FIELD", _field).replace("PLAIN", _plain))
for _name in ("comment_count", "like_count", "view_count", "save_count"):
    POST_RECORDS_SQL = POST_RECORDS_SQL.replace(f"@COUNTER({_name})@", _COUNTER.replace("NAME", _name))
POST_RECORDS_SQL = POST_RECORDS_SQL.replace("@WS@", _WS)
