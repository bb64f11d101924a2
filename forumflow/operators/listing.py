"""Listing pages: page plans, item expansion and page-level extraction.

JSON listing bodies arrive parsed (VARIANT) from ``effective_ok``; items are expanded with
``posexplode_outer`` so that an empty page keeps one row and stays visible to the page
cutoffs. Board listing pages go through one Arrow UDF that returns every table row's raw
parts, which are then expanded the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions import markup_udfs
from forumflow.functions.json_values import NUMERIC, field, parsed_json, vtype
from forumflow.functions.sql import case, lit
from forumflow.profiles import ARTICLES, BOARD, BOARD_ABSURD_PAGES, BOARD_FALLBACK_PAGES, JSON_LIST_SOURCES, \
    POSTS, QUESTIONS
from forumflow.session import materialize
from forumflow.sources.attempts import classified, effective, effective_ok
from forumflow.sources.tables import Tables

ITEMS_ARRAY = case((f"source = {lit(ARTICLES)}", "try_variant_get(doc, '$.content', 'array<variant>')"),
                   otherwise="try_variant_get(doc, '$.results', 'array<variant>')")


def list_pages(t: Tables, sources: tuple[str, ...]) -> DataFrame:
    """Effective ok listing responses of the given profiles (rows without a page number
    are not listing pages and are left out).

    When a job has prepared all listing pages at once (``share_list_pages``), the
    profiles' pages are taken from there instead of being resolved again.
    """
    where = f"source IN ({', '.join(lit(s) for s in sources)})"
    if "list_responses" in t.shared:
        return t.shared["list_responses"].filter(f"outcome = 'ok' AND page IS NOT NULL AND {where}").drop("outcome")
    return effective_ok(t.captures, t.feeds, f"kind = 'list' AND page IS NOT NULL AND {where}")


def share_list_pages(t: Tables) -> None:
    """Resolve and parse every listing response once for a job that reads all profiles."""
    if "list_responses" not in t.shared:
        t.shared["list_responses"] = materialize(effective(classified(t.captures, t.feeds, "kind = 'list'")), "list_responses")


def list_outcomes(t: Tables) -> DataFrame:
    """Outcome of every listing URL of every crawl: (crawl_id, source, feed, page, url, outcome)."""
    share_list_pages(t)
    return t.shared["list_responses"].select("crawl_id", "source", "feed", "page", "url", "outcome")


def json_items(pages: DataFrame, *page_columns: str) -> DataFrame:
    """One row per element of a JSON listing page's item array (content or results).

    ``page_columns`` (SQL) are read from the page and repeated on its rows.
    ``pos`` is the 0-based array index and ``item`` the element (VARIANT). A page whose
    array is null, missing, empty or not an array gives one row with pos and item NULL.
    """
    return pages.selectExpr("crawl_id", "source", "feed", "feed_ord", "page", "url", "fetched_at",
                            *page_columns, f"posexplode_outer({ITEMS_ARRAY}) AS (pos, item)")


def explode_json_listing(t: Tables) -> DataFrame:
    items = json_items(list_pages(t, JSON_LIST_SOURCES))
    return items.selectExpr("crawl_id", "source", "feed", "feed_ord", "page", "pos", "to_json(item) AS item")


def _plan_rows(first_pages: DataFrame, feeds: DataFrame, first: int) -> DataFrame:
    """Expand (crawl_id, feed, n_pages) into one row per page first..first+n-1 with its URL."""
    with_n = first_pages.filter("n_pages > 0").join(feeds.select("feed", "list_url"), "feed")
    pages = with_n.selectExpr("crawl_id", "feed", "n_pages", "list_url",
                              f"explode(sequence({first}, n_pages + {first - 1})) AS page")
    return pages.selectExpr("crawl_id", "feed", "page",
                            "replace(replace(list_url, '{page}', CAST(page AS STRING)), '{feed}', feed) AS url",
                            "CAST(n_pages AS INT) AS n_pages")


def pages_by_count() -> str:
    """Page count that a question or post page states: ceil(count / size).

    count is the page's top-level count (missing or null is 0); size is the length of its
    results, or 1 if results is empty or missing.
    """
    count = case((f"{vtype(field('doc', '$.count'))} RLIKE {lit(NUMERIC)}",
                  "try_variant_get(doc, '$.count', 'double')"))
    size = "greatest(coalesce(size(try_variant_get(doc, '$.results', 'array<variant>')), 0), 1)"
    return f"CAST(ceil(coalesce({count}, 0D) / {size}) AS INT)"


def pages_by_total() -> str:
    """Page count that an article page states: totalPages (numbers only, truncated)."""
    return case((f"{vtype(field('doc', '$.totalPages'))} RLIKE {lit(NUMERIC)}",
                 "CAST(try_variant_get(doc, '$.totalPages', 'bigint') AS INT)"))


def first_page_plan(pages: DataFrame, first: int, stated: str) -> DataFrame:
    """Page count per (crawl, feed), as the feed's first page states it."""
    return pages.filter(f"page = {first}").groupBy("crawl_id", "feed").agg(F.expr(f"max({stated})").alias("n_pages"))


def page_plan_count(t: Tables) -> DataFrame:
    return _plan_rows(first_page_plan(list_pages(t, (QUESTIONS, POSTS)), 1, pages_by_count()), t.feeds, 1)


def page_plan_total(t: Tables) -> DataFrame:
    return _plan_rows(first_page_plan(list_pages(t, (ARTICLES,)), 0, pages_by_total()), t.feeds, 0)


def links_plan(t: Tables, parsed_pages: DataFrame) -> DataFrame:
    """Board page count per (crawl, feed): the largest page=N link on page 1, else 1100.

    Every board crawl gets a row: a page 1 that is not ok, shows no such link, or links
    to 5000 or more counts as the fallback.
    """
    first = parsed_pages.filter("page = 1").groupBy("crawl_id", "feed").agg(F.max("max_page_link").alias("max_link"))
    crawl_feeds = t.crawls.filter(f"source = {lit(BOARD)}").select("crawl_id", "source") \
        .join(t.feeds.select("source", "feed"), "source")
    n = case((f"max_link IS NOT NULL AND max_link < {BOARD_ABSURD_PAGES}", "max_link"),
             otherwise=str(BOARD_FALLBACK_PAGES))
    return crawl_feeds.join(first, ["crawl_id", "feed"], "left").selectExpr("crawl_id", "feed",
                                                                          f"CAST({n} AS INT) AS n_pages")


def page_plan_links(t: Tables) -> DataFrame:
    return links_plan(t, board_pages_of(t, page=1))


# The number in a link to a listing page. 18 digits are plenty to tell that a longer one is absurd.
LINKED_PAGE = "CAST(left(nullif(regexp_extract(lv_link, 'page=([0-9]+)', 1), ''), 18) AS BIGINT)"


def board_pages_of(t: Tables, page: int | None = None) -> DataFrame:
    """Effective ok board listing pages with their parsed rows (one UDF call per page)."""
    pages = list_pages(t, (BOARD,))
    if page is not None:
        pages = pages.filter(f"page = {int(page)}")
    parsed = pages.withColumn("parsed", markup_udfs.board_listing(F.col("body")))
    return parsed.selectExpr("crawl_id", "source", "feed", "feed_ord", "page", "url", "capture_id", "fetched_at",
                             "parsed.has_table AS has_table", f"array_max(transform(parsed.page_links, lv_link -> {LINKED_PAGE})) AS max_page_link",
                             "parsed.rows AS rows")


def board_rows(parsed_pages: DataFrame) -> DataFrame:
    """One row per tbody row of a parsed board page; a page without rows keeps one row
    with pos NULL."""
    exploded = parsed_pages.selectExpr("crawl_id", "source", "feed", "feed_ord", "page", "url", "fetched_at",
                                       "posexplode_outer(rows) AS (pos, row)")
    return exploded.selectExpr("crawl_id", "source", "feed", "feed_ord", "page", "url", "fetched_at", "pos", "row.*")


def explode_html_listing(t: Tables) -> DataFrame:
    rows = board_rows(board_pages_of(t))
    return rows.select("crawl_id", "feed", "page", "pos", "row_class", "title_html", "cate_text", "time_text",
                       "time_title", "views_text")


BUILD_ID = r'"buildId"\s*:\s*"([^"]+)"'


def extract_build_id(t: Tables) -> DataFrame:
    """Site build id per articles crawl, from its earliest home page that holds one."""
    homes = t.captures.filter(f"source = {lit(ARTICLES)} AND kind = 'home' AND status = 200")
    found = homes.selectExpr("crawl_id", "capture_id", "fetched_at",
                             f"nullif(regexp_extract(body, {lit(BUILD_ID)}, 1), '') AS build_id")
    return found.filter("build_id IS NOT NULL").groupBy("crawl_id").agg(
        F.expr("min_by(build_id, struct(fetched_at, capture_id))").alias("build_id"))


# Comments and whole script elements, whichever starts first, so that neither is looked for in the other.
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""
_SCRIPT_TAG = rf"""<script(?=[\s/>])(?:[^>=]++|=\s*{_ATTRIBUTE_VALUE}|=)*+>"""
COMMENT_OR_SCRIPT = rf"(?is)<!--.*?-->|{_SCRIPT_TAG}.*?</script"
SCRIPT_TEXT = rf"(?is)^{_SCRIPT_TAG}(.*)</script$"
# A script tag whose attribute named id, after any others, holds the name of the page state.
STATE_SCRIPT = (rf"(?is)^<script(?:[\s/]+(?!id[\s=])[^\s=>/]+(?:\s*=\s*{_ATTRIBUTE_VALUE})?)*+[\s/]+id\s*=\s*"
                r"""(?-i:"__NEXT_DATA__"|'__NEXT_DATA__'|__NEXT_DATA__(?=[\s>]))""")


def embedded_state(body: str = "body") -> str:
    """Parsed JSON held by a page's first __NEXT_DATA__ script; NULL when absent or invalid."""
    scripts = f"filter(regexp_extract_all({body}, {lit(COMMENT_OR_SCRIPT)}, 0), lv_s -> lv_s RLIKE {lit(STATE_SCRIPT)})"
    states = f"transform(slice({scripts}, 1, 1), lv_s -> regexp_extract(lv_s, {lit(SCRIPT_TEXT)}, 1))"
    return f"get(transform({states}, lv_text -> {parsed_json('lv_text')}), 0)"


def embedded_states(t: Tables) -> DataFrame:
    """(crawl_id, item_id, state, fetched_at): the first page state of each article as JSON text."""
    pages = effective_ok(t.captures, t.feeds, f"source = {lit(ARTICLES)} AND kind = 'detail_html'")
    states = pages.selectExpr("crawl_id", "item_id", "fetched_at", "capture_id", f"{embedded_state()} AS state") \
        .filter("state IS NOT NULL")
    return states.groupBy("crawl_id", "item_id").agg(
        F.expr("min_by(struct(to_json(state) AS state, fetched_at), struct(fetched_at, capture_id))").alias("s")).select("crawl_id", "item_id", "s.*")


def extract_embedded_json(t: Tables) -> DataFrame:
    return embedded_states(t).selectExpr("crawl_id", "item_id", "state",
                                         f"coalesce(startswith({vtype(field('try_parse_json(state)', '$.props.pageProps'))}, "
                                         f"'OBJECT'), false) AS has_props")


# Reference SQL (DuckDB) for extract_build_id over a table named captures.
EXTRACT_BUILD_ID_SQL = r"""
WITH h AS (
  SELECT crawl_id, capture_id, fetched_at, nullif(regexp_extract(body, '"buildId"\s*:\s*"([^"]+)"', 1), '') AS build_id
  FROM captures WHERE source = 'articles' AND kind = 'home' AND status = 200
)
SELECT crawl_id, arg_min(build_id, (fetched_at, capture_id)) AS build_id
FROM h WHERE build_id IS NOT NULL GROUP BY crawl_id
"""


# Reference SQL (DuckDB) for the effective ok listing pages of JSON feeds, over tables
# named captures and feeds; used by the page plan references below.
_JSON_LIST_PAGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM captures WHERE kind = 'list' AND source IN ({sources})),
k AS (
  SELECT c.* FROM c LEFT JOIN feeds f ON f.source = c.source AND f.feed = c.feed
  WHERE f.list_attempts IS NULL OR c.attempt <= f.list_attempts
),
t AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at, capture_id) AS rn
  FROM k WHERE status = 200 AND coalesce(json_valid(body), false)
     OR (source = 'articles' AND status IN (403, 404)) OR (source IN ('questions', 'posts') AND status = 401)
)
SELECT crawl_id, feed, page, body FROM t WHERE rn = 1 AND status = 200
"""

# Reference SQL (DuckDB) for page_plan_count.
PAGE_PLAN_COUNT_SQL = """
WITH pages AS ({pages}),
n AS (
  SELECT crawl_id, feed,
    CAST(max(ceil(coalesce(CASE WHEN json_type(body, '$.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                THEN CAST(json_extract(body, '$.count') AS DOUBLE) END, 0)
             / greatest(coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                                      THEN json_array_length(body, '$.results') END, 0), 1))) AS INT) AS n_pages
  FROM pages WHERE page = 1 GROUP BY crawl_id, feed
)
SELECT n.crawl_id, n.feed, CAST(p AS INT) AS page,
       replace(replace(f.list_url, '{{page}}', CAST(p AS VARCHAR)), '{{feed}}', n.feed) AS url, n.n_pages
FROM n JOIN feeds f ON f.feed = n.feed, unnest(range(1, n.n_pages + 1)) AS r(p)
WHERE n.n_pages > 0
""".format(pages=_JSON_LIST_PAGES_SQL.format(sources="'questions', 'posts'"))

# Reference SQL (DuckDB) for page_plan_total.
PAGE_PLAN_TOTAL_SQL = """
WITH pages AS ({pages}),
n AS (
  SELECT crawl_id, feed,
    CAST(max(CASE WHEN json_type(body, '$.totalPages') IN ('UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(body, '$.totalPages') AS BIGINT)
                  WHEN json_type(body, '$.totalPages') = 'DOUBLE'
                  THEN CAST(trunc(CAST(json_extract(body, '$.totalPages') AS DOUBLE)) AS BIGINT) END) AS INT) AS n_pages
  FROM pages WHERE page = 0 GROUP BY crawl_id, feed
)
SELECT n.crawl_id, n.feed, CAST(p AS INT) AS page,
       replace(replace(f.list_url, '{{page}}', CAST(p AS VARCHAR)), '{{feed}}', n.feed) AS url, n.n_pages
FROM n JOIN feeds f ON f.feed = n.feed, unnest(range(0, n.n_pages)) AS r(p)
WHERE n.n_pages > 0
""".format(pages=_JSON_LIST_PAGES_SQL.format(sources="'articles'"))
