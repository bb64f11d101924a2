"""Crawl parameters and the row filters of the collect jobs (SQL predicates)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forumflow.functions.sql import case, lit, named
from forumflow.functions.text import bound_date, infer_year, normalize_date
from forumflow.profiles import ARTICLES, BOARD, POSTS, QUESTIONS

PARAMETER_COLUMNS = ["crawl_id", "source", "mode", "start_date", "end_date", "swapped", "valid"]


def crawl_parameters(crawls: DataFrame) -> DataFrame:
    """Date bounds per crawl, validated.

    Articles and board in range mode: both bounds required (read as normalize_dates),
    swapped when reversed. Questions and posts: optional bounds (YYYYMMDD or YYYY-MM-DD,
    '.' and '/' allowed), never swapped, a malformed one invalidates the crawl. Year mode:
    no bounds, valid when a target year is given.
    """
    closed_start, closed_end = normalize_date("start_text"), normalize_date("end_text")
    (open_start, start_bad), (open_end, end_bad) = bound_date("start_text"), bound_date("end_text")
    is_year = "(mode = 'year')"
    is_open = f"(source IN ({lit(QUESTIONS)}, {lit(POSTS)}) AND NOT {is_year})"
    is_closed = f"(source IN ({lit(ARTICLES)}, {lit(BOARD)}) AND NOT {is_year})"
    swapped = f"coalesce({closed_start} > {closed_end}, false)"
    start = case((is_open, open_start), (is_closed, case((swapped, closed_end), otherwise=closed_start)))
    end = case((is_open, open_end), (is_closed, case((swapped, closed_start), otherwise=closed_end)))
    valid = case((is_year, "target_year IS NOT NULL"),
                 (is_open, f"NOT {start_bad} AND NOT {end_bad}"),
                 (is_closed, f"{closed_start} IS NOT NULL AND {closed_end} IS NOT NULL"),
                 otherwise="false")
    return crawls.selectExpr("crawl_id", "source", "mode",
                             *named(start_date=start, end_date=end, swapped=f"({is_closed} AND {swapped})",
                                    valid=valid),
                             "target_year", "as_of", "max_pages", "with_detail", "started_at", "resumed_at",
                             "start_text", "end_text")


def date_hit(post_date: str) -> str:
    """Range filter on a joined parameter row: valid crawl, dated row, within optional bounds.

    Covers both the closed (bounds always present) and the open form of the range.
    """
    return (f"coalesce(valid AND {post_date} IS NOT NULL AND (start_date IS NULL OR {post_date} >= start_date) "
            f"AND (end_date IS NULL OR {post_date} <= end_date), false)")


def year_hit(date_text: str) -> str:
    """Year filter: the inferred year (first 20YY, else as-of year for relative dates) is the target."""
    return f"coalesce({infer_year(date_text, 'as_of')} = target_year, false)"


def row_hit(post_date: str, date_text: str) -> str:
    """The profile's item filter on dates: year filter in year mode, range filter otherwise."""
    return f"coalesce({case(('mode = ' + lit('year'), f'valid AND {year_hit(date_text)}'), otherwise=date_hit(post_date))}, false)"


def keyed(with_detail: str = "with_detail", document_srl: str = "document_srl") -> str:
    """filter_keyed: with details wanted, rows need a document id; otherwise all stay."""
    return f"(NOT coalesce({with_detail}, false) OR {document_srl} IS NOT NULL)"


# Reference SQL (DuckDB) for crawl_parameters over a table named crawls.
CRAWL_PARAMETERS_SQL = r"""
WITH b AS (
  SELECT *,
    try_strptime(nullif(regexp_extract(replace(replace(start_text, '.', '-'), '/', '-'), '(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS cs,
    try_strptime(nullif(regexp_extract(replace(replace(end_text, '.', '-'), '/', '-'), '(20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS ce,
    replace(replace(trim(start_text), '.', '-'), '/', '-') AS os_text,
    replace(replace(trim(end_text), '.', '-'), '/', '-') AS oe_text
  FROM crawls
), o AS (
  SELECT *,
    CASE WHEN regexp_full_match(os_text, '[0-9]{8}') THEN try_strptime(os_text, '%Y%m%d')::DATE
         WHEN regexp_full_match(os_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(os_text, '%Y-%m-%d')::DATE END AS os,
    CASE WHEN regexp_full_match(oe_text, '[0-9]{8}') THEN try_strptime(oe_text, '%Y%m%d')::DATE
         WHEN regexp_full_match(oe_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(oe_text, '%Y-%m-%d')::DATE END AS oe
  FROM b
)
SELECT crawl_id, source, mode,
  CASE WHEN mode = 'year' THEN NULL WHEN source IN ('questions', 'posts') THEN os WHEN cs > ce THEN ce ELSE cs END AS start_date,
  CASE WHEN mode = 'year' THEN NULL WHEN source IN ('questions', 'posts') THEN oe WHEN cs > ce THEN cs ELSE ce END AS end_date,
  (mode != 'year' AND source IN ('articles', 'board') AND coalesce(cs > ce, false)) AS swapped,
  CASE WHEN mode = 'year' THEN target_year IS NOT NULL
       WHEN source IN ('questions', 'posts') THEN
         (coalesce(os_text, '') = '' OR os IS NOT NULL) AND (coalesce(oe_text, '') = '' OR oe IS NOT NULL)
       ELSE cs IS NOT NULL AND ce IS NOT NULL END AS valid
FROM o
"""
