"""Effective response per fetched URL under each profile's attempt policy.

A crawler fetches a URL up to N times. Attempts above the feed's limit are ignored. A
terminal attempt is ``ok`` (status 200 with a usable body: valid JSON for JSON kinds,
any body for HTML kinds), ``missing`` (articles: 403 or 404) or ``auth_error``
(questions and posts: 401); everything else is a failed attempt that is retried. The
effective response is the earliest terminal attempt by (fetched_at, capture_id); a URL
without one is ``exhausted``.

Both jobs here group by (crawl_id, url) with partial aggregation, so repeated deliveries
of one capture collapse before the shuffle and a hot URL cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions.json_values import parsed_json
from forumflow.functions.sql import lit
from forumflow.profiles import ARTICLES, JSON_LIST_SOURCES, KINDS, POSTS, QUESTIONS

RESOLVE_COLUMNS = ["crawl_id", "url", "source", "feed", "kind", "page", "item_id", "outcome",
                   "capture_id", "status", "n_attempts"]


def is_json_kind(source: str = "source", kind: str = "kind") -> str:
    return (f"({kind} = 'detail_json' OR ({kind} = 'list' AND {source} IN "
            f"({', '.join(lit(x) for x in JSON_LIST_SOURCES)})))")


KNOWN_KIND = f"kind IN ({', '.join(lit(k) for k in KINDS)})"

OUTCOME_OF_OK = (f"CASE WHEN ok THEN 'ok' "
                 f"WHEN source = {lit(ARTICLES)} AND status IN (403, 404) THEN 'missing' "
                 f"WHEN source IN ({lit(QUESTIONS)}, {lit(POSTS)}) AND status = 401 THEN 'auth_error' END")


def _within_policy(captures: DataFrame, feeds: DataFrame) -> DataFrame:
    limits = feeds.select("source", "feed", "list_attempts", "detail_attempts")
    joined = captures.join(limits, ["source", "feed"], "left")
    limit = "CASE WHEN kind IN ('list', 'home') THEN list_attempts ELSE detail_attempts END"
    return joined.filter(f"{limit} IS NULL OR attempt <= {limit}").drop("list_attempts", "detail_attempts")


def resolve_attempts(captures: DataFrame, feeds: DataFrame, detail: bool = False) -> DataFrame:
    """One row per (crawl_id, url): outcome, effective capture and status, attempts counted.

    With ``detail`` two more columns are kept: ``effective_at`` (fetched_at of the
    effective row) and ``first_at`` (of the first attempt).
    """
    c = _within_policy(captures.select("capture_id", "crawl_id", "source", "feed", "kind", "page", "item_id",
                                       "url", "attempt", "status", "body", "fetched_at"), feeds)
    c = c.selectExpr("crawl_id", "url", "source", "feed", "kind", "page", "item_id", "capture_id", "status",
                     "fetched_at",
                     f"status = 200 AND {KNOWN_KIND} AND CASE WHEN {is_json_kind()} THEN coalesce({parsed_json('body')} IS NOT NULL,"
                     f" false) ELSE body IS NOT NULL END AS ok")
    c = c.selectExpr("crawl_id", "url", "source", "feed", "kind", "page", "item_id", "capture_id", "status",
                     "fetched_at", f"{OUTCOME_OF_OK} AS outcome")
    agg = c.groupBy("crawl_id", "url").agg(
        F.any_value("source").alias("source"),
        F.any_value("feed").alias("feed"),
        F.any_value("kind").alias("kind"),
        F.expr("any_value(page, true)").alias("page"),
        F.expr("any_value(item_id, true)").alias("item_id"),
        F.expr("min(CASE WHEN outcome IS NOT NULL THEN struct(fetched_at, capture_id, status, outcome) END)")
        .alias("eff"),
        F.count_distinct("capture_id").alias("n_attempts"),
        F.min("fetched_at").alias("first_at"),
    )
    out = agg.selectExpr(
        "crawl_id", "url", "source", "feed", "kind", "page", "item_id",
        "coalesce(eff.outcome, 'exhausted') AS outcome", "eff.capture_id AS capture_id", "eff.status AS status",
        "n_attempts", "eff.fetched_at AS effective_at", "first_at")
    return out if detail else out.select(*RESOLVE_COLUMNS)


def classified(captures: DataFrame, feeds: DataFrame, where: str | None = None) -> DataFrame:
    """Attempts within the policy with their ``outcome`` (NULL for a failed one).

    Only ok attempts keep their content: JSON kinds as ``doc`` (VARIANT, parsed once), HTML kinds as
    ``body``. What is derived from it before ``effective`` never has to be shuffled.
    ``where`` (SQL) narrows the captures first and is pushed down to the scan.
    """
    c = captures if where is None else captures.filter(where)
    c = _within_policy(c.select("capture_id", "crawl_id", "source", "feed", "feed_ord", "kind", "page",
                                "item_id", "url", "attempt", "status", "body", "fetched_at"), feeds)
    json_kind = is_json_kind()
    c = c.selectExpr("*", f"CASE WHEN {json_kind} AND status = 200 THEN {parsed_json('body')} END AS doc")
    c = c.selectExpr("*", f"coalesce(status = 200 AND {KNOWN_KIND} AND CASE WHEN {json_kind} THEN doc IS NOT NULL "
                          f"ELSE body IS NOT NULL END, false) AS ok")
    return c.selectExpr("capture_id", "crawl_id", "source", "feed", "feed_ord", "kind", "page", "item_id", "url",
                        "fetched_at", f"CASE WHEN ok AND NOT {json_kind} THEN body END AS body", "doc",
                        f"{OUTCOME_OF_OK} AS outcome")


def effective(attempts: DataFrame, by_item: bool = False) -> DataFrame:
    """The attempt that settles each (crawl_id, url), with all columns of ``attempts`` (see ``classified``).

    A URL that no attempt settled keeps its first one, with outcome ``exhausted``.

    ``by_item`` groups detail pages by (crawl_id, item_id, url): the same result, since a
    detail URL belongs to one item, but captures already partitioned by (crawl_id,
    item_id) for a join with wanted ids are then aggregated without a second shuffle.
    """
    keys = ["crawl_id", "item_id", "url"] if by_item else ["crawl_id", "url"]
    rest = [c for c in attempts.columns if c not in keys]
    one = attempts.groupBy(*keys).agg(
        F.expr(f"min_by(struct({', '.join(rest)}), struct(outcome IS NULL, fetched_at, capture_id))").alias("eff"))
    return one.selectExpr(*keys, *[f"eff.{c}" for c in rest if c != "outcome"],
                          "coalesce(eff.outcome, 'exhausted') AS outcome")


def effective_ok(captures: DataFrame, feeds: DataFrame, where: str | None = None,
                 by_item: bool = False) -> DataFrame:
    """Effective responses whose outcome is ok, one per (crawl_id, url), with ``doc`` or ``body``."""
    return effective(classified(captures, feeds, where), by_item).filter("outcome = 'ok'").drop("outcome")


# Reference SQL (DuckDB) for resolve_attempts over tables named captures and feeds.
RESOLVE_ATTEMPTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM captures),
k AS (
  SELECT c.* FROM c LEFT JOIN feeds f ON f.source = c.source AND f.feed = c.feed
  WHERE (CASE WHEN c.kind IN ('list', 'home') THEN f.list_attempts ELSE f.detail_attempts END) IS NULL
     OR c.attempt <= (CASE WHEN c.kind IN ('list', 'home') THEN f.list_attempts ELSE f.detail_attempts END)
),
o AS (
  SELECT *, CASE
    WHEN status = 200 AND (CASE WHEN kind = 'detail_json' OR (kind = 'list' AND source IN ('articles', 'questions', 'posts'))
                                THEN coalesce(json_valid(body), false) ELSE body IS NOT NULL END) THEN 'ok'
    WHEN source = 'articles' AND status IN (403, 404) THEN 'missing'
    WHEN source IN ('questions', 'posts') AND status = 401 THEN 'auth_error' END AS outcome
  FROM k
),
t AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at, capture_id) AS rn
  FROM o WHERE outcome IS NOT NULL
),
g AS (
  SELECT crawl_id, url, any_value(source) AS source, any_value(feed) AS feed, any_value(kind) AS kind,
         max(page) AS page, max(item_id) AS item_id, count(DISTINCT capture_id) AS n_attempts
  FROM k GROUP BY crawl_id, url
)
SELECT g.crawl_id, g.url, g.source, g.feed, g.kind, g.page, g.item_id, coalesce(t.outcome, 'exhausted') AS outcome,
       t.capture_id, t.status, g.n_attempts
FROM g LEFT JOIN t ON t.crawl_id = g.crawl_id AND t.url = g.url AND t.rn = 1
"""
