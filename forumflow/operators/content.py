"""Article bodies from detail JSON and from the page state embedded in detail HTML.

The body of a detail document is found in the page props root (pageProps, else
props.pageProps), in the first of six containers whose post object yields a non-empty
text. Candidate selection runs on VARIANT values inside the JVM; only the chosen raw
candidates (one per container, mostly a single one) go through the guarded
markup-to-text UDF, as one array per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions import markup_udfs
from forumflow.functions.json_values import field, is_object_cheap, page_props, raw_content
from forumflow.functions.sql import lit
from forumflow.operators.listing import embedded_state
from forumflow.profiles import ARTICLES, CONTENT_CONTAINERS
from forumflow.sources.attempts import effective_ok
from forumflow.sources.tables import Tables

CONTAINERS = CONTENT_CONTAINERS
KIND_RANK = "CASE WHEN kind = 'detail_json' THEN 0 ELSE 1 END"
DETAIL_DOC = f"CASE WHEN kind = 'detail_json' THEN doc ELSE {embedded_state('body')} END"
DETAIL_KINDS_SQL = f"source = {lit(ARTICLES)} AND kind IN ('detail_json', 'detail_html')"


def with_containers(docs: DataFrame) -> DataFrame:
    """Adds ``containers``: the six container values of the page props root, in order."""
    rooted = docs.selectExpr("*", f"{page_props('doc')} AS root")
    return rooted.selectExpr(*[c for c in docs.columns],
                             "array(" + ", ".join(field("root", f"$.{n}") for n in CONTAINERS) + ") AS containers")


def detail_docs(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Parsed article detail documents: (crawl_id, feed, item_id, kind, doc, fetched_at, capture_id).

    detail_json responses give their JSON; detail_html responses the JSON of their
    embedded page state. ``ids`` (crawl_id and item_id, or item_id alone) limits the work to
    wanted articles before responses are resolved.
    """
    captures = t.captures.filter(DETAIL_KINDS_SQL)
    if ids is not None:
        captures = captures.join(ids, ids.columns, "left_semi")
    pages = effective_ok(captures, t.feeds, by_item=True)
    return pages.selectExpr("crawl_id", "feed", "item_id", "kind", "fetched_at", "capture_id", f"{DETAIL_DOC} AS doc") \
        .filter("doc IS NOT NULL")


def located(docs: DataFrame) -> DataFrame:
    """locate_content per document: ``doc`` gives way to ``body``, the text of the first container that has one."""
    rest = [c for c in docs.columns if c != "doc"]
    raws = with_containers(docs).selectExpr(*rest, f"transform(containers, lv_c -> {raw_content('lv_c')}) AS raws")
    cleaned = raws.withColumn("cleaned", markup_udfs.html_text_guarded_array(F.col("raws")))
    return cleaned.selectExpr(*rest, "get(filter(cleaned, lv_x -> coalesce(length(lv_x) > 0, false)), 0) AS body")


def locate_content(t: Tables) -> DataFrame:
    one = located(detail_docs(t)).groupBy("crawl_id", "item_id", "kind").agg(
        F.expr("min_by(body, struct(fetched_at, capture_id))").alias("body"))
    return one.select("crawl_id", "item_id", "kind", "body")


def _post_objects(t: Tables) -> DataFrame:
    """Per detail document and container that is an object: ``c`` with the container's name and its raw body (NULL if none)."""
    names = "array(" + ", ".join(lit(n) for n in CONTAINERS) + ")"
    objs = (f"transform(containers, (lv_c, lv_i) -> struct(get({names}, lv_i) AS container, "
            f"{is_object_cheap('lv_c')} AS is_object, {raw_content('lv_c')} AS raw))")
    return with_containers(detail_docs(t)).selectExpr("crawl_id", "feed", "item_id", "kind", "fetched_at", "capture_id",
                                                      f"explode({objs}) AS c").filter("c.is_object")


def raw_bodies(t: Tables) -> DataFrame:
    """Article bodies before cleaning: (crawl_id, feed, item_id, kind, container, html), from the first document of each kind."""
    one = _post_objects(t).groupBy("crawl_id", "item_id", "kind", F.col("c.container").alias("container")).agg(
        F.expr("min_by(struct(feed, c.raw AS html), struct(fetched_at, capture_id))").alias("b"))
    return one.select("crawl_id", "b.feed", "item_id", "kind", "container", "b.html").filter("html IS NOT NULL")


def pick_content(t: Tables) -> DataFrame:
    """Per detail document and container that is an object: its cleaned body (NULL if none).

    An article with a JSON document and an embedded page state gives rows for both, told apart by ``kind``.
    """
    rows = _post_objects(t).groupBy("crawl_id", "item_id", "kind", F.col("c.container").alias("container")).agg(
        F.expr("min_by(struct(c.raw), struct(fetched_at, capture_id))").alias("b"))
    return rows.select("crawl_id", "item_id", "kind", "container", markup_udfs.html_text_guarded(F.col("b.raw")).alias("content"))


def detail_fallback(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Body per (crawl_id, item_id): from the detail JSON when it yields one, else from the
    embedded state of the detail HTML page; source_kind says which (json, html or NULL)."""
    details = t.captures.filter(DETAIL_KINDS_SQL).filter("item_id IS NOT NULL").select("crawl_id", "item_id")
    if ids is not None:
        details = details.join(ids, ids.columns, "left_semi")
    details = details.distinct()
    bodies = located(detail_docs(t, ids)).filter("coalesce(length(body) > 0, false)")
    best = bodies.groupBy("crawl_id", "item_id").agg(
        F.expr(f"min_by(struct(body, kind), struct({KIND_RANK}, fetched_at, capture_id))").alias("b"))
    out = details.join(best, ["crawl_id", "item_id"], "left")
    return out.selectExpr("crawl_id", "item_id", "b.body AS body",
                          "CASE b.kind WHEN 'detail_json' THEN 'json' WHEN 'detail_html' THEN 'html' END AS source_kind")
