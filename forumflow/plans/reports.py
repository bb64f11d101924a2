"""Coverage reports over crawls: page statistics, stop points, matches, bodies, backlogs
and capture quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumflow.functions.json_values import field, id_text, parsed_json, vtype
from forumflow.functions.sql import case, lit
from forumflow.operators.cutoffs import empty_page_stop, feed_stops, page_stats, zero_hit_stop
from forumflow.operators.dedup import first_wins
from forumflow.operators.listing import board_pages_of, board_rows, embedded_state, json_items, list_outcomes, \
    list_pages, links_plan
from forumflow.operators.records import BOARD_ROW_KEPT, article_id, board_row_fields
from forumflow.plans.collect import Stages, all_stages, article_stages, board_keys, board_stages, question_stages
from forumflow.profiles import (ARTICLE_DETAIL_JSON_URL, ARTICLES, BOARD, BOARD_POST_URL_PREFIX,
                                BOARD_SAVE_EVERY, JSON_LIST_SOURCES)
from forumflow.sources.attempts import is_json_kind, resolve_attempts
from forumflow.sources.tables import Tables, read_captures_in_file_order


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _page_hits_of(stages: list[Stages]) -> DataFrame:
    return _union([page_stats(s.listed).select("crawl_id", "feed", "page", "n_rows", "hits") for s in stages])


def page_hits(t: Tables) -> DataFrame:
    """Raw rows and matching rows per ok listing page of every crawl, before dedup."""
    return _page_hits_of(list(all_stages(t, with_bodies=False).values()))


def zero_hit_cutoff(t: Tables) -> DataFrame:
    stats = page_hits(t)
    return zero_hit_stop(stats, t.feeds)


def empty_page_cutoff(t: Tables) -> DataFrame:
    stages = [board_stages(t, mode, with_details=False) for mode in ("range", "year")]
    return empty_page_stop(_page_hits_of(stages), t.feeds)


def feed_counts_of(stage: Stages) -> DataFrame:
    feeds_seen = stage.listed.select("crawl_id", "feed").distinct()
    matched = stage.matched.groupBy("crawl_id", "feed").agg(F.count("*").alias("matched"))
    kept = stage.records.groupBy("crawl_id", "feed").agg(F.count("*").alias("kept"))
    return feeds_seen.join(matched, ["crawl_id", "feed"], "left").join(kept, ["crawl_id", "feed"], "left") \
        .select("crawl_id", "feed", F.coalesce("matched", F.lit(0)).alias("matched"),
                F.coalesce("kept", F.lit(0)).alias("kept"))


def feed_counts(t: Tables) -> DataFrame:
    """Per crawl and feed: matches after the cut before dedup, and output rows first seen there."""
    stages = all_stages(t, with_bodies=False)
    return _union([feed_counts_of(s) for s in stages.values()])


def fill_rate_of(records: DataFrame) -> DataFrame:
    """Per crawl: records with a non-empty body, all records, and their ratio."""
    counts = records.groupBy("crawl_id").agg(F.expr("count_if(coalesce(length(content_text) > 0, false))")
                                             .alias("filled"), F.count("*").alias("total"))
    return counts.selectExpr("crawl_id", "filled", "total", "CAST(filled / total AS DOUBLE) AS rate")


def content_fill_rate(t: Tables) -> DataFrame:
    """Per articles or board crawl: records with a non-empty body, over all records."""
    parts = [article_stages(t).records, board_stages(t, "range").records]
    return _union([fill_rate_of(r) for r in parts])


def _plans(stages: dict[str, Stages]) -> DataFrame:
    return _union([s.plan.select("crawl_id", "feed", F.col("n_pages").cast("long").alias("pages_planned"))
                   for s in stages.values()])


def crawl_report(t: Tables) -> DataFrame:
    """Per (crawl_id, feed): pages planned, ok and failed, stop page, matches, kept rows
    and kept rows with a body."""
    outcomes = list_outcomes(t)  # first, as it resolves the listing pages that all stages read
    stages = all_stages(t)
    plans = _plans(stages).groupBy("crawl_id", "feed").agg(F.max("pages_planned").alias("pages_planned"))
    outcomes = outcomes.groupBy("crawl_id", "feed").agg(F.expr("count_if(outcome = 'ok')").alias("pages_ok"),
                                                                F.expr("count_if(outcome != 'ok')").alias("pages_failed"))
    stops = feed_stops(_page_hits_of(list(stages.values())), t.feeds)
    matched = _union([s.matched.groupBy("crawl_id", "feed").agg(F.count("*").alias("matched"))
                      for s in stages.values()])
    kept = _union([s.records.groupBy("crawl_id", "feed").agg(
        F.count("*").alias("kept"),
        F.expr("count_if(coalesce(length(content_text) > 0, false))").alias("bodies_filled"))
        for k, s in stages.items() if k in ("articles", "board", "board_year")]
        + [s.records.groupBy("crawl_id", "feed").agg(F.count("*").alias("kept"),
                                                     F.lit(0).cast("long").alias("bodies_filled"))
           for k, s in stages.items() if k in ("questions", "posts")])
    keys = _union([plans.select("crawl_id", "feed"), outcomes.select("crawl_id", "feed")]).distinct()
    # Only crawls known to the crawl table are reported.
    keys = keys.join(t.crawls.select("crawl_id"), "crawl_id", "left_semi")
    out = keys.join(plans, ["crawl_id", "feed"], "left").join(outcomes, ["crawl_id", "feed"], "left") \
        .join(stops, ["crawl_id", "feed"], "left").join(matched, ["crawl_id", "feed"], "left") \
        .join(kept, ["crawl_id", "feed"], "left")
    return out.selectExpr("crawl_id", "feed",
                          "coalesce(pages_planned, 0L) AS pages_planned", "coalesce(pages_ok, 0L) AS pages_ok",
                          "coalesce(pages_failed, 0L) AS pages_failed", "CAST(stop_page AS INT) AS stop_page",
                          "coalesce(matched, 0L) AS matched", "coalesce(kept, 0L) AS kept",
                          "coalesce(bodies_filled, 0L) AS bodies_filled")


def _detail_targets(t: Tables) -> DataFrame:
    """Deduplicated records (before bodies) of crawls that want details: (crawl_id, source, item_id)."""
    arts = article_stages(t, with_bodies=False).records.filter(F.col("with_detail")) \
        .select("crawl_id", F.lit(ARTICLES).alias("source"), F.col("article_id").alias("item_id"))
    boards = [board_stages(t, mode, with_details=False).records.filter(F.col("with_detail"))
              .select("crawl_id", F.lit(BOARD).alias("source"), F.col("document_srl").alias("item_id"))
              for mode in ("range", "year")]
    return _union([arts, *boards]).filter(F.col("item_id").isNotNull())


def select_detail_pages(t: Tables) -> DataFrame:
    """Detail pages a crawl needs, for kept ids only, with whether and how they were captured."""
    targets = _detail_targets(t)
    details = t.captures.filter("kind IN ('detail_json', 'detail_html')")
    outcomes = resolve_attempts(details, t.feeds)
    rank = F.when(F.col("outcome") == "ok", 1).when(F.col("outcome") == "missing", 2) \
        .when(F.col("outcome") == "exhausted", 3).otherwise(4)
    best = outcomes.filter(F.col("item_id").isNotNull()).groupBy("crawl_id", "item_id").agg(
        F.min_by("outcome", rank).alias("outcome"))
    out = targets.join(best, ["crawl_id", "item_id"], "left")
    return out.select("crawl_id", "source", "item_id", F.col("outcome").isNotNull().alias("captured"), "outcome")


def detail_backlog(t: Tables) -> DataFrame:
    """Detail pages still to fetch, with the URL to request and the reason."""
    from forumflow.operators.listing import extract_build_id
    pages = select_detail_pages(t).filter(F.col("outcome").isNull() | (F.col("outcome") != "ok"))
    builds = extract_build_id(t)
    joined = pages.join(builds, "crawl_id", "left")
    prefix, suffix = ARTICLE_DETAIL_JSON_URL.split("{build}")
    mid, end = suffix.split("{id}")
    url = F.when(F.col("source") == ARTICLES,
                 F.when(F.col("build_id").isNotNull(),
                        F.concat(F.lit(prefix), F.col("build_id"), F.lit(mid), F.col("item_id"), F.lit(end)))) \
        .otherwise(F.concat(F.lit(BOARD_POST_URL_PREFIX), F.col("item_id")))
    reason = F.when(F.col("outcome").isNull(), F.lit("not_captured")).otherwise(F.col("outcome"))
    return joined.select("crawl_id", "source", "item_id", url.alias("url"), reason.alias("reason"))


def attempt_outcome_summary(t: Tables) -> DataFrame:
    """Per source, kind, day and outcome: URLs, attempts and URLs that needed retries."""
    r = resolve_attempts(t.captures, t.feeds, detail=True)
    day = F.to_date(F.coalesce("effective_at", "first_at"))
    return r.groupBy("source", "kind", day.alias("day"), "outcome").agg(
        F.count("*").alias("n_urls"), F.sum("n_attempts").alias("n_attempts"),
        F.count_if(F.col("n_attempts") > 1).alias("n_retried"))


TABLE_TAG = r"(?i)<table[\s>/]"


def unparsable_captures(t: Tables) -> DataFrame:
    """Status-200 responses whose body cannot be used, one row per (capture_id, reason)."""
    c = t.captures.filter("status = 200").selectExpr(
        "capture_id", "crawl_id", "source", "kind", "url", "body", f"{is_json_kind()} AS json_kind")
    c = c.selectExpr("*", f"CASE WHEN json_kind THEN {parsed_json('body')} END AS doc")
    items_type = case((f"source = {lit(ARTICLES)}", vtype(field("doc", "$.content"))),
                      otherwise=vtype(field("doc", "$.results")))
    reason = case(
        ("json_kind AND doc IS NULL", "'invalid_json'"),
        (f"json_kind AND kind = 'list' AND NOT coalesce(startswith({items_type}, 'ARRAY'), false)",
         "'no_items_array'"),
        (f"source = {lit(ARTICLES)} AND kind = 'detail_html' AND {embedded_state('body')} IS NULL",
         "'no_embedded_state'"),
        (f"source = {lit(BOARD)} AND kind = 'list' AND NOT coalesce(body RLIKE {lit(TABLE_TAG)}, false)",
         "'no_table'"))
    out = c.selectExpr("capture_id", "crawl_id", "source", "kind", "url", f"{reason} AS reason") \
        .filter("reason IS NOT NULL")
    return out.dropDuplicates(["capture_id", "reason"])


def capture_duplicates(t: Tables) -> DataFrame:
    """URLs with a capture delivered more than once, or fetched successfully more than once.

    Copies are first counted per capture (partial aggregation collapses them before the
    shuffle), then per URL; no distinct aggregate multiplies the rows.
    """
    per_capture = t.captures.groupBy("crawl_id", "url", "capture_id").agg(
        F.count("*").alias("copies"), F.expr("max(status = 200)").alias("ok"))
    agg = per_capture.groupBy("crawl_id", "url").agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_captures"),
        F.expr("count_if(ok)").alias("n_ok"))
    return agg.filter("n_rows > n_captures OR n_ok > 1")


LATE_AFTER_SECONDS = 3600
LATE_BLOCK_ROWS = 1 << 20


def late_captures(t: Tables, block_rows: int = LATE_BLOCK_ROWS) -> DataFrame:
    """Rows stored after an earlier-stored row of the same crawl and file fetched over an
    hour later, with the largest such lag.

    The running maximum of fetched_at in storage order is computed in blocks of
    ``block_rows`` rows: block maxima are combined first (a small window over blocks),
    then each block runs its own window seeded with the maximum of the blocks before it.
    A crawl holding a large share of the rows therefore never lands in one window task.
    """
    spark = t.captures.sparkSession
    rows = read_captures_in_file_order(spark, t.captures_path).select(
        "capture_id", "crawl_id", "fetched_at", "file_path", "row_index",
        F.floor(F.col("row_index") / block_rows).alias("block"))
    micros = F.unix_micros("fetched_at")
    blocks = rows.groupBy("file_path", "crawl_id", "block").agg(F.max(micros).alias("block_max"))
    before = Window.partitionBy("file_path", "crawl_id").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seeds = blocks.select("file_path", "crawl_id", "block", F.max("block_max").over(before).alias("seed"))
    within = Window.partitionBy("file_path", "crawl_id", "block").orderBy("row_index") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.join(seeds, ["file_path", "crawl_id", "block"], "left") \
        .withColumn("prior_max", F.greatest(F.max(micros).over(within), F.col("seed")))
    lag = (F.col("prior_max") - micros) / F.lit(1e6)
    return ranked.filter(lag > LATE_AFTER_SECONDS).select("capture_id", "crawl_id", "fetched_at",
                                                         lag.cast("double").alias("lag_seconds"))


def resume_points(t: Tables) -> DataFrame:
    """For board crawls that restarted: last page fetched before the stop, the page the
    saved progress pointed at, and how many pages were fetched on both sides of the restart."""
    resumed = t.crawls.filter(F.col("resumed_at").isNotNull() & (F.col("source") == BOARD)) \
        .select("crawl_id", "resumed_at")
    lists = t.captures.filter((F.col("source") == BOARD) & (F.col("kind") == "list") & (F.col("status") == 200)) \
        .select("crawl_id", "page", "fetched_at").join(resumed, "crawl_id")
    before = F.col("fetched_at") < F.col("resumed_at")
    per_page = lists.groupBy("crawl_id", "page").agg(F.max(before.cast("int")).alias("b"),
                                                     F.max((~before).cast("int")).alias("a"))
    agg = per_page.groupBy("crawl_id").agg(
        F.max(F.when(F.col("b") == 1, F.col("page"))).alias("last"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("refetched"))
    out = resumed.join(agg, "crawl_id", "left")
    last = F.coalesce("last", F.lit(0))
    return out.select("crawl_id", last.cast("int").alias("last_page_before"),
                      (F.floor(last / BOARD_SAVE_EVERY) * BOARD_SAVE_EVERY).cast("int").alias("saved_page"),
                      F.coalesce("refetched", F.lit(0)).cast("long").alias("refetched"))


def listing_ids(t: Tables) -> DataFrame:
    """Ids of every ok listing item (all pages), as the collect jobs read them."""
    items = json_items(list_pages(t, JSON_LIST_SOURCES))
    item_id = case((f"source = {lit(ARTICLES)}", article_id()), otherwise=id_text(field("item", "$.id")))
    json_ids = items.selectExpr("crawl_id", "feed", "page", "pos", f"{item_id} AS item_id")
    rows = board_rows(board_pages_of(t)).filter(BOARD_ROW_KEPT)
    board_ids = rows.selectExpr("crawl_id", "feed", "page", "pos", *board_row_fields()).selectExpr(
        "crawl_id", "feed", "page", "pos", "document_srl AS item_id")
    return json_ids.unionByName(board_ids).filter(F.col("item_id").isNotNull())


def shifted_items(t: Tables) -> DataFrame:
    """Items listed at two or more positions within one crawl's feed."""
    ids = listing_ids(t)
    agg = ids.groupBy("crawl_id", "feed", "item_id").agg(
        F.count_distinct("page", "pos").alias("n_times"),
        F.min("page").alias("first_page"), F.max("page").alias("last_page"))
    return agg.filter(F.col("n_times") >= 2)


def questions_completion_cutoff(t: Tables) -> DataFrame:
    """The questions feed's early stop in page completion order, as a concurrent crawler
    counts it: pages are taken in the order their effective responses arrived.

    Per (crawl_id, feed): k, the page at which the streak reached k (stop_page) and when
    it arrived, how many pages were counted up to it, how many ok pages arrived later and
    were dropped, and the matching items those dropped pages held.
    """
    stage = question_stages(t)
    pages = stage.stats.join(
        stage.items.groupBy("crawl_id", "feed", "page").agg(F.min("fetched_at").alias("arrived_at")),
        ["crawl_id", "feed", "page"])
    pages = pages.join(t.feeds.select("feed", "stop_after"), "feed")
    order = Window.partitionBy("crawl_id", "feed").orderBy("arrived_at", "page")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.row_number().over(order)
    marked = pages.withColumn("idx", idx).withColumn("hit_idx", F.when(F.col("hits") > 0, F.col("idx")))
    marked = marked.withColumn("streak", F.col("idx") - F.coalesce(F.max("hit_idx").over(running), F.lit(0)))
    stop = marked.groupBy("crawl_id", "feed").agg(
        F.first("stop_after").alias("k"),
        F.min_by(F.struct("idx", "page", "arrived_at"),
                 F.when(F.col("streak") >= F.col("stop_after"), F.col("idx"))).alias("s"))
    joined = marked.join(stop, ["crawl_id", "feed"])
    after = F.col("s.idx").isNotNull() & (F.col("idx") > F.col("s.idx"))
    return joined.groupBy("crawl_id", "feed").agg(
        F.first("k").cast("int").alias("k"),
        F.first(F.col("s.page")).alias("stop_page"),
        F.first(F.col("s.arrived_at")).alias("stopped_at"),
        F.count_if(~after).alias("pages_counted"),
        F.count_if(after).alias("pages_dropped"),
        F.sum(F.when(after, F.col("hits")).otherwise(0)).alias("hits_dropped"))


def limit_pages(t: Tables) -> DataFrame:
    """Board pages kept under the crawl's page cap (or the discovered total), with whether
    an ok capture exists for each."""
    parsed = board_pages_of(t)
    plan = links_plan(t, parsed).join(t.crawls.select("crawl_id", "max_pages"), "crawl_id")
    n = F.coalesce("max_pages", "n_pages")
    pages = plan.select("crawl_id", F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("page"),
                        n.alias("n")).filter(F.col("n") >= 1).drop("n")
    ok = list_pages(t, (BOARD,)).select("crawl_id", "page").distinct().withColumn("captured", F.lit(True))
    return pages.join(ok, ["crawl_id", "page"], "left") \
        .select("crawl_id", F.col("page").cast("int").alias("page"),
                F.coalesce("captured", F.lit(False)).alias("captured"))


ITEM_KEYS = {"articles": "article_id", "board": "item_key", "board_year": "item_key", "questions": "id", "posts": "id"}


def dedup_first(t: Tables) -> DataFrame:
    """First occurrence per crawl and key among the matching items of all ok pages."""
    parts = []
    for name, s in all_stages(t, with_bodies=False).items():
        hits = s.listed.filter("hit")
        hits = board_keys(hits) if name.startswith("board") else hits
        parts.append(hits.select("crawl_id", "source", F.col(ITEM_KEYS[name]).alias("item_key"), "feed", "feed_ord", "page", "pos"))
    return first_wins(_union(parts), ["crawl_id", "source", "item_key"]).drop("feed_ord")


def output_keys(t: Tables) -> DataFrame:
    """Where each output row of the collect jobs was first listed."""
    return _union([s.records.select("crawl_id", "source", F.col(ITEM_KEYS[name]).alias("item_key"), "feed", "page", "pos")
                   for name, s in all_stages(t, with_bodies=False).items()])


def order_first_seen(t: Tables) -> DataFrame:
    """Discovery rank (1-based, no gaps) of each output record within its crawl.

    Ranks are built per listing page: rows per (crawl, feed_ord, page) are counted, a
    running sum over those page counts gives each page's offset, and a window over the
    rows of one page (about 20) adds the position. No window holds a whole crawl's rows.
    """
    keyed = output_keys(t).join(t.feeds.select("feed", "feed_ord"), "feed")
    pages = keyed.groupBy("crawl_id", "feed_ord", "page").agg(F.count("*").alias("n"))
    before = Window.partitionBy("crawl_id").orderBy("feed_ord", "page") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = pages.select("crawl_id", "feed_ord", "page", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_page = Window.partitionBy("crawl_id", "feed_ord", "page").orderBy("pos")
    ranked = keyed.join(offsets, ["crawl_id", "feed_ord", "page"])
    return ranked.select("crawl_id", "item_key",
                         (F.col("offset") + F.row_number().over(in_page)).cast("long").alias("seq"))


def union_feeds(t: Tables) -> DataFrame:
    """Article records of all categories of a crawl, one per article id, with the number
    of categories it appeared in."""
    stage = article_stages(t, with_bodies=False)
    counts = stage.matched.groupBy("crawl_id", "article_id").agg(F.count_distinct("feed").alias("n_feeds"))
    return stage.records.join(counts, ["crawl_id", "article_id"]) \
        .select("crawl_id", "article_id", "feed", "page", "pos", "n_feeds")



# Reference SQL (DuckDB) for capture_duplicates over a table named captures.
CAPTURE_DUPLICATES_SQL = """
SELECT crawl_id, url, count(*) AS n_rows, count(DISTINCT capture_id) AS n_captures,
       count(DISTINCT CASE WHEN status = 200 THEN capture_id END) AS n_ok
FROM captures GROUP BY crawl_id, url
HAVING count(*) > count(DISTINCT capture_id) OR count(DISTINCT CASE WHEN status = 200 THEN capture_id END) > 1
"""


# Reference SQL (DuckDB) for attempt_outcome_summary, built on the resolve_attempts reference.
def _attempt_outcome_summary_sql() -> str:
    from forumflow.sources.attempts import RESOLVE_ATTEMPTS_SQL
    resolved = RESOLVE_ATTEMPTS_SQL.replace(
        "SELECT g.crawl_id, g.url, g.source, g.feed, g.kind, g.page, g.item_id, coalesce(t.outcome, 'exhausted') AS outcome,",
        "SELECT g.crawl_id, g.url, g.source, g.feed, g.kind, g.page, g.item_id, coalesce(t.outcome, 'exhausted') AS outcome,"
        " CAST(timezone('UTC', coalesce(t.fetched_at, g.first_at)) AS DATE) AS day,")
    resolved = resolved.replace("count(DISTINCT capture_id) AS n_attempts",
                                "count(DISTINCT capture_id) AS n_attempts, min(fetched_at) AS first_at")
    return f"""
SELECT source, kind, day, outcome, count(*) AS n_urls, CAST(sum(n_attempts) AS BIGINT) AS n_attempts,
       count(*) FILTER (WHERE n_attempts > 1) AS n_retried
FROM ({resolved}) GROUP BY source, kind, day, outcome
"""


ATTEMPT_OUTCOME_SUMMARY_SQL = _attempt_outcome_summary_sql()


def detail_latency(t: Tables) -> DataFrame:
    """Per articles or board crawl that wants details: how long after a post was listed its
    detail page was fetched successfully.

    One row per crawl: n_records (kept records), n_fetched (records with an ok detail
    response), and the median, 90th percentile and largest delay in seconds between the
    listing response and the first ok detail response. A crawler sizes its detail
    fetcher from these delays.
    """
    arts = article_stages(t, with_bodies=False).records.filter("with_detail") \
        .selectExpr("crawl_id", "article_id AS item_id", "fetched_at AS listed_at")
    boards = [board_stages(t, mode, with_details=False).records.filter("with_detail AND document_srl IS NOT NULL")
              .selectExpr("crawl_id", "document_srl AS item_id", "fetched_at AS listed_at") for mode in ("range", "year")]
    records = _union([arts, *boards])
    details = t.captures.filter("kind IN ('detail_json', 'detail_html') AND item_id IS NOT NULL")
    resolved = resolve_attempts(details, t.feeds, detail=True).filter("outcome = 'ok'") \
        .groupBy("crawl_id", "item_id").agg(F.min("effective_at").alias("fetched_at"))
    joined = records.join(resolved, ["crawl_id", "item_id"], "left").selectExpr(
        "crawl_id", "(unix_micros(fetched_at) - unix_micros(listed_at)) / 1e6 AS delay")
    agg = joined.groupBy("crawl_id").agg(
        F.count("*").alias("n_records"), F.count("delay").alias("n_fetched"),
        F.expr("percentile_approx(delay, array(0.5, 0.9), 10000)").alias("q"), F.max("delay").alias("max_delay"))
    return agg.selectExpr("crawl_id", "n_records", "n_fetched", "q[0] AS p50_delay", "q[1] AS p90_delay",
                          "max_delay")
