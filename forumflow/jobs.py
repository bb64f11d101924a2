"""Entry points: every job as a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds ``captures.parquet``, ``crawls.parquet`` and ``feeds.parquet``. Jobs
that write (tables, CSV, streams) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a folder of its own, and return what they wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from forumflow.operators import content, listing
from forumflow.operators.filters import PARAMETER_COLUMNS, crawl_parameters as _crawl_parameters
from forumflow.plans import analytics, collect, coverage, export, fields, reports, requests, steps, texts
from forumflow.session import apply_required_conf, require_checkpoint_dir
from forumflow.sources import ingest
from forumflow.sources.attempts import resolve_attempts as _resolve_attempts
from forumflow.sources.standing import StandingTable
from forumflow.sources.tables import Tables, load_tables
from forumflow.streaming import jobs as streaming


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    apply_required_conf(spark)
    return load_tables(spark, data_dir)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job, inside the shared checkpoint folder."""
    return os.path.join(require_checkpoint_dir(spark), "forumflow", f"{name}-{uuid.uuid4().hex[:12]}")


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's output table and return it read back (the lineage ends at the table)."""
    path = work_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def _stream_source(data_dir: str) -> str:
    """The captures of a data folder as a stream source: a folder of files, or the single
    parquet file expressed as a pattern under its folder."""
    path = os.path.join(data_dir, "captures.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(data_dir, "capture[s].parquet")


# Sources, attempts and listings

def resolve_attempts(spark, data_dir):
    t = _tables(spark, data_dir)
    return _resolve_attempts(t.captures, t.feeds)


def ingest_captures(spark, data_dir):
    t = _tables(spark, data_dir)
    return ingest.ingest_captures(spark, t.captures_path, t.feeds, work_dir(spark, "ingest_captures"))


def unparsable_captures(spark, data_dir):
    return _written(spark, reports.unparsable_captures(_tables(spark, data_dir)), "quarantine")


def page_plan_count(spark, data_dir):
    return listing.page_plan_count(_tables(spark, data_dir))


def page_plan_total(spark, data_dir):
    return listing.page_plan_total(_tables(spark, data_dir))


def page_plan_links(spark, data_dir):
    return listing.page_plan_links(_tables(spark, data_dir))


def explode_json_listing(spark, data_dir):
    return listing.explode_json_listing(_tables(spark, data_dir))


def explode_html_listing(spark, data_dir):
    return listing.explode_html_listing(_tables(spark, data_dir))


def extract_build_id(spark, data_dir):
    return listing.extract_build_id(_tables(spark, data_dir))


def extract_embedded_json(spark, data_dir):
    return listing.extract_embedded_json(_tables(spark, data_dir))


# Records and cleaning steps

def project_articles(spark, data_dir):
    return steps.project_articles(_tables(spark, data_dir))


def project_questions(spark, data_dir):
    return steps.project_questions(_tables(spark, data_dir))


def project_posts(spark, data_dir):
    return steps.project_posts(_tables(spark, data_dir))


def extract_board_rows(spark, data_dir):
    return steps.extract_board_rows(_tables(spark, data_dir))


def extract_board_detail(spark, data_dir):
    return steps.extract_board_detail(_tables(spark, data_dir))


def project_export(spark, data_dir):
    return export.project_export(_tables(spark, data_dir))


def normalize_dates(spark, data_dir):
    return steps.normalize_dates(_tables(spark, data_dir))


def parse_wall_dates(spark, data_dir):
    return steps.parse_wall_dates(_tables(spark, data_dir))


def infer_years(spark, data_dir):
    return steps.infer_years(_tables(spark, data_dir))


def clean_counters(spark, data_dir):
    return steps.clean_counters(_tables(spark, data_dir))


def clean_text_fields(spark, data_dir):
    return steps.clean_text_fields(_tables(spark, data_dir))


def canonicalize_urls(spark, data_dir):
    return steps.canonicalize_urls(_tables(spark, data_dir))


def html_to_text(spark, data_dir):
    return steps.html_to_text(_tables(spark, data_dir))


def extract_main_content(spark, data_dir):
    return steps.extract_main_content(_tables(spark, data_dir))


def decode_authors(spark, data_dir):
    return steps.decode_authors(_tables(spark, data_dir))


def pick_content(spark, data_dir):
    return content.pick_content(_tables(spark, data_dir))


def locate_content(spark, data_dir):
    return content.locate_content(_tables(spark, data_dir))


def pivot_labelled_counters(spark, data_dir):
    return steps.pivot_labelled_counters(_tables(spark, data_dir))


def collect_tags(spark, data_dir):
    return steps.collect_tags(_tables(spark, data_dir))


# Filters

def crawl_parameters(spark, data_dir):
    return _crawl_parameters(_tables(spark, data_dir).crawls).select(*PARAMETER_COLUMNS)


def filter_date_closed(spark, data_dir):
    return steps.filter_date_closed(_tables(spark, data_dir))


def filter_date_open(spark, data_dir):
    return steps.filter_date_open(_tables(spark, data_dir))


def filter_year(spark, data_dir):
    return steps.filter_year(_tables(spark, data_dir))


def filter_numeric_id(spark, data_dir):
    return steps.filter_numeric_id(_tables(spark, data_dir))


def filter_board_rows(spark, data_dir):
    return steps.filter_board_rows(_tables(spark, data_dir))


def filter_keyed(spark, data_dir):
    return steps.filter_keyed(_tables(spark, data_dir))


# Joins

def merge_detail(spark, data_dir):
    records = collect.board_stages(_tables(spark, data_dir), "range").records
    return records.select("crawl_id", "document_srl", "url", "category", "date", "views", "assent", "dissent",
                          "comments", "tags", "content_text", "content_html")


def attach_content(spark, data_dir):
    return collect.article_stages(_tables(spark, data_dir)).records.select("crawl_id", "article_id", "content_text")


def detail_fallback(spark, data_dir):
    return content.detail_fallback(_tables(spark, data_dir))


def select_detail_pages(spark, data_dir):
    return reports.select_detail_pages(_tables(spark, data_dir))


def detail_backlog(spark, data_dir):
    return _written(spark, reports.detail_backlog(_tables(spark, data_dir)), "detail_backlog")


# Aggregations, windows, order and sets

def dedup_first(spark, data_dir):
    return reports.dedup_first(_tables(spark, data_dir))


def page_hits(spark, data_dir):
    return reports.page_hits(_tables(spark, data_dir))


def feed_counts(spark, data_dir):
    return reports.feed_counts(_tables(spark, data_dir))


def content_fill_rate(spark, data_dir):
    return reports.content_fill_rate(_tables(spark, data_dir))


def zero_hit_cutoff(spark, data_dir):
    return reports.zero_hit_cutoff(_tables(spark, data_dir))


def empty_page_cutoff(spark, data_dir):
    return reports.empty_page_cutoff(_tables(spark, data_dir))


def questions_completion_cutoff(spark, data_dir):
    return reports.questions_completion_cutoff(_tables(spark, data_dir))


def order_first_seen(spark, data_dir):
    return reports.order_first_seen(_tables(spark, data_dir))


def limit_pages(spark, data_dir):
    return reports.limit_pages(_tables(spark, data_dir))


def union_feeds(spark, data_dir):
    return reports.union_feeds(_tables(spark, data_dir))


def unified_posts(spark, data_dir):
    return analytics.unified_posts(_tables(spark, data_dir))


# Whole collect jobs

def collect_articles(spark, data_dir):
    """Article table, plus its reports: matches per feed and body fill rate per crawl."""
    t = _tables(spark, data_dir)
    stage = collect.article_stages(t)
    stage.records = _written(spark, stage.records, "articles")
    _written(spark, reports.feed_counts_of(stage), "articles_feed_counts")
    _written(spark, reports.fill_rate_of(stage.records), "articles_fill_rate")
    return stage.records.select(*collect.ARTICLE_COLUMNS)


def collect_board(spark, data_dir):
    return _written(spark, collect.collect_board(_tables(spark, data_dir)), "board")


def collect_board_year(spark, data_dir):
    return _written(spark, collect.collect_board_year(_tables(spark, data_dir)), "board_year")


def collect_questions(spark, data_dir):
    return _written(spark, collect.collect_questions(_tables(spark, data_dir)), "questions")


def collect_posts(spark, data_dir):
    return _written(spark, collect.collect_posts(_tables(spark, data_dir)), "posts")


def collect_between(spark, data_dir, start="2025.03.20", end="2026/03/15"):
    """Every post dated between two typed dates; also written as one CSV file per profile."""
    return requests.collect_between(_tables(spark, data_dir), start, end, work_dir(spark, "collect_between"))


def export_csv(spark, data_dir):
    return export.export_csv(_tables(spark, data_dir), work_dir(spark, "export_csv"))


def merge_exports(spark, data_dir):
    """Export all crawls as CSV and merge the files into one table that holds each post once."""
    t, folder = _tables(spark, data_dir), work_dir(spark, "export_csv")
    export.export_csv(t, folder)
    return _written(spark, export.merge_exports(spark, folder, export.folder_names(t)), "merged_exports")


# Reports

def crawl_report(spark, data_dir):
    return _written(spark, reports.crawl_report(_tables(spark, data_dir)), "crawl_report")


def attempt_outcome_summary(spark, data_dir):
    return reports.attempt_outcome_summary(_tables(spark, data_dir))


def capture_duplicates(spark, data_dir):
    return reports.capture_duplicates(_tables(spark, data_dir))


def late_captures(spark, data_dir):
    return reports.late_captures(_tables(spark, data_dir))


def resume_points(spark, data_dir):
    return reports.resume_points(_tables(spark, data_dir))


def detail_latency(spark, data_dir):
    return reports.detail_latency(_tables(spark, data_dir))


def shifted_items(spark, data_dir):
    return reports.shifted_items(_tables(spark, data_dir))


def coverage_gaps(spark, data_dir):
    return coverage.coverage_gaps(_tables(spark, data_dir))


def vanished_posts(spark, data_dir):
    return coverage.vanished_posts(_tables(spark, data_dir))


def listing_backlog(spark, data_dir):
    return _written(spark, coverage.listing_backlog(_tables(spark, data_dir)), "listing_backlog")


def field_drift(spark, data_dir):
    return fields.field_drift(_tables(spark, data_dir))


def payload_fields(spark, data_dir):
    return fields.payload_fields(_tables(spark, data_dir))


# Analytics across crawls

def merge_latest_records(spark, data_dir, folder=None):
    """Each post's latest state. With a ``folder``, the records are merged into the table that stands there."""
    records = analytics.unified_records(_tables(spark, data_dir), include_board_year=True, with_content=False)
    table = StandingTable(spark, folder or work_dir(spark, "latest_records"), ["source", "item_id"])
    table.upsert(analytics.latest_state(records), analytics.merge_states)
    state = table.read()
    return analytics.latest_view(analytics.latest_state(records) if state is None else state)


def daily_post_counts(spark, data_dir):
    return analytics.daily_post_counts(_tables(spark, data_dir))


def author_activity(spark, data_dir):
    return analytics.author_activity(_tables(spark, data_dir))


def tag_frequency(spark, data_dir):
    return analytics.tag_frequency(_tables(spark, data_dir))


def top_viewed_posts(spark, data_dir):
    return analytics.top_viewed_posts(_tables(spark, data_dir))


def word_trends(spark, data_dir):
    return texts.word_trends(_tables(spark, data_dir))


def search_posts(spark, data_dir, searches=None, k=10):
    """The posts that match each search text best; without ``searches``, a list of texts, every board tag is looked up."""
    t = _tables(spark, data_dir)
    asked = analytics.tag_frequency(t).selectExpr("tag AS search") if searches is None else \
        spark.createDataFrame([(s,) for s in searches], "search string")
    return texts.search_posts(t, asked, k)


def body_changes(spark, data_dir):
    return texts.body_changes(_tables(spark, data_dir))


def counter_deltas(spark, data_dir):
    return analytics.counter_deltas(_tables(spark, data_dir))


def new_posts_per_crawl(spark, data_dir):
    return analytics.new_posts_per_crawl(_tables(spark, data_dir))


def approx_distinct_authors(spark, data_dir):
    return analytics.approx_distinct_authors(_tables(spark, data_dir))


def approx_view_quantiles(spark, data_dir):
    return analytics.approx_view_quantiles(_tables(spark, data_dir))


# Streaming: each job keeps its progress and its table in `folder`. Called again with the same
# folder it reads only new files; without one it starts in a new folder.

def incremental_ingest(spark, data_dir, folder=None):
    t = _tables(spark, data_dir)
    return streaming.incremental_ingest(spark, _stream_source(data_dir), t.feeds, folder or work_dir(spark, "ingest_stream"))


def stream_dedup(spark, data_dir, folder=None):
    t = _tables(spark, data_dir)
    return streaming.stream_dedup(spark, _stream_source(data_dir), t.feeds, folder or work_dir(spark, "dedup_stream"))


def stream_attempt_outcomes(spark, data_dir, folder=None):
    t = _tables(spark, data_dir)
    return streaming.stream_attempt_outcomes(spark, _stream_source(data_dir), t.feeds,
                                             folder or work_dir(spark, "outcome_stream"))


def stream_page_hits(spark, data_dir, folder=None):
    t = _tables(spark, data_dir)
    return streaming.stream_page_hits(spark, _stream_source(data_dir), t.feeds, t.crawls,
                                      folder or work_dir(spark, "page_hit_stream"))
