"""Jobs compared with their DuckDB reference SQL over the sf0.01 tables."""

import datetime
import os

import duckdb
import pytest

from forumflow import jobs
from forumflow.operators.filters import CRAWL_PARAMETERS_SQL
from forumflow.operators.listing import EXTRACT_BUILD_ID_SQL, PAGE_PLAN_COUNT_SQL, PAGE_PLAN_TOTAL_SQL
from forumflow.plans.collect import COLLECT_QUESTIONS_SQL
from forumflow.plans.reports import ATTEMPT_OUTCOME_SUMMARY_SQL, CAPTURE_DUPLICATES_SQL
from forumflow.sources.attempts import RESOLVE_ATTEMPTS_SQL

CASES = {
    "resolve_attempts": (jobs.resolve_attempts, RESOLVE_ATTEMPTS_SQL),
    "capture_duplicates": (jobs.capture_duplicates, CAPTURE_DUPLICATES_SQL),
    "crawl_parameters": (jobs.crawl_parameters, CRAWL_PARAMETERS_SQL),
    "extract_build_id": (jobs.extract_build_id, EXTRACT_BUILD_ID_SQL),
    "collect_questions": (jobs.collect_questions, COLLECT_QUESTIONS_SQL),
    "page_plan_count": (jobs.page_plan_count, PAGE_PLAN_COUNT_SQL),
    "page_plan_total": (jobs.page_plan_total, PAGE_PLAN_TOTAL_SQL),
    "attempt_outcome_summary": (jobs.attempt_outcome_summary, ATTEMPT_OUTCOME_SUMMARY_SQL),
}


def _norm(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("captures", "crawls", "feeds"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    expected = duck.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert _rows(df.collect()) == _rows(expected)


def test_article_records_match_reference_sql(spark, sf001, duck):
    from forumflow.plans.collect import ARTICLE_RECORDS_SQL
    df = jobs.collect_articles(spark, sf001).drop("content_text")
    expected = duck.execute(f"SELECT {', '.join(df.columns)} FROM ({ARTICLE_RECORDS_SQL})").fetchall()
    assert _rows(df.collect()) == _rows(expected)


def test_post_records_match_reference_sql(spark, sf001, duck):
    from forumflow.plans.collect import POST_RECORDS_SQL
    df = jobs.collect_posts(spark, sf001).drop("description")
    expected = duck.execute(f"SELECT {', '.join(df.columns)} FROM ({POST_RECORDS_SQL})").fetchall()
    assert _rows(df.collect()) == _rows(expected)
