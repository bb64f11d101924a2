"""Latest-state merge: merging the same crawls again changes nothing; crawl by crawl equals all at once."""

from forumflow import jobs
from forumflow.plans.analytics import latest_view, merge_latest, unified_records
from forumflow.sources.tables import load_tables
from tests.made_up import Crawls


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_is_idempotent_and_incremental(spark, sf0001):
    t = load_tables(spark, sf0001)
    records = unified_records(t, with_content=False).cache()
    once = merge_latest(None, records)
    twice = merge_latest(once, records)
    assert _rows(latest_view(once)) == _rows(latest_view(twice))
    crawl_ids = sorted(r[0] for r in records.select("crawl_id").distinct().collect())
    standing = None
    for crawl_id in crawl_ids:
        standing = merge_latest(standing, records.filter(f"crawl_id = {crawl_id}"))
    assert _rows(latest_view(standing)) == _rows(latest_view(once))
    records.unpersist()


def test_records_merge_into_the_table_of_a_folder(spark, tmp_path):
    """Hand-written crawls: a later batch brings a newer crawl, and merging it again changes nothing."""
    made = Crawls()
    made.crawl(1, "board", mode="year", year=2026, with_detail=False)
    made.listing(1, "board", "jobqna", 1, [(7, "2026.01.04", "seen in year mode"), (8, "2026.01.03", "first title")], pages=1)
    made.crawl(2, "questions")
    made.listing(2, "questions", "q", 1, [(8, "2026-01-03", "a question")], pages=1)
    first = {("board", "7", "seen in year mode", 1, 1, 1), ("board", "8", "first title", 1, 1, 1), ("questions", "8", "a question", 2, 2, 1)}

    def merged(name):
        for table in ("captures", "crawls", "feeds"):
            getattr(made.tables(spark), table).write.parquet(str(tmp_path / name / f"{table}.parquet"))
        found = jobs.merge_latest_records(spark, str(tmp_path / name), folder=str(tmp_path / "standing"))
        return {(r.source, r.item_id, r.title, r.last_crawl_id, r.first_crawl_id, r.n_crawls) for r in found.collect()}

    assert merged("one") == first
    assert merged("again") == first
    made = Crawls()
    made.crawl(5, "board")
    made.listing(5, "board", "jobqna", 1, [(8, "2026.01.03", "new title")], pages=1)
    assert merged("later") == first - {("board", "8", "first title", 1, 1, 1)} | {("board", "8", "new title", 5, 1, 2)}
