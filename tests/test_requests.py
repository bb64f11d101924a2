"""A request for all posts between two dates, on hand-written crawls of all profiles."""

import csv
import datetime
import os

import pytest

from forumflow.plans.requests import collect_between
from tests.made_up import Crawls


def made_up_crawls():
    made = Crawls()
    made.crawl(1, "articles", start="2020-01-01", end="2020-01-02", with_detail=False)  # its own bounds don't matter
    made.crawl(2, "articles")
    made.listing(1, "articles", "life", 0, [(1, "2026-01-01", "old title"), (2, "2026-01-10", "two, \"quoted\""), (3, "2026-01-11", "late")], pages=0)
    made.listing(2, "articles", "work", 1, [(1, "2026-01-02", "again"), ("x", "2026-01-02", "no id")])
    made.listing(2, "articles", "life", 5, [(1, "2026-01-03", "new title"), (4, "2025-12-31", "early")])
    made.detail(1, "articles", 1, "first body")
    made.detail(2, "articles", 1, " ")
    made.crawl(3, "board")
    made.listing(3, "board", "jobqna", 9, [(7, "2026.01.04", "board post")], pages=1)
    made.detail(3, "board", 7, "one<br>two")
    made.crawl(4, "questions", start="bad", end=None)
    made.listing(4, "questions", "q", 3, [(8, "2026-01-05T23:00:00+09:00", "why")])
    return made


def test_each_post_once_with_its_latest_body(spark, tmp_path):
    found = collect_between(made_up_crawls().tables(spark), "2026/01/10", "2026.01.01", str(tmp_path / "out"))
    day = datetime.date
    assert sorted(map(tuple, found.collect())) == [
        ("articles", "1", "new title", "by 1", day(2026, 1, 3), "https://forum-a.example/articles/1", "first body"),
        ("articles", "2", "two, \"quoted\"", "by 2", day(2026, 1, 10), "https://forum-a.example/articles/2", None),
        ("board", "7", "board post", None, day(2026, 1, 4), "https://board-b.example/xe/index.php?mid=jobqna&document_srl=7", "one\ntwo"),
        ("questions", "8", "why", "Kim", day(2026, 1, 5), None, "about why")]
    written = {}
    for name in ("articles", "board", "questions", "posts"):
        assert os.path.isfile(tmp_path / "out" / f"{name}.csv")
        with open(tmp_path / "out" / f"{name}.csv", encoding="utf-8-sig", newline="") as file:
            written[name] = list(csv.DictReader(file))
    assert [(r["title"], r["author"], r["content_text"], r["tags"]) for r in written["articles"]] == [
        ("two, \"quoted\"", "by 2", "", ""), ("new title", "by 1", "first body", "")]
    assert [(r["date"], r["views"], r["tags"], r["content_text"]) for r in written["board"]] == [("2026.01.04", "7", "pay", "one\ntwo")]
    assert [r["id"] for r in written["questions"]] == ["8"] and written["posts"] == []
    assert sorted(n for n in os.listdir(tmp_path / "out") if not n.startswith(".")) == ["articles.csv", "board.csv", "posts.csv", "questions.csv"]


def test_unreadable_dates_stop_before_any_work(spark, tmp_path):
    for start, end in (("soon", "2026-01-01"), ("2026-01-01", "2026-02-30")):
        with pytest.raises(ValueError):
            collect_between(made_up_crawls().tables(spark), start, end, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
