"""The board jobs on a small board written for the test, with the records it must give."""

import datetime

import pytest

from forumflow.plans import reports
from forumflow.plans.collect import collect_board, collect_board_year
from forumflow.schemas import CAPTURES_SCHEMA, CRAWLS_SCHEMA, FEEDS_SCHEMA
from forumflow.sources.tables import Tables

NOW = datetime.datetime(2026, 1, 20, 3, 0)
POST = "https://board-b.example/xe/index.php?mid=jobqna&document_srl="
RANGE, YEAR = 1, 2


def row(srl, title, date, views="", replies="", css="", category="Jobs"):
    link = f'<a class="hx" href="/xe/jobqna?page=1&amp;document_srl={srl}">{title}</a>' if srl else f'<a href="/xe/about">{title}</a>'
    return (f'<tr class="{css}"><td class="cate">{category}</td><td class="title">{link}<a class="replyNum">{replies}</a></td>'
            f'<td class="time">{date}</td><td class="m_no">{views}</td></tr>')


def listing(*rows, links=""):
    return f"<table><tbody>{''.join(rows)}</tbody></table>{links}"


# Made-up board: page 3 is beyond the last linked page, post 12 moves to page 2 while the crawl runs.
PAGES = {
    1: listing(row(10, "Rules", "2026.01.15", css="notice"), row(11, "Overtime", "2026.01.15", "1,204", "[3]"),
               row(12, "Notice period", "2026.01.14", "7"), row(None, "No number", "2026.01.14"),
               links='<a href="/xe/jobqna?page=2">2</a><a href="/xe/jobqna?page=x">next</a>'),
    2: listing(row(12, "Notice period", "2026.01.14", "8"), row(13, "Old", "2025.12.31", "5"),
               row(14, "Recent", "2시간 전", "2"), row(15, "x", "2026.01.14")),
    3: listing(row(16, "Not planned", "2026.01.14")),
}
DETAIL = """<strong class="cate">Law</strong><div class="btm_area"><div class="side fr"><span>조회 수 <b>9,999</b></span>
<span>댓글 <b>4</b></span></div></div><div class="xe_content"><p>Paid<!-- x --> hours</p><script>a()</script></div>
<div class="rd_vote"><a><b>6</b></a><a><b>1</b></a></div><div class="tag_list"><a>#pay</a><a>#</a></div>"""


@pytest.fixture(scope="module")
def board(spark):
    captures = []

    def fetched(crawl, kind, page, item, body, status=200):
        url = f"{POST}{item}" if item else f"https://board-b.example/xe/jobqna?page={page}"
        captures.append((len(captures), crawl, "board", "jobqna", 1, kind, page, item, url, 1, status, body,
                         NOW + datetime.timedelta(seconds=len(captures))))

    for crawl in (RANGE, YEAR):
        for page, body in PAGES.items():
            fetched(crawl, "list", page, None, body)
    fetched(RANGE, "detail_html", None, "11", DETAIL)
    fetched(RANGE, "detail_html", None, "12", None, status=500)
    crawls = [(RANGE, "board", "range", "2026.01.16", "2026-01-01", None, NOW, None, True, NOW, None),
              (YEAR, "board", "year", None, None, 2026, NOW, None, False, NOW, None)]
    feeds = [("board", "jobqna", 1, "Jobs", 1, 20, "https://board-b.example/xe/jobqna?page={page}", 1, 1, 5, 3)]
    return lambda: Tables(spark.createDataFrame(captures, CAPTURES_SCHEMA), spark.createDataFrame(crawls, CRAWLS_SCHEMA),
                          spark.createDataFrame(feeds, FEEDS_SCHEMA))


def by_title(df):
    return {r["title"]: r.asDict() for r in df.collect()}


def test_range_crawl_with_details(board):
    got = by_title(collect_board(board()))
    assert set(got) == {"Overtime", "Notice period"}
    first = got["Overtime"]
    assert first["url"] == POST + "11" and first["post_date"] == datetime.date(2026, 1, 15)
    assert (first["views"], first["comments"], first["assent"], first["dissent"]) == (1204, 3, 6, 1)
    assert first["category"] == "Jobs" and first["tags"] == ["pay", ""] and first["content_text"] == "Paid\nhours"
    second = got["Notice period"]
    assert (second["views"], second["comments"], second["assent"], second["content_text"], second["tags"]) == (7, None, None, None, [])


def test_year_crawl_without_details(board):
    got = by_title(collect_board_year(board()))
    assert set(got) == {"Overtime", "Notice period", "No number", "Recent"}
    assert got["No number"]["document_srl"] is None and got["No number"]["url"] == "https://board-b.example/xe/about"
    assert got["Recent"]["date"] == "2시간 전" and got["Recent"]["post_date"] is None


def test_reports_count_all_ok_pages(board):
    hits = {(r["crawl_id"], r["page"]): (r["n_rows"], r["hits"]) for r in reports.page_hits(board()).collect()}
    assert hits == {(RANGE, 1): (4, 3), (RANGE, 2): (4, 1), (RANGE, 3): (1, 1),
                    (YEAR, 1): (4, 3), (YEAR, 2): (4, 2), (YEAR, 3): (1, 1)}
    first = {(r["crawl_id"], r["item_key"]): r["page"] for r in reports.dedup_first(board()).collect()}
    assert first == {(RANGE, "11"): 1, (RANGE, "12"): 1, (RANGE, "16"): 3, (YEAR, "11"): 1, (YEAR, "12"): 1,
                     (YEAR, "https://board-b.example/xe/about"): 1, (YEAR, "14"): 2, (YEAR, "16"): 3}


def test_crawl_report_and_fill_rate(board):
    got = {r["crawl_id"]: tuple(r)[2:] for r in reports.crawl_report(board()).collect()}
    assert got == {RANGE: (2, 3, 0, None, 4, 2, 1), YEAR: (2, 3, 0, None, 5, 4, 0)}
    assert [tuple(r) for r in reports.content_fill_rate(board()).collect()] == [(RANGE, 1, 2, 0.5)]


def test_selected_detail_pages(board):
    got = {r["item_id"]: (r["captured"], r["outcome"]) for r in reports.select_detail_pages(board()).collect()}
    assert got == {"11": (True, "ok"), "12": (True, "exhausted")}
