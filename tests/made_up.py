"""Made-up crawls for tests: listing and detail pages as captured responses, with the settings they need."""

import datetime
import itertools
import json

from forumflow.schemas import CAPTURES_SCHEMA, CRAWLS_SCHEMA, FEEDS_SCHEMA
from forumflow.sources.tables import Tables

START = datetime.datetime(2026, 1, 1, 12)
FEEDS = [("articles", "life", 1, "Life", 0, 20, "https://a.example/{feed}?p={page}", 3, 3, 4, None),
         ("articles", "work", 2, "Work", 0, 20, "https://a.example/{feed}?p={page}", 3, 3, 4, None),
         ("board", "jobqna", 3, "Board", 1, 20, "https://b.example/?page={page}", 3, 3, 5, 3),
         ("questions", "q", 4, "Questions", 1, 20, "https://c.example/q/{page}", 3, None, 5, None),
         ("posts", "p", 5, "Posts", 1, 20, "https://c.example/p/{page}", 3, None, 5, None)]


class Crawls:
    """Collects crawls and captures and turns them into tables."""

    def __init__(self):
        self.crawls, self.captures, self.ids = [], [], itertools.count(1)

    def crawl(self, crawl_id, source, start="2025-01-01", end="2026-12-31", as_of=None, max_pages=None, with_detail=True, mode="range", year=None):
        as_of = as_of or START + datetime.timedelta(days=crawl_id)
        self.crawls.append((crawl_id, source, mode, start, end, year, as_of, max_pages, with_detail, as_of, None))

    def capture(self, crawl_id, source, feed, kind, url, body, page=None, item_id=None, status=200, attempt=1):
        rank = next(f[2] for f in FEEDS if f[1] == feed)
        n = next(self.ids)
        fetched = START + datetime.timedelta(days=crawl_id, seconds=n)
        self.captures.append((n, crawl_id, source, feed, rank, kind, page, item_id, url, attempt, status, body, fetched))

    def listing(self, crawl_id, source, feed, page, items, pages=9, status=200):
        """A listing page of (id, date text, title) items; ``pages`` is the total that it states."""
        url = next(f[6] for f in FEEDS if f[1] == feed).replace("{page}", str(page)).replace("{feed}", feed)
        if source == "articles":
            body = json.dumps({"totalPages": pages, "content": [{"id": i, "dateCreated": d, "title": title, "displayAuthor": {"nickname": f"by {i}"}}
                                                                for i, d, title in items]})
        elif source == "board":
            rows = "".join(f'<tr><td class="title"><a class="hx" href="/?document_srl={i}">{title}</a></td><td class="time">{d}</td>'
                           f'<td class="m_no">7</td></tr>' for i, d, title in items)
            body = f'<table><tbody>{rows}</tbody></table><a href="/?page={pages}">{pages}</a>'
        else:
            body = json.dumps({"count": pages * max(1, len(items)), "results": [
                {"id": i, "createdat": d, "title": title, "description": f"about {title}", "author_name": "Kim", "author": "Kim"} for i, d, title in items]})
        self.capture(crawl_id, source, feed, "list", url, body if status == 200 else "busy", page=page, status=status)

    def detail(self, crawl_id, source, item_id, text, kind="detail_json", status=200):
        state = json.dumps({"props": {"pageProps": {"result": {"content": text}}}})
        if source == "board":
            kind, body = "detail_html", f'<div class="xe_content">{text}</div><div class="tag_list"><a>#pay</a></div>'
        else:
            body = state if kind == "detail_json" else f'<script id="__NEXT_DATA__" type="application/json">{state}</script>'
        feed = "jobqna" if source == "board" else "life"
        self.capture(crawl_id, source, feed, kind, f"https://x.example/{source}/{kind}/{item_id}", body, item_id=str(item_id), status=status)

    def tables(self, spark):
        return Tables(spark.createDataFrame(self.captures, CAPTURES_SCHEMA), spark.createDataFrame(self.crawls, CRAWLS_SCHEMA),
                      spark.createDataFrame(FEEDS, FEEDS_SCHEMA))
