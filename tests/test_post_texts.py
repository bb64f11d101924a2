"""Words per month against plain Python, and changed bodies on hand-written detail pages."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forumflow.plans.collect import collect_articles, collect_board, collect_board_year, collect_posts, collect_questions
from forumflow.plans.texts import body_changes, search_posts, word_trends
from forumflow.sources.tables import load_tables
from tests.made_up import Crawls


def test_word_trends_match_plain_count(spark, sf001):
    t = load_tables(spark, sf001)
    clock = {r.crawl_id: (r.as_of, r.crawl_id) for r in t.crawls.collect()}
    latest = {}
    for source, rows, key, body in (("articles", collect_articles(t), "article_id", "content_text"), ("board", collect_board(t), "document_srl", "content_text"),
                                    ("board", collect_board_year(t), "document_srl", "content_text"),
                                    ("questions", collect_questions(t), "id", "description"), ("posts", collect_posts(t), "id", "description")):
        for r in rows.select(key, "crawl_id", "post_date", "title", body).toLocalIterator():
            if r[0] is not None and r.post_date is not None:
                row = clock[r.crawl_id], r.post_date, r.title, r[4]
                latest[source, r[0]] = max(latest.get((source, r[0]), row), row, key=lambda x: x[0])
    counts, months = defaultdict(Counter), Counter()
    for (source, _), (_, day, title, body) in latest.items():
        month = source, day.replace(day=1)
        months[month] += 1
        counts[month].update({w.lower() for text in (title, body) for w in re.findall(r"[^\W_]+", text or "")})
    expected = {(*month, word): (n, n / months[month]) for month, c in counts.items() for word, n in c.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in word_trends(load_tables(spark, sf001)).collect()} == expected
    assert len(expected) > 1000


def test_words_ignore_case_and_do_not_span_title_and_body(spark):
    made = Crawls()
    made.crawl(1, "questions")
    made.listing(1, "questions", "q", 1, [(1, "2026-01-05", "한국A-b B"), (2, "2026-01-06", "_"), (3, "2026-02-01", "B")], pages=1)
    found = {(r.month.month, r.word): (r.n_posts, r.share) for r in word_trends(made.tables(spark)).collect()}
    assert found == {(1, "한국a"): (1, 0.5), (1, "b"): (1, 0.5), (1, "about"): (2, 1.0), (2, "b"): (1, 1.0), (2, "about"): (1, 1.0)}


@pytest.mark.parametrize("source", ["articles", "board"])
def test_body_changes(spark, source):
    made = Crawls()
    for crawl in (3, 1, 2):
        made.crawl(crawl, source)
    bodies = {10: ("a b", "between", "a\n\n b"), 11: ("a b", "a b", "A b"), 12: ("only once", None, None), 13: ("a", "b", " "),
              14: (None, "same", "same"), 15: ("x", None, "y")}
    for item, texts in bodies.items():
        for crawl, text in enumerate(texts, 1):
            if text is not None:
                made.detail(crawl, source, item, text)
    made.detail(3, source, 12, "busy", status=500)
    found = {int(r.item_id): (r.first_crawl_id, r.last_crawl_id, r.changed) for r in body_changes(made.tables(spark)).collect()}
    assert found == {10: (1, 3, False), 11: (1, 3, True), 12: (1, 1, None), 13: (1, 3, None), 14: (2, 3, False), 15: (1, 3, True)}


def test_article_body_falls_back_to_the_page(spark):
    made = Crawls()
    for crawl in (1, 2):
        made.crawl(crawl, "articles")
        made.detail(crawl, "articles", 5, "from the page", kind="detail_html")
    made.detail(2, "articles", 5, " ")
    made.detail(1, "articles", 5, "from the data")
    assert [r.changed for r in body_changes(made.tables(spark)).collect()] == [True]


def test_search_matches_plain_ranking(spark):
    rng = random.Random(4)
    made = Crawls()
    made.crawl(1, "questions")
    words = ["pay", "Law", "한국", "tax", "x1", "raise"]
    titles = {i: " ".join(rng.choices(words, k=rng.randint(1, 9))) for i in range(60)}
    made.listing(1, "questions", "q", 1, [(i, "2026-01-05", title) for i, title in titles.items()], pages=1)
    posts = {str(i): [w.lower() for w in f"{title} about {title}".split()] for i, title in titles.items()}
    mean = sum(map(len, posts.values())) / len(posts)
    searches, expected = ["LAW pay law", "한국", "nothing pay", "!?", "tax"], []
    for search in searches:
        asked, scored = {w.lower() for w in re.findall(r"\w+", search)}, []
        for item, own in posts.items():
            if asked and asked <= set(own):
                n = {w: sum(w in p for p in posts.values()) for w in asked}
                score = sum(math.log(1 + (len(posts) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * own.count(w) / (own.count(w) + 0.3 + 0.9 * len(own) / mean) for w in asked)
                scored.append((-round(score, 9), item))
        expected += [(search, rank, item, -score) for rank, (score, item) in enumerate(sorted(scored)[:5], 1)]
    found = search_posts(made.tables(spark), spark.createDataFrame([(s,) for s in searches * 2], "search string"), k=5)
    assert sorted((r.search, r["rank"], r.item_id, round(r.score, 9)) for r in found.collect()) == sorted(expected)


def test_search_texts_are_computed_once(spark):
    made = Crawls()
    made.crawl(1, "questions")
    made.listing(1, "questions", "q", 1, [(1, "2026-01-05", "pay"), (2, "2026-01-06", "tax")], pages=1)
    computed = spark.sparkContext.accumulator(0)

    def text(word):
        computed.add(1)
        return word

    searches = spark.createDataFrame([("pay",), ("tax",), ("law",)], "word string").select(F.udf(text).asNondeterministic()("word").alias("search"))
    assert {(r.search, r.item_id) for r in search_posts(made.tables(spark), searches).collect()} == {("pay", "1"), ("tax", "2")}
    assert computed.value == 3
