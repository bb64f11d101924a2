"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

from forumflow.llm import ranked_search as search


def terms_of(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_search(documents, items, k):
    docs = [(i, Counter(terms_of(text))) for i, text in documents]
    docs = [(i, c, c.total()) for i, c in docs if c]
    count, total = len(docs), sum(n for _, _, n in docs)
    out = []
    for item, text in items:
        scored = []
        for i, found, n in docs:
            m, score = 100 - 25 + (25 * n * count) // total, 0
            for term in terms_of(text):
                if tf := found[term]:
                    df = sum(term in c for _, c, _ in docs)
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * ((10**9 * tf) // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_matches_scoring_of_every_document(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Über", "x1", "naïve", "a", "B", "c", *[f"w{i}" for i in range(60)]]
    docs = [None, "", " ,;\n", "a", "A!", "한국 a", "a b " * 40000]
    docs += [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    docs += docs[-20:] * 4  # copies, and the same terms in another order
    docs += [" ".join(reversed(text.split())) for text in docs[-30:]]
    documents = [(1000 - i, text) for i, text in enumerate(docs)]
    items = [(7, "a b über x1 a"), (3, "W5 w6, w7 한국"), (4, "nothing here"), (5, None), (6, ""), (9, " ".join(words))]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in documents], "doc_id long, text string, bag int, item string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in [*items, items[0], (None, "a")]], "item_id long, text string, rank int")
    expected = plain_search(documents, items, 20)
    assert len(expected) > 50
    assert rows(search.ranked_search(frame, asked)) == expected
    monkeypatch.setattr(search, "BLOCK_BYTES", 100)  # several blocks of items
    monkeypatch.setattr(search, "STEP", 500)
    assert rows(search.ranked_search(frame, asked)) == expected


def test_more_copies_than_places_and_repeated_rows(spark):
    frame = spark.createDataFrame([(i, "same words here") for i in range(60, 0, -1)] + [(0, "other"), (5, "same words here")], "doc_id long, text string")
    found = rows(search.ranked_search(frame, spark.createDataFrame([(1, "words")], "item_id long, text string"), k=10))
    assert [(r[1], r[2]) for r in found] == list(enumerate([1, 2, 3, 4, 5, 5, 6, 7, 8, 9], 1))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rows(search.ranked_search(none, items)) == []
    assert rows(search.ranked_search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0))) == []
