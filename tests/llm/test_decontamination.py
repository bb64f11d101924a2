"""Benchmark matches against a plain alignment of every text with every document."""

import random

import numpy as np
import pytest

from forumflow.llm import decontamination
from forumflow.llm.decontamination import EDIT_RATE, banded_edits, benchmark_matches, without_benchmark


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        row, before = [i], row
        for j, d in enumerate(text, 1):
            row.append(min(before[j - 1] + (c != d), before[j] + 1, row[-1] + 1))
    return min(row)


def edited(text, n, rng):
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "zq"[: rng.randint(1, 1)]])
    return "".join(text)


@pytest.mark.parametrize("block", [10**6, 150])
def test_matches_equal_plain_alignment(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdeü", k=rng.randint(1, 7))) for _ in range(n))
    items = [prose(n) for n in (3, 5, 12, 25, 40, 60)] + ["the cat " * 9, None, "", "tiny"]
    texts = [None, "", " ", items[3], "x" * 30_000 + "".join(c.upper() if c.isascii() else c for c in items[4]).replace(" ", " \n\t") + " end", items[6] * 3]
    for item in items[:7]:
        for n in range(6):
            texts.append(prose(rng.randint(0, 30)) + " " + edited(item, n, rng) + " " + prose(rng.randint(0, 30)))
    texts += texts[-1:]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(documents, benchmark).collect()}
    clean = lambda t: " ".join((t or "").lower().split())
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            item = clean(item)
            if item and i != 4:
                edits = plain_edits(item, clean(text))
                if edits <= int(EDIT_RATE * len(item)):
                    expected[i, j] = edits
    expected[4, 4] = 0
    assert found == expected and len(expected) > 15
    kept = {r.doc_id for r in without_benchmark(documents, benchmark).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in expected}


def test_band_over_the_whole_text_is_a_plain_alignment():
    rng = random.Random(7)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        codes = [np.array(list(map(ord, t)), dtype=np.uint32) for t in (item, text)]
        assert banded_edits(*codes, -len(item), len(text) + len(item) + 1) == plain_edits(item, text)


def test_empty_tables(spark):
    documents, benchmark = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert benchmark_matches(documents, benchmark).count() == 0
    assert without_benchmark(spark.createDataFrame([(1, "a")], "doc_id long, text string"), benchmark).count() == 1


def test_short_texts_and_runs_of_one_character(spark):
    items = ["x+y", "Kim Lee", "the answer is forty2", "-" * 500, " "]
    docs = ["so x+y it is", "x +y", "x+", "kim  lee.", "kim le", "now the answer is fourty2!", "the answer forty2", "-" * 100_000, "-" * 400, None, ""]
    expected = {(0, 0, 0), (3, 1, 0), (5, 2, 1), (7, 3, 0)}
    found = benchmark_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected
