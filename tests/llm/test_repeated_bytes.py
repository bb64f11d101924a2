"""Removal of repeated byte strings against a plain version that looks up every string."""

import random
from collections import Counter

from forumflow.llm.repeated_bytes import LENGTH, remove_repeated


def plain(texts):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if often[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        yield kept, len(d), sum(gone), sum(g > before for before, g in zip(b"\0" + gone, gone, strict=False))


def test_matches_plain_version(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [prose(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, "ab" * 3000, "z" * 700, "é" * 300, prose(40_000)]
    for _ in range(60):
        text = prose(rng.randint(0, 300))
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(passages)
            text += part[rng.randint(0, 60):] + prose(rng.randint(0, 250))
        texts.append(text)
    texts += [texts[-1], texts[20][:-1], texts[21][5:], passages[5] * 2]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    out = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated(spark.createDataFrame(rows, "doc_id long, text string, row_key string")).collect()}
    assert len(out) == len(rows)
    for i, expected in enumerate(plain(texts)):
        assert out[i] == expected, (i, out[i][1:], expected[1:])
    assert sum(r[2] > 0 for r in out.values()) > 30


def test_repeated_rows_are_copies_of_each_other(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text[:250] + "!"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeated(rows).collect()) == [(0, 0, 0), (0, 251, 250), (1, 500, 500), (1, 500, 500)]


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
