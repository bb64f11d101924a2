"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from forumflow.llm import phrases as found


def plain_phrases(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        longer = [(p, a) for p, a in f.items() if len(p) > 2 and a >= least]
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in longer):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus():
    rng = random.Random(2)
    words = ["a", "B", "é", "c-d", "'e", "w1", "w2"]
    rows = [(None, "en"), ("", "en"), ("  \t", None), (". , !", "de"), ("x", ""), ("one two three four " * 40, "en"), ("\x0b".join(["a b"] * 40), None)]
    rows += [(rng.choice(["", "."]).join(" ".join(rng.choices(words, k=4)) + rng.choice(" \t\n;") for _ in range(40)), rng.choice(["en", "de", None])) for _ in range(60)]
    return rows + rows[-5:]


@pytest.mark.parametrize("bucket_words, entries", [(1 << 21, 1 << 20), (1000, 50)])
def test_matches_plain_count(spark, monkeypatch, bucket_words, entries):
    monkeypatch.setattr(found, "BUCKET_WORDS", bucket_words)
    monkeypatch.setattr(found, "ENTRIES", entries)
    rows = corpus()
    frame = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, word string")
    expected = plain_phrases(rows, 30, 50)
    assert len(expected) > 60
    assert sorted(map(tuple, found.phrases(frame, top=50).collect())) == expected


def test_empty_table(spark):
    assert found.phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


@pytest.mark.parametrize("bits", [0, 3, 8, 13])
def test_filters_keep_every_key_and_count(bits):
    rng = np.random.default_rng(bits)
    words = rng.integers(0, 2**64, size=(3, 500), dtype=np.uint64)[:, rng.integers(0, 500, size=4000)]
    assert (found.permuted(found.permuted(words)) == words).all()
    own = found.CountingFilter(3)
    own.add(found.permuted(words), np.ones(4000, dtype=np.int64))
    back = found.CountingFilter(3)
    for batch in found._packed(own, bits):
        for row in batch.to_pylist():
            back.add(*found._unpacked(row, 3, bits))
    keys, counts = back.settle()
    assert Counter(map(tuple, words.T.tolist())) == dict(zip(map(tuple, found.permuted(keys).T.tolist()), counts.tolist()))


def test_keys_that_share_their_first_word_stay_apart():
    keys = np.array([[7, 7, 7, 7], [1, 2, 1, 2]], dtype=np.uint64)
    assert found.merged(keys, np.arange(1, 5))[1].tolist() == [4, 6]
