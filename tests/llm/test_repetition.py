"""Repetition measures against a plain version that looks at one text at a time."""

import random
import re
from collections import Counter

from forumflow.llm.repetition import LINE_LIMIT, RUN_LIMITS, repetition_rules


def plain(text):
    text = text or ""
    find = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find(text)
    out = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text)}
    for n in RUN_LIMITS:
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        often = Counter(runs)
        inside = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(n)}
        out[f"dup_{n}_gram_chars"] = sum(len(words[i]) for i in inside)
        if n == 5:
            out["n_repeat_words"] = len(inside)
    seen, out["n_dup_lines"], out["dup_line_chars"] = set(), 0, 0
    for line in text.split("\n"):
        if find(line):
            out["n_dup_lines"] += line in seen
            out["dup_line_chars"] += sum(map(len, find(line))) * (line in seen)
            seen.add(line)
    out["base_failed"] = len(words) < 10 or 100 * out["n_repeat_words"] > 20 * len(words)
    out["kept"] = not out["base_failed"] and out["dup_line_chars"] <= LINE_LIMIT * out["word_chars"] and all(
        out[f"dup_{n}_gram_chars"] <= most * out["word_chars"] for n, most in RUN_LIMITS.items())
    return out


def test_measures_match_plain_version(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "\n\n a\n a\n\na", "x" * 50_000, "é ü\u00a0ß <b>|</b> $5 & 7%", "a b c d e a b c d e", "one two\r\none two\r\n" * 9]
    for size in (3, 12, 60, 400, 3000):
        for letters in ("abcd", "abcdefghijklmnopqrstuvwxyz"):
            for _ in range(4):
                words = ["".join(rng.choices(letters, k=rng.randint(1, 3))) + "é" * rng.randint(0, 1) for _ in range(size)]
                if rng.random() < 0.5:
                    words += words[: size // rng.randint(2, 9)]
                texts.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words))
    texts += texts[-3:]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    out = {r.doc_id: r.asDict() for r in repetition_rules(rows).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        assert out[i] == {"doc_id": i, **plain(text)}, (i, text and text[:80])


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
