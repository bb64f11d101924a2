"""Suffix tree scores: against a plain version of the unigram model and of the tree, and the gain on held-out texts."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from forumflow.llm import suffix_tree
from forumflow.llm.suffix_tree import DEPTH, DISCOUNT, MIN_COUNT, TRAINING, score_texts


def learned(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 != 2


def split(text):
    return (*(text or "").encode().lower().split(), None)


def plain_base(rows):
    counts = Counter(w for i, t in rows if learned(i) for w in split(t))
    total = sum(counts.values())
    for i, t in rows:
        words = split(t)
        yield i, (not learned(i), len(words), sum(counts[w] > 0 for w in words), total), sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)


class PlainTree:
    """Looks for the longest state before every token, one token at a time."""

    def __init__(self, texts):
        self.counts = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, DEPTH + 2) for i in range(len(t) - n + 1))
        self.words = {g[0]: n for g, n in self.counts.items() if len(g) == 1}
        self.total = sum(self.words.values())
        self.unknown = (sum(n == 1 for n in self.words.values()) + 0.5) / (self.total + 1)
        self.states = {}
        following = defaultdict(dict)
        for gram, n in self.counts.items():
            if len(gram) > 1 and n >= MIN_COUNT:
                following[gram[:-1]][gram[-1]] = n
        for context in sorted(following, key=len):
            after = {w: (n - DISCOUNT) / self.counts[context] for w, n in following[context].items()}
            before = {w: self.chance(context[1:], w) for w in after}
            after = {w: p for w, p in after.items() if following[context][w] * math.log(p / before[w]) > 0.5 * math.log(self.total)}
            unseen, unseen_before = 1 - sum(after.values()), 1 - sum(before[w] for w in after)
            if after and min(unseen, unseen_before) > 1e-9:
                self.states[context] = after, unseen / unseen_before

    def chance(self, context, word):
        if not context:
            return (1 - self.unknown) * self.words[word] / self.total if word in self.words else self.unknown
        after, rest = self.states.get(context, ({}, 1))
        return after[word] if word in after else rest * self.chance(context[1:], word)

    def score(self, text):
        return sum(math.log10(self.chance(text[max(0, i - DEPTH):i], w)) for i, w in enumerate(text))


@pytest.mark.parametrize("share", [2e-6, 0.02, 2])
def test_base_matches_plain_counts(spark, monkeypatch, share):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", share)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["the", "The", "of", "é", *map(str, range(60))], k=rng.randint(0, 40)))) for i in range(90)]
    rows += [(90, None), (91, ""), (92, " \n"), (93, "the " * 30_000), (94, "only here " * 4)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string"), TRAINING).collect()}
    assert len(found) == len(rows)
    for i, exact, base in plain_base(rows):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == exact
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert r.score < 0


@pytest.mark.parametrize("share, bits", [(2e-6, 27), (0.01, 27), (2, 8)])
def test_scores_match_a_plain_tree(spark, monkeypatch, share, bits):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", share)
    monkeypatch.setattr(suffix_tree, "FILTER_BITS", bits)
    # What follows "b" depends on the word before it, and what follows "d d" on the one before these.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["a b c", "a b c", "e b a", "c a", "d d", "c d d b", f"x{rng.randint(0, 40)}"]) for _ in range(rng.randint(0, 60)))) for i in range(80)]
    rows += [(80, None), (81, "new b words a b"), (82, "a b"), (82, "a b")]
    tree = PlainTree([split(t) for i, t in rows if learned(i)])
    assert {len(context) for context in tree.states} == set(range(1, DEPTH + 1))
    for context in tree.states:
        # New words share what is missing to one.
        assert 0.8 < sum(tree.chance(context, w) for w in tree.words) <= 1 + 1e-9
    out = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), TRAINING).collect()
    texts = dict(rows)
    assert len(out) == len(rows)
    for r in out:
        assert math.isclose(r.score, tree.score(split(texts[r.doc_id])), rel_tol=1e-9), r.doc_id


def test_tree_beats_the_unigram_model_on_held_out_texts(spark):
    out = score_texts(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")), TRAINING).where("held_out").collect()
    assert sum(r.score for r in out) > sum(r.base_score for r in out)
    assert np.mean([r.score > r.base_score for r in out]) > 0.8


def test_no_training_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(rows, "false").collect()} == {(3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)}
    assert score_texts(rows.limit(0), TRAINING).count() == 0


def test_repeats_in_a_text_are_looked_up_once():
    found = suffix_tree.repeats_counted(np.array([2, 0, 2, 0, 2, 0]), np.array([7, 5, 7, 9, 8, 5], dtype=np.uint64), 4).to_pylist()
    assert found == [[{"gram": 5, "times": 2}, {"gram": 9, "times": 1}], [], [{"gram": 7, "times": 2}, {"gram": 8, "times": 1}], []]
    assert suffix_tree.repeats_counted(np.array([], dtype=int), np.array([], dtype=np.uint64), 2).to_pylist() == [[], []]


def test_each_lookup_column_holds_only_its_own_keys():
    texts, grams = np.array([0, 2, 2, 2, 0, 2, 2]), np.array([8, 5, 2**64 - 1, 5, 3, 4, 8], dtype=np.uint64)
    found = [part.to_pylist() for part in suffix_tree.lookups(texts, grams, 3)]
    assert len(found) == suffix_tree.LOOKUP_PARTS
    for part, column in enumerate(found):
        assert {run["gram"] % suffix_tree.LOOKUP_PARTS for text in column for run in text} <= {part}
    whole = suffix_tree.repeats_counted(texts, grams, 3).to_pylist()
    for text, runs in enumerate(whole):
        assert sorted((r["gram"], r["times"]) for r in runs) == sorted((r["gram"], r["times"]) for column in found for r in column[text])
