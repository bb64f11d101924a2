"""SimHash groups against a plain version that compares every pair."""

import random

import pytest
import xxhash

from forumflow.llm.components import connected_components
from forumflow.llm.simhash import fingerprint, near_pairs, simhash_groups
from forumflow.session import materialize


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "wort " * 3000]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        texts.append(" ".join(words))
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "éü X"
            texts.append("\r\n".join(words))
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    out = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(text) for i, text, _ in rows}
    expected = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(out) == len(rows)
    assert len(set(expected.values())) < len(rows) - 10


@pytest.mark.parametrize("distance", range(6))
def test_near_pairs_finds_each_distance(spark, distance):
    rng = random.Random(distance)
    values = set()
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(8):
            other = base
            for bit in rng.sample(range(64), rng.randint(0, 7)):
                other ^= 1 << bit
            values.add(other - (1 << 64) if other >> 63 else other)
    found = near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    assert {(r.a, r.b) for r in found.collect()} == {
        (a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, "x y z"), (5, "x y z"), (None, "x y z"), (None, "other words here now")]
    out = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in out.collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_votes_of_a_long_text_are_counted_in_blocks():
    text = " ".join(str(i * i) for i in range(70_000))
    assert fingerprint(text.encode(), 4) & (1 << 64) - 1 == plain_fingerprint(text)


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 260)] + [(9, 8), (8, 7), (7, 9), (3, 3), (8, 9)]
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 100 for i in range(100, 131)}, **{i: 200 for i in range(200, 260)}, 7: 7, 8: 7, 9: 7}


def test_keys_of_many_fingerprints_are_not_gathered_on_the_driver(spark, capsys):
    prints = materialize(spark.range(1000).selectExpr("xxhash64(id) AS fingerprint"), "fingerprints")
    near_pairs(prints, 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan
