"""Groups of near vectors against a comparison of all pairs."""

import math

import numpy as np

from forumflow.llm import near_vectors as near


def plain_groups(rows, similarity):
    usable = []
    for _, vector, label in rows:
        bad = label is None or not vector or any(x is None or not math.isfinite(x) for x in vector) or not any(vector)
        scaled = None if bad else np.array(vector) / max(map(abs, vector))
        usable.append(None if bad else scaled / np.linalg.norm(scaled))
    linked = {i: {i} for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            a, b = usable[i], usable[j]
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= similarity:
                linked[i].add(j)
                linked[j].add(i)
    out = []
    for i in range(len(rows)):
        reached, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - reached
            reached |= new
            todo += new
        root = min(rows[j][0] for j in reached)
        out.append((rows[i][0], len(linked[i]) - 1, root, rows[i][0] == root))
    return sorted(out)


def test_groups_match_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "INTERVAL", 7)
    rng = np.random.default_rng(3)
    vectors = [list(map(float, rng.normal(size=12))) for _ in range(60)]
    for base in vectors[:12]:  # chains of near copies, so that groups reach further than one link
        step = rng.normal(size=12) * 0.04
        vectors += [list(np.array(base) * scale + n * step) for n, scale in enumerate(rng.uniform(0.5, 2, size=8))]
    vectors += vectors[60:70] * 3
    rows = [(i, [float(x) for x in v], i % 2 if i < 60 else 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [math.nan] * 12, [math.inf] + [1.0] * 11, [1.0, 0.0], [2.0, 0.0], [1e300] * 12, [1e-300] * 12]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0], None)]
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, rep string, size int")
    expected = plain_groups(rows, 0.98)
    assert sum(r[1] > 0 for r in expected) > 50
    assert sorted(map(tuple, near.vector_groups(frame, 0.98).collect())) == expected


def test_repeated_rows_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>, label string"
    same = spark.createDataFrame([(4, [1.0, 2.0], "a")] * 3 + [(2, [1.0, 2.0], "b")], schema)
    assert sorted(map(tuple, near.vector_groups(same).collect())) == [(2, 0, 2, True)] + [(4, 2, 4, True)] * 3
    assert near.vector_groups(same.limit(0)).collect() == []


def test_distant_intervals_are_skipped(spark):
    boxes = spark.createDataFrame([(0, 2, n, [float(n)] * near.AXES, [n + 0.5] * near.AXES) for n in range(40)],
                                  "label int, size int, node long, low array<double>, high array<double>")
    met = sorted((r.a, r.b) for r in near._close_pairs(boxes, 1.3).collect())
    assert met == sorted([(n, n) for n in range(40)] + [(n, n + 1) for n in range(39)])
