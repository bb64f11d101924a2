"""The classifier chain: held-out accuracy, and rows that need care."""

import os
import random

import numpy as np
import pytest

from forumflow.llm.toxicity import FOLDS, fit_chain, flag_toxic


def test_held_out_accuracy(spark):
    documents, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = labels.where("doc_id % 3 = 0").selectExpr("doc_id", "toxic = 1 AS truth")
    pairs = [(r.toxic, r.truth) for r in flag_toxic(documents, labels.where("doc_id % 3 != 0")).join(held_out, "doc_id").collect()]
    assert sum(f == t for f, t in pairs) / len(pairs) > 0.97
    assert sum(f and t for f, t in pairs) / sum(t for _, t in pairs) > 0.8
    assert sum(f and not t for f, t in pairs) <= 6


def test_later_category_learns_from_earlier_one():
    rng = np.random.default_rng(0)
    present = rng.integers(0, 2, (400, 6)).astype(float)
    first = (present[:, 0] + present[:, 1] == 2).astype(float)
    labels = np.column_stack([first, first])
    labels[::7, 1] = np.nan
    chain = fit_chain(present, labels, np.arange(400) % FOLDS, ["a", "b"], np.arange(6))
    assert abs(chain.models[1][6]) > 0.5
    assert np.array_equal(chain.predict(present)[:, 1] > 0.5, first > 0)


def test_odd_rows(spark):
    # Made-up texts: "mud" stands for an insult.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=20)) + (" Mud, mud!" if i % 4 == 0 else ""), "x") for i in range(80)]
    rows += [(80, None, "x"), (81, "", "x"), (82, "MUD " * 20_000, "x"), (82, "MUD " * 20_000, "x"), (None, "mud", "x"), (83, "mudmud", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(None, 1), (61, None), (999, 1)], "doc_id long, toxic int")
    found = flag_toxic(documents, labels, ["toxic"]).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1) for r in found if r.toxic) == sorted([-1, *range(0, 80, 4), 82, 82])


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_without_labels_nothing_is_toxic(spark, rows):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    found = flag_toxic(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert [r.toxic for r in found] == [False] * len(rows)
