"""The corpus pipeline: what each stage drops is gone, clean documents come through."""

import os

import pytest

import corpus_pipeline
from forumflow.llm.token_shards import SEQUENCE_TOKENS


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = str(tmp_path_factory.mktemp("stages") / str(i))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        out.append(docs)
    return spark.read.parquet(f"{folder}/documents.parquet"), *out


def test_stages_keep_the_columns_and_drop_documents(kept):
    assert len({tuple(docs.columns) for docs in kept}) == 1
    counts = [docs.count() for docs in kept[:4]]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) == 4
    assert counts[3] > 0.6 * counts[0]


def test_decisions_take_effect(spark, kept):
    documents, clean, single, safe, mixed = kept
    assert single.groupBy("text").count().where("count > 1").count() == 0
    benchmark = [r.text for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/benchmark.parquet").collect()]
    holds = lambda docs: sum(any(b in r.text for b in benchmark) for r in docs.select("text").collect())
    assert holds(single) > 0 and holds(safe) == 0
    assert mixed.join(safe, "doc_id", "left_anti").count() == 0


def test_run_returns_sequences(spark):
    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert {len(r.tokens) for r in out.collect()} == {SEQUENCE_TOKENS}


def test_odd_rows_and_clashing_columns(spark):
    """Null and repeated rows, an empty table and columns that the stages' own ones could be mixed up with."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "web", 0), (-3, "own text", None, None, 8), (-3, "own text", None, None, 8)], documents.schema)
    extra = documents.unionByName(odd).selectExpr("*", "doc_id AS gone_id", "doc_id AS copy", "source AS best", "'x' AS place", "1 AS document")
    for docs in (extra, extra.limit(0)):
        columns, empty = docs.columns, docs.isEmpty()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == columns
        rows = docs.collect()
        assert bool(rows) != empty and all(r.gone_id == r.copy == r.doc_id and r.best == r.source and r.place == "x" for r in rows)
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
