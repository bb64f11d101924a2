"""Plan shape: JSON-only jobs stay in the JVM; filters and column pruning reach the scan."""

import json
import os
import tempfile

from forumflow.plans.collect import collect_questions
from forumflow.sources.tables import load_tables, read_captures


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_jobs_have_no_python_nodes(spark, sf0001):
    plan = _plan(collect_questions(load_tables(spark, sf0001)))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, sf0001):
    captures = load_tables(spark, sf0001).captures
    plan = _plan(captures.filter("source = 'questions' AND kind = 'list'").select("url", "body"))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(kind), EqualTo(source,questions), EqualTo(kind,list)]" in plan
    assert "ReadSchema: struct<source:string,kind:string,url:string,body:string>" in plan


def test_captures_from_json_lines(spark):
    # A made-up capture row written as JSON lines.
    row = {"capture_id": 1, "crawl_id": 2, "source": "posts", "feed": "posts", "feed_ord": 15, "kind": "list",
           "page": 1, "item_id": None, "url": "https://feed-c.example/p", "attempt": 1, "status": 200,
           "body": "{\"count\": 0}", "fetched_at": "2025-03-01T00:00:00Z"}
    folder = tempfile.mkdtemp(prefix="run-json-", dir="/tmp")
    with open(os.path.join(folder, "part.json"), "w") as fh:
        fh.write(json.dumps(row) + "\n")
    got = read_captures(spark, folder, fmt="json").collect()
    assert len(got) == 1 and got[0]["status"] == 200 and got[0]["body"] == "{\"count\": 0}"


def test_collect_job_does_not_depend_on_partitioning(spark, sf0001):
    from forumflow.plans.collect import collect_posts
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, collect_posts(load_tables(spark, sf0001)).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, collect_posts(load_tables(spark, sf0001)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one
