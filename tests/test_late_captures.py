"""late_captures: the blocked running maximum against a brute-force scan of stored order."""

import datetime
import os
import random
import tempfile

from forumflow.plans.reports import late_captures
from forumflow.schemas import CAPTURES_SCHEMA
from forumflow.sources.tables import Tables


def test_late_rows_match_brute_force(spark):
    # Made-up capture rows in stored order: two crawls interleaved, some rows stored hours late.
    rng = random.Random(7)
    start = datetime.datetime(2025, 3, 1, 0, 0)
    rows = []
    for i in range(60):
        crawl = 1 if i % 3 else 2
        minutes = i * 2 + (rng.choice([0, 0, 0, -180, -300]) if i > 10 else 0)
        rows.append((1000 + i, crawl, "posts", "posts", 15, "list", 1, None, f"u{i}", 1, 200, "{}",
                     start + datetime.timedelta(minutes=minutes)))
    rows.append(rows[20])  # a repeated delivery, stored again
    path = os.path.join(tempfile.mkdtemp(prefix="run-late-", dir="/tmp"), "captures.parquet")
    spark.createDataFrame(rows, CAPTURES_SCHEMA).coalesce(1).write.parquet(path)
    t = Tables(captures=spark.read.parquet(path), crawls=None, feeds=None, captures_path=path)
    got = sorted((r["capture_id"], round(r["lag_seconds"], 3)) for r in late_captures(t, block_rows=7).collect())
    expected = []
    for i, row in enumerate(rows):
        earlier = [r[12] for r in rows[:i] if r[1] == row[1]]
        if earlier:
            lag = (max(earlier) - row[12]).total_seconds()
            if lag > 3600:
                expected.append((row[0], round(lag, 3)))
    assert got == sorted(expected) and expected
