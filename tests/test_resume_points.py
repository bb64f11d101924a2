"""resume_points on made-up board crawls that stopped and restarted."""

import datetime

from forumflow.plans.reports import resume_points
from forumflow.schemas import CAPTURES_SCHEMA, CRAWLS_SCHEMA
from forumflow.sources.tables import Tables


def test_resume_points(spark):
    # Made-up crawl 7: pages 1..23 fetched before the restart, 18..25 after it (page 19
    # failed after the restart). Crawl 8 restarted before fetching anything.
    t0 = datetime.datetime(2025, 3, 1, 0, 0)
    resumed = t0 + datetime.timedelta(hours=2)
    rows = []
    cid = 0
    for page in range(1, 24):
        cid += 1
        rows.append((cid, 7, "board", "jobqna", 13, "list", page, None, f"u{page}", 1, 200, "<table></table>",
                     t0 + datetime.timedelta(minutes=page)))
    for page in range(18, 26):
        cid += 1
        status = 500 if page == 19 else 200
        rows.append((cid, 7, "board", "jobqna", 13, "list", page, None, f"u{page}", 1, status, "<table></table>",
                     resumed + datetime.timedelta(minutes=page)))
    cid += 1
    rows.append((cid, 8, "board", "jobqna", 13, "list", 1, None, "u1", 1, 200, "<table></table>",
                 resumed + datetime.timedelta(minutes=5)))
    crawls = [(7, "board", "range", "2025-01-01", "2025-02-01", None, t0, None, True, t0, resumed),
              (8, "board", "range", "2025-01-01", "2025-02-01", None, t0, None, True, t0, resumed),
              (9, "board", "range", "2025-01-01", "2025-02-01", None, t0, None, True, t0, None)]
    t = Tables(captures=spark.createDataFrame(rows, CAPTURES_SCHEMA),
               crawls=spark.createDataFrame(crawls, CRAWLS_SCHEMA), feeds=None)
    got = sorted(map(tuple, resume_points(t).collect()))
    assert got == [(7, 23, 20, 5), (8, 0, 0, 0)]
