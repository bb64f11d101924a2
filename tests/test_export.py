"""CSV export: files read back give the export rows exactly, with BOM and header."""

import glob
import os
import tempfile

from forumflow.plans import export
from forumflow.plans.collect import article_stages, board_stages, post_stages, question_stages
from forumflow.profiles import EXPORT_COLUMNS
from forumflow.sources.tables import load_tables
from tests.made_up import START, Crawls


def test_export_round_trip(spark, sf0001):
    t = load_tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="run-export-", dir="/tmp")
    summary = export.export_csv(t, out).collect()
    assert summary, "no folder written"
    records = {"articles": [article_stages(t).records], "board": [board_stages(t, "range").records,
                                                                  board_stages(t, "year").records],
               "questions": [question_stages(t).records], "posts": [post_stages(t).records]}
    for row in summary:
        folder = os.path.join(out, f"folder={row['folder']}")
        files = sorted(glob.glob(os.path.join(folder, "*.csv")))
        assert files
        with open(files[0], "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
        cols = list(EXPORT_COLUMNS[row["source"]])
        got = []
        for path in files:
            back = export.read_export(spark, path)
            assert back.columns == cols
            got += [tuple(r) for r in back.collect()]
        expected = []
        for frame in records[row["source"]]:
            part = export.export_rows(row["source"], frame).filter(f"crawl_id = {row['crawl_id']}")
            expected += [tuple(r) for r in part.orderBy("feed_ord", "page", "pos").select(*cols).collect()]
        got = [tuple("" if v is None else v for v in r) for r in got]
        assert got == expected
        assert row["n_rows"] == len(expected)


def test_merged_exports_hold_each_post_once(spark, tmp_path):
    """Hand-written crawls with overlapping posts; values must survive the files as they are."""
    made = Crawls()
    titles = {1: [(1, "2026-01-01", "old"), (2, "2026-01-02", 'NA')], 2: [(1, "2026-01-01", 'say "hi",\nthen  go')]}
    for crawl, items in titles.items():
        made.crawl(crawl, "articles")
        made.listing(crawl, "articles", "life", 0, items, pages=1)
        made.detail(crawl, "articles", 1, f"body {crawl}\r\nline")
    made.crawl(3, "questions")
    made.listing(3, "questions", "q", 1, [(1, "2026-01-05", "why"), (None, "2026-01-05", "no id")], pages=1)
    made.crawl(4, "posts")
    t = made.tables(spark)
    out = str(tmp_path / "exports")
    assert {(r.source, r.n_rows) for r in export.export_csv(t, out).collect()} == {("articles", 2), ("articles", 1), ("questions", 2), ("posts", 0)}
    found = {(r.source, r.post_key.rsplit("/")[-1]): (r.title, r.post_date.day, r.content, r.n_exports) for r in export.merge_exports(spark, out, export.folder_names(t)).collect()}
    assert found == {("articles", "1"): ('say "hi",\nthen  go', 1, "body 2\r\nline", 2), ("articles", "2"): ("NA", 2, None, 1), ("questions", "1"): ("why", 5, "about why", 1)}


def test_crawls_that_share_a_name_keep_their_own_folder(spark):
    made = Crawls()
    made.crawl(1, "articles", as_of=START)
    made.crawl(2, "articles", as_of=START)
    names = [r.folder for r in export.folder_names(made.tables(spark)).orderBy("crawl_id").collect()]
    assert names[1] == f"{names[0]}_2"
