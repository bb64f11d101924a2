"""Field inventory and field shares on hand-written responses."""

import json

from forumflow.functions.json_fields import field_counts
from forumflow.plans.fields import field_drift, payload_fields
from tests.made_up import Crawls


def test_paths_and_types():
    found = field_counts('{"a": [1, "x", {"b": null}, [true]], "A": {"b": {}}, "s": "{\\"in\\": 1}", "n": %s}' % ("9" * 5000))
    assert found == {("$", "object"): 1, ("$.a", "array"): 1, ("$.a[]", "number"): 1, ("$.a[]", "string"): 1, ("$.a[]", "object"): 1,
                     ("$.a[].b", "null"): 1, ("$.a[]", "array"): 1, ("$.a[][]", "boolean"): 1, ("$.A", "object"): 1, ("$.A.b", "object"): 1,
                     ("$.s", "string"): 1, ("$.n", "number"): 1}


def test_payload_fields_count_responses_and_values(spark):
    made = Crawls()
    made.crawl(1, "questions")
    for page, results in ((1, [{"id": 1}, {"id": "2"}, {"id": 3}]), (2, [{"id": 4}]), (3, "cut off")):
        body = json.dumps({"results": results}) if page < 3 else '{"results": ['
        made.capture(1, "questions", "q", "list", f"https://c.example/q/{page}", body, page=page)
    made.detail(1, "articles", 5, "text", kind="detail_html")
    made.capture(1, "articles", "life", "detail_html", "https://x.example/none", "<p>no state</p>", item_id="6")
    times = {c[0]: c[12] for c in made.captures}
    found = {(r.source, r.kind, r.path, r.type): (r.n_docs, r.n_values, r.first_seen, r.last_seen) for r in payload_fields(made.tables(spark)).collect()}
    assert found["questions", "list", "$.results[].id", "number"] == (2, 3, times[1], times[2])
    assert found["questions", "list", "$.results[].id", "string"] == (1, 1, times[1], times[1])
    assert found["articles", "detail_html", "$.props.pageProps.result.content", "string"] == (1, 1, times[4], times[4])
    assert len(found) == 5 + 5


def test_field_drift_shows_what_a_crawl_lost(spark):
    made = Crawls()
    for crawl in (1, 2, 3, 4):
        made.crawl(crawl, "questions")
    made.listing(1, "questions", "q", 1, [(1, "2026-01-05", "one"), (2, "2026-01-05", " ")], pages=1)
    made.listing(3, "questions", "q", 1, [(1, "2026-01-05", "one")], pages=1)
    rows = {(r.crawl_id, r.field): (r.n_items, r.share, r.prev_share) for r in field_drift(made.tables(spark)).collect()}
    assert [rows[c, "title"] for c in (1, 2, 3, 4)] == [(2, 0.5, None), (0, None, 0.5), (1, 1.0, 0.5), (0, None, 1.0)]
    assert rows[1, "view_count"] == (2, 0.0, None)
    assert len(rows) == 4 * 10
