"""Column expressions on small inputs built here, including odd values."""

import datetime

from pyspark.sql import functions as F

from forumflow.functions import json_values as J
from forumflow.functions import text as X
from forumflow.operators import records as R
from forumflow.operators.listing import embedded_state


def values(spark, sql_of, inputs, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(F.expr(sql_of("v"))).collect()]


def json_values(spark, sql_of, inputs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(F.expr(sql_of("parse_json(v)"))).collect()]


def test_normalize_date(spark):
    out = values(spark, X.normalize_date, ["2026.01.05 09:30", "2026/01/05", "2026-1-5", "20260105",
                                            "1999-12-31", "2026-02-30", "", None, " 2025-03-01T10:00"])
    d = datetime.date
    assert out == [d(2026, 1, 5), d(2026, 1, 5), None, None, None, None, None, None, d(2025, 3, 1)]


def test_wall_date(spark):
    out = values(spark, X.wall_date, ["2026-02-01T00:30:00+09:00", "on 20260201", "2026-02-30", "", None,
                                       "2025/12/31 23:59"])
    d = datetime.date
    assert out == [d(2026, 2, 1), d(2026, 2, 1), None, None, None, d(2025, 12, 31)]


def test_bound_date(spark):
    dates = values(spark, lambda c: X.bound_date(c)[0], ["20250305", "2025.03.05", "2025/3/5", "", None, "2025-02-30"])
    bad = values(spark, lambda c: X.bound_date(c)[1], ["20250305", "2025.03.05", "2025/3/5", "", None, "2025-02-30"])
    d = datetime.date
    assert dates == [d(2025, 3, 5), d(2025, 3, 5), None, None, None, None]
    assert bad == [False, False, True, False, False, True]


def test_infer_year(spark):
    df = spark.createDataFrame([("2025.12.31",), ("3시간 전",), ("어제",), (None,)], "d string") \
        .withColumn("as_of", F.lit(datetime.datetime(2026, 12, 31, 16, 0)))
    out = [r[0] for r in df.select(F.expr(X.infer_year("d", "as_of"))).collect()]
    assert out == [2025, 2027, None, None]


def test_digits_counter_and_strip(spark):
    assert values(spark, X.digits_counter, ["1,204", "-5", "1.2k", "none", None]) == [1204, 5, 12, None, None]
    # NBSP, ideographic space and a tab around the value, made up for the test.
    assert values(spark, X.strip_text, ["  Kim　\t", " ", None, "a b"]) == ["Kim", None, None, "a b"]


def test_number_counter(spark):
    out = json_values(spark, lambda v: J.number_counter(v), ["0", "3.9", "true", '" 7 "', "null", '"x"', "-3.9",
                                                             '"3.9"', "false"])
    assert out == [0, 3, 1, 7, None, None, -3, None, 0]


def test_ids(spark):
    assert json_values(spark, lambda v: R.article_id(v), ['{"id": 12}', '{"id": -1}', '{"id": 1.0}', '{"id": null}',
                                                          '{"id": " 15 "}', '{"id": "tmp-12"}']) == \
        ["12", None, None, None, "15", None]
    assert json_values(spark, lambda v: J.id_text(J.field(v, "$.id")),
                       ['{"id": 50365}', '{"id": " 7 "}', '{"id": ""}', '{}', '{"id": 7.0}']) == \
        ["50365", "7", None, None, "7"]


def test_decode_author(spark):
    inputs = ['{"a": {"name": " Kim ", "headline": null}}', '{"a": "{\\"name\\": \\" Kim \\", \\"headline\\": \\"h\\"}"}',
              '{"a": "Kim"}', '{"a": "123"}', '{"a": "123 abc"}', '{"a": 5}', '{"a": null}', '{"a": "[1, 2]"}']
    names = json_values(spark, lambda v: J.decode_author(J.field(v, "$.a"))[0], inputs)
    heads = json_values(spark, lambda v: J.decode_author(J.field(v, "$.a"))[1], inputs)
    assert names == ["Kim", "Kim", "Kim", None, "123 abc", None, None, None]
    assert heads == [None, "h", None, None, None, None, None, None]


def test_raw_content_choices(spark):
    cases = ['{"content": " ", "contentText": "b"}',
             '{"content": {"value": " ", "text": "t"}}',
             '{"content": ["a", {"value": " ", "text": "t"}, {"html": "c"}]}',
             '{"contentHtml": "x", "contentHTML": "y"}',
             '{"contentHTML": "y"}',
             '{"content": []}',
             '{"other": 1}']
    out = json_values(spark, J.raw_content, cases)
    assert out == ["b", "t", "a\nc", "x", "y", None, None]


def test_page_props_root(spark):
    docs = ['{"pageProps": {}, "props": {"pageProps": {"post": {"content": "x"}}}}',
            '{"pageProps": {"result": {"content": "r"}}}',
            '{"props": {"pageProps": {"data": {"content": "d"}}}}']
    roots = json_values(spark, lambda v: f"to_json({J.page_props(v)})", docs)
    assert roots == ['{"post":{"content":"x"}}', '{"result":{"content":"r"}}', '{"data":{"content":"d"}}']


def test_labelled_counters_and_tags(spark):
    schema = "spans array<struct<text:string,value_text:string>>, votes array<string>, tags array<string>"
    rows = [([("조회 수\n1,300\n추천", "1,300"), ("추천 수", "5"), ("비추천 수", "1"), ("댓글", "4")], ["9", "8"], ["##a", "#", "", "a"]),
            ([("추천 수", "0")], ["9", "8"], []),
            ([("조회 수", "3"), ("조회 수", None)], ["9", "8"], None),
            ([], None, None)]
    df = spark.createDataFrame(rows, schema)
    c = R.labelled_counters("spans", "votes")
    out = df.select(*[F.expr(c[k]).alias(k) for k in ("views", "assent", "dissent", "comments")],
                    F.expr(R.clean_tags("tags")).alias("tags")).collect()
    assert tuple(out[0])[:4] == (1300, 5, 1, 4) and out[0]["tags"] == ["a", "", "a"]
    assert tuple(out[1])[:4] == (None, 0, None, None)
    assert tuple(out[2])[:4] == (None, 9, 8, None) and out[2]["tags"] == []
    assert tuple(out[3])[:4] == (None, None, None, None)


def test_board_urls(spark):
    df = spark.createDataFrame([("#", "?document_srl=9"), ("/x?document_srl=12x", None), ("/board/1", None),
                                ("http://other.example/p", None), (None, None)], "href string, viewer string")
    srl = X.board_document_srl("href", "viewer")
    out = df.select(F.expr(srl).alias("s"), F.expr(X.board_post_url(srl, "href")).alias("u")).collect()
    prefix = "https://board-b.example/xe/index.php?mid=jobqna&document_srl="
    assert [tuple(r) for r in out] == [("9", prefix + "9"), ("12", prefix + "12"),
                                       (None, "https://board-b.example/board/1"),
                                       (None, "http://other.example/p"), (None, None)]


def test_json_validity(spark):
    out = values(spark, lambda c: f"coalesce({J.parsed_json(c)} IS NOT NULL, false)",
                 ['{"a": 1}', '{"a": 1', '123 abc', ' [1, 2] ', '', None, '{"a":1,"a":2}', '"s"', "null"])
    assert out == [True, False, False, True, False, False, True, True, True]
    several = values(spark, lambda c: f"coalesce({J.parsed_json(c)} IS NOT NULL, false)",
                     ['{"a":1}{"b":2}', "[1] 2]", "1,2", "{},{}", "{}],[{}", "1,"])
    assert several == [False] * 6


def test_embedded_state(spark):
    # Made-up pages: where the state script stands, and what only looks like it.
    state = '<script id="__NEXT_DATA__" type="application/json">{"a": "<!-- x -->"}</script>'
    pages = [state, "<SCRIPT async id=__NEXT_DATA__>{\"a\": 1}</SCRIPT>",
             '<script data-id="__NEXT_DATA__">{"a": 2}</script>', f"<!-- {state} -->", f"<!-- {state} --><p>{state}",
             '<script id="other">var s = "<!--"</script><script title="a>b" id=\'__NEXT_DATA__\'>{"a": 3}</script>',
             '<script id="__NEXT_DATA__">{"a": </script>', "<p>none</p>", None]
    assert values(spark, lambda c: f"to_json({embedded_state(c)})", pages) == \
        ['{"a":"<!-- x -->"}', '{"a":1}', None, None, '{"a":"<!-- x -->"}', '{"a":3}', None, None, None]
