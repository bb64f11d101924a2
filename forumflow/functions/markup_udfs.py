"""Arrow-batched pandas UDFs around the HTML helpers.

Only markup goes through Python; everything derived from the returned raw parts (digits,
labels, dates, URLs) is computed with built-in expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumflow.functions import markup
from forumflow.session import ship_package

LISTING_ROW = T.StructType([
    T.StructField("row_class", T.StringType()),
    T.StructField("title_html", T.StringType()),
    T.StructField("cate_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("time_title", T.StringType()),
    T.StructField("views_text", T.StringType()),
    T.StructField("has_title_cell", T.BooleanType()),
    T.StructField("has_link", T.BooleanType()),
    T.StructField("link_text", T.StringType()),
    T.StructField("link_href", T.StringType()),
    T.StructField("link_viewer", T.StringType()),
    T.StructField("reply_text", T.StringType()),
])

LISTING = T.StructType([
    T.StructField("has_table", T.BooleanType()),
    T.StructField("page_links", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(LISTING_ROW)),
])

ROW_SOURCES = T.ArrayType(T.StructType([
    T.StructField("link_href", T.StringType()),
    T.StructField("link_viewer", T.StringType()),
    T.StructField("html", T.StringType()),
]))

DETAIL = T.StructType([
    T.StructField("has_content", T.BooleanType()),
    T.StructField("content_text", T.StringType()),
    T.StructField("content_html", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]))),
    T.StructField("votes", T.ArrayType(T.StringType())),
    T.StructField("tag_texts", T.ArrayType(T.StringType())),
])

def _prepare() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


@F.pandas_udf(T.StringType())
def _html_text(values: pd.Series) -> pd.Series:
    return pd.Series([markup.html_to_text(v) if isinstance(v, str) else None for v in values],
                     dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _html_text_guarded_array(values: pd.Series) -> pd.Series:
    out = []
    for arr in values:
        if arr is None:
            out.append(None)
        else:
            out.append([markup.html_to_text(v, guarded=True) if isinstance(v, str) else None for v in arr])
    return pd.Series(out, dtype=object)


@F.pandas_udf(LISTING)
def _board_listing(values: pd.Series) -> pd.DataFrame:
    parsed = [markup.board_listing(v) if isinstance(v, str) else None for v in values]
    return pd.DataFrame({
        "has_table": [p["has_table"] if p else None for p in parsed],
        "page_links": [p["page_links"] if p else None for p in parsed],
        "rows": [p["rows"] if p else None for p in parsed],
    })


@F.pandas_udf(ROW_SOURCES)
def _board_row_sources(values: pd.Series) -> pd.Series:
    return pd.Series([markup.board_row_sources(v) if isinstance(v, str) else None for v in values], dtype=object)


@F.pandas_udf(DETAIL)
def _board_detail(values: pd.Series) -> pd.DataFrame:
    parsed = [markup.board_detail(v) if isinstance(v, str) else None for v in values]
    return pd.DataFrame({name: [p[name] if p else None for p in parsed] for name in DETAIL.fieldNames()})


def html_text(c: Column) -> Column:
    """Text of an HTML fragment (every input parsed); blank gives NULL."""
    _prepare()
    return _html_text(c)


def html_text_guarded(c: Column) -> Column:
    """Guarded text of one value: markup is parsed only when both '<' and '>' occur."""
    _prepare()
    return F.get(_html_text_guarded_array(F.array(c)), 0)


def html_text_guarded_array(c: Column) -> Column:
    """Guarded text of every element of an array of strings."""
    _prepare()
    return _html_text_guarded_array(c)


def board_listing(c: Column) -> Column:
    _prepare()
    return _board_listing(c)


def board_row_sources(c: Column) -> Column:
    """Markup of each listing row, with the link parts that name its post."""
    _prepare()
    return _board_row_sources(c)


def board_detail(c: Column) -> Column:
    _prepare()
    return _board_detail(c)
