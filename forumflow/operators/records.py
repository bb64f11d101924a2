"""Typed records from listing items and detail pages, as SQL select lists per profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions import markup_udfs
from forumflow.functions.json_values import (article_id_text, as_string, decode_author, field, id_text, is_object,
                                             number_counter, plain_counter)
from forumflow.functions.sql import all_of, any_of, case, lit, named
from forumflow.functions.text import (board_document_srl, board_post_url, digits_counter, normalize_date, strip,
                                      strip_text, wall_date)
from forumflow.profiles import ARTICLE_URL_PREFIX, BOARD_SKIP_ROW_CLASSES, COUNTER_LABELS


def article_id(item: str = "item") -> str:
    """Article id as stripped text; NULL when it is not all ASCII digits (-1, 1.0, tmp-12)."""
    aid = strip(article_id_text(field(item, "$.id")))
    return case((f"{aid} RLIKE '^[0-9]+$'", aid))


def article_fields(item: str = "item", aid: str = "article_id") -> list[str]:
    """Article columns; ``aid`` names a column (or expression) holding the article id."""
    created = as_string(item, "$.dateCreated")
    return named(
        title=strip_text(as_string(item, "$.title")),
        url=f"concat({lit(ARTICLE_URL_PREFIX)}, {aid})",
        category=case((is_object(field(item, "$.category")), as_string(item, "$.category.defaultLabel"))),
        author=case((is_object(field(item, "$.displayAuthor")), as_string(item, "$.displayAuthor.nickname"))),
        created_at=strip(created),
        post_date=normalize_date(created),
        views=plain_counter(field(item, "$.viewCount")),
        assent=plain_counter(field(item, "$.assentCount")),
        dissent=plain_counter(field(item, "$.dissentCount")),
        comments=plain_counter(field(item, "$.noteCount")),
    )


def question_fields(item: str = "item") -> list[str]:
    created = as_string(item, "$.createdat")
    return named(
        id=id_text(field(item, "$.id")),
        title=strip_text(as_string(item, "$.title")),
        description=strip_text(as_string(item, "$.description")),
        author=strip_text(as_string(item, "$.author_name")),
        author_headline=strip_text(as_string(item, "$.author_headline")),
        answer_count=number_counter(field(item, "$.answer_count")),
        like_count=number_counter(field(item, "$.like_count")),
        view_count=number_counter(field(item, "$.view_count")),
        created_at=strip(created),
        post_date=wall_date(created),
    )


def post_fields(item: str = "item") -> list[str]:
    """Post columns; the description's HTML fallback is added by ``with_post_description``."""
    created = as_string(item, "$.createdat")
    name, headline = decode_author(field(item, "$.author"))
    return named(
        id=id_text(field(item, "$.id")),
        title=strip_text(as_string(item, "$.title")),
        description=strip_text(as_string(item, "$.description")),
        author=name,
        author_headline=headline,
        comment_count=number_counter(field(item, "$.comment_count")),
        like_count=number_counter(field(item, "$.like_count")),
        view_count=number_counter(field(item, "$.view_count")),
        save_count=number_counter(field(item, "$.save_count")),
        created_at=strip(created),
        post_date=wall_date(created),
    )


def with_post_description(df: DataFrame, item: str = "item") -> DataFrame:
    """Fill a blank ``description`` with the text of descriptionhtml; only rows with a
    blank description hand their HTML to the UDF."""
    html = F.expr(case(("description IS NULL", as_string(item, "$.descriptionhtml"))))
    with_html = df.withColumn("_html_text", markup_udfs.html_text(html))
    return with_html.selectExpr(*[c for c in df.columns if c != "description"],
                                f"coalesce(description, {strip_text('_html_text')}) AS description") \
        .select(*df.columns)


BOARD_ROW_KEPT = all_of(
    "pos IS NOT NULL",
    "NOT " + any_of(*[f"instr(coalesce(row_class, ''), {lit(n)}) > 0" for n in BOARD_SKIP_ROW_CLASSES]),
    "coalesce(has_title_cell, false)", "coalesce(has_link, false)", "length(link_text) >= 2")

BOARD_DATE_TEXT = case(("time_text IS NULL", "CAST(NULL AS STRING)"),
                       ("time_title RLIKE '^[0-9]{2}:[0-9]{2}$'", "concat(time_text, ' ', time_title)"),
                       otherwise="time_text")


def board_row_fields() -> list[str]:
    """Board record columns from a listing row's raw parts (title link, cells)."""
    srl = board_document_srl("link_href", "link_viewer")
    return named(
        document_srl=srl,
        title="link_text",
        url=board_post_url(srl, "link_href"),
        category="cate_text",
        date=BOARD_DATE_TEXT,
        views=digits_counter("views_text"),
        comments=digits_counter("reply_text"),
    )


def _label_kind(label: str) -> str:
    return case(*[(f"instr({label}, {lit(word)}) > 0", lit(name)) for word, name in COUNTER_LABELS])


def labelled_counters(spans: str, votes: str) -> dict[str, str]:
    """pivot_labelled_counters: the last span of each label kind gives its counter (even
    when empty); when assent and dissent are both empty, the vote buttons give them."""
    first_line = f"substring_index(lv_s.text, {lit(chr(10))}, 1)"

    def last_of(name: str) -> str:
        matches = f"filter({spans}, lv_s -> coalesce({_label_kind(first_line)} = {lit(name)}, false))"
        return digits_counter(f"try_element_at({matches}, -1).value_text")

    counters = {name: last_of(name) for _, name in COUNTER_LABELS}
    no_votes = f"({counters['assent']} IS NULL AND {counters['dissent']} IS NULL)"
    counters["assent"] = case((no_votes, digits_counter(f"get({votes}, 0)")), otherwise=counters["assent"])
    counters["dissent"] = case((no_votes, digits_counter(f"get({votes}, 1)")), otherwise=counters["dissent"])
    return counters


def clean_tags(tag_texts: str) -> str:
    """collect_tags: blank texts dropped first, then leading '#' removed; order and repeats kept."""
    kept = f"filter(coalesce({tag_texts}, CAST(array() AS ARRAY<STRING>)), lv_t -> length(lv_t) > 0)"
    return f"transform({kept}, lv_t -> regexp_replace(lv_t, '^#+', ''))"


def board_detail_fields(parsed: str = "parsed") -> list[str]:
    counters = labelled_counters(f"{parsed}.spans", f"{parsed}.votes")
    return named(
        content_text=f"{parsed}.content_text",
        content_html=f"{parsed}.content_html",
        category=f"nullif({parsed}.category, '')",
        date=f"nullif({parsed}.date, '')",
        views=counters["views"],
        assent=counters["assent"],
        dissent=counters["dissent"],
        comments=counters["comments"],
        tags=clean_tags(f"{parsed}.tag_texts"),
    )


def board_details(pages: DataFrame) -> DataFrame:
    """Parsed board detail pages, one row per effective ok detail response."""
    parsed = pages.withColumn("parsed", markup_udfs.board_detail(F.col("body")))
    return parsed.selectExpr("crawl_id", "item_id", "url", "capture_id", "fetched_at", *board_detail_fields())
