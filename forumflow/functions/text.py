"""Cleaning of captured text values, as Spark SQL expressions.

Every function takes SQL text for its input and returns SQL text; nothing leaves the
JVM (no Python UDF), so the expressions run in whole-stage code generation.
"""

from __future__ import annotations

from forumflow.functions.sql import any_of, case, lit
from forumflow.profiles import BOARD_HOST, BOARD_POST_URL_PREFIX, RELATIVE_DATE_MARKERS

# Leading or trailing white space as Python's str.strip() sees it: Unicode white space
# plus the information separators U+001C..U+001F.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
NON_SPACE = r"(?U)[^\s\x1c-\x1f]"


def strip(c: str) -> str:
    """Strip Unicode white space from both ends; NULL stays NULL, blank becomes ''."""
    return f"regexp_replace({c}, {lit(EDGE_SPACE)}, '')"


def has_text(c: str) -> str:
    """True when the value holds a character other than white space; stops at the first one."""
    return f"({c} RLIKE {lit(NON_SPACE)})"


def strip_text(c: str) -> str:
    """Strip Unicode white space; blank or NULL gives NULL."""
    return f"nullif({strip(c)}, '')"


def digits_counter(c: str) -> str:
    """Counter by the digits rule: drop every character that is not 0-9 (1,204 -> 1204)."""
    return f"try_cast(nullif(regexp_replace({c}, '[^0-9]', ''), '') AS BIGINT)"


def integer_text(c: str) -> str:
    """A string read as an integer after stripping; anything else gives NULL."""
    s = strip(c)
    return case((f"{s} RLIKE {lit('^[+-]?[0-9]+$')}", f"try_cast({s} AS BIGINT)"))


def normalize_date(c: str) -> str:
    """Date of a text whose dots and slashes become dashes: its first real 20YY-MM-DD.

    2026.01.05 09:30 and 2026/01/05 give 2026-01-05; 2026-1-5, 20260105, 1999-12-31 and
    2026-02-30 give NULL.
    """
    ymd = f"regexp_extract(translate({c}, './', '--'), {lit(r'(20[0-9]{2}-[0-9]{2}-[0-9]{2})')}, 1)"
    return f"try_to_date(nullif({ymd}, ''), 'yyyy-MM-dd')"


_WALL = r"([0-9]{4})[-/.]?([0-9]{2})[-/.]?([0-9]{2})"


def wall_date(c: str) -> str:
    """Calendar day as written in a timestamp text, ignoring any offset.

    The first four digits, optional separator (- / .), two digits, optional separator and
    two digits are read as year, month and day; an impossible day gives NULL.
    """
    parts = ", ".join(f"regexp_extract({c}, {lit(_WALL)}, {i})" for i in (1, 2, 3))
    return case((f"{c} RLIKE {lit(_WALL)}", f"try_to_date(concat_ws('-', {parts}), 'yyyy-MM-dd')"))


def bound_date(c: str) -> tuple[str, str]:
    """An optional date bound typed as YYYYMMDD or YYYY-MM-DD ('.' and '/' allowed).

    Returns SQL for (date, malformed): blank or NULL is an open bound (date NULL,
    malformed false); text of another form or an impossible date is malformed.
    """
    s = f"translate({strip(c)}, './', '--')"
    parsed = case((f"{s} RLIKE '^[0-9]{{8}}$'", f"try_to_date({s}, 'yyyyMMdd')"),
                  (f"{s} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'", f"try_to_date({s}, 'yyyy-MM-dd')"))
    blank = f"coalesce({s} = '', true)"
    return parsed, f"(NOT {blank} AND {parsed} IS NULL)"


def infer_year(date_text: str, as_of: str) -> str:
    """Year of a board date text: its first 20YY, else the as-of year (UTC+9) for relative texts."""
    found = f"regexp_extract({date_text}, '(20[0-9]{{2}})', 1)"
    relative = any_of(*[f"instr({date_text}, {lit(m)}) > 0" for m in RELATIVE_DATE_MARKERS])
    return case((f"{found} != ''", f"CAST({found} AS INT)"),
                (relative, f"year({as_of} + INTERVAL 9 HOURS)"))


def board_document_srl(href: str, viewer: str) -> str:
    """Board document id: digits of the first document_srl=N in href, else in the viewer attribute."""
    pattern = lit(r"document_srl=([0-9]+)")
    return (f"coalesce(nullif(regexp_extract({href}, {pattern}, 1), ''), "
            f"nullif(regexp_extract({viewer}, {pattern}, 1), ''))")


def board_post_url(srl: str, href: str) -> str:
    """Canonical board URL from the id; without an id a /path gets the host, else href as is."""
    return case((f"{srl} IS NOT NULL", f"concat({lit(BOARD_POST_URL_PREFIX)}, {srl})"),
                (f"startswith({href}, '/')", f"concat({lit(BOARD_HOST)}, {href})"),
                otherwise=href)
