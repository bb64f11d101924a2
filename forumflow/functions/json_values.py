"""Expressions over parsed JSON values (Spark VARIANT), as Spark SQL text.

Listing bodies are parsed once with ``try_parse_json``; items, counters, ids, authors
and article bodies are then read with variant paths and ``schema_of_variant`` type tests,
all inside the JVM. Functions take and return SQL text.
"""

from __future__ import annotations

from forumflow.functions.sql import case, coalesce, lit
from forumflow.functions.text import has_text, integer_text, strip, strip_text
from forumflow.profiles import CONTENT_KEYS, CONTENT_SUBKEYS

NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"
# Integers; those beyond 64 bits are parsed as decimals of 19 digits or more.
INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"
END_OF_BODY = "end of the body"
# A complete JSON scalar (or one of the non-standard number words lenient parsers accept).
JSON_SCALAR = (r'^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null|NaN|-?Infinity'
               r'|"([^"\\]|\\.)*")$')


def vtype(v: str) -> str:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return f"schema_of_variant({v})"


def field(v: str, path: str) -> str:
    """Variant at a JSON path, NULL when the path is absent."""
    return f"try_variant_get({v}, {lit(path)}, 'variant')"


def as_string(v: str, path: str = "$") -> str:
    return f"try_variant_get({v}, {lit(path)}, 'string')"


def is_object(v: str) -> str:
    return f"coalesce(startswith({vtype(v)}, 'OBJECT'), false)"


def is_object_cheap(v: str) -> str:
    """True for a JSON object, without walking its fields."""
    return f"(try_variant_get({v}, '$', 'struct<probe_field_:int>') IS NOT NULL)"


def string_value(v: str) -> str:
    """The value if it is a JSON string, else NULL."""
    return case((f"{vtype(v)} = 'STRING'", as_string(v)))


def parsed_json(body: str) -> str:
    """The body parsed as VARIANT when it is one complete JSON value, else NULL.

    ``try_parse_json`` reads the first value and ignores the text after it. The body is
    therefore read as the first element of an array whose second one marks its end, and
    counts only if the mark is found in its place.
    """
    end = lit(f',"{END_OF_BODY}"]')
    value = case((f"{as_string('lv_doc', '$[1]')} = {lit(END_OF_BODY)}", field("lv_doc", "$[0]")))
    return f"get(transform(array(try_parse_json(concat('[', {body}, {end}))), lv_doc -> {value}), 0)"


def number_counter(v: str) -> str:
    """Counter by the number rule: numbers truncated, true/false as 1/0, strings read as integers."""
    t = vtype(v)
    return case((f"{t} = 'STRING'", integer_text(as_string(v))),
                (f"{t} = 'BOOLEAN'", f"CAST(try_variant_get({v}, '$', 'boolean') AS BIGINT)"),
                (f"{t} RLIKE {lit(NUMERIC)}", f"try_variant_get({v}, '$', 'bigint')"))


def plain_counter(v: str) -> str:
    """Article counters: the JSON number as an integer (fractions truncated); strings read as integers."""
    t = vtype(v)
    return case((f"{t} = 'STRING'", integer_text(as_string(v))),
                (f"{t} RLIKE {lit(NUMERIC)}", f"try_variant_get({v}, '$', 'bigint')"))


def id_text(v: str) -> str:
    """Question and post ids as text: numbers as their integer digits, strings stripped, blank NULL."""
    t = vtype(v)
    return case((f"{t} = 'STRING'", strip_text(as_string(v))),
                (f"{t} = 'BOOLEAN'", f"CAST(CAST(try_variant_get({v}, '$', 'boolean') AS BIGINT) AS STRING)"),
                (f"{t} RLIKE {lit(NUMERIC)}", f"CAST(try_variant_get({v}, '$', 'bigint') AS STRING)"))


def article_id_text(v: str) -> str:
    """Article ids as text: an integer as its digits, a string as is; fractions and others NULL.

    A JSON number written with a fraction (1.0) is parsed as a short DECIMAL even when the fraction is
    zero, so it doesn't count as digits. An integer of more than 38 digits loses them and gives NULL.
    """
    t = vtype(v)
    return case((f"{t} = 'STRING'", as_string(v)), (f"{t} RLIKE {lit(INTEGRAL)}", as_string(v)))


def decode_author(a: str) -> tuple[str, str]:
    """Author as SQL for (name, headline) from an object, a JSON text of one, or a plain name.

    A string that is a complete JSON value other than an object, or a non-string
    non-object value, gives both NULL; a string that is not JSON gives its stripped text
    as the name.
    """
    t = vtype(a)
    s = strip(as_string(a))
    framed = (f"((startswith({s}, '{{') AND endswith({s}, '}}')) OR "
              f"(startswith({s}, '[') AND endswith({s}, ']')))")
    json_text = f"({framed} AND try_parse_json({s}) IS NOT NULL)"
    is_json = f"coalesce({json_text} OR {s} RLIKE {lit(JSON_SCALAR)}, false)"
    obj = case((f"startswith({t}, 'OBJECT')", a),
               (f"{t} = 'STRING' AND {is_json} AND startswith({s}, '{{')", f"try_parse_json({s})"))
    plain = case((f"{t} = 'STRING' AND NOT {is_json}", strip_text(s)))
    name = coalesce(strip_text(as_string(obj, "$.name")), plain)
    headline = strip_text(as_string(obj, "$.headline"))
    return name, headline


def _nonblank_string(v: str) -> str:
    s = string_value(v)
    return case((has_text(s), s))


def _truthy(v: str) -> str:
    t = vtype(v)
    return coalesce(case(
        (f"{t} = 'STRING'", f"{as_string(v)} != ''"),
        (f"{t} = 'BOOLEAN'", f"try_variant_get({v}, '$', 'boolean')"),
        (f"{t} RLIKE {lit(NUMERIC)}", f"try_variant_get({v}, '$', 'double') != 0"),
        (f"startswith({t}, 'ARRAY')", f"to_json({v}) != '[]'"),
        (f"startswith({t}, 'OBJECT')", f"{t} != 'OBJECT<>'")), "false")


def _block_part(e: str) -> str:
    """One element of a list body: a non-blank string, or an object's first truthy
    sub-value if that is a non-blank string; stripped."""
    first_truthy = coalesce(*[case((_truthy(field(e, f"$.{k}")), field(e, f"$.{k}"))) for k in CONTENT_SUBKEYS])
    return case((f"{vtype(e)} = 'STRING'", strip_text(as_string(e))),
                (f"startswith({vtype(e)}, 'OBJECT')", strip_text(_nonblank_string(first_truthy))))


def _candidate(v: str) -> str:
    """The raw body a key's value offers: a non-blank string, an object's first non-blank
    string sub-value, or a list's usable parts joined by newlines; NULL if none."""
    t = vtype(v)
    blocks = f"try_variant_get({v}, '$', 'array<variant>')"
    return case((f"{t} = 'STRING'", _nonblank_string(v)),
                (f"startswith({t}, 'OBJECT')", coalesce(*[_nonblank_string(field(v, f"$.{k}"))
                                                          for k in CONTENT_SUBKEYS])),
                (f"startswith({t}, 'ARRAY')",
                 f"nullif(array_join(transform({blocks}, lv_e -> {_block_part('lv_e')}), '\\n'), '')"))


def raw_content(container: str) -> str:
    """Raw body of a post object: the candidate of the first content key that offers one.

    NULL when the container is not an object or no key offers a body. The result still
    holds markup; clean it with the guarded markup-to-text function. Pass a column or a
    lambda variable: it is referenced once per content key.
    """
    values = "array(" + ", ".join(field(container, f"$.{k}") for k in CONTENT_KEYS) + ")"
    return f"get(filter(transform({values}, lv_v -> {_candidate('lv_v')}), lv_x -> lv_x IS NOT NULL), 0)"


def page_props(doc: str) -> str:
    """Root of a page state: pageProps when it is a non-empty object, else props.pageProps."""
    pp, nested = field(doc, "$.pageProps"), field(doc, "$.props.pageProps")
    use_pp = f"({is_object_cheap(pp)} AND ({nested} IS NULL OR to_json({pp}) != '{{}}'))"
    return case((use_pp, pp), otherwise=nested)
