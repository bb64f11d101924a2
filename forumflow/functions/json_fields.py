"""Which paths a JSON value holds, with the type found there."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumflow.session import ship_package

TYPE_NAMES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def field_counts(text: str) -> Counter:
    """Values per (path, type): ``$`` is the whole value, ``.KEY`` a key of an object and ``[]`` any element of an array."""
    found: Counter = Counter()
    todo = [("$", json.loads(text, parse_int=float))]  # long integers would be slow to read
    while todo:
        path, value = todo.pop()
        found[path, TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


FIELDS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType()), T.StructField("n", T.LongType())]))


@F.pandas_udf(FIELDS)
def _json_fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [(path, kind, n) for (path, kind), n in field_counts(text).items()])


def json_fields(text: Column) -> Column:
    """Paths, types and number of values of a JSON text, each once."""
    ship_package(SparkSession.active())
    return _json_fields(text)
