"""Helpers for writing column expressions as Spark SQL text.

Expressions are composed as SQL strings and handed to Spark once per column
(``F.expr`` / ``selectExpr``); building a deep expression this way costs one call into
the JVM instead of one per node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(value: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case(*branches: tuple[str, str], otherwise: str | None = None) -> str:
    """CASE WHEN c1 THEN v1 ... [ELSE e] END."""
    body = " ".join(f"WHEN {cond} THEN {value}" for cond, value in branches)
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"(CASE {body}{tail} END)"


def coalesce(*parts: str) -> str:
    return f"coalesce({', '.join(parts)})"


def any_of(*conds: str) -> str:
    return "(" + " OR ".join(conds) + ")"


def all_of(*conds: str) -> str:
    return "(" + " AND ".join(conds) + ")"


def col(sql: str) -> Column:
    return F.expr(sql)


def named(**columns: str) -> list[str]:
    """``selectExpr`` items from name=SQL pairs."""
    return [f"{sql} AS `{name}`" for name, sql in columns.items()]
