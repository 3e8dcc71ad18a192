"""Bounded ad-hoc SQL over published tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from medalla.operators.topk import bounded
from medalla.sources.tables import TableSet

DEFAULT_LIMIT = 500
MAX_LIMIT = 5000
# SQL functions that call JVM methods rather than compute on the data.
JVM_CALLS = ("reflect", "java_method", "try_reflect")


def relation(tables: TableSet, name: str) -> DataFrame:
    """A table of the set, or a curated relation or staging table by its published name
    (``stg_<domain>`` for staging); curated relations are built lazily from the set."""
    from medalla.plans import publish, staging

    builders = {n: b for n, b, _p in publish.RELATIONS}
    if name in builders:
        return builders[name](tables)
    if name.startswith("stg_") and name[4:] in ("enrolment", "efficiency", "staff", "finance"):
        return staging.staging(tables, name[4:])
    return tables[name]


class QueryRejected(ValueError):
    """Raised when ad-hoc text is not a single read-only query."""


def bounded_query(tables: TableSet, text: str, n: int = DEFAULT_LIMIT,
                  views: Iterable[str] = ()) -> DataFrame:
    """Run one read-only SELECT (or WITH ... SELECT) and return at most ``n`` rows plus a
    ``truncated`` flag.

    The text is placed inside ``SELECT * FROM (...)``, so only a query can parse: a
    command such as INSERT, DROP or SET is a syntax error there and nothing runs. A
    statement separator and functions that call JVM methods are refused outright. ``views`` names tables, curated
    relations or staging tables to expose as temporary views first.
    """
    if not 1 <= n <= MAX_LIMIT:
        raise QueryRejected(f"row limit must be between 1 and {MAX_LIMIT}")
    body = text.strip().rstrip(";").strip()
    if not body:
        raise QueryRejected("empty query")
    if ";" in body:
        raise QueryRejected("only one statement is allowed")
    if re.search(r"\b(" + "|".join(JVM_CALLS) + r")\s*\(", body, re.IGNORECASE):
        raise QueryRejected("JVM method calls are not allowed")
    for name in views:
        relation(tables, name).createOrReplaceTempView(name)
    df = tables.spark.sql(f"SELECT * FROM (\n{body}\n) AS adhoc_query")
    return bounded(df, n)
