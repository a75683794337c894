"""Helpers for building Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def large_literal(value: list | dict, ddl: str) -> Column:
    """Build a large literal from a single JSON string, parsed once during query planning."""
    return from_json(lit(json.dumps(value, default=str)), ddl)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), func)[0]


def double_sql(value: float) -> str:
    """Return a SQL expression for ``value`` as a double, without loss of precision."""
    return f"double('{float(value)!r}')"
