"""General-purpose column expression helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def quoted(name: str) -> str:
    """Quote a column name for SQL so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def double_sql(value: float | None) -> str:
    """Format a number as a SQL double without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms: null if any is null, 0 if there are none."""
    return reduce(add, terms, lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(numerator * 100.0, denominator)


def bucketize(value: Column, upper_bounds: Iterable[tuple[float, str]]) -> Column:
    """Return the label of the first upper bound >= `value`, or null if there is none."""
    return coalesce(*[when(value <= bound, label) for bound, label in upper_bounds])


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
