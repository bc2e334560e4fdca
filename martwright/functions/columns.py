"""Helpers for referencing columns and building column expressions."""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression.

    Each `Column` operation makes several JVM calls, so expressions applied to every column of a
    table are built as SQL strings, which are parsed in a single call.
    """
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a SQL expression for a string that parses the same under any session config."""
    if re.fullmatch(r"[\w /#.<>-]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return F.col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is null or 0."""
    return F.try_divide(100 * numerator.cast("double"), denominator.cast("double"))


def constant_map(mapping: Mapping) -> Column:
    """Build a map literal from a Python mapping."""
    return F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry])
