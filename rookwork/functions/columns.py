"""Helpers for quoting and aliasing columns and for handling non-finite numbers."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_column_list(col_names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL list."""
    return ", ".join(map(quoted, col_names))


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for use in `agg` and `select`."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def isin_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate on a SQL expression. Much faster to construct than `isin` for thousands of values."""
    in_list = ", ".join(map(str, values))
    return expr(f"{expression} IN ({in_list})" if in_list else "false")


def double_literal(value: float | None) -> str:
    """Format a value as a full-precision SQL double literal, or as a null double for None."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are finite."""
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in col_names)
    )


def is_finite_vector(name: str, length: int | None = None) -> Column:
    """Return true where the array contains only finite numbers and, if `length` is given, has exactly that size."""
    vector = quoted(name)
    # array_contains returns null if there is no match and the array contains a null, so null elements also fail.
    checks = [
        f"array_max({vector}) < float('inf')",
        f"NOT array_contains({vector}, float('-inf'))",
    ]
    return expr(
        " AND ".join(
            checks if length is None else [f"size({vector}) = {length}", *checks]
        )
    )
