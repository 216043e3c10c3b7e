"""Helpers that build DuckDB SQL fragments shared by the `*_sql` modules."""

from __future__ import annotations

from collections.abc import Sequence


def finite_or_null(expr: str) -> str:
    """Return SQL that casts a number to a double, or yields null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expr}) THEN ({expr})::DOUBLE END"


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or yields null if it is invalid."""
    is_decimal = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def parse_integer(expr: str, integer_type: str = "INTEGER") -> str:
    """Return SQL that parses an optionally signed digit string as an integer, or yields null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS {integer_type}) END"


def json_object(expr: str) -> str:
    """Return SQL that casts a string to JSON if it is a single well-formed object, or yields null otherwise."""
    return rf"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{') THEN try_cast({expr} AS JSON) END"


def json_number(document: str, path: str, number_type: str = "DOUBLE") -> str:
    """Return SQL that extracts the number at a JSON path, or yields null if the value is not numeric."""
    is_numeric = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_numeric} THEN try_cast(json_extract_string({document}, '{path}') AS {number_type}) END"


def is_finite_vector(column: str, length: int) -> str:
    """Return a SQL predicate that checks whether a list column contains exactly `length` numbers, all finite."""
    return f"(len({column}) = {length} AND len([v FOR v IN {column} IF isfinite(v)]) = {length})"


def split_lines(folder: str) -> str:
    """Build a query that splits each of a folder's lines on commas into `f`, a list of trimmed fields."""
    fields_expr = f"[{trim_whitespace('field')} FOR field IN string_split(line, ',')]"
    return f"SELECT file_id, line_no, {fields_expr} AS f FROM file_lines WHERE folder = '{folder}'"


def numeric_lines(folder: str, columns: Sequence[str]) -> str:
    """Build a query that parses a folder's lines, keeping those with exactly one finite number per column."""
    select_list = ", ".join(
        f"{number(f'f[{index}]')} AS {name}"
        for index, name in enumerate(columns, start=1)
    )
    return f"""
        SELECT * FROM (SELECT file_id, line_no, {select_list} FROM ({split_lines(folder)}) WHERE len(f) = {len(columns)})
        WHERE COLUMNS(*) IS NOT NULL"""
