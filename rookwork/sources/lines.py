"""Parsers that turn ingested text lines (file_id, line_no, folder, line) into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract, split, transform

from rookwork.functions.columns import all_finite, is_finite_vector, quoted
from rookwork.functions.documents import parse_json_object
from rookwork.functions.text import (
    DECIMAL_PATTERN,
    INTEGER,
    matches,
    to_number,
    trimmed,
)
from rookwork.operators.relational import with_columns_evaluated_once
from rookwork.sources.tables import read_table

LINE_KEY = ("file_id", "line_no")

_NUMERIC_FIELD_PATTERN = rf"\s*+{DECIMAL_PATTERN}\s*+"


def read_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the lines of all files ingested from one source folder."""
    lines = read_table(spark, data_dir, "file_lines")
    return lines.where(lines["folder"] == folder).drop("folder")


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line with `schema` into `record`, which is null unless the line is one well-formed JSON object."""
    return with_columns_evaluated_once(lines, record=parse_json_object("line", schema))


def parse_text_fields(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split each line on commas into trimmed columns and add `complete`, true if the field and column counts match."""
    return _expand_fields_to_columns(
        with_columns_evaluated_once(lines, _fields=_split_and_trim_fields()),
        column_names,
    )


def parse_numeric_fields(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Like `parse_text_fields`, but cast each field to double. Fields that are not finite numbers become null."""
    return _expand_fields_to_columns(
        with_columns_evaluated_once(
            lines, _fields=transform(_split_and_trim_fields(), to_number)
        ),
        column_names,
    )


def parse_numeric_rows(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse lines with exactly one finite number per column, dropping headers and malformed lines."""
    numeric_lines = lines.where(
        matches(
            "line",
            rf"{_NUMERIC_FIELD_PATTERN}(?:,{_NUMERIC_FIELD_PATTERN}){{{len(column_names) - 1}}}+",
        )
    )
    parsed = with_columns_evaluated_once(
        numeric_lines, _fields=expr("try_cast(split(line, ',') AS array<double>)")
    )
    return (
        _expand_fields_to_columns(parsed, column_names)
        .where(all_finite(column_names))
        .drop("line", "complete")
    )


def parse_series_points(lines: DataFrame) -> DataFrame:
    """Parse the last two whitespace-separated fields as `x` and `y`, keeping lines where both are finite numbers."""
    xy_text = regexp_extract(
        "line", rf"(?<!\S)({DECIMAL_PATTERN}\s++{DECIMAL_PATTERN})\s*+\z", 1
    )
    parsed = with_columns_evaluated_once(
        lines, _fields=split(xy_text, r"\s+").try_cast("array<double>")
    )
    return (
        _expand_fields_to_columns(parsed, ["x", "y"])
        .where(all_finite(["x", "y"]))
        .drop("line", "complete")
    )


def parse_labelled_logits(lines: DataFrame) -> DataFrame:
    """Parse lines with an integer `label` followed by at least two finite `logits`, dropping all other lines."""
    matching_lines = lines.where(
        matches("line", rf"\s*+{INTEGER}\s*+(?:,{_NUMERIC_FIELD_PATTERN}){{2,}}+")
    )
    parsed = with_columns_evaluated_once(
        matching_lines,
        label=expr("try_cast(substring_index(line, ',', 1) AS int)"),
        logits=expr(
            "try_cast(split(substr(line, instr(line, ',') + 1), ',') AS array<double>)"
        ),
    )
    return parsed.where(is_finite_vector("logits")).drop("line")


def parse_sheet_rows(
    lines: DataFrame, column_names: Sequence[str], n_header_lines: int = 2
) -> DataFrame:
    """Parse spreadsheet exports with `parse_numeric_fields`, skipping each file's banner and header lines."""
    return parse_numeric_fields(
        lines.where(f"line_no > {n_header_lines}"), column_names
    )


def _split_and_trim_fields() -> Column:
    return transform(split("line", ","), trimmed)


def _expand_fields_to_columns(
    lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    field_exprs = (
        f"get(_fields, {index}) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return lines.selectExpr(
        "*", f"size(_fields) = {len(column_names)} AS complete", *field_exprs
    ).drop("_fields")
