"""Column expressions for chess data: PGN tags and movetext, time classes and results."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    try_element_at,
)

from rookwork.functions.columns import ColumnOrName, quoted

# Game termination markers that can end PGN movetext.
RESULT_TOKENS = ("1-0", "0-1", "1/2-1/2", "*")

_TAG_SECTION = r'(?d)\A(?:\[\w++ ".*"\](?:\n|\z))*+'
_COMMENT = r"\{[^}]*+\}?|;[^\n]*+"
_MOVE_NUMBER_OR_GLYPH = r"(?<!\S)\d++\.++|\$\d++(?![^\s$])"
_MOVE_SUFFIX = r"(?<![!?])[!?]++(?:\$\d++)*+(?!\S)"
_BLACK_STARTS = r"\A\s*+(?:\$\d++\s++)*+\d++\.\.\."
_TYPICAL_NESTING_DEPTH = 3


def extract_tag_section(record: ColumnOrName) -> Column:
    """Extract the consecutive `[Name "value"]` lines at the start of a game record."""
    return regexp_extract(record, _TAG_SECTION, 0)


def extract_tag_value(tag_section: ColumnOrName, tag: str) -> Column:
    """Extract a tag's raw value, using the last occurrence if it is repeated and null if it is missing."""
    values = regexp_extract_all(
        tag_section, lit(rf'(?md)^\[{re.escape(tag)} "(.*)"\]$')
    )
    return try_element_at(values, lit(-1))


def strip_comments(movetext: ColumnOrName) -> Column:
    """Replace `{...}` and `;` comments with a space. Comment markers inside another comment are ignored."""
    return regexp_replace(movetext, _COMMENT, " ")


def strip_variations(col_name: str) -> Column:
    """Replace variations, nested to any depth, with spaces in a column of comment-free movetext.

    An unclosed variation extends to the end of the text, and an unmatched `)` becomes a space. Regular expressions
    remove the first few nesting levels; the remainder is split before each parenthesis and scanned with a depth
    counter.
    """
    movetext = stripped = quoted(col_name)
    for _ in range(_TYPICAL_NESTING_DEPTH):
        stripped = rf"regexp_replace({stripped}, r'\([^()]*+\)', ' ')"
    return expr(
        f"""if(NOT contains({movetext}, '(') AND NOT contains({movetext}, ')'), {movetext}, aggregate(
        split({stripped}, '(?=[()])'),
        named_struct('depth', 0, 'kept', ''),
        (line, piece) -> CASE
            WHEN startswith(piece, '(') THEN named_struct('depth', line.depth + 1, 'kept', line.kept)
            WHEN line.depth > 1 THEN named_struct('depth', line.depth - 1, 'kept', line.kept)
            ELSE named_struct('depth', 0, 'kept', concat(line.kept, replace(piece, ')', ' ')))
        END,
        line -> line.kept))"""
    )


def black_moves_first(main_line: ColumnOrName) -> Column:
    """Return true if the main line starts with a three-dot move number, such as `1...`."""
    return regexp_like(main_line, lit(_BLACK_STARTS))


def tokenize_moves(main_line: ColumnOrName) -> Column:
    """Split a main line into moves and the result token, dropping move numbers, `$n` glyphs and `!`/`?` suffixes."""
    cleaned = regexp_replace(main_line, f"{_MOVE_NUMBER_OR_GLYPH}|{_MOVE_SUFFIX}", "")
    return regexp_extract_all(cleaned, lit(r"(\S++)"))


def time_class(col_name: str) -> Column:
    """Classify a time control such as '180+2' or '1/86400', returning null if it cannot be parsed."""
    base_time = f"substring_index({quoted(col_name)}, '+', 1)"
    return expr(rf"""CASE
        WHEN contains({base_time}, '/') THEN 'daily'
        WHEN {base_time} RLIKE r'\A\d+\z' THEN CASE
            WHEN double({base_time}) < 180 THEN 'bullet'
            WHEN double({base_time}) < 600 THEN 'blitz'
            WHEN double({base_time}) <= 3600 THEN 'rapid'
            ELSE 'standard'
        END
    END""")


def parse_game_timestamp(date_col: str, end_time_col: str) -> Column:
    """Parse a yyyy.mm.dd date and a 24-hour time as a timestamp, ignoring any time zone; null if either is invalid."""
    date = quoted(date_col)
    time = f"substring_index({quoted(end_time_col)}, ' ', 1)"
    return expr(rf"""CASE
        WHEN {date} RLIKE r'\A(?!0000)\d\d\d\d\.\d\d\.\d\d\z' AND {time} RLIKE r'\A([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z'
        THEN try_cast(concat(replace({date}, '.', '-'), ' ', {time}) AS timestamp_ntz)
    END""")


def result_code(col_name: str) -> Column:
    """Map a PGN result to 'W' or 'B' for the winner, or 'D' for anything else, including unfinished games."""
    return expr(
        f"CASE {quoted(col_name)} WHEN '1-0' THEN 'W' WHEN '0-1' THEN 'B' ELSE 'D' END"
    )


def result_text(col_name: str) -> Column:
    """Convert a stored result code to PGN notation, treating anything other than 'W' or 'B' as a draw."""
    return expr(
        f"CASE {quoted(col_name)} WHEN 'W' THEN '1-0' WHEN 'B' THEN '0-1' ELSE '1/2-1/2' END"
    )
