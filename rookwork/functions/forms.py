"""Parsing of URL-encoded form bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rookwork.functions.columns import quoted


def parse_form_fields(col_name: str) -> Column:
    """Parse a form body into an ordered array of decoded `name=value` fields.

    The body is split before decoding, so an encoded `&` stays inside its value. A `%` not followed by
    two hex digits is left unchanged. Invalid UTF-8 is replaced with U+FFFD as in a browser, with one
    replacement character for each byte of an encoded surrogate.
    """
    body = f"regexp_replace({quoted(col_name)}, '%(?![0-9A-Fa-f][0-9A-Fa-f])', '%25')"
    body = f"regexp_replace({body}, '%[Ee][Dd](?=%[ABab])', '%FF')"
    return expr(f"transform(split({body}, '&'), field -> url_decode(field))")


def get_form_value(fields_col: str, field_name: str) -> Column:
    """Return the last value of `field_name` in a `parse_form_fields` column, or null if it is missing."""
    last_match = f"try_element_at(filter({quoted(fields_col)}, field -> startswith(field, '{field_name}=')), -1)"
    return expr(f"substr({last_match}, {len(field_name) + 2})")
