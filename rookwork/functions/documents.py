"""Parsing of JSON objects whose fields may be missing or have the wrong type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from rookwork.functions.columns import quoted

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'flaw')"""


def parse_json_object(col_name: str, schema: str) -> Column:
    """Parse a string column as exactly one well-formed JSON object, returning null for anything else.

    `schema` is a DDL string. A type mismatch nulls only the affected field or array element. String
    fields accept any value as its JSON text, and integer fields accept any whole number.

    Most rows need only one typed parse. Rows that fail it are reparsed as a variant, which is slower
    but distinguishes malformed JSON from a type mismatch.
    """
    struct_type = StructType.fromDDL(schema)
    raw_json = quoted(col_name)
    # Both parsers ignore trailing content after a complete value. To detect it, wrap the input in an object
    # whose last field is only reached after the entire input has been consumed.
    wrapped = f"""concat('{{"items":[', {raw_json}, '],"bytes":', octet_length({raw_json}), '}}')"""

    def parse_typed(fields: str) -> str:
        return f"from_json({wrapped}, 'items array<struct<{fields}>>, bytes int, flaw string', {_STRICT_JSON})"

    def is_valid(parsed: str) -> str:
        return f"{parsed}.flaw IS NULL AND {parsed}.bytes = octet_length({raw_json}) AND size({parsed}.items) = 1"

    # Variants do not support duplicate keys, so fall back to the typed parse result if the syntax is valid.
    fallback = _sql_let(
        "syntax",
        parse_typed("unread string"),
        f"if({is_valid('syntax')}, get(typed.items, 0), NULL)",
    )
    variant_schema = f"struct<items array<{_variant_leaf_schema(struct_type)}>, bytes int, flaw string>"
    reparsed = _sql_let(
        "loose",
        f"try_cast(try_parse_json({wrapped}) AS {variant_schema})",
        f"if({is_valid('loose')}, {_cast_variant_leaves('loose.items[0]', struct_type)}, {fallback})",
    )
    return expr(
        _sql_let(
            "typed",
            parse_typed(schema),
            f"if({is_valid('typed')}, typed.items[0], {reparsed})",
        )
    )


def blank_to_null(field_expr: str, json_col: str, json_path: str) -> Column:
    """Replace the missing-value sentinels '', 'NULL' and numeric 0 with null in a parsed string field.

    The JSON is reparsed only in the rare case of a zero value, to distinguish the number from the string.
    """
    json_type = f"schema_of_variant(variant_get(try_parse_json({quoted(json_col)}), '{json_path}'))"
    cleaned = f"""CASE
        WHEN _text IN ('', 'NULL') THEN NULL
        WHEN _text IN ('0', '0.0', '-0.0') THEN if({json_type} = 'STRING', _text, NULL)
        ELSE _text
    END"""
    # Use a lambda to avoid codegen: a dozen inlined copies would make the generated method too large to JIT-compile.
    return expr(_sql_let("_text", field_expr, cleaned))


def _sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates `value` once and exposes it to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _variant_leaf_schema(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return f"struct<{', '.join(f'{quoted(f.name)} {_variant_leaf_schema(f.dataType)}' for f in dtype)}>"
    if isinstance(dtype, ArrayType):
        return f"array<{_variant_leaf_schema(dtype.elementType)}>"
    return "variant"


def _cast_variant_leaves(value: str, dtype: DataType) -> str:
    """Build SQL that casts the variant leaves of `value` to match `dtype`, without coercing strings to numbers."""
    if isinstance(dtype, StructType):
        fields = (
            f"'{f.name}', {_cast_variant_leaves(f'{value}.{quoted(f.name)}', f.dataType)}"
            for f in dtype
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(dtype, ArrayType):
        return f"transform({value}, item -> {_cast_variant_leaves('item', dtype.elementType)})"
    if isinstance(dtype, IntegralType):
        return f"if(try_cast(to_json({value}) AS double) % 1 = 0, try_cast({value} AS {dtype.simpleString()}), NULL)"
    if isinstance(dtype, NumericType):
        return f"try_cast(to_json({value}) AS {dtype.simpleString()})"
    if isinstance(dtype, BooleanType):
        return (
            f"CASE to_json({value}) WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    return f"try_cast({value} AS {dtype.simpleString()})"
