"""XML export: one dataset per table, with an element per row and per column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from rookwork.functions.columns import aliased_columns
from rookwork.session import run_concurrently
from rookwork.sources.datasets import VersionedDataset
from rookwork.sources.storage import Folder
from rookwork.sources.tables import spread
from rookwork.warehouse.schema import BOOLEAN, TEXT, TIMESTAMP, Field, TableSpec

NULL_TEXT = "NULL"

# Characters that are illegal in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# XML files are not splittable, so cap each at roughly the size of a typical input split.
_ROWS_PER_FILE = 1_000_000


def export_tables(tables: Mapping[TableSpec, DataFrame], location: Folder) -> Folder:
    """Write and return a new version of the export at `location`, committed only once all tables are written."""
    with VersionedDataset(location).draft() as version:
        run_concurrently(
            location.spark,
            *(partial(write_xml, df, spec, version) for spec, df in tables.items()),
        )
    return version


def write_xml(
    rows: DataFrame,
    spec: TableSpec,
    location: Folder,
    rows_per_file: int = _ROWS_PER_FILE,
) -> None:
    """Write a table to the new folder `<location>/<table tag>`. Each file is a well-formed XML document."""
    table_tag, row_tag = spec.xml_tags
    output_dir = location / table_tag
    xml_cols = aliased_columns(
        **{
            field.xml_tag: f"coalesce({_cast_to_string_sql(field)}, '{NULL_TEXT}')"
            for field in spec.fields
        }
    )
    writer = (
        spread(rows)
        .select(*xml_cols)
        .write.format("xml")
        .option("maxRecordsPerFile", rows_per_file)
    )
    writer.options(
        rootTag=table_tag, rowTag=row_tag, indent="", ignoreSurroundingSpaces=False
    ).save(output_dir.path)
    # The first task writes a file even for an empty partition, and a zero-byte file is not valid XML.
    for file_name in output_dir.names("part-00000"):
        if output_dir.size(file_name) == 0:
            output_dir.put(file_name, f"<{table_tag}/>\n")


def read_xml(spec: TableSpec, location: Folder) -> DataFrame:
    """Read an exported table, with one string column per XML tag."""
    table_tag, row_tag = spec.xml_tags
    schema = StructType([StructField(field.xml_tag, TEXT) for field in spec.fields])
    reader = location.spark.read.format("xml").schema(schema).option("mode", "FAILFAST")
    return reader.options(rowTag=row_tag, ignoreSurroundingSpaces=False).load(
        (location / table_tag).path
    )


def _cast_to_string_sql(field: Field) -> str:
    if field.type == TEXT:
        return f"regexp_replace({field.name}, r'{_INVALID_XML_CHARS}', '')"
    if field.type == TIMESTAMP:
        return f"substring_index(string({field.name}), '.', 1)"
    return (
        f"string(int({field.name}))"
        if field.type == BOOLEAN
        else f"string({field.name})"
    )
