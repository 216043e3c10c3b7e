"""Shared test helpers for building tables, running DuckDB SQL and comparing rows."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookwork.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of a landed table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def land(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write landed tables to `folder` as Parquet and return its path for use as a job's `data_dir`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write(path: Path, text: str) -> str:
    """Write a raw file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def file_lines(folder: str, *files: Iterable[str], first_id: int = 1) -> list[tuple]:
    """Build rows for the `file_lines` table from the lines of each file."""
    numbered_files = enumerate(files, start=first_id)
    return [
        (file_id, line_no, folder, line)
        for file_id, lines in numbered_files
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_corrupted_texts(
    text: str, fragments: Sequence[str], count: int
) -> list[str]:
    """Return `count` copies of `text`, each with one to three fragments spliced in at random, using a fixed seed."""
    rng, corrupted_texts = random.Random(0), []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(corrupted))
            corrupted = (
                corrupted[:offset]
                + rng.choice(fragments)
                + corrupted[offset + rng.randint(0, 2) :]
            )
        corrupted_texts.append(corrupted)
    return corrupted_texts


def read_landed_rows(data_dir: str, table: str) -> list[dict]:
    """Read a landed table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, using floating-point values only to break ties."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    rows = (
        zip(*(column.to_pylist() for column in rows.columns))
        if isinstance(rows, pa.Table)
        else rows
    )
    return sorted(
        map(tuple, rows),
        key=lambda row: (_sort_key(row, digits=None), _sort_key(row, digits=7)),
    )


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute `tolerance`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metrics(df: DataFrame) -> list[tuple]:
    """Execute the DataFrame and return (column names, rows written, size in bytes) for each shuffle that ran."""
    exchanges = [
        node for node in _get_executed_operators(df) if node.nodeName() == "Exchange"
    ]
    metrics = ("shuffleRecordsWritten", "dataSize")
    return [
        (
            list(node.schema().names()),
            *(node.longMetric(name).value() for name in metrics),
        )
        for node in exchanges
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows its scans output after data skipping."""
    return sum(
        node.longMetric("numOutputRows").value()
        for node in _get_executed_operators(df)
        if "Scan" in node.nodeName()
    )


def _get_executed_operators(df: DataFrame) -> Iterator:
    df.collect()
    return _iter_operators(df._jdf.queryExecution().executedPlan())


def _iter_operators(plan) -> Iterator:
    """Yield the nodes of an executed plan, descending into AQE query stages but not into reused exchanges."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_operators(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_operators(plan.children().apply(index))


def _get_column_types(table: pa.Table) -> list:
    return [
        [data_type.value_type] if pa.types.is_list(data_type) else data_type
        for data_type in table.schema.types
    ]


def _sort_key(value, digits: int | None):
    if isinstance(value, (list, tuple)):
        return (3, [_sort_key(item, digits) for item in value])
    if isinstance(value, float):
        return (1, 0 if digits is None or math.isnan(value) else round(value, digits))
    return (
        (0, 0)
        if value is None
        else (1, value) if isinstance(value, int) else (2, str(value))
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
