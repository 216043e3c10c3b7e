"""Raw file readers. Large files are read in parallel, and malformed lines are returned as rejects, never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit, octet_length
from pyspark.sql.types import StringType, StructField, StructType

from rookwork.functions.columns import aliased_columns, quoted
from rookwork.operators.joins import lookup_join
from rookwork.operators.ranking import with_global_row_number
from rookwork.operators.relational import with_columns_evaluated_once
from rookwork.sources.lines import (
    LINE_KEY,
    parse_json_lines,
    parse_numeric_fields,
    parse_series_points,
    parse_sheet_rows,
)
from rookwork.sources.storage import ScratchDir, materialize
from rookwork.sources.tables import SCHEMAS

_GAME_START = "[Event "
BETWEEN_GAMES = "\n" + _GAME_START

_GAMES_PER_ROW = 1000
_CORRUPT = "_corrupt_record"
_PATH = "_metadata.file_path AS path"


class ReadResult(NamedTuple):
    """Valid records (`rows`) and rejected lines (`refused`, with columns `path`, `line` and `reason`)."""

    rows: DataFrame
    refused: DataFrame


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> ReadResult:
    """Read flat or nested JSON objects, one per line or, with `multiline`, one per file.

    If `schema` is omitted it is inferred, which requires an extra pass over the data.
    """
    record_schema = (
        spark.read.json(path, schema=schema, multiLine=multiline).drop(_CORRUPT).schema
    )
    lines = spark.read.text(path, wholetext=multiline).selectExpr(
        _PATH, "value AS line"
    )
    parsed_df = parse_json_lines(lines, record_schema.toDDL() or "unread string")
    return _split_valid_and_rejected(
        parsed_df,
        "record IS NOT NULL",
        "json",
        [f"record.{quoted(name)}" for name in record_schema.names],
    )


def read_csv_with_header(
    spark: SparkSession, path: str, schema: str | None = None
) -> ReadResult:
    """Read CSV files that each have a header row. If `schema` is omitted it is inferred in an extra pass."""
    record_schema = spark.read.csv(
        path, schema=schema, header=True, inferSchema=schema is None
    ).schema
    raw_df = spark.read.csv(path, _with_corrupt_column(record_schema), header=True)
    # With column pruning the CSV parser validates only the selected columns, so materialize all of them once.
    parsed_df = materialize(
        raw_df.selectExpr(_PATH, f"{_CORRUPT} AS line", "struct(*) AS record")
    )
    return _split_valid_and_rejected(
        parsed_df,
        "line IS NULL",
        "fields",
        [f"record.{quoted(name)}" for name in record_schema.names],
    )


def read_csv_positional(
    spark: SparkSession, path: str, names: Sequence[str]
) -> ReadResult:
    """Read headerless numeric CSV, assigning column `names` by position."""
    return _split_valid_and_rejected(
        parse_numeric_fields(read_lines(spark, path), names),
        "complete",
        "fields",
        _with_line_key_columns(names),
    )


def read_numeric_text(spark: SparkSession, path: str) -> ReadResult:
    """Read whitespace-delimited numbers, taking the last two on each line as `x` and `y`."""
    lines = read_lines(spark, path)
    points = parse_series_points(lines).select(*LINE_KEY, "x", "y")
    return ReadResult(
        points,
        _build_rejected_rows(
            lines.join(points, list(LINE_KEY), "left_anti"), "numbers"
        ),
    )


def read_sheet_exports(
    spark: SparkSession, path: str, names: Sequence[str], banner_lines: int = 1
) -> ReadResult:
    """Read numeric CSV spreadsheet exports that have `banner_lines` lines above the header row."""
    parsed_df = parse_sheet_rows(read_lines(spark, path), names, banner_lines + 1)
    return _split_valid_and_rejected(
        parsed_df, "complete", "fields", _with_line_key_columns(names)
    )


def read_api_snapshots(spark: SparkSession, path: str) -> ReadResult:
    """Read API responses from JSON Lines files into the `api_responses` schema, plus the source `path`."""
    return parse_response_lines(
        spark.read.text(path).selectExpr(_PATH, "value AS line")
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into the `file_lines` schema. Files are numbered by `path`; `folder` is the parent directory."""
    lines = numbered_records(spark, paths, "\n").withColumnRenamed("text", "line")
    return to_file_lines_rows(
        lookup_join(
            lines,
            with_global_row_number(
                lines.select("path").distinct(), ["path"], "file_no"
            ),
            ["path"],
        )
    )


def read_pgn(
    spark: SparkSession,
    path: str,
    manifest: DataFrame | None = None,
    games_per_row: int = _GAMES_PER_ROW,
) -> DataFrame:
    """Read PGN files into the `pgn_files` schema, numbered by `path`. Large archives are split into consecutive rows.

    `manifest` maps `file_name` to `tournament_url`; unlisted files are treated as containing casual games.
    """
    records = numbered_records(spark, [path], BETWEEN_GAMES).withColumn(
        "first_new", lit(1)
    )
    return to_pgn_files_rows(records, manifest, games_per_row)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV manifest with a header row, keeping the minimum `tournament_url` for each `file_name`."""
    manifest_df = spark.read.csv(
        path, "file_name string, tournament_url string", header=True, multiLine=True
    )
    return manifest_df.groupBy("file_name").agg(
        *aliased_columns(tournament_url="min(tournament_url)")
    )


def numbered_records(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str,
    only: Column | str = "true",
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Split files on `separator` and return each record's `text`, source `path` and 1-based `record_no` in its file.

    Each input split is read in order, so its records get consecutive IDs, which are then offset using the record counts
    of the preceding splits. `only` is a filter on file metadata.
    """
    raw_df = spark.read.text(list(paths), lineSep=separator).where(only)
    metadata_columns = aliased_columns(
        path="_metadata.file_path",
        split="_metadata.file_block_start",
        file_size="_metadata.file_size",
    )
    indexed_df = raw_df.select(
        *metadata_columns,
        *aliased_columns(serial="monotonically_increasing_id()", text="value"),
    )
    scratch = scratch or ScratchDir(spark)
    records = scratch.keep(
        indexed_df.withColumn("n_bytes", octet_length("text") + len(separator))
    )
    split_aggs = aliased_columns(
        size="count(*)", last_serial="max(serial)", n_bytes="sum(n_bytes)"
    )
    split_stats_df = records.groupBy("path", "file_size", "split").agg(*split_aggs)
    running_window = "OVER (PARTITION BY path ORDER BY split)"
    file_window = "OVER (PARTITION BY path)"
    offset_columns = aliased_columns(
        shift=f"sum(size) {running_window} - last_serial",
        closing_no=f"if(sum(n_bytes) {file_window} = file_size, sum(size) {file_window}, NULL)",
    )
    # Materialize the per-split offsets so they are not recomputed each time the records are read.
    offsets_df = scratch.keep(split_stats_df.select("path", "split", *offset_columns))
    numbered_df = lookup_join(
        records, offsets_df, ["path", "split"], "inner"
    ).withColumn("record_no", expr("serial + shift"))
    if separator == "\n":
        return numbered_df.select("path", "record_no", "text")
    # A trailing newline just ends the last line, but any other trailing separator starts an empty record.
    # The text reader omits that record, so add it back.
    explode_expr = "posexplode(if(record_no = closing_no, array(text, ''), array(text))) AS (extra, text)"
    return numbered_df.selectExpr("path", "record_no", explode_expr).selectExpr(
        "path", "record_no + extra AS record_no", "text"
    )


def parse_response_lines(lines: DataFrame) -> ReadResult:
    """Parse each JSON `line` into the `api_responses` schema, keeping its source `path`."""
    record_schema = StructType.fromDDL(SCHEMAS["api_responses"])
    parsed_df = with_columns_evaluated_once(
        lines, record=from_json("line", _with_corrupt_column(record_schema))
    )
    has_required_fields = " AND ".join(
        f"record.{name} IS NOT NULL" for name in ("response_id", "url", "fetched_at")
    )
    columns = [*(f"record.{name}" for name in record_schema.names), "path"]
    return _split_valid_and_rejected(
        parsed_df,
        f"record.{_CORRUPT} IS NULL AND {has_required_fields}",
        "json",
        columns,
    )


def to_file_lines_rows(lines: DataFrame) -> DataFrame:
    """Convert rows with `line`, `path`, `file_no` and `record_no` columns to the `file_lines` schema."""
    metadata_columns = aliased_columns(
        file_id="file_no", line_no="int(record_no)", folder="split_part(path, '/', -2)"
    )
    return lines.select(*metadata_columns, "line", "path")


def to_pgn_files_rows(
    records: DataFrame,
    manifest: DataFrame | None = None,
    games_per_row: int = _GAMES_PER_ROW,
    first_id: int = 1,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Group the `numbered_records` of PGN archives into `pgn_files` rows, starting at each file's `first_new` record.

    `games_before` is the number of games that precede a row in its file. IDs are assigned before the content is joined
    in, so the content is shuffled only once.
    """
    games = records.selectExpr(
        "path",
        "record_no",
        f"if(record_no < first_new, -1, (record_no - first_new) div {games_per_row}) AS part",
        f"if(record_no = 1, text, concat('{_GAME_START}', text)) AS text",
    )
    chunks_df = (
        games.groupBy("path", "part")
        .agg(
            *aliased_columns(
                n_games=r"sum(regexp_count(concat('\n', replace(text, '\r', '')), r'\n\[Event '))"
            )
        )
        .selectExpr(
            "*",
            "int(sum(n_games) OVER (PARTITION BY path ORDER BY part) - n_games) AS games_before",
        )
        .where("part >= 0")
        .selectExpr(
            "*",
            "url_decode(replace(split_part(path, '/', -1), '+', '%2B')) AS file_name",
        )
    )
    if manifest is None:
        chunks_df = chunks_df.selectExpr("*", "string(NULL) AS tournament_url")
    else:
        chunks_df = lookup_join(
            chunks_df, manifest.select("file_name", "tournament_url"), ["file_name"]
        )
    numbered_df = with_global_row_number(
        chunks_df, ["path", "part"], "file_id", first_id, scratch
    )
    content_agg = aliased_columns(
        content=r"array_join(sort_array(collect_list(struct(record_no, text))).text, '\n')"
    )
    content_df = (
        games.where("part >= 0")
        .groupBy("path", "part")
        .agg(*content_agg)
        .join(numbered_df, ["path", "part"])
    )
    return content_df.select(
        "file_id", "tournament_url", "content", "path", "games_before"
    )


def _split_valid_and_rejected(
    parsed_df: DataFrame, valid_condition: str, reason: str, columns: Sequence[str]
) -> ReadResult:
    return ReadResult(
        parsed_df.where(valid_condition).select(*columns),
        _build_rejected_rows(parsed_df.where(f"NOT ({valid_condition})"), reason),
    )


def _build_rejected_rows(lines: DataFrame, reason: str) -> DataFrame:
    """Tag lines with a rejection `reason`. Blank lines are skipped because they contain no data."""
    return lines.where(r"line RLIKE r'\S'").select(
        "path", "line", lit(reason).alias("reason")
    )


def _with_line_key_columns(names: Sequence[str]) -> list[str]:
    return [*LINE_KEY, *map(quoted, names)]


def _with_corrupt_column(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_CORRUPT, StringType())])
