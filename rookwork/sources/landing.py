"""Incremental ingestion of raw files into append-only landing tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rookwork.operators.joins import lookup_join
from rookwork.sources import files, ledger
from rookwork.sources.datasets import VersionedDataset, quarantine, read_parquet_folders
from rookwork.sources.storage import Folder, ScratchDir
from rookwork.sources.tables import DELIVERY_COLUMN, SCHEMAS

_MANIFEST = "pgn_manifest.csv"
_FILES, _ROWS = "files", "rows"
# File change types accepted by each table. Ingested rows are immutable, but a game can safely be ingested twice
# because downstream loads skip existing games, and a truncated response was never ingested in the first place.
_ACCEPTED_FILE_STATUSES = {
    "pgn_files": ("new", "grown", "continued", "rewritten"),
    "api_responses": ("new", "grown", "continued"),
    "file_lines": ("new", "grown"),
}


class ChangedFilesError(ValueError):
    """Raised when previously ingested file content has been modified."""


class LandingZone:
    """Single-writer tables that are appended to in atomic deliveries. Each row records its source `path`."""

    def __init__(self, location: Folder) -> None:
        self.location = location

    def read(self, table: str, *extra_columns: str) -> DataFrame:
        """Read all ingested rows with their `path`, any extra columns given as DDL, and 1-based `delivery` number."""
        schema = ", ".join(
            [SCHEMAS[table], "path string", *extra_columns, f"{DELIVERY_COLUMN} int"]
        )
        return read_parquet_folders(
            self.location.spark,
            [self._table(table)] if self.n_deliveries(table) else [],
            schema,
        )

    def n_deliveries(self, table: str) -> int:
        """Return the number of delivery partitions in a table."""
        return self._table(table).count(DELIVERY_COLUMN)

    def ledger(self, table: str) -> DataFrame:
        """Return the table's ledger: one entry per raw file, as of that file's last ingestion."""
        latest_version = next(
            (
                version
                for version in self._versions(table).complete()
                if version.holds(_FILES)
            ),
            None,
        )
        return read_parquet_folders(
            self.location.spark,
            [latest_version / _FILES] if latest_version else [],
            ledger.SCHEMA,
        )

    def next_file_id(self, table: str) -> int:
        """Return the next available `file_id` for a table."""
        return (self.read(table).agg(F.max("file_id")).first()[0] or 0) + 1

    def append(
        self, table: str, df: DataFrame, new_ledger: DataFrame | None = None
    ) -> None:
        """Append a delivery atomically by staging its rows next to the ledger and then moving them into the table."""
        with self._versions(table).draft() as version:
            df.write.parquet(
                (version / _ROWS).path,
                partitionBy="folder" if table == "file_lines" else None,
            )
            if new_ledger is not None:
                new_ledger.write.parquet((version / _FILES).path)
        self.finish(table)

    def finish(self, table: str) -> None:
        """Commit the last delivery if it was staged but not yet moved into the table. Writers must call this first."""
        version = self._versions(table).current()
        if version is not None and version.holds(_ROWS):
            (version / _ROWS).move_to(
                self._table(table) / f"{DELIVERY_COLUMN}={self.n_deliveries(table) + 1}"
            )

    def take_archives(
        self, folder: str, manifest: DataFrame | None = None, recheck: bool = False
    ) -> int:
        """Ingest new games from a folder of PGN files, parsed as in `files.read_pgn`. Never rejects a file."""

        def to_rows(records: DataFrame, scratch: ScratchDir) -> DataFrame:
            return files.to_pgn_files_rows(
                records,
                manifest,
                first_id=self.next_file_id("pgn_files"),
                scratch=scratch,
            )

        return self._take("pgn_files", [folder], files.BETWEEN_GAMES, to_rows, recheck)

    def take_responses(self, folder: str, recheck: bool = False) -> int:
        """Ingest new responses from a folder of JSON Lines files and return the number of rejected files."""

        def to_rows(records: DataFrame, _: ScratchDir) -> DataFrame:
            responses, rejected = files.parse_response_lines(_filter_new_lines(records))
            quarantine(rejected, self.location, "api", ["path", "line"])
            return responses

        return self._take("api_responses", [folder], "\n", to_rows, recheck)

    def take_lines(self, folders: Sequence[str], recheck: bool = False) -> int:
        """Ingest new lines from folders of text files and return the number of rejected files."""
        return self._take(
            "file_lines",
            folders,
            "\n",
            lambda records, _: files.to_file_lines_rows(_filter_new_lines(records)),
            recheck,
        )

    def _take(
        self,
        table: str,
        folders: Sequence[str],
        separator: str,
        to_rows: Callable[[DataFrame, ScratchDir], DataFrame],
        recheck: bool,
    ) -> int:
        """Ingest the files that differ from the ledger as one delivery and return the number of rejected files."""
        self.finish(table)
        spark = self.location.spark
        ledger_df = self.ledger(table)
        is_accepted = col("change").isin(*_ACCEPTED_FILE_STATUSES[table])
        with ScratchDir(spark) as scratch:
            changed_files = scratch.keep(
                ledger.find_changed_files(folders, ledger_df, recheck)
            )
            if changed_files.isEmpty():
                return 0
            records = files.numbered_records(
                spark,
                folders,
                separator,
                ledger.build_file_filter(changed_files),
                scratch,
            )
            file_changes = scratch.keep(ledger.compare(changed_files, records))
            n_accepted, n_rejected = file_changes.agg(
                count_if(is_accepted), count_if(~is_accepted)
            ).first()
            if n_rejected:
                rejected_files = file_changes.where(~is_accepted).selectExpr(
                    "path", "size", "modified", "change AS reason"
                )
                quarantine(
                    rejected_files, self.location, _FILES, ["path", "size", "modified"]
                )
            if n_accepted:
                entries = ledger.assign_file_numbers(
                    file_changes.where(is_accepted), ledger_df, scratch
                )
                accepted_records = lookup_join(
                    records,
                    entries.select("path", "file_no", "first_new"),
                    ["path"],
                    "inner",
                )
                self.append(
                    table,
                    to_rows(accepted_records, scratch),
                    ledger.upsert_entries(ledger_df, entries),
                )
        return n_rejected

    def _table(self, table: str) -> Folder:
        return self.location / f"{table}.parquet"

    def _versions(self, table: str) -> VersionedDataset:
        return VersionedDataset(self.location / "ledger" / table)


def land(
    spark: SparkSession, source: str, data_dir: str, recheck: bool = False
) -> list[str]:
    """Incrementally ingest the files under `source` into the tables in `data_dir` and return the table names.

    `api/` is loaded into `api_responses`, with malformed lines sent to `quarantine/api`. `pgn/` is loaded into
    `pgn_files`, with tournaments from `pgn_manifest.csv` if present. All other folders are loaded into `file_lines`.

    Only new and changed files are read, so ingestion is idempotent and restartable. A file that was appended to
    contributes its new lines or games, and a rewritten archive is re-ingested in full. Any other file whose previously
    ingested lines have changed is recorded in `quarantine/files`, and `ChangedFilesError` is raised after the remaining
    files are ingested. Set `recheck` to read every file and detect changes that preserved size and modification time.
    """
    landing = LandingZone(Folder(spark, data_dir))
    rejected_counts = {}
    entries = [
        name
        for name in Folder(spark, source).names()
        if not name.startswith((".", "_"))
    ]
    if "api" in entries:
        rejected_counts["api_responses"] = landing.take_responses(
            f"{source}/api", recheck
        )
    if "pgn" in entries:
        manifest = (
            files.read_manifest(spark, f"{source}/{_MANIFEST}")
            if _MANIFEST in entries
            else None
        )
        rejected_counts["pgn_files"] = landing.take_archives(
            f"{source}/pgn", manifest, recheck
        )
    if text_folders := [
        f"{source}/{name}" for name in entries if name not in ("api", "pgn", _MANIFEST)
    ]:
        rejected_counts["file_lines"] = landing.take_lines(text_folders, recheck)
    if total_rejected := sum(rejected_counts.values()):
        raise ChangedFilesError(
            f"{total_rejected} file(s) changed in lines that were landed before; see {data_dir}/quarantine/{_FILES}. "
            "Restore them, or rename them to land them as new files."
        )
    return list(rejected_counts)


def _filter_new_lines(records: DataFrame) -> DataFrame:
    return records.where("record_no >= first_new").withColumnRenamed("text", "line")
