"""Output datasets that stay consistent when a job is interrupted and rerun. Each assumes a single writer.

Nothing is overwritten in place. A dataset is replaced by writing a new version, so a failed run
leaves the previous version readable. Cleaning up old versions is left to the storage owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, StructField, StructType

from rookwork.functions.columns import isin_integers, quoted
from rookwork.operators.joins import anti_join
from rookwork.sources.storage import Folder
from rookwork.sources.tables import create_summary_df

# Use a custom commit marker, because Spark's _SUCCESS marker can be disabled in the cluster configuration.
_COMPLETE_MARKER = "_COMPLETE"
_LOAD = "load="
_SPARE_APPENDS = 16
_FULL_FILE_BYTES = 1 << 27


class PartitionLayout(NamedTuple):
    """A partitioning scheme that derives the integer `column` by applying the SQL `template` to the `source` column.

    Set `in_folders` to give each partition its own folder when there are few of them. Otherwise partitions share sorted
    files, so a small append produces a single file and data skipping relies on Parquet statistics and dictionaries.
    """

    column: str
    source: str
    template: str
    in_folders: bool

    def place(self, source: str | None = None) -> Column:
        """Return the partition value expression, optionally computed from a different `source` column."""
        return expr(self.template.format(quoted(source or self.source)))


@dataclass(frozen=True)
class KeyedTable:
    """An append-only table stored under `home`, with first-write-wins semantics per key.

    Each append writes to its own `load=` folder. With a shared folder, the next job could commit
    task files left behind by a killed job, which would duplicate their rows.
    """

    home: Folder
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    layout: PartitionLayout | None = None

    def version(self) -> Folder:
        """Return the current version's folder, creating an empty version if none exists."""
        dataset = VersionedDataset(self.home)
        if (current_version := dataset.current()) is None:
            with dataset.draft() as current_version:
                current_version.create()
        return current_version

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to layout `partitions`. Later writes are not visible."""
        current_version = VersionedDataset(self.home).current()
        layout_fields = (
            [StructField(self.layout.column, IntegerType())] if self.layout else []
        )
        data_folders = (
            [current_version]
            if current_version and current_version.count(_LOAD)
            else []
        )
        df = read_parquet_folders(
            self.home.spark, data_folders, StructType([*self.schema, *layout_fields])
        )
        filtered_df = (
            df
            if partitions is None
            else df.where(isin_integers(self.layout.column, partitions))
        )
        return filtered_df.select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name and casting them to the table schema.

        The table is compacted once its appends outnumber the full-size files needed to hold its data. This bounds file
        listing on read, at an amortised cost of rewriting about one full-size file per append, at any table size.
        """
        folder = self.version()
        self._write(rows, folder)
        excess_appends = folder.count(_LOAD) - _SPARE_APPENDS
        if (
            excess_appends > 0
            and excess_appends > folder.total_size() // _FULL_FILE_BYTES
        ):
            self.compact()

    def insert_if_absent(self, rows: DataFrame, within: str = "true") -> None:
        """Insert the rows whose key is not already in the table. `rows` must be unique by key.

        `within` is a predicate that every incoming key must satisfy; it avoids scanning the rest of the table.
        """
        self.append(
            anti_join(rows, self.read().where(within), self.key)
            if self.version().count(_LOAD)
            else rows
        )

    def replace(self, rows: DataFrame, *markers: str) -> None:
        """Write the rows and any marker files as a new version. Readers see the previous version until it commits."""
        with VersionedDataset(self.home).draft() as version:
            self._write(rows, version)
            for marker in markers:
                version.mark(marker)

    def compact(self) -> None:
        """Compact the table into a new version with a small number of files, sorted by key."""
        self.replace(
            self.read()
            if self.layout
            else self.read().orderBy(*self.partition_by, *self.key)
        )

    def stamp(self) -> str:
        """Return an identifier for the table's current state, which changes with every append and new version."""
        folder = self.version()
        return f"{folder.path.rpartition('/')[2]}-{folder.count(_LOAD)}"

    def _write(self, rows: DataFrame, version: Folder) -> None:
        load_folder = (
            version
            / f"{_LOAD}{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        rows = rows.to(self.schema.toNullable())
        partition_columns = list(self.partition_by)
        if self.layout:
            rebalanced_df = rows.withColumn(
                self.layout.column, self.layout.place()
            ).hint("rebalance", self.layout.column)
            rows = rebalanced_df.sortWithinPartitions(self.layout.column, *self.key)
            partition_columns += [self.layout.column] if self.layout.in_folders else []
        rows.write.partitionBy(*partition_columns).parquet(load_folder.path)


class VersionedDataset:
    """A dataset stored as numbered versions. Readers see the latest committed version."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def complete(self) -> Iterator[Folder]:
        """Iterate over the folders of committed versions, newest first."""
        versions = (self.folder / name for name in self._names())
        return (version for version in versions if version.holds(_COMPLETE_MARKER))

    def current(self) -> Folder | None:
        """Return the folder of the latest committed version, or None if there is none."""
        return next(self.complete(), None)

    def published(self) -> Folder:
        """Like `current`, but raise `FileNotFoundError` if no version has been committed."""
        current_version = self.current()
        if current_version is None:
            raise FileNotFoundError(
                f"There is no complete version under {self.folder.path}."
            )
        return current_version

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield the folder for the next version, and commit it if the `with` block exits without an exception."""
        version = self.folder / f"v{int(next(self._names(), 'v0')[1:]) + 1:08d}"
        yield version
        version.mark(_COMPLETE_MARKER)

    def _names(self) -> Iterator[str]:
        return (name for name in self.folder.names("v") if name[1:].isdigit())


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType | str
) -> DataFrame:
    """Read Parquet data from `folders`, returning an empty DataFrame if no folders are given."""
    if not folders:
        return create_summary_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*(folder.path for folder in folders))


def quarantine(
    refused: DataFrame, location: Folder, name: str, key: Sequence[str]
) -> None:
    """Write rejected rows and their rejection reasons to `<location>/quarantine/<name>`, deduplicated by key."""
    table = KeyedTable(location / "quarantine" / name, refused.schema, key)
    table.insert_if_absent(refused.dropDuplicates(list(key)))


def read_quarantine(location: Folder, name: str) -> DataFrame:
    """Read the rows quarantined under `name`, with their rejection reasons."""
    return read_report(location / "quarantine", name)


def write_report(rows: DataFrame, location: Folder, name: str) -> DataFrame:
    """Write a new version of the report `<location>/<name>`, and return the rows as read back from storage."""
    with VersionedDataset(location / name).draft() as version:
        rows.write.parquet(version.path)
    return read_parquet_folders(rows.sparkSession, [version], rows.schema)


def read_report(location: Folder, name: str) -> DataFrame:
    """Read the current version of a report, or of a `KeyedTable` with at least one append."""
    return location.spark.read.parquet(
        VersionedDataset(location / name).published().path
    ).drop(_LOAD.rstrip("="))


def write_csv(rows: DataFrame, location: Folder, name: str) -> DataFrame:
    """Like `write_report`, but write CSV files with a header. Doubles keep full precision."""
    with VersionedDataset(location / name).draft() as version:
        rows.write.csv(version.path, header=True)
    return rows.sparkSession.read.schema(rows.schema).csv(version.path, header=True)
