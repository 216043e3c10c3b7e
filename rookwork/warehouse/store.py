"""Warehouse storage: Parquet tables under one root location. Assumes a single writer at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookwork.functions.columns import quoted
from rookwork.session import run_concurrently
from rookwork.sources.datasets import KeyedTable
from rookwork.sources.storage import Folder
from rookwork.warehouse.players import PlayersTable
from rookwork.warehouse.ratings import create_leaderboard_views
from rookwork.warehouse.schema import PLAYERS, TABLES, TableSpec

_ADOPTED_MARKER = "_ADOPTED"


class Warehouse:
    """The seven warehouse tables, each stored at `<location>/<table>/<version>`."""

    def __init__(self, location: Folder) -> None:
        self.location = location
        self.spark = location.spark

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse. Raise if there is none, so a mistyped path is not read as an empty warehouse."""
        folder = Folder(spark, location)
        if not any(folder.holds(spec.name) for spec in TABLES):
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        return cls(folder)

    def create_tables(self) -> None:
        """Create any tables that do not exist yet."""
        for spec in TABLES:
            self.table(spec).version()

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return a handle for reading or writing the given table."""
        table_cls = PlayersTable if spec is PLAYERS else KeyedTable
        return table_cls(
            self.location / spec.name, spec.schema, spec.key, layout=spec.layout
        )

    def players(self) -> PlayersTable:
        """Return the players table, which also accepts streaming rating updates."""
        return self.table(PLAYERS)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it does not exist."""
        return self.table(spec).read()

    def adopt(self, spec: TableSpec, dump: DataFrame) -> None:
        """Backfill the table from a dump of earlier loads. This is a no-op once it has succeeded."""
        table_dir = self.location / spec.name
        if not table_dir.holds(_ADOPTED_MARKER):
            self.table(spec).insert_if_absent(dump)
            table_dir.mark(_ADOPTED_MARKER)

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Write `df` as the table's next version. Readers see the previous version until the write completes."""
        self.table(spec).replace(df)

    def compact(self) -> None:
        """Compact every table into a new version with few files. Loads do this automatically when needed."""
        run_concurrently(self.spark, *(self.table(spec).compact for spec in TABLES))

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the current snapshot of each table as a temp view and return the view names."""
        view_names = [prefix + spec.name for spec in TABLES]
        for spec, name in zip(TABLES, view_names):
            self.read(spec).createOrReplaceTempView(quoted(name))
        return view_names

    def register_database(self, database: str) -> None:
        """Create the tables and leaderboard views in the catalog if missing, and point them at the current versions.

        The tables are external, so dropping them leaves the files in place. Call this again after a load, which may
        have compacted a table into a new version.
        """
        if self.players().has_unmerged_ratings():
            self.players().compact()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for spec in TABLES:
            name = f"{quoted(database)}.{spec.name}"
            path = self.table(spec).version().uri()
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
            else:
                self.spark.catalog.createTable(
                    name, path, "parquet", spec.schema, recursiveFileLookup="true"
                )
        create_leaderboard_views(
            self.spark, f"{quoted(database)}.{PLAYERS.name}", persistent=True
        )
