"""Bootstrap warehouse tables from legacy database dumps stored alongside the landed tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookwork.session import run_concurrently
from rookwork.sources.storage import Folder, resolve_output_folder
from rookwork.sources.tables import read_table
from rookwork.warehouse.schema import (
    GAME_TURNS,
    GAMES,
    PLAYERS,
    TOURNAMENT_GAMES,
    TableSpec,
)
from rookwork.warehouse.store import Warehouse

DUMPED_TABLES = (PLAYERS, GAMES, GAME_TURNS, TOURNAMENT_GAMES)
# Legacy tables required to load game archives.
TABLES_FOR_GAMES = (PLAYERS, GAMES, TOURNAMENT_GAMES)


def read_dump(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a warehouse table from its dump. Tournament links come from the games dump."""
    dump_df = read_table(spark, data_dir, _get_dump_name(spec))
    return (
        dump_df.where("url_id IS NOT NULL") if spec is TOURNAMENT_GAMES else dump_df
    ).select(*spec.columns)


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    dump_specs: Sequence[TableSpec],
) -> Warehouse:
    """Open the warehouse at `location`, or at a new one, and import the `dump_specs` tables found in `data_dir`."""
    warehouse = Warehouse(resolve_output_folder(spark, location, "warehouse"))
    landing_dir = Folder(spark, data_dir)
    available_specs = [
        spec
        for spec in dump_specs
        if landing_dir.holds(f"{_get_dump_name(spec)}.parquet")
    ]
    run_concurrently(
        spark,
        *(
            partial(warehouse.adopt, spec, read_dump(spark, data_dir, spec))
            for spec in available_specs
        ),
    )
    return warehouse


def _get_dump_name(spec: TableSpec) -> str:
    return GAMES.name if spec is TOURNAMENT_GAMES else spec.name
