"""Jobs that load the chess warehouse at `output`, which is initialised with a copy of the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookwork.functions.columns import aliased_columns
from rookwork.operators.joins import with_match_flag
from rookwork.operators.relational import row_counts, union_all
from rookwork.session import run_concurrently
from rookwork.sources.lines import read_folder
from rookwork.sources.storage import (
    Folder,
    ScratchDir,
    materialize,
    resolve_output_folder,
)
from rookwork.sources.tables import read_table, spread, create_summary_df
from rookwork.streaming.backfill import backfill
from rookwork.streaming.chess import (
    ingest_games,
    keep_ratings,
    read_published_leaderboards,
)
from rookwork.warehouse import (
    deliveries,
    export,
    leaderboards,
    loading,
    ratings,
    responses,
)
from rookwork.warehouse.dumps import (
    DUMPED_TABLES,
    TABLES_FOR_GAMES,
    open_warehouse,
    read_dump,
)
from rookwork.warehouse.schema import (
    CLUBS,
    PLAYERS,
    PLAYERS_CLUBS,
    TABLES,
    TOURNAMENTS,
    TableSpec,
)
from rookwork.warehouse.store import Warehouse

_LoadFn = Callable[[Warehouse, DataFrame], None]


def ingest_tournaments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count_rows: bool = True,
) -> DataFrame:
    """Load API responses and game archives into all seven tables; return row counts before and after the load.

    Counting scans the whole warehouse twice. If `count_rows` is false, the load still runs but the result is empty.
    """
    warehouse = open_warehouse(spark, data_dir, output, DUMPED_TABLES)
    counts_before = _count_table_rows(warehouse) if count_rows else {}
    loading.ingest(
        warehouse,
        _read_responses(spark, data_dir),
        read_table(spark, data_dir, "pgn_files"),
    )
    counts_after = _count_table_rows(warehouse) if count_rows else {}
    summary_rows = [
        (name, counts_before[name], count - counts_before[name], count)
        for name, count in counts_after.items()
    ]
    return create_summary_df(
        spark,
        summary_rows,
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint",
    )


def load_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the game archives, skipping existing games; return the games added by this run."""
    warehouse = open_warehouse(spark, data_dir, output, TABLES_FOR_GAMES)
    return loading.read_loaded_games(
        warehouse,
        loading.load_games(warehouse, read_table(spark, data_dir, "pgn_files")),
    )


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append this folder's archives to the landing zone and load them; return each game's load outcome.

    The outcome is 'added', 'duplicate' or a rejection reason. `landed_id` is the file's ID in the landing zone.
    The same folder can be redelivered with new files or with data appended to existing files.
    """
    warehouse = open_warehouse(spark, data_dir, output, TABLES_FOR_GAMES)
    delivery_uri = Folder(spark, data_dir).uri()
    landing_zone = deliveries.get_landing_zone(warehouse, landing)
    archives_df = read_table(spark, data_dir, "pgn_files").withColumnRenamed(
        "file_id", "position"
    )
    deliveries.load_delivery(delivery_uri, archives_df, landing_zone, warehouse)
    outcomes_df = deliveries.get_game_load_outcomes(landing_zone, warehouse)
    return (
        outcomes_df.where(outcomes_df["path"] == delivery_uri)
        .drop("path", "load_no")
        .withColumnRenamed("position", "file_id")
    )


def ingest_games_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the game archives into the warehouse in arrival order and return the added games."""
    warehouse = open_warehouse(spark, data_dir, output, TABLES_FOR_GAMES)
    backfill(
        ingest_games,
        read_table(spark, data_dir, "pgn_files"),
        "pgn_files",
        "file_id",
        warehouse.location,
    )
    return loading.read_loaded_games(warehouse)


def load_tournaments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the tournaments table from tournament responses and return it."""
    warehouse = open_warehouse(spark, data_dir, output, [])
    _load_responses(warehouse, data_dir, ["tournament"], [loading.load_tournaments])
    return warehouse.read(TOURNAMENTS)


def load_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new players from tournament rosters; return the players table with an `added` flag."""
    warehouse = open_warehouse(spark, data_dir, output, [PLAYERS])
    _load_responses(
        warehouse,
        data_dir,
        ["tournament", "player", "stats", "country"],
        [loading.load_players],
    )
    players_df = with_match_flag(
        warehouse.read(PLAYERS),
        read_dump(spark, data_dir, PLAYERS),
        PLAYERS.key,
        "stored",
    )
    return players_df.selectExpr(*PLAYERS.columns, "NOT stored AS added")


def load_clubs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the clubs referenced in players' club lists and return the clubs table."""
    warehouse = open_warehouse(spark, data_dir, output, [])
    _load_responses(
        warehouse, data_dir, ["club_list", "club", "country"], [loading.load_clubs]
    )
    return warehouse.read(CLUBS)


def load_memberships(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rostered players and their clubs, then load and return the club memberships."""
    warehouse = open_warehouse(spark, data_dir, output, [PLAYERS])
    parent_loaders = [loading.load_players, loading.load_clubs]
    _load_responses(
        warehouse,
        data_dir,
        responses.RESPONSE_KINDS,
        parent_loaders,
        [loading.load_memberships],
    )
    return warehouse.read(PLAYERS_CLUBS)


def update_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new version of the players table with the rating updates applied; return it with a `changed` flag."""
    warehouse = open_warehouse(spark, data_dir, output, [PLAYERS])
    updates_df = ratings.parse_updates(read_folder(spark, data_dir, "ratings"))
    updated_players_df = materialize(
        ratings.apply_updates(
            warehouse.read(PLAYERS), updates_df.where("reason IS NULL")
        )
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace(PLAYERS, updated_players_df),
        lambda: ratings.quarantine_updates(warehouse.location, updates_df),
    )
    leaderboards.refresh_leaderboards(warehouse)
    return updated_players_df


def update_ratings_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the rating updates into the players table and return the latest published leaderboards.

    Every subsequent player load republishes the leaderboards. Rerun this job whenever new updates arrive.
    """
    location = open_warehouse(spark, data_dir, output, [PLAYERS]).location
    backfill(
        keep_ratings,
        read_folder(spark, data_dir, "ratings"),
        "file_lines",
        "file_id",
        location,
    )
    return read_published_leaderboards(location)


def export_warehouse_xml(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export all seven tables of an existing `warehouse` to `xml`; return the rows read back from the export.

    If `warehouse` is None, export the source table dumps and the three tables built from the API responses.
    """
    with ScratchDir(spark) as scratch:
        if warehouse is None:
            tables = _build_tables_without_loading_games(spark, data_dir, scratch)
        else:
            tables = {
                spec: Warehouse.existing(spark, warehouse).read(spec) for spec in TABLES
            }
        xml_export = export.export_tables(
            tables, resolve_output_folder(spark, output, "export") / "xml"
        )
    columns_by_table = {
        spec: aliased_columns(
            table_tag=f"'{spec.xml_tags[0]}'", cells="concat_ws('|', *)"
        )
        for spec in TABLES
    }
    return union_all(
        [
            export.read_xml(spec, xml_export).select(*columns)
            for spec, columns in columns_by_table.items()
        ]
    )


def _build_tables_without_loading_games(
    spark: SparkSession, data_dir: str, scratch: ScratchDir
) -> dict[TableSpec, DataFrame]:
    warehouse = open_warehouse(spark, data_dir, scratch.folder.path, [PLAYERS])
    parent_loaders = [
        loading.load_tournaments,
        loading.load_players,
        loading.load_clubs,
    ]
    _load_responses(
        warehouse,
        data_dir,
        responses.RESPONSE_KINDS,
        parent_loaders,
        [loading.load_memberships],
    )
    dumped_tables = {spec: read_dump(spark, data_dir, spec) for spec in DUMPED_TABLES}
    return dumped_tables | {
        spec: warehouse.read(spec) for spec in (TOURNAMENTS, CLUBS, PLAYERS_CLUBS)
    }


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "api_responses"))


def _load_responses(
    warehouse: Warehouse,
    data_dir: str,
    response_kinds: Sequence[str],
    *phases: Sequence[_LoadFn],
) -> None:
    """Parse the responses once, then run the phases in order, running each phase's loaders concurrently."""
    spark = warehouse.spark
    with ScratchDir(spark) as scratch:
        parsed_df = scratch.keep(
            responses.parse_responses(_read_responses(spark, data_dir), response_kinds)
        )
        for loaders in phases:
            run_concurrently(
                spark, *(partial(loader, warehouse, parsed_df) for loader in loaders)
            )


def _count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    return dict(
        row_counts(
            {spec.name: warehouse.read(spec) for spec in TABLES}, "table_name", "n_rows"
        ).collect()
    )
