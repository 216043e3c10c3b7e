"""Jobs that read chess API responses, PGN archives and stored tables without modifying the warehouse.

Jobs that take `warehouse` read the loaded warehouse at that path, or the landed table dumps if it is omitted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookwork.functions.columns import aliased_columns
from rookwork.session import run_concurrently
from rookwork.sources.datasets import KeyedTable, write_report
from rookwork.sources.lines import read_folder
from rookwork.sources.storage import materialize, resolve_output_folder
from rookwork.sources.tables import read_table, spread
from rookwork.streaming.backfill import backfill
from rookwork.streaming.chess import keep_leaderboards, read_published_leaderboards
from rookwork.warehouse import archives, loading, ratings, reports, responses
from rookwork.warehouse.archives import GAME_SOURCE_KEY
from rookwork.warehouse.schema import (
    GAME_TURNS,
    GAMES,
    PLAYERS,
    TABLES,
    TOURNAMENT_GAMES,
    TableSpec,
    broken_rules,
)
from rookwork.warehouse.store import Warehouse


def triage_api_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route valid responses to one of six tables under `accepted` by kind, and quarantine failed or malformed ones."""
    location = resolve_output_folder(spark, output, "responses")
    raw_responses = spread(read_table(spark, data_dir, "api_responses"))
    parsed = materialize(
        responses.parse_responses(raw_responses, path=responses.PATH_AFTER_ROOT_SQL)
    )

    def write_accepted(kind: str) -> None:
        accepted_df = responses.accepted(parsed, kind).distinct()
        KeyedTable(
            location / "accepted" / kind, accepted_df.schema, ["response_id"]
        ).insert_if_absent(accepted_df)

    writes = [partial(write_accepted, kind) for kind in responses.RESPONSE_KINDS]
    run_concurrently(
        spark, *writes, partial(loading.quarantine_responses, location, parsed)
    )
    return responses.flag_earliest_responses(parsed)


def normalize_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each player response with its country name, four ratings and any column constraint violations."""
    raw_responses = spread(read_table(spark, data_dir, "api_responses"))
    parsed = materialize(
        responses.parse_responses(raw_responses, ["player", "stats", "country"])
    )
    return (
        responses.build_player_rows(parsed)
        .drop("resource")
        .withColumn("reasons", broken_rules(PLAYERS))
    )


def read_pgn_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived game, numbered within its file, with its raw tags and movetext."""
    return archives.split_archives(read_table(spark, data_dir, "pgn_files"))


def normalize_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived game's usernames, timestamp, time class and result code, or its rejection reason."""
    games = archives.normalize_tags(
        archives.split_archives(read_table(spark, data_dir, "pgn_files"), moves=False)
    )
    return games.select(
        *GAME_SOURCE_KEY,
        "reject",
        "white",
        "black",
        "time_control",
        "played_at",
        "time_class",
        "result",
    )


def parse_game_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the main line of each parseable archived game into one row per turn."""
    return archives.explode_turns(
        archives.parse_moves(read_pgn_archives(spark, data_dir)), GAME_SOURCE_KEY
    )


def tournament_game_listing(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    url_id: str | None = None,
) -> DataFrame:
    """List the games of all tournaments, or only `url_id`, numbered and labelled with both usernames and the result."""
    read = partial(_read_warehouse_table, spark, data_dir, warehouse)
    tournament_games = (
        read(GAMES)
        if warehouse is None
        else read(GAMES).join(read(TOURNAMENT_GAMES), "game_id")
    )
    return reports.list_tournament_games(tournament_games, read(PLAYERS), url_id)


def rebuild_movetext(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    game_id: int | None = None,
) -> DataFrame:
    """Rebuild the movetext of each stored game, or only `game_id`, from its turns and result."""
    read = partial(_read_warehouse_table, spark, data_dir, warehouse)
    return reports.rebuild_movetext(read(GAMES), read(GAME_TURNS), game_id)


def ranked_leaderboards(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the ten highest-rated players per time class and register `rated_players_<class>_leaderboard` views.

    If `warehouse` is given, the views are named `loaded_players_<class>_leaderboard` instead.
    """
    view_name = "rated_players" if warehouse is None else "loaded_players"
    _read_warehouse_table(spark, data_dir, warehouse, PLAYERS).createOrReplaceTempView(
        view_name
    )
    return ratings.rank_top_ratings(ratings.create_leaderboard_views(spark, view_name))


def leaderboards_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the stream of rating updates to the stored players and return the latest published leaderboards."""
    location = resolve_output_folder(spark, output, "leaderboards")
    job = partial(keep_leaderboards, read_table(spark, data_dir, "players"))
    backfill(
        job, read_folder(spark, data_dir, "ratings"), "file_lines", "file_id", location
    )
    return read_published_leaderboards(location)


def check_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write rows that violate a foreign key to the `quarantine/orphans` report and return counts per missing key."""
    table_specs = (PLAYERS, GAMES, GAME_TURNS) if warehouse is None else TABLES
    tables = {
        spec.name: _read_warehouse_table(spark, data_dir, warehouse, spec)
        for spec in table_specs
    }
    orphans = write_report(
        reports.find_orphan_rows(tables),
        resolve_output_folder(spark, output, "audit") / "quarantine",
        "orphans",
    )
    return orphans.groupBy("reference", "missing_key").agg(
        *aliased_columns(n_rows="count(*)")
    )


def tournaments_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tournaments referenced by the archives already have games in the warehouse."""
    pgn_files = read_table(spark, data_dir, "pgn_files")
    games = read_table(spark, data_dir, "games")
    return reports.get_tournament_load_status(pgn_files, games)


def _read_warehouse_table(
    spark: SparkSession, data_dir: str, warehouse: str | None, spec: TableSpec
) -> DataFrame:
    if warehouse is None:
        return read_table(spark, data_dir, spec.name)
    return Warehouse.existing(spark, warehouse).read(spec)
