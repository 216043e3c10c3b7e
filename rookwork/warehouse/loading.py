"""Warehouse loads. Each is idempotent and can be restarted after a failure at any point."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, collect_set, expr, lit, xxhash64
from pyspark.sql.types import StructType

from rookwork.functions.columns import aliased_columns
from rookwork.operators.joins import with_match_flag, lookup_join, semi_join
from rookwork.operators.ranking import with_global_row_number
from rookwork.operators.relational import first_per_key
from rookwork.session import run_concurrently
from rookwork.sources.datasets import (
    KeyedTable,
    VersionedDataset,
    quarantine,
    read_parquet_folders,
)
from rookwork.sources.storage import SCRATCH_PREFIX, Folder, ScratchDir
from rookwork.warehouse import archives, leaderboards, responses
from rookwork.warehouse.archives import GAME_SOURCE_KEY
from rookwork.warehouse.schema import (
    CLUBS,
    GAME_TURNS,
    GAMES,
    PLAYERS,
    PLAYERS_CLUBS,
    TOURNAMENT_GAMES,
    TOURNAMENTS,
    TableSpec,
    broken_rules,
    flag_foreign_key_violations,
)
from rookwork.warehouse.store import Warehouse

# Columns used to deduplicate games.
NATURAL_KEY = ("white_id", "black_id", "played_at")

_STAGED_SCHEMA = """game_id bigint, white_id string, black_id string, played_at timestamp_ntz, time_class string,
    time_control string, result string, url_id string, file_id bigint, game_no int, moves array<string>"""
_ORIGIN_SCHEMA = "game_id bigint, file_id bigint, game_no int"
_OUTCOME_SCHEMA = "file_id bigint, game_no int, outcome string, game_id bigint"
# File ids can collide across landing zones, so a rejected game's key also includes a checksum of its record.
_REFUSAL_KEY = (*GAME_SOURCE_KEY, "checksum")
_FIRST_ID = "_FIRST_ID"
_CHECKED_MARKER = "_CHECKED"
_APPLIED_MARKER = "_APPLIED"


def ingest(
    warehouse: Warehouse, api_responses: DataFrame, pgn_files: DataFrame
) -> None:
    """Load all seven tables, parent tables first. A game whose tournament is not loaded gets no tournament link."""
    warehouse.create_tables()
    with ScratchDir(warehouse.spark) as scratch:
        parsed = scratch.keep(responses.parse_responses(api_responses))
        run_concurrently(
            warehouse.spark,
            lambda: quarantine_responses(warehouse.location, parsed),
            lambda: load_tournaments(warehouse, parsed),
            lambda: load_players(warehouse, parsed),
            lambda: load_clubs(warehouse, parsed),
        )
        run_concurrently(
            warehouse.spark,
            lambda: load_memberships(warehouse, parsed),
            lambda: load_games(
                warehouse, pgn_files, tournaments=warehouse.read(TOURNAMENTS)
            ),
        )


def quarantine_responses(location: Folder, parsed: DataFrame) -> None:
    """Quarantine failed or unparseable API responses."""
    rejected_df = parsed.where("reject IS NOT NULL").selectExpr(
        "response_id", "url", "reject AS reason"
    )
    quarantine(rejected_df, location, "api_responses", ["response_id"])


def load_tournaments(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Insert new tournaments."""
    validated_df = responses.build_tournament_rows(parsed).withColumn(
        "reason", broken_rules(TOURNAMENTS)
    )
    _insert_or_quarantine(warehouse, TOURNAMENTS, validated_df, ["response_id"])


def load_players(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Insert new rostered players and refresh any published leaderboards."""
    validated_df = responses.filter_rostered_players(
        responses.build_player_rows(parsed), parsed
    ).withColumn("reason", broken_rules(PLAYERS))
    _insert_or_quarantine(warehouse, PLAYERS, validated_df, ["response_id"])
    leaderboards.refresh_leaderboards(warehouse)


def load_clubs(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Insert new clubs from players' club lists."""
    validated_df = responses.build_club_rows(parsed).withColumn(
        "reason", broken_rules(CLUBS)
    )
    _insert_or_quarantine(warehouse, CLUBS, validated_df, ["response_id", "position"])


def load_memberships(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Insert new memberships whose player and club both exist, and quarantine foreign key violations."""
    parent_tables = {spec.name: warehouse.read(spec) for spec in (PLAYERS, CLUBS)}
    memberships_df = flag_foreign_key_violations(
        responses.build_membership_rows(parsed), PLAYERS_CLUBS, parent_tables
    )
    _insert_or_quarantine(warehouse, PLAYERS_CLUBS, memberships_df, PLAYERS_CLUBS.key)


def load_games(
    warehouse: Warehouse,
    pgn_files: DataFrame,
    tournaments: DataFrame | None = None,
    record_outcomes: bool = False,
) -> list[Folder]:
    """Insert new games with their turns and tournament links; if `tournaments` is given, link only to those.

    No transaction spans the three tables, so new games are first staged with their assigned ids, and each
    load starts by applying any stage the previous load left unfinished. An applied stage retains only its
    id range. Returns the stages applied by this call. With `record_outcomes`, each game's load outcome is
    written to `game_outcomes`.
    """
    spark = warehouse.spark
    previous_stage = _get_stage_versions(warehouse).current()
    recovered_stages = []
    if previous_stage is not None and not previous_stage.holds(_APPLIED_MARKER):
        _apply_stage(warehouse, previous_stage)
        recovered_stages.append(previous_stage)

    with ExitStack() as staging_cleanup:
        with ScratchDir(spark) as scratch, _get_stage_versions(
            warehouse
        ).draft() as stage:
            (games, month_partitions, username_buckets), first_id = run_concurrently(
                spark,
                lambda: _parse_games(pgn_files, scratch),
                lambda: _get_max_game_id(warehouse, previous_stage) + 1,
            )
            # Moves make up most of the data, so exclude them from the deduplication shuffles.
            validated_df = scratch.keep(
                resolve_players(games, warehouse.players().read(username_buckets))
            )
            rejected_df = validated_df.where("reason IS NOT NULL").select(
                *_REFUSAL_KEY, "white", "black", "reason"
            )
            new_games_df = new_games(
                validated_df.where("reason IS NULL"),
                warehouse.table(GAMES).read(month_partitions),
            )
            staging_dir = staging_cleanup.enter_context(
                ScratchDir(spark, stage, resumable=True)
            ).folder

            def stage_new_games() -> None:
                game_ids_df = with_global_row_number(
                    new_games_df, GAME_SOURCE_KEY, "game_id", first_id, scratch
                )
                staged_df = _link_tournaments(
                    game_ids_df.join(games.drop("played_at"), list(GAME_SOURCE_KEY)),
                    tournaments,
                )
                staged_df.select(
                    *GAMES.columns, "url_id", *GAME_SOURCE_KEY, "moves"
                ).write.parquet((staging_dir / "games").path)

            quarantine_rejected_games = partial(
                quarantine, rejected_df, warehouse.location, "games", _REFUSAL_KEY
            )
            run_concurrently(spark, stage_new_games, quarantine_rejected_games)
            if record_outcomes:
                validated_df.select(*GAME_SOURCE_KEY, "reason").write.parquet(
                    (staging_dir / "verdicts").path
                )
            stage.put(_FIRST_ID, str(first_id))
        _apply_stage(warehouse, stage)
    return [*recovered_stages, stage]


def game_outcomes(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each game's first load `outcome`: 'added' with its `game_id`, 'duplicate', or a reject reason."""
    return KeyedTable(
        warehouse.location / "game_outcomes",
        StructType.fromDDL(_OUTCOME_SCHEMA),
        GAME_SOURCE_KEY,
    )


def resolve_players(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return each parsed game's natural key or reject `reason`. A duplicate username resolves to its smallest id."""
    usernames_df = games.selectExpr(
        "explode(array(white, black)) AS username"
    ).distinct()
    # Semi-join before aggregating, so a small batch only scans the players it does not reference.
    matched_players_df = players.selectExpr(
        "lower(username) AS username", "player_id"
    ).join(usernames_df, "username", "left_semi")
    player_ids_df = matched_players_df.groupBy("username").agg(F.min("player_id"))
    for colour in ("white", "black"):
        games = lookup_join(games, player_ids_df.toDF(colour, f"{colour}_id"), [colour])
    reason_sql = """CASE
        WHEN reject IS NOT NULL THEN reject
        WHEN NOT readable THEN 'moves'
        WHEN white_id IS NULL OR black_id IS NULL THEN 'player'
    END"""
    return games.select(
        *_REFUSAL_KEY,
        "white",
        "black",
        *NATURAL_KEY,
        *aliased_columns(reason=reason_sql),
    )


def new_games(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the natural and source keys of games not yet stored, deduplicated to the first candidate of each."""
    deduplicated_df = first_per_key(
        candidates.select(*NATURAL_KEY, *GAME_SOURCE_KEY), NATURAL_KEY, GAME_SOURCE_KEY
    )
    # An anti-join alone would shuffle all stored games. With a semi-join first, a small batch only scans them.
    existing_df = stored.join(deduplicated_df, list(NATURAL_KEY), "left_semi")
    return deduplicated_df.join(existing_df, list(NATURAL_KEY), "left_anti")


def read_loaded_games(
    warehouse: Warehouse, stages: Sequence[Folder] | None = None
) -> DataFrame:
    """Read the games loaded from `stages` onward (default: all), with source key, tournament link and turn count."""
    game_id_filter = _build_game_id_filter(warehouse, stages)
    return (
        warehouse.read(GAMES)
        .where(game_id_filter)
        .join(
            _get_game_origins_table(warehouse).read().where(game_id_filter), "game_id"
        )
        .join(warehouse.read(TOURNAMENT_GAMES).where(game_id_filter), "game_id", "left")
        .join(count_loaded_turns(warehouse, stages), "game_id", "left")
        .selectExpr(
            *GAMES.columns,
            "url_id",
            *GAME_SOURCE_KEY,
            "coalesce(n_turns, 0) AS n_turns",
        )
    )


def count_loaded_turns(
    warehouse: Warehouse, stages: Sequence[Folder] | None = None
) -> DataFrame:
    """Count the stored turns of each game in `read_loaded_games`, omitting games with no turns."""
    turns_df = warehouse.read(GAME_TURNS).where(
        _build_game_id_filter(warehouse, stages)
    )
    return turns_df.groupBy("game_id").agg(*aliased_columns(n_turns="int(count(*))"))


def _insert_or_quarantine(
    warehouse: Warehouse,
    spec: TableSpec,
    validated_df: DataFrame,
    source_key: Sequence[str],
) -> None:
    """Quarantine rows with a `reason`; from the rest, insert the first row by `source_key` for each new key."""
    with ScratchDir(warehouse.spark) as scratch:
        validated_df = scratch.keep(validated_df)
        valid_df = validated_df.where("reason IS NULL")
        deduplicated_df = (
            valid_df
            if tuple(source_key) == spec.key
            else first_per_key(valid_df, spec.key, source_key)
        )
        run_concurrently(
            warehouse.spark,
            lambda: quarantine(
                validated_df.where("reason IS NOT NULL"),
                warehouse.location,
                spec.name,
                source_key,
            ),
            lambda: warehouse.table(spec).insert_if_absent(deduplicated_df),
        )


def _link_tournaments(games: DataFrame, tournaments: DataFrame | None) -> DataFrame:
    games = games.withColumnRenamed("tournament_url", "url_id")
    if tournaments is None:
        return games
    flagged_df = with_match_flag(games, tournaments, ["url_id"], "_loaded")
    return flagged_df.withColumn("url_id", expr("if(_loaded, url_id, NULL)"))


def _parse_games(
    pgn_files: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, list[int], list[int]]:
    """Return the parsed games with their month partitions and username buckets; both are few enough to collect."""
    records_df = archives.split_archives(pgn_files).withColumn(
        "checksum", xxhash64(*archives.TAGS, "movetext")
    )
    games = scratch.keep(archives.parse_moves(archives.normalize_tags(records_df)))
    username_buckets = array_union(
        *(collect_set(PLAYERS.layout.place(colour)) for colour in ("white", "black"))
    )
    return (
        games,
        *games.agg(collect_set(GAMES.layout.place()), username_buckets).first(),
    )


def _apply_stage(warehouse: Warehouse, stage: Folder) -> None:
    """Insert the staged rows missing from the tables. Predicate pushdown on the id lets Parquet skip all older games."""
    spark = warehouse.spark
    game_id_filter = _build_game_id_filter(warehouse, [stage])
    staging_dir = stage / next(stage.names(SCRATCH_PREFIX))
    staged_df = read_parquet_folders(spark, [staging_dir / "games"], _STAGED_SCHEMA)
    turns_df = archives.explode_turns(staged_df, ["game_id"])

    def insert(spec: TableSpec, df: DataFrame) -> None:
        warehouse.table(spec).insert_if_absent(df, within=game_id_filter)

    def quarantine_conflicting_turns() -> None:
        # Existing turns in the stage's id range are known to be orphans only until its own turns are written.
        if not stage.holds(_CHECKED_MARKER):
            orphan_turns_df = warehouse.read(GAME_TURNS).where(game_id_filter)
            if orphan_turns_df.count():
                conflicting_df = semi_join(
                    turns_df, orphan_turns_df, GAME_TURNS.key
                ).withColumn("reason", lit("key"))
                quarantine(
                    conflicting_df, warehouse.location, GAME_TURNS.name, GAME_TURNS.key
                )
            stage.mark(_CHECKED_MARKER)

    def record_outcomes() -> None:
        if staging_dir.holds("verdicts"):
            validated_df = spark.read.parquet((staging_dir / "verdicts").path)
            file_id_filter = (
                f"file_id >= {validated_df.agg(F.min('file_id')).first()[0] or 0}L"
            )
            outcome = expr(
                "coalesce(reason, if(game_id IS NULL, 'duplicate', 'added'))"
            )
            outcomes_df = validated_df.join(
                staged_df, list(GAME_SOURCE_KEY), "left"
            ).withColumn("outcome", outcome)
            game_outcomes(warehouse).insert_if_absent(
                outcomes_df, within=file_id_filter
            )

    n_games, *_ = run_concurrently(
        spark,
        staged_df.count,
        lambda: insert(GAMES, staged_df),
        quarantine_conflicting_turns,
    )
    run_concurrently(
        spark,
        lambda: insert(GAME_TURNS, turns_df),
        lambda: insert(TOURNAMENT_GAMES, staged_df.where("url_id IS NOT NULL")),
        lambda: _get_game_origins_table(warehouse).insert_if_absent(
            staged_df, within=game_id_filter
        ),
        record_outcomes,
    )
    stage.mark(
        f"{_get_max_id_marker_prefix(warehouse)}{int(stage.text(_FIRST_ID)) + n_games - 1}"
    )
    stage.mark(_APPLIED_MARKER)


def _get_max_game_id(warehouse: Warehouse, last_stage: Folder | None) -> int:
    """Return the highest game id, or 0. Uses the last stage's marker unless the table has been written since."""
    marker_prefix = _get_max_id_marker_prefix(warehouse)
    if last_stage is not None and (
        marker := next(last_stage.names(marker_prefix), None)
    ):
        return int(marker.removeprefix(marker_prefix))
    return warehouse.read(GAMES).agg(F.max("game_id")).first()[0] or 0


def _get_max_id_marker_prefix(warehouse: Warehouse) -> str:
    return f"_HIGHEST_ID-{warehouse.table(GAMES).stamp()}-"


def _get_game_origins_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.location / "game_origins",
        StructType.fromDDL(_ORIGIN_SCHEMA),
        GAMES.key,
    )


def _get_stage_versions(warehouse: Warehouse) -> VersionedDataset:
    return VersionedDataset(warehouse.location / "staged_games")


def _build_game_id_filter(warehouse: Warehouse, stages: Sequence[Folder] | None) -> str:
    """Build a SQL predicate for game ids from the first of `stages` onward, or from the earliest stage if None."""
    if stages is not None:
        return f"game_id >= {stages[0].text(_FIRST_ID)}L" if stages else "false"
    min_game_id = (
        _get_game_origins_table(warehouse).read().agg(F.min("game_id")).first()[0]
    )
    return "false" if min_game_id is None else f"game_id >= {min_game_id}L"
