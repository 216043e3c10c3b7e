"""Incremental ingestion of game archives: each delivery is appended to a landing zone, then loaded into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, lower

from rookwork.operators.joins import anti_join, lookup_join, semi_join
from rookwork.operators.ranking import with_global_row_number
from rookwork.operators.relational import last_per_key
from rookwork.sources.datasets import read_quarantine
from rookwork.sources.files import read_manifest
from rookwork.sources.landing import LandingZone
from rookwork.sources.storage import Folder, ScratchDir
from rookwork.sources.tables import DELIVERY_COLUMN
from rookwork.warehouse import loading
from rookwork.warehouse.archives import GAME_SOURCE_KEY, explode_game_records
from rookwork.warehouse.schema import PLAYERS
from rookwork.warehouse.store import Warehouse

_TABLE = "pgn_files"
_LANDING_NOTE = "_LANDING"
_LOADED_MARKER = "_LOADED-"


def load_folder(
    spark: SparkSession,
    source: str,
    warehouse: str,
    manifest: str | None = None,
    recheck: bool = False,
    retry: bool = False,
) -> DataFrame:
    """Incrementally load a folder of PGN files into a warehouse and return the outcome of every game seen so far.

    Rerun it whenever files are added or appended to. Only those are read, and no game is loaded twice. A truncated game
    is revalidated once complete. With `retry`, so are games rejected for unknown players who have since been
    loaded. With `recheck`, all files are read to detect changes that did not affect size or modification time.
    `manifest` is a CSV file that maps each `file_name` to its `tournament_url`.
    """
    target = Warehouse.existing(spark, warehouse)
    landing_zone = get_landing_zone(target)
    landing_zone.take_archives(
        source, read_manifest(spark, manifest) if manifest else None, recheck
    )
    load_pending_deliveries(landing_zone, target)
    if retry:
        retry_rejected_games(landing_zone, target)
    games_df = lookup_join(
        get_game_load_outcomes(landing_zone, target),
        loading.count_loaded_turns(target),
        ["game_id"],
    )
    load_no_sql = "if(game_id IS NULL, NULL, load_no) AS load_no"
    n_turns_sql = "if(game_id IS NULL, NULL, coalesce(n_turns, 0)) AS n_turns"
    return games_df.selectExpr(
        "path", "game_no", "outcome", load_no_sql, "game_id", n_turns_sql
    )


def load_delivery(
    delivery_name: str,
    archives_df: DataFrame,
    landing_zone: LandingZone,
    warehouse: Warehouse,
) -> None:
    """Land and load a named delivery of files, each with a unique `position`, a `tournament_url` and `content`.

    File ids continue from the last landed file. Files already landed with the same delivery name, position and content
    are skipped, so a delivery is idempotent, restartable, and can be resent with additional or longer files.
    """
    landing_zone.finish(_TABLE)
    digests_df = archives_df.selectExpr(
        "bigint(position) AS position", "unhex(sha2(content, 256)) AS digest"
    )
    new_digests_df = anti_join(
        digests_df,
        _read_landed_files(landing_zone).where(col("path") == delivery_name),
        digests_df.columns,
    )
    with ScratchDir(warehouse.spark) as scratch:
        file_ids_df = with_global_row_number(
            new_digests_df,
            ["position"],
            "file_id",
            landing_zone.next_file_id(_TABLE),
            scratch,
        )
        if not file_ids_df.isEmpty():
            new_files_df = file_ids_df.join(
                archives_df.select("position", "tournament_url", "content"), "position"
            )
            landing_zone.append(
                _TABLE,
                new_files_df.withColumns(
                    {"path": lit(delivery_name), "games_before": lit(0)}
                ),
            )
    load_pending_deliveries(landing_zone, warehouse)


def retry_rejected_games(landing_zone: LandingZone, warehouse: Warehouse) -> None:
    """Reload games currently rejected for an unknown player, if both players now exist in the warehouse.

    Only those games are landed again, as a separate delivery, so the raw files are not needed and a retry is
    idempotent and restartable like any other load. No archive text is read unless a game is eligible for retry.
    """
    landing_zone.finish(_TABLE)
    load_pending_deliveries(landing_zone, warehouse)
    with ScratchDir(warehouse.spark) as scratch:
        rejected_df = get_game_load_outcomes(landing_zone, warehouse).where(
            "outcome = 'player'"
        )
        rejected_keys_df = scratch.keep(
            rejected_df.selectExpr(
                "landed_id AS file_id", "game_no - 1 AS games_before"
            )
        )
        if rejected_keys_df.isEmpty():
            return
        file_metadata_df = _read_landed_files(landing_zone).select(
            "file_id", "path", "position", "games_before"
        )
        candidates_df = lookup_join(
            _find_retryable_games(warehouse), file_metadata_df, ["file_id"], "inner"
        )
        candidates_df = candidates_df.withColumn(
            "games_before", expr("games_before + game_no - 1")
        )
        first_id = landing_zone.next_file_id(_TABLE)
        retry_df = with_global_row_number(
            semi_join(candidates_df, rejected_keys_df, rejected_keys_df.columns),
            GAME_SOURCE_KEY,
            "new_id",
            first_id,
            scratch,
        )
        if not retry_df.isEmpty():
            source_files_df = semi_join(
                _read_landed_files(landing_zone),
                retry_df.select("file_id").distinct(),
                ["file_id"],
            )
            games_df = explode_game_records(
                source_files_df.select("file_id", "tournament_url", "content")
            ).join(retry_df, list(GAME_SOURCE_KEY))
            columns = (
                "new_id AS file_id",
                "tournament_url",
                "record AS content",
                "path",
                "position",
                "games_before",
            )
            landing_zone.append(_TABLE, games_df.selectExpr(*columns))
    load_pending_deliveries(landing_zone, warehouse)


def get_landing_zone(warehouse: Warehouse, location: str | None = None) -> LandingZone:
    """Return the single landing zone whose file ids the load outcomes reference; by default it is inside the warehouse."""
    progress_dir = warehouse.location / "deliveries"
    if not progress_dir.holds(_LANDING_NOTE):
        progress_dir.put(
            _LANDING_NOTE, Folder(warehouse.spark, location).uri() if location else ""
        )
    landing_dir = Folder(
        warehouse.spark,
        progress_dir.text(_LANDING_NOTE) or (warehouse.location / "landing").path,
    )
    if location and Folder(warehouse.spark, location).uri() != landing_dir.uri():
        raise ValueError(
            f"The warehouse takes its deliveries through {landing_dir.path}, not through {location}."
        )
    return LandingZone(landing_dir)


def load_pending_deliveries(landing_zone: LandingZone, warehouse: Warehouse) -> None:
    """Load the landed deliveries that are not yet fully loaded, one at a time and in order."""
    progress_dir = warehouse.location / "deliveries"
    for delivery_no in range(
        progress_dir.count(_LOADED_MARKER) + 1, landing_zone.n_deliveries(_TABLE) + 1
    ):
        loading.load_games(
            warehouse,
            _read_landed_files(landing_zone).where(col(DELIVERY_COLUMN) == delivery_no),
            record_outcomes=True,
        )
        progress_dir.mark(f"{_LOADED_MARKER}{delivery_no}")


def get_game_load_outcomes(
    landing_zone: LandingZone, warehouse: Warehouse
) -> DataFrame:
    """Return the `outcome` and any `game_id` per `path` (or delivery name), file `position` and `game_no`.

    A game landed more than once is deduplicated to the load that added it, or else the latest. `load_no` identifies
    that load, and `landed_id` is the id of the game's file in it.
    """
    file_metadata_df = _read_landed_files(landing_zone).selectExpr(
        "file_id", "path", "position", "games_before", f"{DELIVERY_COLUMN} AS load_no"
    )
    outcomes_df = lookup_join(
        loading.game_outcomes(warehouse).read(), file_metadata_df, ["file_id"], "inner"
    ).withColumns(
        {
            "game_no": expr("games_before + game_no"),
            "added": isnotnull("game_id"),
            "landed_id": col("file_id"),
        }
    )
    deduplicated_df = last_per_key(
        outcomes_df, ["path", "position", "game_no"], ["added", "landed_id"]
    )
    return deduplicated_df.select(
        "path", "position", "game_no", "landed_id", "outcome", "game_id", "load_no"
    )


def _find_retryable_games(warehouse: Warehouse) -> DataFrame:
    """Return the source keys of games quarantined for an unknown player whose players now both exist."""
    games_df = read_quarantine(warehouse.location, "games").where("reason = 'player'")
    usernames_df = warehouse.read(PLAYERS).select(lower("username")).distinct()
    for colour in ("white", "black"):
        games_df = semi_join(games_df, usernames_df.toDF(colour), [colour])
    return games_df.select(*GAME_SOURCE_KEY).distinct()


def _read_landed_files(landing_zone: LandingZone) -> DataFrame:
    return landing_zone.read(
        _TABLE, "position bigint", "digest binary", "games_before int"
    )
