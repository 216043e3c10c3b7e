"""Streaming jobs that update the warehouse's games, ratings and leaderboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, expr, inline, struct
from pyspark.sql.streaming import StreamingQuery

from rookwork.operators.relational import last_per_key
from rookwork.session import run_concurrently
from rookwork.sources.changes import ChangeLog
from rookwork.sources.datasets import read_report, write_report
from rookwork.sources.lines import LINE_KEY
from rookwork.sources.storage import Folder, ScratchDir
from rookwork.streaming.sinks import start
from rookwork.warehouse import leaderboards, loading, ratings
from rookwork.warehouse.schema import PLAYERS
from rookwork.warehouse.store import Warehouse

_NUM_BUCKETS = 4096
_LEADERS_SCHEMA = (
    "bucket int, best array<struct<time_class string, username string, rating int>>"
)
_RATING_KEY = ("username", "time_class")
_RATINGS_SCHEMA = "bucket int, username string, time_class string, rating int, file_id bigint, line_no int"


def ingest_games(
    pgn_files: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Load PGN archives into the warehouse at `location` as they arrive.

    Games are deduplicated against the games table itself. A watermark would evict the state for old games,
    which can be resent at any time.
    """
    warehouse = Warehouse(location)
    return start(
        pgn_files,
        location,
        "games",
        lambda batch_df, _: loading.load_games(warehouse, batch_df),
        available_now,
    )


def keep_ratings(
    lines: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Apply rating updates to the players in the warehouse at `location` and publish leaderboards after each batch.

    Lines must arrive in order across batches. Each update applies only to players already in the warehouse when it
    arrives. Players loaded between batches appear on the leaderboards immediately.
    """
    return start(
        lines,
        location,
        "rating_updates",
        partial(apply_rating_lines, Warehouse(location)),
        available_now,
    )


def apply_rating_lines(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Apply one batch of rating updates and quarantine invalid lines. Only the affected player buckets are read."""
    players = warehouse.players()
    with ScratchDir(warehouse.spark) as scratch:
        parsed = scratch.keep(ratings.parse_updates(lines))
        updates = parsed.where("reason IS NULL")
        buckets = updates.agg(collect_set(PLAYERS.layout.place())).first()[0]
        changed_players = ratings.apply_updates(players.read(buckets), updates).where(
            "changed"
        )
        run_concurrently(
            warehouse.spark,
            lambda: players.store_ratings(changed_players, batch_id),
            lambda: ratings.quarantine_updates(warehouse.location, parsed),
        )
    leaderboards.publish(warehouse, buckets)


def keep_leaderboards(
    players: DataFrame, lines: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Apply rating updates, in any order, to a fixed set of players and publish leaderboards after each batch.

    A rating decrease can promote a previously unranked player, so the leaderboards alone are not sufficient state.
    The first batch therefore snapshots the players, hash-bucketed by username, and the top ratings are stored per
    bucket. Each batch re-ranks only the affected buckets.
    """
    ratings_table = ChangeLog(
        location / "ratings", _RATINGS_SCHEMA, ["bucket", *_RATING_KEY]
    )
    leaders_table = ChangeLog(location / "leaders", _LEADERS_SCHEMA, ["bucket"])
    bucket_col = expr(f"int(pmod(xxhash64(lower(username)), {_NUM_BUCKETS})) AS bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        written = ratings_table.upsert(batch_df.select("*", bucket_col), batch_id)
        if batch_id == 0:
            written = write_report(
                players.select("*", bucket_col).orderBy("bucket"),
                location,
                "players_by_bucket",
            )
        affected_buckets = written.select("bucket").distinct()
        bucket_filter = expr(
            f"bucket IN ({', '.join(str(row.bucket) for row in affected_buckets.collect()) or 'NULL'})"
        )
        stored_players = read_report(location, "players_by_bucket").where(bucket_filter)
        updates = ratings_table.read().where(bucket_filter)
        player_ratings = ratings.unpivot_ratings(
            ratings.apply_updates(stored_players, updates)
        ).select("*", bucket_col)
        top_ratings = ratings.rank_top_ratings(
            player_ratings, within=["bucket"]
        ).groupBy("bucket")
        top_ratings = top_ratings.agg(
            collect_list(struct("time_class", "username", "rating")).alias("best")
        )
        leaders_table.upsert(
            affected_buckets.join(top_ratings, "bucket", "left"), batch_id
        )
        write_report(
            ratings.rank_top_ratings(leaders_table.read().select(inline("best"))),
            location,
            leaderboards.REPORT,
        )

    updates = (
        ratings.parse_updates(lines).where("reason IS NULL").drop("line", "reason")
    )
    return start(
        last_per_key(updates, _RATING_KEY, LINE_KEY),
        location,
        "ratings",
        process_batch,
        available_now,
    )


def read_published_leaderboards(location: Folder) -> DataFrame:
    """Read the most recently published leaderboards."""
    return read_report(location, leaderboards.REPORT)
