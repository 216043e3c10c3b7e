"""Published leaderboards, refreshed after both rating updates and player loads.

A rating decrease can promote an unlisted player, so the leaderboards alone cannot be updated incrementally. The top
ratings of each players table bucket are stored too, and an update batch re-ranks only the buckets it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from rookwork.functions.columns import isin_integers
from rookwork.sources.datasets import (
    VersionedDataset,
    read_parquet_folders,
    write_report,
)
from rookwork.warehouse import ratings
from rookwork.warehouse.schema import PLAYERS
from rookwork.warehouse.store import Warehouse

REPORT = "leaderboards"

_LEADERS = "bucket_leaders"


def publish(warehouse: Warehouse, changed_buckets: Sequence[int] | None = None) -> None:
    """Write the `leaderboards` report from the current state of the players table.

    If `changed_buckets` is given, only those are read, unless players were loaded or replaced since the last publish.
    """
    players_table = warehouse.players()
    leaders_dataset = VersionedDataset(warehouse.location / _LEADERS)
    bucket_col = PLAYERS.layout.column
    marker = f"_PLAYERS-{players_table.stamp()}"
    previous_version = leaders_dataset.current()
    buckets_to_read = (
        changed_buckets
        if previous_version is not None and previous_version.holds(marker)
        else None
    )
    ratings_df = ratings.unpivot_ratings(
        players_table.read(buckets_to_read)
    ).withColumn(bucket_col, PLAYERS.layout.place())
    leaders_df = ratings.rank_top_ratings(ratings_df, within=[bucket_col])
    if buckets_to_read is not None:
        leaders_df = leaders_df.union(
            read_parquet_folders(
                warehouse.spark, [previous_version], leaders_df.schema
            ).where(~isin_integers(bucket_col, buckets_to_read))
        )
    with leaders_dataset.draft() as version:
        leaders_df.write.parquet(version.path)
        version.mark(marker)
    write_report(
        ratings.rank_top_ratings(
            read_parquet_folders(warehouse.spark, [version], leaders_df.schema)
        ),
        warehouse.location,
        REPORT,
    )


def refresh_leaderboards(warehouse: Warehouse) -> None:
    """Republish the leaderboards after the players table changes, if they have been published before."""
    if warehouse.location.holds(_LEADERS):
        publish(warehouse)
