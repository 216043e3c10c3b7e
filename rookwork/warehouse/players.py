"""The players table, which supports streaming rating updates without a table rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from rookwork.operators.joins import lookup_join
from rookwork.sources.changes import STATE_BUCKETS, ChangeLog
from rookwork.sources.datasets import KeyedTable
from rookwork.sources.tables import create_summary_df
from rookwork.warehouse.schema import TIME_CLASSES

_RATING_COLUMNS = tuple(f"{time_class}_rating" for time_class in TIME_CLASSES)
_MERGED_MARKER = "_MERGED_BATCHES-"


class PlayersTable(KeyedTable):
    """Players bucketed by username. Rating changes are merged on read until the next version incorporates them."""

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read all players, or only those in the given bucket partitions, with their current ratings."""
        base_df = super().read(partitions)
        bucket_col = self.layout.column
        if not self.has_unmerged_ratings():
            return base_df
        buckets_df = (
            None
            if partitions is None
            else create_summary_df(
                self.home.spark, zip(partitions), f"{bucket_col} int"
            )
        )
        changes_df = self._changes().read(of=buckets_df, since=self._merged_batches())
        joined_df = lookup_join(
            base_df,
            changes_df.select(*self.key, struct(*_RATING_COLUMNS).alias("_new")),
            self.key,
        )
        return joined_df.withColumns(
            {name: coalesce(f"_new.{name}", name) for name in _RATING_COLUMNS}
        ).drop("_new")

    def replace(self, df: DataFrame, *markers: str) -> None:
        """Write `df` as the next version. It must already include all rating changes so far."""
        super().replace(df, *markers, f"{_MERGED_MARKER}{self._changes().next_batch()}")

    def store_ratings(self, players_df: DataFrame, batch_id: int) -> None:
        """Upsert the players' ratings into the change log as a streaming micro-batch.

        A batch that is already stored is skipped, because a replay could update players loaded since the first run.
        """
        if batch_id >= self._changes().next_batch():
            self._changes().upsert(
                players_df.withColumn(self.layout.column, self.layout.place()), batch_id
            )

    def has_unmerged_ratings(self) -> bool:
        """Return whether the change log has ratings not yet merged into the current version's files."""
        next_batch = self._changes().next_batch()
        return next_batch > 0 and next_batch > self._merged_batches()

    def _merged_batches(self) -> int:
        return int(
            next(self.version().names(_MERGED_MARKER), "0").removeprefix(_MERGED_MARKER)
        )

    def _changes(self) -> ChangeLog:
        schema = ", ".join(
            [
                f"{self.layout.column} int, player_id string",
                *(f"{name} int" for name in _RATING_COLUMNS),
            ]
        )
        return ChangeLog(
            self.home / "ratings",
            schema,
            [self.layout.column, *self.key],
            STATE_BUCKETS,
        )
