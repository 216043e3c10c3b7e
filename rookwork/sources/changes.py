"""A keyed Parquet table that supports upserts from streaming micro-batches."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rookwork.operators.relational import last_per_key
from rookwork.sources.datasets import VersionedDataset, read_parquet_folders
from rookwork.sources.storage import Folder

# Bucket count for state tables that are queried in every micro-batch.
STATE_BUCKETS = 16

_BATCH = "batch-"
_BUCKET = "key_bucket"
_PARTS = "_PARTS"


class ChangeLog:
    """A merge-on-read table that stores each micro-batch's changed rows and returns the latest row per key.

    Rows are hash-partitioned into `n_buckets` folders by the first key column; the first batch fixes the bucket count.
    After `snapshot_every` changes, a bucket's next change compacts it into a snapshot, and its older folders are no
    longer read. Buckets that a batch does not touch are neither read nor rewritten. Replaying a batch is idempotent,
    because it writes a new version of that batch's own folder.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        n_buckets: int = 1,
        snapshot_every: int = 32,
    ) -> None:
        self.folder = folder
        self.key = key
        self.n_buckets = n_buckets
        self.snapshot_every = snapshot_every
        self._stored = StructType.fromDDL(f"{schema}, batch bigint")
        self._columns = self._stored.names[:-1]

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changed rows, which must be unique by key, and return them as read back from storage."""
        bucket_paths = self._parts(before=batch_id)
        with VersionedDataset(
            self.folder / f"{_BATCH}{batch_id:010d}"
        ).draft() as version:
            batch_df = changes_df.selectExpr(*self._columns, f"{batch_id}L AS batch")
            changed_paths = self._write(
                batch_df, version / "changes", len(bucket_paths)
            )
            for bucket, path in changed_paths.items():
                bucket_paths[bucket].append(path)
            if paths_to_compact := [
                bucket_paths[bucket]
                for bucket in changed_paths
                if len(bucket_paths[bucket]) > self.snapshot_every
            ]:
                latest_df = last_per_key(
                    self._scan(chain(*paths_to_compact)), self.key, ["batch"]
                )
                for bucket, path in self._write(
                    latest_df, version / "snapshots", len(bucket_paths)
                ).items():
                    bucket_paths[bucket] = [path]
            version.put(_PARTS, json.dumps(bucket_paths))
        return self._scan(changed_paths.values()).select(*self._columns)

    def read(
        self, before: float = math.inf, of: DataFrame | None = None, since: int = 0
    ) -> DataFrame:
        """Return the latest row per key across committed batches with an ID less than `before`.

        `of` holds values of the first key column: only matching rows are returned, and other buckets are pruned.
        `since` restricts the result to keys that changed in that batch or a later one.
        """
        bucket_paths, bucket_column = self._parts(before), self.key[0]
        keys_df = (
            of.to(StructType([self._stored[bucket_column]]))
            if of is not None and any(bucket_paths)
            else None
        )
        if keys_df is not None:
            bucket_paths = [
                bucket_paths[bucket]
                for bucket in keys_df.agg(
                    collect_set(self._bucket(len(bucket_paths)))
                ).first()[0]
            ]
        df = self._scan(chain(*bucket_paths)).where(f"batch >= {since}")
        df = (
            df
            if keys_df is None
            else df.join(keys_df.distinct(), bucket_column, "left_semi")
        )
        needs_dedup = any(len(paths) > 1 for paths in bucket_paths)
        return (last_per_key(df, self.key, ["batch"]) if needs_dedup else df).select(
            *self._columns
        )

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if no batch has been committed."""
        return self._newest(math.inf)[0] + 1

    def _newest(self, before: float) -> tuple[int, Folder | None]:
        for name in self.folder.names(_BATCH):
            batch_id = int(name.removeprefix(_BATCH))
            if batch_id < before and (
                version := VersionedDataset(self.folder / name).current()
            ):
                return batch_id, version
        return -1, None

    def _parts(self, before: float) -> list[list[str]]:
        """Return each bucket's relative folder paths, starting from its latest snapshot."""
        _, version = self._newest(before)
        return (
            json.loads(version.text(_PARTS))
            if version
            else [[] for _ in range(self.n_buckets)]
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(n_buckets)) if n_buckets > 1 else lit(0)

    def _write(self, df: DataFrame, target: Folder, n_buckets: int) -> dict[int, str]:
        """Write `df` partitioned by bucket, and return the relative path of each non-empty bucket."""
        df = df.to(self._stored).withColumn(_BUCKET, self._bucket(n_buckets))
        (df.hint("rebalance", _BUCKET) if n_buckets > 1 else df).write.parquet(
            target.path, partitionBy=_BUCKET
        )
        relative_path = target.path.removeprefix(f"{self.folder.path}/")
        return {
            int(name.partition("=")[2]): f"{relative_path}/{name}"
            for name in target.names(_BUCKET)
        }

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return read_parquet_folders(
            self.folder.spark, [self.folder / path for path in paths], self._stored
        )
