"""Backfill a streaming job from a stored event log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rookwork.sources.storage import Folder, ScratchDir
from rookwork.sources.tables import read_stream

# Arguments: the input stream, the job's location, and whether to stop after processing all available input.
StreamingJob = Callable[[DataFrame, Folder, bool], StreamingQuery]


def backfill(
    job: StreamingJob,
    events: DataFrame,
    table: str,
    order_col: str,
    location: Folder,
    n_batches: int = 3,
) -> None:
    """Copy missing events to `<location>/inbox/<table>` in slices ordered by `order_col`, running the job after each.

    The slices are staged in one pass and each is moved in atomically, so a rerun copies only new or undelivered rows.
    The job resumes from its checkpoint on every run and can keep streaming from the same inbox afterwards.
    """
    spark = location.spark
    inbox = location / "inbox" / table

    def process_available() -> None:
        job(read_stream(spark, inbox.path, table), location, True).awaitTermination()

    if is_resuming := inbox.count() > 0:
        process_available()
        events = _find_undelivered_rows(events, inbox, order_col)
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    boundaries = (
        events.agg(percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    ) or []
    slice_id = sum(
        ((events[order_col] > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    with ScratchDir(spark, location) as scratch:
        staging_dir = scratch.folder / "slices"
        events.withColumn("slice", slice_id).write.parquet(
            staging_dir.path, partitionBy="slice"
        )
        non_empty_slices = [
            slice_id
            for slice_id in range(n_batches)
            if staging_dir.holds(f"slice={slice_id}")
        ]
        for slice_id in non_empty_slices:
            (staging_dir / f"slice={slice_id}").move_to(
                inbox / f"slice-{inbox.count('slice-'):08d}"
            )
            process_available()
    if not (non_empty_slices or is_resuming):
        # Run one batch even if there are no events, so that the job publishes its initial state.
        events.write.mode("append").parquet(inbox.path)
        process_available()


def _find_undelivered_rows(
    events: DataFrame, inbox: Folder, order_col: str
) -> DataFrame:
    checksum = xxhash64(*events.columns).alias("_checksum")
    delivered = inbox.spark.read.schema(events.schema).parquet(
        inbox.path, recursiveFileLookup=True
    )
    missing = events.select("*", checksum).join(
        delivered.select(order_col, checksum), [order_col, "_checksum"], "left_anti"
    )
    return missing.select(*events.columns)
