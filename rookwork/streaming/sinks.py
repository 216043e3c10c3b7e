"""Helper for starting checkpointed streaming queries with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookwork.sources.storage import Folder


def start(
    stream: DataFrame,
    location: Folder,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    available_now: bool,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch. With `available_now`, stop after processing all available input."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", (location / "progress" / name).path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
