"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs dozens of short queries, whose generated classes would overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets avoid the TCP delayed ACK that stalls every short Python task. Socket paths must be short, and
# container directories on a cluster are often too long, so these settings apply only in local mode.
_LOCAL_MODE_CONF = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.python.unix.domain.socket.dir": "/tmp",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's configuration; `master` defaults to the spark-submit value."""
    local_conf = _LOCAL_MODE_CONF if master and master.startswith("local[") else {}
    builder = SparkSession.builder.appName("rookwork").config(
        map={**DEFAULT_SPARK_CONF, **local_conf, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
