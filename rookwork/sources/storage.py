"""Helpers for folders and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SCRATCH_PREFIX = "scratch-"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def names(self, prefix: str = "") -> Iterator[str]:
        """List entry names starting with `prefix` in descending order. The result is empty if the folder is missing."""
        fs, pattern = (self / f"{prefix}*")._locate()
        return (entry.getPath().getName() for entry in reversed(fs.globStatus(pattern)))

    def count(self, prefix: str = "") -> int:
        """Count the entries whose names start with `prefix`."""
        fs, pattern = (self / f"{prefix}*")._locate()
        return len(fs.globStatus(pattern))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file in the folder."""
        fs, path = (self / name)._locate()
        return fs.getFileStatus(path).getLen()

    def total_size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def put(self, name: str, text: str) -> None:
        """Write a small text file to the folder, overwriting any existing file."""
        fs, path = (self / name)._locate()
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def text(self, name: str) -> str:
        """Read a small text file from the folder."""
        fs, path = (self / name)._locate()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder."""
        self.put(marker, "")

    def holds(self, name: str) -> bool:
        """Return whether the folder contains the named entry, such as a marker file."""
        fs, path = (self / name)._locate()
        return fs.exists(path)

    def move_to(self, target: Folder) -> None:
        """Move the folder to `target`, which must be on the same file system and must not exist."""
        fs, path = target._locate()
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(self._locate()[1], path):
            raise OSError(f"{self.path} cannot be moved to {target.path}.")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session that names none falls back to a temporary folder, which goes with the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_root()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: `output` if given, otherwise a unique path under the shared root."""
    return Folder(
        spark, output or f"{get_shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


class ScratchDir:
    """A temporary folder under the shared root for intermediate tables that survive executor loss.

    The folder is deleted when its `with` block exits or, if not used as a context manager, when the application ends.
    To move data out of it, pass a `parent` on the same file system as the destination. A `resumable` folder is deleted
    only when its block exits without an error, so that a later run can resume from it.
    """

    def __init__(
        self, spark: SparkSession, parent: Folder | None = None, resumable: bool = False
    ) -> None:
        self.folder = (
            parent or Folder(spark, get_shared_root(spark))
        ) / f"{SCRATCH_PREFIX}{uuid.uuid4().hex}"
        self.folder.create()
        self._system, self._path = self.folder._locate()
        self._resumable = resumable
        if not resumable:
            self._system.deleteOnExit(self._path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = (self.folder / uuid.uuid4().hex).path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if not (exc_type and self._resumable):
            self._system.cancelDeleteOnExit(self._path)
            self._system.delete(self._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, to avoid recomputation or to get a stable snapshot."""
    return ScratchDir(df.sparkSession).keep(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Use this for a chain of materialized tables in which no step reuses the shuffle output of an earlier one.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@cache
def _get_local_temp_root() -> str:
    root = tempfile.mkdtemp(prefix="rookwork-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
