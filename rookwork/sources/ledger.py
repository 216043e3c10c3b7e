"""Ledger of ingested raw files, used for change detection during incremental ingestion.

Sizes and modification times come from the file listing, so unchanged files are never opened. A changed file is
compared with the stored digests of its records to distinguish an append from a rewrite. A recheck runs this
comparison on every file, so it also detects changes that preserved both size and modification time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rookwork.functions.columns import isin_integers, aliased_columns
from rookwork.operators.joins import anti_join, lookup_join
from rookwork.operators.ranking import with_global_row_number
from rookwork.sources.storage import ScratchDir

# `digest` covers every record except the last, which may be truncated and is hashed separately as `last_digest`.
SCHEMA = """path string, file_no bigint, size bigint, modified timestamp, n_records bigint, digest bigint,
    last_digest bigint"""

_PATH_HASH_BUCKETS = 1 << 14
# Ignore trailing line breaks: whether they belong to the record or to the separator depends on what follows.
_RECORD_DIGEST = r"xxhash64(record_no, trim(TRAILING '\r\n' FROM text))"


def find_changed_files(
    folders: Sequence[str], ledger: DataFrame, recheck: bool = False
) -> DataFrame:
    """Return the `path`, `size`, `modified` time and ledger entry (`known`) of each new or changed non-empty file.

    With `recheck`, every file is treated as potentially changed.
    """
    listing = ledger.sparkSession.read.format("binaryFile").load(list(folders))
    file_metadata = listing.selectExpr(
        "_metadata.file_path AS path", "length AS size", "modificationTime AS modified"
    )
    joined = lookup_join(
        file_metadata, ledger.selectExpr("path", "struct(*) AS known"), ["path"]
    )
    return joined.where("size > 0").where(
        lit(recheck) | _differs_from_ledger("size", "modified")
    )


def build_file_filter(files: DataFrame) -> Column:
    """Build a scan predicate that lets Spark prune files not listed in `files` without opening them.

    The predicate uses path hash buckets and the earliest modification time, so its size is bounded. Occasional false
    positives are possible.
    """
    bucket_expr = f"pmod(xxhash64({{}}), {_PATH_HASH_BUCKETS})".format
    buckets, min_modified = files.selectExpr(
        f"collect_set({bucket_expr('path')})", "unix_micros(min(modified))"
    ).first()
    is_recent = expr("unix_micros(_metadata.file_modification_time)") >= min_modified
    return isin_integers(bucket_expr("_metadata.file_path"), buckets) & is_recent


def compare(changed_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each changed file's new ledger entry, with its `change` type and first new record number (`first_new`).

    The change type is 'new' if the file is not in the ledger; 'grown' if all previously ingested records are unchanged,
    whether or not any were appended; 'continued' if only the last of them differs; and otherwise 'rewritten', in which
    case all records count as new. Files that turn out to match their ledger entry exactly are excluded.
    """
    joined = lookup_join(
        records,
        changed_files.selectExpr("path", "known.n_records AS n_known"),
        ["path"],
        "inner",
    )
    digests = (
        joined.selectExpr("*", f"{_RECORD_DIGEST} AS own")
        .groupBy("path")
        .agg(
            *aliased_columns(
                n_records="max(record_no)",
                digest="bit_xor(own) ^ max_by(own, record_no)",
                last_digest="max_by(own, record_no)",
                earlier="bit_xor(if(record_no < n_known, own, 0L))",
                earlier_last="max(if(record_no = n_known, own, NULL))",
            )
        )
    )
    change_expr = """CASE
        WHEN known IS NULL THEN 'new'
        WHEN n_records < known.n_records OR earlier != known.digest THEN 'rewritten'
        WHEN earlier_last != known.last_digest THEN 'continued'
        ELSE 'grown'
    END AS change"""
    first_new_expr = "CASE change WHEN 'grown' THEN known.n_records + 1 WHEN 'continued' THEN known.n_records ELSE 1 END"
    confirmed_changes = changed_files.join(digests, "path").where(
        _differs_from_ledger("size", "modified", "n_records", "digest", "last_digest")
    )
    classified = confirmed_changes.selectExpr("*", change_expr, "known.file_no")
    return classified.withColumn("first_new", expr(first_new_expr)).drop(
        "known", "earlier", "earlier_last"
    )


def assign_file_numbers(
    entries: DataFrame, ledger: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Assign each entry a `file_no`. Existing paths keep theirs; new paths continue the sequence in path order."""
    next_file_no = (ledger.agg(F.max("file_no")).first()[0] or 0) + 1
    new_entries = with_global_row_number(
        entries.where("file_no IS NULL").drop("file_no"),
        ["path"],
        "file_no",
        next_file_no,
        scratch,
    )
    return entries.where("file_no IS NOT NULL").unionByName(new_entries)


def upsert_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ledger with `entries` upserted by `path`."""
    return anti_join(ledger, entries, ["path"]).unionByName(
        entries.select(*ledger.columns)
    )


def _differs_from_ledger(*columns: str) -> Column:
    return expr(
        " OR ".join(f"{name} IS DISTINCT FROM known.{name}" for name in columns)
    )
