"""Line-level deduplication: remove runs of lines seen earlier in the corpus, using only built-in Spark functions.

A run qualifies if it has at least `min_lines` lines, or totals at least `min_bytes`, as a repeated paragraph might.
Winnowing (Schleimer et al. 2003) selects the minimum line hash of every such window as a fingerprint, so any two copies
of a run are guaranteed to share one. Positions are joined on their fingerprint, and each match is extended backwards
and forwards. There is no pairwise self-join: each extension is compared with its first occurrence, which an aggregation
finds no matter how common the line is. Overlapping extensions are merged into maximal runs.

Extensions must also match on each line's size and a second, independent hash, as 64-bit hashes collide at 10^11 lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rookwork.llm.corpus import annotate_documents, doc_key
from rookwork.llm.spans import let, merge_spans
from rookwork.operators.joins import lookup_join, semi_join
from rookwork.sources.storage import ScratchDir, materialize

MIN_LINES = 3
MIN_BYTES = 200


def repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return the `runs` of duplicate lines, as [`start`, `end`) line ranges, for each document `key` that has any.

    A run is a duplicate if the same lines also start at an earlier position, in an earlier document or in the same
    one. Lines are split on LF and must match exactly. Blank lines neither count towards a run nor interrupt it.
    Rows with the same id and text are treated as one document, not as duplicates of each other.
    """
    windows = _LineWindows(min_lines, min_bytes)
    with ScratchDir(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            docs.select(doc_key(), "text").select("key", inline(windows.winnow()))
        )
        shared = fingerprints.groupBy("fingerprint").count().where("count > 1")
        matches = semi_join(fingerprints, shared, ["fingerprint"]).select(
            "key", inline(windows.extend())
        )
        position = struct("key", "start")
        first_seen = matches.groupBy("hashes").agg(
            F.min(position).alias("source"), count("*").alias("copies")
        )
        duplicates = lookup_join(
            matches, first_seen.where("copies > 1"), ["hashes"], "inner"
        ).where(position > col("source"))
        runs = merge_spans(sort_array(collect_set(struct("start", "end"))))
        return materialize(duplicates.groupBy("key").agg(runs.alias("runs")))


def remove_line_runs(
    docs: DataFrame, runs: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Remove the lines found by `repeated_runs` from `text`, and add any `extra_columns` derived from `runs`.

    The first occurrence of every line is kept in the corpus. A text that loses all its lines becomes empty, and a null
    text stays null.
    """

    def join_remaining_lines(lines: Column) -> Column:
        removed_indices = flatten(
            transform("runs", lambda run: sequence(run["start"], run["end"] - 1))
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda idx: lines[idx]), "\n")

    text = when(isnull("runs"), col("text")).otherwise(
        let(_split_lines(), join_remaining_lines)
    )
    return annotate_documents(docs, runs, text=text, **extra_columns)


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Find duplicate lines with `repeated_runs` and remove them from the documents."""
    return remove_line_runs(docs, repeated_runs(docs, **options))


def _split_lines() -> Column:
    return split("text", "\n", -1)


def _line_hash(line: Column) -> Column:
    return xxhash64(line)


class _LineWindows(NamedTuple):
    """Sliding windows of at most `width` lines that qualify as a run. Overlapping windows cover every longer run."""

    min_lines: int
    min_bytes: int

    @property
    def width(self) -> int:
        return max(self.min_lines, 2)

    def winnow(self) -> Column:
        """Return each selected line's hash as `fingerprint`, with the context lines its windows span as `around`."""

        def to_line_struct(line: Column, line_number: Column) -> Column:
            fields = (
                _line_hash(line).alias("hash"),
                line_number.alias("number"),
                octet_length(line).alias("size"),
            )
            return when(line.rlike(r"\S"), struct(*fields, F.hash(line).alias("check")))

        def select_fingerprints(lines: Column) -> Column:
            def find_minima(line: Column, start: Column) -> Column:
                lookahead = [get(lines, start + shift) for shift in range(self.width)]
                return array(
                    *(
                        start + self._selected(lookahead[: last + 1])
                        for last in range(self.width)
                    )
                )

            def with_context(idx: Column) -> Column:
                context = array(
                    *(
                        get(lines, idx + shift)
                        for shift in range(1 - self.width, self.width)
                    )
                )
                return struct(
                    lines[idx]["hash"].alias("fingerprint"), context.alias("around")
                )

            return transform(
                array_distinct(array_compact(flatten(transform(lines, find_minima)))),
                with_context,
            )

        return let(
            array_compact(transform(_split_lines(), to_line_struct)),
            select_fingerprints,
        )

    def extend(self) -> Column:
        """Extend a fingerprint backwards and forwards into every window that selected it."""

        def build_extension(n_before: int, n_after: int) -> Column:
            window = [
                col("around")[self.width - 1 + shift]
                for shift in range(-n_before, n_after + 1)
            ]
            checksum = xxhash64(
                *(line[field] for line in window for field in ("size", "check"))
            )
            hashes = array(*(line["hash"] for line in window), checksum).alias("hashes")
            start = window[0]["number"].alias("start")
            end = (window[-1]["number"] + 1).alias("end")
            return when(self._selected(window) == n_before, struct(hashes, start, end))

        extents = [
            (n_before, n_after)
            for n_before in range(self.width)
            for n_after in range(self.width - n_before)
        ]
        return array_compact(array(*(build_extension(*extent) for extent in extents)))

    def _selected(self, window: Sequence[Column]) -> Column:
        """Return the index of the window's first minimum hash, or null if the window is out of bounds or too short."""
        is_valid = window[0].isNotNull() & window[-1].isNotNull()
        if len(window) < self.min_lines:
            is_valid &= sum(line["size"] for line in window) >= self.min_bytes
        hashes = array(*(line["hash"] for line in window))
        return when(is_valid, array_position(hashes, array_min(hashes)).cast("int") - 1)
