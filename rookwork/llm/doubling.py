"""Deduplicate repeated word sequences by iteratively doubling the length of the matched windows.

A window can repeat only if all the shorter windows inside it do. The first level therefore compares all windows of a
few words and keeps only the text segments in which every window repeats. The next level compares windows of twice that
length within those segments, and so on until no segments remain. Each level runs as one job:

1. Segments are partitioned into shards of bounded size. Each shard deduplicates its windows and sends their
   fingerprints to hash buckets, so even the most frequent passage costs only one entry per shard.
2. Each bucket responds with one flag byte per entry: whether another shard has that window, and whether it occurs
   there at an earlier position.
3. Each shard trims its segments to the runs of repeated windows, which are then written out.

Screening levels, whose windows are shorter than the deduplication window, send 32 bits per entry, since a collision
there only adds a false-positive candidate. The verification level compares 128 bits.

A shared passage produces the same segment in every document that contains it. From the verification level on, identical
segments are therefore deduplicated as a whole, and only the earliest is compared with the remaining distinct segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from rookwork.llm import spans
from rookwork.llm.batches import (
    KEY_DDL,
    HASH_MULTIPLIER,
    PADDING,
    SHARD_BYTES,
    make_batch_builder,
    hash_words,
    concat_texts,
    concat_ranges,
    run_starts,
    mix_hashes,
    slice_by_offsets,
    fast_argsort,
    find_word_bounds,
)
from rookwork.llm.corpus import annotate_documents, doc_key, text_bytes
from rookwork.operators.joins import with_group_stats
from rookwork.operators.relational import union_all
from rookwork.sources.storage import ScratchDir, materialize, releasing_shuffles

WINDOW = 20

# Nearly all shorter windows repeat, so comparing them would filter out nothing.
_MIN_LEVEL_LENGTH = 4
# Shuffle entry formats for windows shorter than, equal to and longer than the deduplication window.
_SCREEN_DTYPE = np.dtype([("tag", "<u4")])
_VERIFY_DTYPE = np.dtype(
    [("tag", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("start", "<i4")]
)
_MEASURE_DTYPE = np.dtype([("tag", "<u8")])
# Bit flags for a window's duplicate status.
_REPEATED, _LATER = np.uint8(1), np.uint8(2)
_NULL_ID = -(2**63)
_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**64)
_RUNS_SCHEMA = f"{KEY_DDL}, start int, n_words int, origin int, n_bytes int, later boolean, text binary"

Windows = dict[str, np.ndarray]


def find_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    max_length: float = math.inf,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the `word_spans` and `byte_spans` covered by later copies, for each `key` with a repeated window.

    Words are split on ASCII whitespace and must match exactly. A window of `window` words is a later copy if the same
    words also occur in a document with a smaller id, or at an earlier position under the same id; null ids sort first.
    Rows with the same id and text count as one document. Null, empty and shorter texts have no windows.

    `longest_repeat` is the largest power-of-two multiple of `window`, up to `max_length`, at which the document has a
    window that also occurs elsewhere. `shard_bytes` bounds task memory and does not affect the result.
    """
    if not 1 <= window <= max_length:
        raise ValueError(
            "The window must have at least one word, and at most max_length."
        )
    spark, level_results = docs.sparkSession, []
    with ScratchDir(spark) as scratch, releasing_shuffles(spark):
        segments, n_bytes = _initial_segments(docs)
        for length, next_length in pairwise(window_lengths(window)):
            n_shards = max(
                math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism
            )
            runs = scratch.keep(
                _Level(length, next_length, window, n_shards).repeated_runs(segments)
            )
            level_results.append(runs.withColumn("length", lit(length)))
            if next_length > max_length:
                break
            segments = runs.where(~col("later") & (col("n_words") >= next_length))
            if next_length >= window:
                flagged = scratch.keep(_mark_exact_duplicates(segments))
                level_results.append(
                    flagged.where("copied").withColumn(
                        "length", _longest_level(window, max_length)
                    )
                )
                segments = flagged.where(~col("later"))
            if not (n_bytes := segments.agg(F.sum("n_bytes")).first()[0]):
                break
        all_runs = union_all([level.drop("copied") for level in level_results])
        return materialize(
            _aggregate_by_document(all_runs.where(col("length") >= window))
        )


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text`, and add `removed_words` and `longest_repeat`.

    The first occurrence of each passage is kept, as is the whitespace around a removed span. Null texts stay null.
    `longest_repeat` is 0 for documents without repeats.
    """
    deduplicated_text = spans.remove_byte_spans(col("text"), col("byte_spans")).cast(
        "string"
    )
    return annotate_documents(
        docs,
        find_repeated_passages(docs, **options),
        text=when(size("byte_spans") > 0, deduplicated_text).otherwise(col("text")),
        removed_words=coalesce("word_spans", array()),
        longest_repeat=coalesce("longest_repeat", lit(0)),
    )


def window_lengths(window: int) -> Iterator[int]:
    """Return an infinite doubling sequence that includes `window`, such as 5, 10, 20, 40. Fractions are rounded up."""
    n_halvings = max((window // _MIN_LEVEL_LENGTH).bit_length() - 1, 0)
    return (math.ceil(window * 2**power) for power in count(-n_halvings))


def _initial_segments(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return one segment per distinct document, and their total bytes. Texts are shuffled only if duplicates exist."""
    texts = docs.select(
        doc_key(), lit(0).alias("start"), lit(0).alias("origin"), text_bytes()
    )
    key_stats = texts.groupBy("key").agg(
        F.count("*").alias("copies"), F.max(F.length("text")).alias("size")
    )
    n_duplicate_keys, n_bytes = key_stats.agg(
        count_if(col("copies") > 1), F.sum("size")
    ).first()
    return texts.dropDuplicates(["key"]) if n_duplicate_keys else texts, n_bytes or 0


def _mark_exact_duplicates(segments: DataFrame) -> DataFrame:
    """Flag segments with identical text as `copied`, and those after the earliest occurrence as `later`.

    Later copies contain no new windows, so their text is set to null. Documents may share an id, so several copies can
    tie for the earliest position; none of those is flagged as later.
    """
    position = struct(coalesce("key.doc_id", lit(_NULL_ID)).alias("doc_id"), "start")
    hashed = segments.withColumn("digest", unhex(sha2("text", 256)))
    grouped = with_group_stats(
        hashed,
        ["digest"],
        (F.count("*") > 1).alias("copied"),
        F.min(position).alias("earliest"),
    )
    is_later = position > col("earliest")
    return grouped.withColumns(
        {"later": is_later, "text": when(~is_later, col("text"))}
    ).drop("digest", "earliest")


def _longest_level(window: int, max_length: float) -> Column:
    """Return the largest power-of-two multiple of `window` that exceeds neither `n_words` nor `max_length`."""
    n_words = (
        "n_words" if max_length == math.inf else f"least(n_words, {int(max_length)})"
    )
    return expr(f"shiftleft({window}, length(bin({n_words} div {window})) - 1)")


def _aggregate_by_document(runs: DataFrame) -> DataFrame:
    def merge_duplicate_spans(start_col: str, size_col: str) -> Column:
        span = expr(
            f"if(later, struct({start_col} AS start, {start_col} + {size_col} AS end), NULL)"
        )
        return spans.merge_spans(sort_array(collect_list(span)))

    return runs.groupBy("key").agg(
        merge_duplicate_spans("start", "n_words").alias("word_spans"),
        merge_duplicate_spans("origin", "n_bytes").alias("byte_spans"),
        F.max("length").alias("longest_repeat"),
    )


class _Level(NamedTuple):
    """One doubling level, which compares all windows of one `length` using `n_shards` shards and as many buckets."""

    length: int
    next_length: int
    window: int
    n_shards: int

    @property
    def entry(self) -> np.dtype:
        return (
            _VERIFY_DTYPE
            if self.length == self.window
            else _SCREEN_DTYPE if self.length < self.window else _MEASURE_DTYPE
        )

    def repeated_runs(self, segments: DataFrame) -> DataFrame:
        """Find the runs of repeated windows in segments that begin at word `start` and byte `origin` of their documents.

        A run includes its `text` only if the next level needs it. The verification level also returns the runs of
        `later` copies. Sharding is deterministic, so a retried task sends the same requests and gets the same responses.
        """
        build_batch = make_batch_builder(_RUNS_SCHEMA)

        def build_requests(shard: pa.Table) -> pa.Table:
            return _ShardWindows(shard, self).questions()

        def flag_duplicates(bucket: pa.Table) -> pa.Table:
            data, bounds = concat_texts(bucket["entries"])
            entries = np.frombuffer(data, self.entry)
            flags = _WindowGroups(
                {name: entries[name] for name in self.entry.names}
            ).verdicts()
            packed_flags = slice_by_offsets(flags, bounds // self.entry.itemsize).cast(
                pa.binary()
            )
            return bucket.drop_columns("entries").append_column(
                "verdicts", packed_flags
            )

        def extract_runs(shard: pa.Table, responses: pa.Table) -> pa.Table:
            flags = np.frombuffer(
                b"".join(responses.sort_by("bucket")["verdicts"].to_pylist()), np.uint8
            )
            return pa.Table.from_batches(
                map(build_batch, _ShardWindows(shard, self).runs(flags))
            )

        shard = pmod(xxhash64("key", "start"), lit(self.n_shards)).alias("shard")
        sharded = segments.select(shard, "key", "start", "origin", "text").groupBy(
            "shard"
        )
        requests = sharded.applyInArrow(
            build_requests, "asker bigint, bucket bigint, entries binary"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            flag_duplicates, "asker bigint, bucket bigint, verdicts binary"
        )
        return sharded.cogroup(responses.groupBy("asker")).applyInArrow(
            extract_runs, _RUNS_SCHEMA
        )


class _WindowGroups:
    """Windows grouped by fingerprint. Windows with a `check` hash are also compared by their position in the corpus."""

    def __init__(self, windows: Windows) -> None:
        self.order = fast_argsort(windows["tag"])
        self.starts = run_starts(windows["tag"][self.order])
        if "check" in windows and not np.array_equal(
            self.starts, run_starts(windows["check"][self.order])
        ):
            self.order = np.lexsort((windows["check"], windows["tag"]))
            self.starts = np.union1d(
                self.starts, run_starts(windows["check"][self.order])
            )
        self.sizes = np.diff(self.starts, append=len(self.order))
        self.earliest = {
            name: values[self.order[self.starts]] for name, values in windows.items()
        }
        self.later = np.zeros(len(self.order), bool)
        for name in ("doc_id", "start") if "check" in windows else ():
            values = np.where(
                self.later, np.iinfo(windows[name].dtype).max, windows[name][self.order]
            )
            self.earliest[name] = np.minimum.reduceat(values, self.starts)
            self.later |= values > np.repeat(self.earliest[name], self.sizes)

    def verdicts(self, remote_flags: np.ndarray | int = 0) -> np.ndarray:
        """Return each window's duplicate flags, merged with any `remote_flags` for the earliest window of its group."""
        flags = np.empty(len(self.order), np.uint8)
        flags[self.order] = (
            np.repeat((self.sizes > 1) * _REPEATED | remote_flags, self.sizes)
            | self.later * _LATER
        )
        return flags


class _ShardWindows:
    """The windows of one level in a shard's segments. `places` holds the shard-wide index of each one's first word."""

    def __init__(self, segments: pa.Table, level: _Level) -> None:
        (self.stretches,), self.level = segments.combine_chunks().to_batches(), level
        self.data, self.first_bytes = concat_texts(self.stretches["text"], PADDING)
        self.word_starts, self.word_ends = find_word_bounds(self.data)
        bounds = np.searchsorted(self.word_starts, self.first_bytes)
        self.first_words = bounds[:-1]
        n_windows = np.maximum(np.diff(bounds) - level.length + 1, 0)
        self.shifts = self.stretches["start"].to_numpy() - self.first_words
        self.places = concat_ranges(self.first_words, n_windows)

        windows = {"tag": self._fingerprints(seed=1)}
        if level.entry == _VERIFY_DTYPE:
            doc_ids = (
                self.stretches["key"].field("doc_id").fill_null(_NULL_ID).to_numpy()
            )
            windows["check"] = self._fingerprints(seed=2)
            windows["doc_id"] = np.repeat(doc_ids, n_windows)
            windows["start"] = self.places + np.repeat(self.shifts, n_windows)
        self.groups = _WindowGroups(windows)

    def questions(self) -> pa.Table:
        """Build the lookup requests: the distinct windows sorted by fingerprint, as one row of `entries` per bucket."""
        distinct = self.groups.earliest
        entry_dtype = self.level.entry
        entries = np.empty(len(distinct["tag"]), entry_dtype)
        for name in entry_dtype.names:
            entries[name] = distinct[name]
        buckets = ((distinct["tag"] >> 32) * self.level.n_shards >> 32).astype(np.int64)
        starts = run_starts(buckets)
        packed = slice_by_offsets(
            entries.view(np.uint8),
            np.append(starts, len(entries)) * entry_dtype.itemsize,
        ).cast(pa.binary())
        shard_ids = pa.repeat(self.stretches["shard"][0], len(starts))
        return pa.table(
            {"asker": shard_ids, "bucket": buckets[starts], "entries": packed}
        )

    def runs(self, remote_flags: np.ndarray) -> Iterator[tuple]:
        """Yield the columns of `_RUNS_SCHEMA`, given the flags returned for the requests from `questions`."""
        level = self.level
        flags = self.groups.verdicts(remote_flags)
        for bit in (_REPEATED, _LATER):
            segment_idx, first_word, n_words = self._consecutive(
                self.places[flags & bit > 0]
            )
            byte_starts, byte_ends = (
                self.word_starts[first_word],
                self.word_ends[first_word + n_words - 1],
            )
            needs_text = (n_words >= level.next_length) & (bit == _REPEATED)
            texts = [
                self.data[start:end] if needed else None
                for start, end, needed in zip(byte_starts, byte_ends, needs_text)
            ]
            origin = (
                self.stretches["origin"].to_numpy()[segment_idx]
                + byte_starts
                - self.first_bytes[segment_idx]
            )
            key = self.stretches["key"].take(segment_idx)
            is_later = np.full(len(first_word), bit == _LATER)
            yield key, first_word + self.shifts[
                segment_idx
            ], n_words, origin, byte_ends - byte_starts, is_later, texts

    def _fingerprints(self, seed: int) -> np.ndarray:
        """Compute a polynomial rolling hash of each window's word hashes, as the difference of two prefix sums."""
        word_hashes = hash_words(self.data, self.word_starts, self.word_ends, seed)
        powers, inverses = (
            np.cumprod(np.full(len(word_hashes), base, np.uint64))
            for base in (HASH_MULTIPLIER, _MULTIPLIER_INVERSE)
        )
        prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
        return mix_hashes(
            (prefix_sums[self.places + self.level.length] - prefix_sums[self.places])
            * inverses[self.places]
        )

    def _consecutive(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index, first word and word count of each sufficiently long run of consecutive windows."""
        segment_idx = np.searchsorted(self.first_words, positions, "right") - 1
        starts = run_starts(positions + segment_idx - np.arange(len(positions)))
        n_words = np.diff(starts, append=len(positions)) + self.level.length - 1
        is_long_enough = n_words >= min(self.level.next_length, self.level.window)
        return (
            segment_idx[starts[is_long_enough]],
            positions[starts[is_long_enough]],
            n_words[is_long_enough],
        )
