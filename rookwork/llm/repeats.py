"""Exact substring deduplication: remove long byte strings that repeat in the corpus, using suffix arrays.

Identical windows of `length` bytes are adjacent in a suffix array. To avoid building one over the whole corpus, each
window is assigned an anchor (its minimizer, the smallest hash of its n-grams), so identical windows share an anchor:

1. Texts are split into segments: runs of consecutive windows with the same anchor. A segment whose anchor occurs only
   once cannot contain a repeat, so it is never shuffled.
2. Duplicate segments are counted map-side, and the distinct segments are partitioned by anchor into shards.
3. Each shard's suffixes are sorted one bucket at a time; see `suffixes.blockwise_suffix_array`.

A skewed anchor with too much text for one shard, such as boilerplate on every page of a site, is not dropped. Its
distinct segments are searched recursively with longer n-grams. At the last level the n-gram is the whole window, so all
windows sharing an anchor are identical. The resulting spans are merged before being joined back to each occurrence of
those segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
)

from rookwork.llm import spans
from rookwork.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    concat_texts,
    map_batches,
    run_ids,
    concat_ranges,
    run_starts,
    mix_hashes,
    shards,
    rebatch_by_group,
)
from rookwork.llm.corpus import annotate_documents, doc_key, text_bytes
from rookwork.llm.suffixes import blockwise_suffix_array
from rookwork.operators.joins import anti_join, lookup_join, semi_join
from rookwork.sources.storage import ScratchDir, materialize, releasing_shuffles

LENGTH = 400
MAX_ANCHOR_BYTES = 1 << 22

_MAX_SKEW_FACTOR = 4
_MIN_SKEW_BYTES = 1 << 18
_WINDOW_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 10
_SEGMENT_WINDOWS = 1 << 10


def find_repeated_spans(
    docs: DataFrame, length: int = LENGTH, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return the maximal byte `spans` covered by repeated windows, for each `key` that has any.

    Windows do not cross document boundaries. A duplicate may be in the same document and may overlap. Every occurrence
    is reported, including the first. `max_anchor_bytes` limits memory per task and does not affect the result.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_key(), text_bytes(), lit(1).alias("copies"))
    grams = sorted(
        {length - slack for slack in (length * 5 // 6, length // 8, length // 64, 0)}
    )
    with ScratchDir(spark) as scratch, releasing_shuffles(spark):
        return materialize(
            _find_covered_spans(texts, scratch, length, grams, max_anchor_bytes)
        )


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document and record them in `removed_spans`.

    `kept_bytes` holds the exact remaining bytes. `text` holds the same content, with U+FFFD where a removal split a
    character. Null text is treated as empty. Duplicate rows count as repeats, so the text is removed from both.
    """
    removed_spans = coalesce("spans", array())
    kept_bytes = spans.remove_byte_spans(coalesce("text", lit("")), removed_spans)
    spans_df = find_repeated_spans(docs, **options)
    return annotate_documents(
        docs,
        spans_df,
        text=make_valid_utf8(kept_bytes.cast("string")),
        kept_bytes=kept_bytes,
        removed_spans=removed_spans,
    )


def _find_covered_spans(
    texts: DataFrame,
    scratch: ScratchDir,
    length: int,
    grams: Sequence[int],
    max_anchor_bytes: int,
) -> DataFrame:
    """Return the merged `spans` of repeated windows per `key`. Each input row represents `copies` occurrences of `text`."""
    gram_size, *longer_grams = grams
    segments = _find_shared_segments(texts, scratch, length, gram_size)
    skewed_anchors = (
        _find_skewed_anchors(segments, scratch, max_anchor_bytes)
        if longer_grams
        else None
    )
    if skewed_anchors is None:
        segment_spans = _search_segments(_deduplicate_segments(segments), length)
    else:
        skewed_segments = _deduplicate_segments(
            semi_join(segments, skewed_anchors, ["anchor"])
        ).selectExpr("digest AS key", "text", "copies")
        skewed_spans = _find_covered_spans(
            scratch.keep(skewed_segments),
            scratch,
            length,
            longer_grams,
            max_anchor_bytes,
        )
        segment_spans = _search_segments(
            _deduplicate_segments(anti_join(segments, skewed_anchors, ["anchor"])),
            length,
        )
        segment_spans = segment_spans.unionByName(
            scratch.keep(skewed_spans).withColumnRenamed("key", "digest")
        )
    occurrences = (
        segments.where("copies = 1")
        .select("key", "origin", "digest")
        .join(segment_spans, "digest")
    )
    shifted_spans = expr(
        "transform(spans, span -> struct(origin + span.start AS start, origin + span.end AS end))"
    )
    partial_spans = occurrences.groupBy("key").agg(
        spans.merge_spans(sort_array(flatten(collect_set(shifted_spans)))).alias(
            "spans"
        )
    )
    full_text_spans = texts.where("copies > 1").selectExpr(
        "key", "array(struct(0 AS start, length(text) AS end)) AS spans"
    )
    return partial_spans.unionByName(full_text_spans)


def _find_skewed_anchors(
    segments: DataFrame, scratch: ScratchDir, max_anchor_bytes: int
) -> DataFrame | None:
    """Return the anchors whose text exceeds the memory limit or several times the mean partition size, or None."""
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_segments = segments.select("anchor", "digest", "size").distinct()
    anchor_sizes = scratch.keep(
        distinct_segments.groupBy("anchor").agg(F.sum("size").alias("load"))
    )
    total_bytes, max_bytes = anchor_sizes.selectExpr(
        "coalesce(sum(load), 0)", "coalesce(max(load), 0)"
    ).first()
    threshold = min(
        max(_MAX_SKEW_FACTOR * total_bytes // n_partitions, _MIN_SKEW_BYTES),
        max_anchor_bytes,
    )
    return (
        scratch.keep(anchor_sizes.where(col("load") > threshold))
        if max_bytes > threshold
        else None
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("anchor", "digest", "text").agg(
        F.sum("copies").alias("copies")
    )


def _search_segments(distinct_segments: DataFrame, length: int) -> DataFrame:
    """Return the `digest` and all repeated `spans` of each distinct segment that contains a repeat."""

    def search_partition(batches: Batches) -> Iterator[tuple]:
        for shard in rebatch_by_group(batches, "anchor"):
            segment_ids, starts, ends = _find_repeated_byte_ranges(
                shard["text"], shard["copies"].to_numpy(), length
            )
            offsets = run_starts(segment_ids)
            ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            yield shard["digest"].take(segment_ids[offsets]), pa.ListArray.from_arrays(
                np.append(offsets, len(ranges)), ranges
            )

    partitioned_df = distinct_segments.repartition("anchor").sortWithinPartitions(
        "anchor"
    )
    return map_batches(
        partitioned_df,
        search_partition,
        "digest binary, spans array<struct<start int, end int>>",
    )


def _find_shared_segments(
    texts: DataFrame, scratch: ScratchDir, length: int, gram_size: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Anchors are counted before any text is shuffled."""

    def split_texts(batches: Batches) -> Iterator[tuple]:
        for shard in shards(batches):
            segments_per_text = [
                _split_into_segments(text, length, gram_size)
                for text in shard["text"].to_pylist()
            ]
            text_ids = run_ids(
                np.array([segments.shape[1] for segments in segments_per_text])
            )
            anchors, starts, sizes, anchor_counts = np.hstack(segments_per_text)
            anchor_counts[shard["copies"].to_numpy()[text_ids] > 1] = 2
            yield shard["key"].take(text_ids), anchors, starts, sizes, anchor_counts

    texts, key_ddl = (
        texts.where(F.length("text") >= length),
        f"key {texts.schema['key'].dataType.simpleString()}",
    )
    segment_ranges = scratch.keep(
        map_batches(
            texts,
            split_texts,
            f"{key_ddl}, anchor bigint, start int, size int, seen int",
        )
    )
    shared_anchors = (
        segment_ranges.groupBy("anchor")
        .agg(F.sum("seen").alias("seen"))
        .where("seen > 1")
    )
    candidates = semi_join(segment_ranges, shared_anchors, ["anchor"]).groupBy("key")
    candidates = candidates.agg(
        sort_array(collect_set(struct("start", "size", "anchor"))).alias("cuts")
    )
    segment_expr = """struct(
        c.start AS origin, c.anchor AS anchor, c.size AS size, substring(text, c.start + 1, c.size) AS text
    )"""
    segments = lookup_join(texts, candidates, ["key"], "inner")
    segments = segments.selectExpr(
        "key", "copies", f"inline(transform(cuts, c -> {segment_expr}))"
    )
    return scratch.keep(segments.withColumn("digest", unhex(sha2("text", 256))))


def _split_into_segments(text: bytes, length: int, gram_size: int) -> np.ndarray:
    """Return a 4 x n array of segment anchors, start offsets, sizes and counts (2 if the anchor recurs inside, else 1)."""
    data, parts = np.frombuffer(text, np.uint8), []
    position_mask = (1 << (_WINDOW_BATCH_SIZE + length).bit_length()) - 1
    for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1].astype(
            np.uint64
        )
        hashes = mix_hashes(
            _rolling_reduce(
                chunk,
                gram_size,
                lambda left, right, step: left * pow(HASH_MULTIPLIER, step, 2**64)
                + right,
            )
        )
        packed_keys = hashes.view(np.int64) & ~position_mask | np.arange(len(hashes))
        positions = (
            _rolling_reduce(
                packed_keys,
                length - gram_size + 1,
                lambda left, right, step: np.minimum(left, right),
            )
            & position_mask
        )
        anchors = hashes.view(np.int64)[positions]
        starts = run_starts(anchors)
        ends = np.append(starts[1:], len(anchors))
        if (ends - starts).max() > _SEGMENT_WINDOWS:
            starts = np.concatenate(
                [
                    np.arange(start, end, _SEGMENT_WINDOWS)
                    for start, end in zip(starts, ends)
                ]
            )
            ends = np.append(starts[1:], len(anchors))
        anchor_counts = 1 + (positions[starts] != positions[ends - 1])
        parts.append(
            np.array(
                [
                    anchors[starts],
                    offset + starts,
                    ends - starts + length - 1,
                    anchor_counts,
                ]
            )
        )
    return np.concatenate(parts, axis=1)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly combining pairs of shorter windows `step` apart."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width = current_width + step
    return values


def _find_repeated_byte_ranges(
    segments: pa.Array, copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of repeated windows in a shard of distinct segments."""
    data, offsets = concat_texts(segments)
    window_counts = np.diff(offsets) - length + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    windows = sliding_window_view(np.frombuffer(data, np.uint8), length)
    is_repeated = np.zeros(len(data), bool)
    prev_suffix = window_starts[:0]
    is_repeated[window_starts] = np.repeat(copies > 1, window_counts)
    for bucket in blockwise_suffix_array(data, window_starts):
        order = np.concatenate([prev_suffix, bucket])
        fingerprints = (
            windows[order, -1].astype(np.uint16) << 8 | windows[order, length // 2]
        )
        candidates = np.flatnonzero(fingerprints[:-1] == fingerprints[1:])
        for batch in np.split(
            candidates, range(_PAIR_BATCH_SIZE, len(candidates), _PAIR_BATCH_SIZE)
        ):
            matches = batch[
                (windows[order[batch]] == windows[order[batch + 1]]).all(axis=1)
            ]
            is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
        prev_suffix = order[-1:]
    positions = np.flatnonzero(is_repeated)
    segment_ids = np.searchsorted(offsets, positions, "right") - 1
    run_start_idx = run_starts(positions + segment_ids - np.arange(len(positions)))
    starts = positions[run_start_idx] - offsets[segment_ids[run_start_idx]]
    return (
        segment_ids[run_start_idx],
        starts,
        starts + np.diff(run_start_idx, append=len(positions)) + length - 1,
    )
