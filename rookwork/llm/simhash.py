"""Near-duplicate detection using SimHash, with a byte-position inverted index and a count filter.

Two 64-bit fingerprints within Hamming distance `d` have the same byte in at least `8 - d` of their 8 positions. The
index maps each (position, byte) to a posting list of distinct fingerprints. Pairs in the same list are filtered by
their number of matching bytes, and the remaining candidates are verified by Hamming distance.

Posting lists are never truncated. An oversized list is intersected with the lists of later positions, which a matching
pair must also share, and is split into tiles if it is still too large. Candidate pairs are never shuffled: each task
emits only a spanning forest of its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rookwork.llm.batches import Batches, map_batches, map_texts, rebatch_by_group
from rookwork.llm.components import connected_components
from rookwork.llm.corpus import (
    filter_by_keys,
    doc_key,
    select_one_per_key,
    text_bytes,
    without,
)
from rookwork.operators.joins import anti_join, lookup_join, with_group_stats
from rookwork.sources.storage import ScratchDir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_POSTING_LIST_SIZE = 4096

_SEED = 42
_POSITIONS = 8
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_POSTING_LIST_KEY = ("mask", "bytes")


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text`: a bit is set if it is set in the XXH64 of more than half of the word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null text and text without words have fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ]
        ]

    return map_texts(text_bytes(), hash_batch, "fingerprint bigint")["fingerprint"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return each document's `fingerprint`, `component_id` (the smallest id in its group) and `kept` flag.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`; fingerprint zero is not
    special-cased. Each group keeps the document with the smallest id, or one with a null id if all its ids are null.
    `max_list_size` bounds the work per task and does not affect the result.
    """
    scratch = ScratchDir(docs.sparkSession)
    fingerprints = scratch.keep(
        docs.select(doc_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    return _assign_duplicate_groups(fingerprints, scratch, max_distance, max_list_size)


def drop_near_duplicates(
    docs: DataFrame,
    originals: DataFrame | None = None,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per group from `near_duplicate_groups`.

    A cleaning step that removes shared text reduces near-duplicates to their differences. If the `originals` from
    before that step are given, documents are deduplicated by original text first and then by current text. A document
    with a null id, no original or conflicting originals uses its current text in both passes.

    The texts are joined only with the keys to drop, which avoids a shuffle as long as Spark can broadcast those keys.
    """
    scratch = ScratchDir(docs.sparkSession)
    simhash = fingerprint(shingle_words).alias("fingerprint")
    remaining = fingerprints = scratch.keep(docs.select(doc_key(), simhash))
    if originals is not None:
        original_fingerprints = scratch.keep(
            _use_original_fingerprints(
                fingerprints, originals.select("doc_id", simhash)
            )
        )
        duplicate_keys = (
            _assign_duplicate_groups(
                original_fingerprints, scratch, max_distance, max_list_size
            )
            .where("NOT kept")
            .select("key")
            .distinct()
        )
        remaining = scratch.keep(anti_join(fingerprints, duplicate_keys, ["key"]))
    kept_key_counts = scratch.keep(
        _assign_duplicate_groups(remaining, scratch, max_distance, max_list_size)
        .where("kept")
        .groupBy("key")
        .count()
    )
    unique_docs = without(
        docs,
        scratch.keep(
            anti_join(
                fingerprints.select("key"), kept_key_counts.where("count = 1"), ["key"]
            )
        ),
    )
    repeated_keys = kept_key_counts.where("count > 1")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(
            select_one_per_key(filter_by_keys(docs, repeated_keys), repeated_keys)
        )
    )


def fingerprint_components(
    fingerprints: DataFrame,
    scratch: ScratchDir,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Map each `fingerprint` (`node`) to the smallest one in its connected component (`root`), omitting the roots."""
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "Only fingerprints at most 7 bits apart are sure to share a byte."
        )

    def find_edges(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in rebatch_by_group(batches, "list"):
            yield _find_spanning_edges(
                batch["list"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
            )

    posting_lists = _build_posting_lists(
        fingerprints.select("fingerprint").distinct(),
        scratch,
        max_distance,
        max_list_size,
    )
    postings = (
        reduce(DataFrame.unionByName, posting_lists)
        .repartition("list")
        .sortWithinPartitions("list", "fingerprint")
    )
    return connected_components(
        map_batches(postings, find_edges, "node bigint, root bigint"), scratch
    )


def _assign_duplicate_groups(
    fingerprints: DataFrame, scratch: ScratchDir, max_distance: int, max_list_size: int
) -> DataFrame:
    roots = fingerprint_components(
        fingerprints, scratch, max_distance, max_list_size
    ).withColumnRenamed("node", "fingerprint")
    grouped = lookup_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representative = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    return with_group_stats(grouped, ["root"], representative).selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "first.key.doc_id AS component_id",
        "key = first.key AS kept",
    )


def _use_original_fingerprints(
    fingerprints: DataFrame, originals: DataFrame
) -> DataFrame:
    """Replace each key's `fingerprint` with the original one for its `doc_id`, unless that is missing or ambiguous."""
    min_max = F.min("fingerprint").alias("original"), F.max("fingerprint").alias(
        "highest"
    )
    unambiguous = (
        originals.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*min_max)
        .where("original = highest")
    )
    joined = lookup_join(
        fingerprints.withColumn("doc_id", col("key.doc_id")), unambiguous, ["doc_id"]
    )
    return joined.select(
        "key", coalesce("original", "fingerprint").alias("fingerprint")
    )


def _build_posting_lists(
    fingerprints: DataFrame, scratch: ScratchDir, max_distance: int, max_list_size: int
) -> Iterator[DataFrame]:
    """Yield (`list`, `fingerprint`) postings such that lists are bounded in size and every matching pair shares one."""
    postings = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    for n_shared in range(_POSITIONS - max_distance):
        # At most max_distance bytes differ, which bounds the position of a matching pair's next shared byte.
        next_position = (
            f"explode(sequence(position + 1, {max_distance + n_shared})) AS position"
        )
        postings = (
            postings.selectExpr("fingerprint", "mask", next_position)
            .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", expr("fingerprint & mask"))
        )
        oversized = scratch.keep(
            postings.groupBy(*_POSTING_LIST_KEY)
            .count()
            .where(col("count") > max_list_size)
        )
        yield anti_join(postings, oversized, _POSTING_LIST_KEY).select(
            xxhash64(*_POSTING_LIST_KEY).alias("list"), "fingerprint"
        )
        if oversized.count() == 0:
            return
        postings = lookup_join(postings, oversized, _POSTING_LIST_KEY, "inner")
    n_chunks = ceil(2 * col("count") / max_list_size)
    own_chunk = pmod(xxhash64("fingerprint"), n_chunks)
    other_chunk = explode(sequence(lit(0), n_chunks - 1))
    tile_id = xxhash64(
        *_POSTING_LIST_KEY, least("own", "other"), greatest("own", "other")
    )
    yield postings.select(
        "*", own_chunk.alias("own"), other_chunk.alias("other")
    ).select(tile_id.alias("list"), "fingerprint")


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    n_shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _find_spanning_edges(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter and verify the pairs in each list; return edges from each fingerprint to its local component's minimum."""
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    n_following = np.searchsorted(list_ids, list_ids, "right") - roots - 1
    order = np.argsort(n_following, kind="stable")
    n_following = n_following[order]
    left_bits = bits[order]
    for offset in range(1, n_following[-1] + 1):
        start = np.searchsorted(n_following, offset)
        diff_bits = left_bits[start:] ^ bits[offset:][order[start:]]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _POSITIONS - max_distance)
        matched = order[
            start + candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = _union_find(roots, matched, matched + offset)
    is_non_root = fingerprints[roots] != fingerprints
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`left`, `right`) pair and return the smallest member of each item's set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
