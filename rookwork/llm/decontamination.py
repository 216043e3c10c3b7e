"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a word-level suffix array for one corpus shard at a time, then binary-searches it for every suffix of
every benchmark item, one block of items at a time. The search needs no shuffle. Up to 128 MB of benchmark data is sent
to the tasks per pass, so the corpus is scanned and indexed only once unless the benchmark is larger than that.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    first,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from rookwork.llm.batches import (
    Batches,
    TokenizedTexts,
    map_batches,
    offsets,
    run_ids,
    map_texts,
    concat_ranges,
    run_starts,
    shards,
    split_words,
)
from rookwork.llm.corpus import doc_key, text_bytes, without
from rookwork.llm.spans import merge_spans, total_length
from rookwork.llm.suffixes import (
    bisect_suffix_array,
    common_prefix_length,
    build_suffix_array,
)
from rookwork.operators.joins import lookup_join
from rookwork.operators.relational import union_all
from rookwork.sources.storage import ScratchDir, materialize

WINDOW = 10
BLOCK_BYTES = 1 << 22
PASS_BYTES = 1 << 27

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_FIELDS = ("start", "end", "item_id", "item_start")
_OCCURRENCE_BATCH_SIZE = 1 << 20


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return each document's word count (`n_words`) and its verbatim `matches` against the benchmark.

    `matches` lists the maximal matches of at least `window` words, or of an entire item if it is shorter. In each, the
    document's words from `start` to `end` equal those of `item_id` from `item_start`. A null text has no words, and an
    item with no words never matches. Each task holds `pass_bytes` of items and searches `block_bytes` at a time;
    neither setting affects the result.
    """
    scratch = ScratchDir(docs.sparkSession)
    pass_results = (
        scratch.keep(_search_blocks(docs, blocks, window))
        for blocks in _split_into_passes(benchmark, block_bytes, pass_bytes)
    )
    return reduce(_merge_pass_matches, pass_results).withColumn(
        "doc_id", col("key.doc_id")
    )


def add_contamination_stats(found: DataFrame) -> DataFrame:
    """Add `n_hit` (matched word count), `items` (distinct item IDs) and `contaminated` to the `find_matches` output.

    An item with a null ID still counts as contamination, but is omitted from `items`.
    """
    n_hit = total_length(merge_spans(col("matches")))
    items = sort_array(array_distinct(array_compact(col("matches.item_id"))))
    return found.withColumns(
        {"n_hit": n_hit, "items": items, "contaminated": F.size("matches") > 0}
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return each item's longest verbatim match of any length, as `n_words`, `item_start`, `doc_id` and `start`.

    Ties are broken arbitrarily. Items that share no words with the corpus are omitted. A task emits another row for an
    item only when a later shard has a longer match.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, n_words int, item_start int, doc_id bigint, start int"

    def run_pass(blocks: Sequence[_BenchmarkBlock]) -> DataFrame:
        def search_partition(batches: Batches) -> Iterator[tuple]:
            best_lengths_by_block = [
                np.zeros(len(block.ids), np.int64) for block in blocks
            ]
            for shard in shards(batches):
                index = _SuffixIndex(shard["text"])
                for block, best_lengths in zip(blocks, best_lengths_by_block):
                    matches = _BlockSearch(index, block, WINDOW).longest()
                    doc_idx, start, length, item_idx, item_start = np.stack(matches)[
                        :, matches.length > best_lengths[matches.item]
                    ]
                    best_lengths[item_idx] = length
                    yield block.ids.take(item_idx), length, item_start, shard[
                        "doc_id"
                    ].take(doc_idx), start

        return map_batches(
            docs.select("doc_id", text_bytes()), search_partition, schema
        )

    candidates_df = union_all(
        [
            materialize(run_pass(blocks))
            for blocks in _split_into_passes(benchmark, block_bytes, pass_bytes)
        ]
    )
    return (
        candidates_df.groupBy("item_id")
        .agg(F.max(struct(*candidates_df.columns[1:])).alias("best"))
        .select("item_id", "best.*")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Remove the documents that match any benchmark item, as defined by `find_matches`.

    The first pass is applied as a filter on the scan. Only matches from later passes require an anti join.
    """
    passes = _split_into_passes(benchmark, block_bytes, pass_bytes)
    clean_df = docs.where(F.size(_match_column(next(passes), window)["matches"]) == 0)
    contaminated_key_dfs = [
        materialize(
            _search_blocks(docs, blocks, window)
            .where("size(matches) > 0")
            .select("key")
        )
        for blocks in passes
    ]
    return (
        without(clean_df, union_all(contaminated_key_dfs))
        if contaminated_key_dfs
        else clean_df
    )


class _BenchmarkBlock(NamedTuple):
    ids: pa.Array
    words: TokenizedTexts


class _Matches(NamedTuple):
    """Parallel arrays of matches, each `length` words from `start` in a shard's `doc` and `item_start` in a block's `item`."""

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_start: np.ndarray


def _split_into_passes(
    benchmark: DataFrame, block_bytes: int, pass_bytes: int
) -> Iterator[list[_BenchmarkBlock]]:
    """Yield the benchmark blocks for each pass over the corpus. There is always at least one pass."""
    blocks = _split_into_blocks(benchmark, block_bytes)
    while pass_blocks := list(islice(blocks, max(pass_bytes // block_bytes, 1))):
        yield pass_blocks


def _split_into_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more blocks of items, each up to `block_bytes` in size. An oversized item gets its own block."""
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def build_block(items: dict) -> _BenchmarkBlock:
        ids = pa.array([item[0] for item in items], id_type)
        texts = pa.array([item[1] for item in items], pa.binary())
        return _BenchmarkBlock(ids, split_words(texts, _SEPARATORS, lower=True))

    items, buffered_bytes = {}, 0
    for item_id, text in (
        benchmark.where(F.length("text") > 0)
        .select("item_id", text_bytes())
        .toLocalIterator()
    ):
        item_bytes = len(text) + len(str(item_id))
        if items and buffered_bytes + item_bytes > block_bytes:
            yield build_block(items)
            items, buffered_bytes = {}, 0
        items[item_id, bytes(text)] = None
        buffered_bytes += item_bytes
    yield build_block(items)


def _match_column(blocks: Sequence[_BenchmarkBlock], window: int) -> Column:
    def search_shard(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        index = _SuffixIndex(texts)
        matches_by_block = [
            _BlockSearch(index, block, window).maximal() for block in blocks
        ]
        item_ids = pa.concat_arrays(
            [
                block.ids.take(matches.item)
                for block, matches in zip(blocks, matches_by_block)
            ]
        )
        doc_idx, start, length, _, item_start = map(
            np.concatenate, zip(*matches_by_block)
        )
        matches = pa.StructArray.from_arrays(
            [start, start + length, item_ids, item_start], _MATCH_FIELDS
        )
        list_offsets = offsets(np.bincount(doc_idx, minlength=len(texts))).astype(
            np.int32
        )
        return index.counts, pa.ListArray.from_arrays(
            list_offsets, matches.take(np.lexsort((length, start, doc_idx)))
        )

    id_type = from_arrow_type(blocks[0].ids.type).simpleString()
    matches_type = (
        f"array<struct<start int, end int, item_id {id_type}, item_start int>>"
    )
    return map_texts(
        text_bytes(), search_shard, f"n_words bigint, matches {matches_type}"
    )


def _search_blocks(
    docs: DataFrame, blocks: Sequence[_BenchmarkBlock], window: int
) -> DataFrame:
    return docs.select(doc_key(), _match_column(blocks, window).alias("found")).select(
        "key", "found.*"
    )


def _merge_pass_matches(found: DataFrame, more: DataFrame) -> DataFrame:
    new_matches_df = (
        more.where("size(matches) > 0")
        .groupBy("key")
        .agg(first("matches").alias("more"))
    )
    merged_matches = coalesce(sort_array(concat("matches", "more")), "matches")
    return (
        lookup_join(found, new_matches_df, ["key"])
        .withColumn("matches", merged_matches)
        .select(*found.columns)
    )


class _SuffixIndex:
    """Word-level suffix array for one shard, with each document terminated by a unique sentinel."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, _SEPARATORS, lower=True)
        self.vocabulary = words.vocabulary
        self.counts = words.counts
        self.doc_starts = offsets(words.counts + 1)
        self.text = words.closed_by(len(words.vocabulary) + np.arange(len(texts)))
        self.order = build_suffix_array(self.text)


class _BlockSearch:
    """Search one shard's index for every suffix of a block of benchmark items."""

    def __init__(
        self, index: _SuffixIndex, items: _BenchmarkBlock, window: int
    ) -> None:
        self.text = index.text
        self.order = index.order
        self.doc_starts = index.doc_starts
        self.item_starts = offsets(items.words.counts + 1)
        # Item terminators and words missing from the shard's vocabulary are encoded as -1.
        shard_word_ids = (
            pc.index_in(items.words.vocabulary, index.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        self.pattern = np.append(shard_word_ids, -1)[items.words.closed_by(-1)]

        self.starts = np.flatnonzero(self.pattern >= 0)
        item_idx = run_ids(items.words.counts + 1)[self.starts]
        self.needed = np.minimum(items.words.counts[item_idx], window)
        max_lengths = np.minimum(
            self.item_starts[item_idx + 1] - 1 - self.starts, window
        )
        self.rank = bisect_suffix_array(
            self.text, self.order, self.pattern, self.starts, max_lengths
        )
        neighbours = [
            self.order[np.clip(self.rank + offset, 0, len(self.order) - 1)]
            for offset in (-1, 0)
        ]
        prev_lcp, next_lcp = (
            common_prefix_length(
                self.text, text_pos, self.pattern, self.starts, max_lengths
            )
            for text_pos in neighbours
        )
        self.length = np.maximum(prev_lcp, next_lcp)
        self.place = np.where(prev_lcp > next_lcp, *neighbours)

    def maximal(self) -> _Matches:
        """Return all maximal matches that span at least one window, or an entire item if it is shorter."""
        return self._located(*self._chained(np.flatnonzero(self.length == self.needed)))

    def longest(self) -> _Matches:
        """Return one longest match for each item that shares a word with the shard."""
        chained_matches = self._chained(np.flatnonzero(self.length == self.needed))
        candidates = self._located(
            *map(
                np.concatenate,
                zip(chained_matches, (self.place, self.starts, self.length)),
            )
        )
        sort_order = np.lexsort((-candidates.length, candidates.item))
        return _Matches(
            *np.stack(candidates)[
                :, sort_order[run_starts(candidates.item[sort_order])]
            ]
        )

    def _chained(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chain all occurrences of the matched windows, returning text positions, pattern positions and lengths.

        A match runs from a left-maximal occurrence to the next right-maximal occurrence on the same diagonal (text
        position minus pattern position).
        """
        starts = self.starts[found]
        window_sizes = self.needed[found]
        ranks = self.rank[found]
        counts = (
            bisect_suffix_array(
                self.text, self.order, self.pattern, starts, window_sizes, after=True
            )
            - ranks
        )
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for lo, hi in pairwise(
            [*run_starts(np.cumsum(counts) // _OCCURRENCE_BATCH_SIZE), len(found)]
        ):
            window_idx = lo + run_ids(counts[lo:hi])
            text_pos = self.order[concat_ranges(ranks[lo:hi], counts[lo:hi])]
            pattern_pos = starts[window_idx]
            size = window_sizes[window_idx]
            match_starts.append(
                np.stack([pattern_pos, text_pos - pattern_pos])[
                    :, self.text[text_pos - 1] != self.pattern[pattern_pos - 1]
                ]
            )
            is_right_maximal = (
                self.text[text_pos + size] != self.pattern[pattern_pos + size]
            )
            match_ends.append(
                np.stack([pattern_pos + size, text_pos - pattern_pos])[
                    :, is_right_maximal
                ]
            )
        (pattern_pos, diagonal), (pattern_end, _) = (
            endpoints[:, np.lexsort(endpoints)]
            for endpoints in map(np.hstack, (match_starts, match_ends))
        )
        return pattern_pos + diagonal, pattern_pos, pattern_end - pattern_pos

    def _located(
        self, text_pos: np.ndarray, pattern_pos: np.ndarray, length: np.ndarray
    ) -> _Matches:
        doc_idx = np.searchsorted(self.doc_starts, text_pos, "right") - 1
        item_idx = np.searchsorted(self.item_starts, pattern_pos, "right") - 1
        return _Matches(
            doc_idx,
            text_pos - self.doc_starts[doc_idx],
            length,
            item_idx,
            pattern_pos - self.item_starts[item_idx],
        )
