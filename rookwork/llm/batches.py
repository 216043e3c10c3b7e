"""Arrow and NumPy helpers for executor-side processing of whole texts in shards of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARD_BYTES = 1 << 22
WHITESPACE = b" \t\n\v\f\r"
# Words are hashed in 8-byte chunks, so the buffer needs this padding after the last word.
PADDING = b" " * 8
KEY_TYPE = "struct<doc_id bigint, text_hash bigint>"
KEY_DDL = f"key {KEY_TYPE}"
# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing (Fibonacci hashing).
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield the columns of `schema` for each output batch."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = SHARD_BYTES,
) -> Column:
    """Map each text to a struct with an Arrow UDF. `func` takes a shard of texts and returns one array per field."""
    build_batch = make_batch_builder(schema)

    def run(texts: pa.Array) -> pa.Array:
        text_shards = shards([pa.record_batch([texts], ["text"])], max_bytes)
        return pa.concat_arrays(
            [
                build_batch(func(shard["text"])).to_struct_array()
                for shard in text_shards
            ]
        )

    return arrow_udf(run, schema)(text)


def shards(batches: Batches, max_bytes: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into shards with at most `max_bytes` of `text`, excluding each shard's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise([*run_starts(end_offsets // max_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, group_col: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `group_col` so that no group spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(batch[group_col].to_numpy())[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


class TokenizedTexts(NamedTuple):
    """A shard's words, encoded as indices into its vocabulary. Text `i` has `counts[i]` words."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def closed_by(self, end_ids: np.ndarray | int) -> np.ndarray:
        """Return the token ids with an end token inserted after each text."""
        return np.insert(self.ids, np.cumsum(self.counts), end_ids)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Tokenize texts on the separator bytes, which must include the space. `lower` lowercases ASCII letters first."""
    data, bounds = concat_texts(texts, b" ")
    starts, ends = find_word_bounds(data, separators)
    word_bytes = (data.lower() if lower else data).translate(None, separators)
    words = slice_by_offsets(word_bytes, offsets(ends - starts)).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy().astype(np.int64),
        words.dictionary,
        np.diff(np.searchsorted(starts, bounds)),
    )


def find_word_bounds(
    data: bytes, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. `data` must end with a separator."""
    word_mask = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    return boundaries[::2], boundaries[1::2]


def hash_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte chunks, each mixed with its position in the word.

    `data` must end with `PADDING`.
    """
    n_chunks = (ends - starts + 7) // 8
    bounds = offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * bounds[:-1], n_chunks) + 8 * np.arange(
        bounds[-1]
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_starts]
    chunks <<= 8 * (8 - np.minimum(remaining_bytes, 8))
    chunk_hashes = mix_hashes(
        mix_hashes(chunks) ^ mix_hashes(remaining_bytes + (seed << 32))
    )
    return np.diff(np.cumulative_sum(chunk_hashes, include_initial=True)[bounds])


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, appending `terminator` to each, and return the buffer and its boundary offsets."""
    sizes = pc.binary_length(texts).to_numpy() + len(terminator)
    return terminator.join([*texts.to_pylist(), b""]), offsets(sizes)


def slice_by_offsets(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers twice as fast by packing each index into the low bits and using a plain sort."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    high_bits = (
        values.astype(np.uint64) << 64 - int(values.max(initial=1)).bit_length()
        & ~index_mask
    )
    approx_order = (
        np.sort(high_bits | np.arange(len(values), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(values[approx_order], kind="stable")]


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `members`."""
    return np.isin(np.arange(256), list(members))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on all input bits (avalanche effect)."""
    mixed = hashes * HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a RecordBatch with the given DDL schema from a sequence of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)
