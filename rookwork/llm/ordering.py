"""Process a corpus in key order, one block of consecutive documents at a time.

A cumulative sum over the document sizes, without the texts, splits the corpus into key ranges of equal size (the
`stretch` column). As in range partitioning, each range's upper bound is sent to the tasks, so the texts need no join
and are shuffled only once. Unlike sampled bounds, these are independent of the input partitioning, and they balance
bytes instead of rows. Each task streams its ranges and splits them into blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from rookwork.llm.batches import Batches, map_batches, offsets, run_starts
from rookwork.llm.corpus import doc_key
from rookwork.llm.spans import valid_text
from rookwork.operators.ranking import bigint_array_literal
from rookwork.sources.storage import ScratchDir

# Each key range takes 33 bytes, so the bounds sent to the tasks never exceed 9 MB.
MAX_RANGES = 1 << 18

Blocks = Iterable[tuple[int, pa.RecordBatch]]

_ROW_OVERHEAD_BYTES = 16
_BLOCKS_PER_TASK = 32
_SORT_KEY_DTYPE = np.dtype([("has_id", "?"), ("doc_id", ">u8"), ("text_hash", ">u8")])


def map_blocks(
    docs: DataFrame,
    func: Callable[[Blocks], Iterable[Sequence]],
    schema: str,
    block_bytes: int,
    max_stretches: int = MAX_RANGES,
) -> DataFrame:
    """Apply `func` to each task's `(block_id, block)` pairs. It must yield the columns of `schema`, batch by batch.

    A block holds the `doc_id` and `text` (valid UTF-8, with null as empty) of about `block_bytes` of documents, plus at
    most one oversized text. Block ids increase in corpus order, with gaps. Duplicates of a row that fill several blocks
    are distributed across them. Each task processes many blocks, so `func` can amortise its setup cost.
    """
    key_ranges = _compute_key_ranges(docs, block_bytes, max_stretches)
    range_id_udf = arrow_udf(lambda *columns: key_ranges.locate(*columns), "bigint")
    salt = xxhash64(monotonically_increasing_id()).alias("draw")
    texts = docs.select(doc_key(), valid_text().cast("binary").alias("text"), salt)
    with_range = texts.select(
        range_id_udf("key.doc_id", "key.text_hash", "draw").alias("stretch"),
        "key.*",
        "text",
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = -(-key_ranges.total // max(_BLOCKS_PER_TASK // key_ranges.blocks_each, 1))
    partitioned = with_range.repartition(-(-n_tasks // n_cores) * n_cores, "stretch")
    ordered = partitioned.sortWithinPartitions("stretch", "doc_id", "text_hash").drop(
        "text_hash"
    )
    blocks_per_range = key_ranges.blocks_each
    return map_batches(
        ordered,
        lambda batches: func(
            _rebatch_into_blocks(batches, blocks_per_range, block_bytes)
        ),
        schema,
    )


class _KeyRanges(NamedTuple):
    """Range partitioning bounds for the document keys.

    Keys up to `last_keys[i]` start in range `numbers[i]`, and duplicates of that boundary key span `spanned[i]` ranges.
    `numbers` has one extra entry, for keys beyond the last bound.
    """

    last_keys: np.ndarray
    numbers: np.ndarray
    spanned: np.ndarray
    blocks_each: int

    @property
    def total(self) -> int:
        return int(self.numbers[-1]) + 1

    def locate(
        self, doc_ids: pa.Array, text_hashes: pa.Array, salts: pa.Array
    ) -> pa.Array:
        """Return each row's range id. If a row's duplicates span several ranges, its salt selects one of them."""
        keys = _encode_sort_keys(doc_ids, text_hashes)
        left_idx, right_idx = (
            np.searchsorted(self.last_keys, keys, side) for side in ("left", "right")
        )
        range_ids = self.numbers[left_idx]
        is_boundary = right_idx > left_idx
        range_ids[is_boundary] += (
            salts.to_numpy()[is_boundary] % self.spanned[left_idx[is_boundary]]
        )
        return pa.array(range_ids)


def _compute_key_ranges(
    docs: DataFrame, block_bytes: int, max_stretches: int
) -> _KeyRanges:
    size = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
    sizes = docs.select(doc_key(), size.alias("size")).groupBy("key")
    sizes = sizes.agg(F.sum("size").alias("size"), count("*").alias("copies"))
    with ScratchDir(docs.sparkSession) as scratch:
        ordered = scratch.keep(
            sizes.orderBy("key").withColumn("slice", spark_partition_id())
        )
        totals = dict(ordered.groupBy("slice").agg(F.sum("size")).collect())
        base_offsets = list(
            accumulate(
                (totals.get(idx, 0) for idx in range(max(totals, default=0) + 1)),
                initial=0,
            )
        )
        blocks_per_range = max(-(-base_offsets[-1] // (block_bytes * max_stretches)), 1)
        range_bytes = blocks_per_range * block_bytes
        local_offset = F.sum("size").over(
            Window.partitionBy("slice").orderBy("key")
        ) - col("size")
        with_offset = ordered.withColumn(
            "origin",
            expr(f"{bigint_array_literal(base_offsets)}[slice]") + local_offset,
        )
        bounds = (
            with_offset.where(
                f"(origin + size) div {range_bytes} > origin div {range_bytes}"
            )
            .selectExpr(
                "key.*",
                f"origin div {range_bytes} AS number",
                f"greatest(least(size div {range_bytes}, copies), 1) AS n",
            )
            .toArrow()
            .sort_by("number")
        )
    range_ids = np.append(bounds["number"].to_numpy(), base_offsets[-1] // range_bytes)
    return _KeyRanges(
        _encode_sort_keys(bounds["doc_id"], bounds["text_hash"]),
        range_ids,
        bounds["n"].to_numpy(),
        blocks_per_range,
    )


def _encode_sort_keys(doc_ids: pa.Array, text_hashes: pa.Array) -> np.ndarray:
    """Encode keys as byte strings that match Spark's sort order: null ids first, and negatives before non-negatives."""
    unsigned = (
        values.to_numpy().view(np.uint64) ^ (1 << 63)
        for values in (doc_ids.fill_null(0), text_hashes)
    )
    keys = np.rec.fromarrays(
        [doc_ids.is_valid().to_numpy(zero_copy_only=False), *unsigned], _SORT_KEY_DTYPE
    )
    return np.asarray(keys).view(f"S{_SORT_KEY_DTYPE.itemsize}")


def _rebatch_into_blocks(
    batches: Batches, blocks_per_range: int, block_bytes: int
) -> Blocks:
    """Regroup batches sorted by range id (`stretch`) and key into `(block_id, block)` pairs."""

    def iter_block_slices() -> Blocks:
        runs = (
            run
            for batch in batches
            for run in _split_by_value(batch, batch["stretch"].to_numpy())
        )
        for range_id, range_runs in groupby(runs, itemgetter(0)):
            bytes_seen = 0
            for _, rows in range_runs:
                row_offsets = bytes_seen + offsets(
                    pc.binary_length(rows["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
                )
                yield from _split_by_value(
                    rows,
                    range_id * blocks_per_range
                    + np.minimum(row_offsets[:-1] // block_bytes, blocks_per_range - 1),
                )
                bytes_seen = row_offsets[-1]

    for block_id, block_slices in groupby(iter_block_slices(), itemgetter(0)):
        yield block_id, pa.concat_batches([rows for _, rows in block_slices])


def _split_by_value(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the value and the batch slice for each run of consecutive equal values."""
    for start, end in pairwise([*run_starts(values), len(batch)]):
        yield int(values[start]), batch.slice(start, end - start)
