"""Sparse (unit, item) co-occurrence count tables that tasks store and exchange through shuffles.

A table is partitioned into blocks across the cluster. Each task serializes its entries for a block as one row of
fixed-width records, sliced from a single array, so the cost scales with the number of entries rather than of blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rookwork.llm.batches import (
    Batches,
    map_batches,
    offsets,
    run_starts,
    mix_hashes,
    slice_by_offsets,
    fast_argsort,
)

MESSAGES = "block bigint, form string, entries binary"

_HEADER = "<q3B"
_SENDERS_PER_RELAY = 1 << 10


class SparseCounts(NamedTuple):
    """Sparse counts in coordinate (COO) format, as equal-length int64 columns. Only `counts` may be negative."""

    units: np.ndarray
    items: np.ndarray
    counts: np.ndarray

    def where(self, selector: np.ndarray) -> SparseCounts:
        """Select entries by boolean mask or index array."""
        return SparseCounts(*(column[selector] for column in self))

    def summed(self) -> SparseCounts:
        """Sum counts by (unit, item) and drop zero totals. The result is sorted if the pairs fit in 63 bits.

        Uses the fastest applicable strategy: a dense bincount, a direct sort of bit-packed entries, or an argsort.
        """
        min_count = self.counts.min(initial=0)
        item_bits, count_bits = (
            int(column.max(initial=0)).bit_length()
            for column in (self.items, self.counts - min_count)
        )
        key_space = int(self.units.max(initial=0)) + 1 << item_bits
        if key_space >= 2**63:
            units, items, counts = self.where(
                fast_argsort(mix_hashes(self.units.view("u8")) ^ self.items.view("u8"))
            )
            starts = np.flatnonzero(
                np.diff(units, prepend=-1) | np.diff(items, prepend=-1) != 0
            )
            totals = SparseCounts(
                units[starts], items[starts], np.add.reduceat(counts, starts)
            )
            return totals.where(totals.counts != 0)
        keys = self.units << item_bits | self.items
        if key_space <= 4 * len(keys):
            totals = np.bincount(keys, self.counts).astype(np.int64)
            keys = np.arange(len(totals))
        else:
            if key_space << count_bits < 2**63:
                entries = np.sort(keys << count_bits | self.counts - min_count)
                keys = entries >> count_bits
                counts = (entries & (1 << count_bits) - 1) + min_count
            else:
                keys, counts = keys[order := fast_argsort(keys)], self.counts[order]
            starts = run_starts(keys)
            keys = keys[starts]
            totals = np.diff(offsets(counts)[np.append(starts, len(counts))])
        keys = keys[nonzero := np.flatnonzero(totals != 0)]
        return SparseCounts(
            keys >> item_bits, keys & (1 << item_bits) - 1, totals[nonzero]
        )

    def sent_to(self, blocks: np.ndarray) -> pa.RecordBatch:
        """Encode the entries as one `MESSAGES` row per destination block, using the narrowest integer types that fit."""
        order = np.argsort(
            blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
        )
        record_dtype = ",".join(
            np.min_scalar_type(-1 - np.abs(column).max(initial=0)).str
            for column in self
        )
        entries, starts = np.rec.fromarrays(self, np.dtype(record_dtype)).take(
            order
        ), run_starts(blocks := blocks[order])
        payloads = slice_by_offsets(
            entries.tobytes(), np.append(starts, len(order)) * entries.itemsize
        ).cast(pa.binary())
        return pa.record_batch(
            {
                "block": blocks[starts],
                "form": pa.repeat(record_dtype, len(starts)),
                "entries": payloads,
            }
        )

    def packed(self) -> bytes:
        """Serialize entries already sorted by unit: delta-encode the units, split into byte planes and compress."""
        columns = np.diff(self.units, prepend=0), self.items, self.counts
        widths = [
            -(-int(column.max(initial=0)).bit_length() // 8) for column in columns
        ]
        planes = []
        for column, width in zip(columns, widths):
            downcast = column.astype(np.min_scalar_type(256**width - 1))
            planes += [
                (downcast >> 8 * byte).astype(np.uint8)
                for byte in reversed(range(width))
            ]
        return struct.pack(_HEADER, len(self.units), *widths) + pa.compress(
            b"".join(planes), "zstd", asbytes=True
        )


def concat_counts(*tables: SparseCounts) -> SparseCounts:
    """Concatenate the entries of zero or more count tables."""
    return SparseCounts(
        *(
            np.concatenate(columns)
            for columns in zip(np.zeros((3, 0), np.int64), *tables)
        )
    )


def decode_messages(messages: pa.Table | pa.RecordBatch) -> SparseCounts:
    """Decode `MESSAGES` rows into a count table."""
    parts = []
    for record_dtype in messages["form"].unique().to_pylist():
        data = b"".join(
            messages["entries"]
            .filter(pc.equal(messages["form"], record_dtype))
            .to_pylist()
        )
        entries = np.frombuffer(data, record_dtype)
        parts.append(SparseCounts(*(entries[name] for name in entries.dtype.names)))
    return concat_counts(*parts)


def unpack_counts(serialized: pa.Array | pa.ChunkedArray) -> SparseCounts:
    """Deserialize a column that holds at most one packed count table."""
    if not len(serialized):
        return concat_counts()
    n_entries, *widths = struct.unpack_from(_HEADER, payload := serialized[0].as_py())
    data = pa.decompress(
        payload[struct.calcsize(_HEADER) :],
        n_entries * sum(widths),
        "zstd",
        asbytes=True,
    )
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), n_entries))
    columns = []
    for width in widths:
        column = np.zeros(n_entries, np.min_scalar_type(256**width - 1))
        for _ in range(width):
            column <<= 8
            column |= next(planes)
        columns.append(column.astype(np.int64))
    return SparseCounts(np.cumsum(columns[0], out=columns[0]), *columns[1:])


def tree_aggregate_messages(
    messages: DataFrame,
    n_senders: int,
    encode: Callable[[SparseCounts], pa.RecordBatch],
) -> DataFrame:
    """Pre-aggregate counts in stages until no block receives the same entry from more than about a thousand tasks.

    Every task emits counts for the most frequent words, so without partial aggregation the input to those blocks would
    grow with the corpus. `encode` must assign the sums to blocks the same way as the input messages.
    """

    def sum_batches(batches: Batches) -> Iterator[list]:
        return (encode(decode_messages(batch).summed()).columns for batch in batches)

    while (n_senders := -(-n_senders // _SENDERS_PER_RELAY)) > 1:
        salt = pmod(xxhash64("entries"), lit(n_senders))
        shuffled = (
            messages.withColumn("relay", salt)
            .repartition("block", "relay")
            .sortWithinPartitions("block")
        )
        messages = map_batches(shuffled, sum_batches, MESSAGES)
    return messages
