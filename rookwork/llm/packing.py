"""Pack documents into training sequences in corpus order, choosing cut points by dynamic programming.

A sequence may end at a document boundary at no cost, or at a sentence boundary with a penalty for splitting the
document. A long sentence may also be truncated, at a higher penalty. The cuts minimise padding plus penalties, both
measured in tokens.

The corpus is split into blocks of consecutive documents, and each block is tokenised and packed optimally in one task.
Blocks, and therefore sequences, are independent of the input partitioning; see `rookwork.llm.ordering`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from rookwork.llm.batches import concat_ranges, slice_by_offsets
from rookwork.llm.ordering import Blocks, map_blocks
from rookwork.llm.tokens import CachingEncoder, default_tokenizer_path

LENGTH = 1024
BLOCK_BYTES = 1 << 22

_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class CutPenalties(NamedTuple):
    """The cost of each kind of cut, in padding tokens. A sentence can be truncated every `stride` tokens."""

    split_document: int = 4
    truncate_sentence: int = 32
    stride: int = 16


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = LENGTH,
    eos_id: int = 0,
    penalties: CutPenalties = CutPenalties(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise documents and split them into pieces, each assigned to a sequence of at most `length` tokens.

    A document has `doc_tokens` token ids: those of its full text, followed by `eos_id`. A null text has only `eos_id`.
    Each output row holds `length` of these ids from `start`, as little-endian unsigned 32-bit `ids`, and is located at
    `offset` in `sequence_id`. Sequence ids increase in corpus order, with gaps. Duplicate rows are each packed.
    `tokenizer_path` points to a byte-level BPE file.
    """
    encoder = CachingEncoder(tokenizer_path or default_tokenizer_path())

    def pack_blocks(blocks: Blocks) -> Iterator[tuple]:
        for block_id, block in blocks:
            ids, bounds = encoder.encode(block["text"])
            ids = np.insert(ids, bounds[1:], eos_id)
            bounds = bounds + np.arange(len(bounds))
            cuts = find_optimal_cuts(
                *_candidate_cuts(
                    bounds, encoder.sentence_starts(ids), length, penalties
                ),
                length,
            )
            yield _build_piece_columns(
                block["doc_id"], ids, bounds, np.array(cuts), block_id << 32
            )

    return map_blocks(docs, pack_blocks, _PIECES_SCHEMA, block_bytes)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids so that readers can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """Assemble pieces into one row per sequence.

    Each row has the padded `ids`, `n_tokens`, `n_padding`, and the `doc_ids` and `offsets` of its pieces. A sequence is
    padded to `length` unless its token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    padding = when(bit_count("n_tokens") == 1, 0).otherwise(length - col("n_tokens"))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_bytes = (_ID_BYTES * (col("n_tokens") + padding)).cast("int")
    return grouped.select(
        "sequence_id",
        rpad(ids, padded_bytes, lit(pad_id.to_bytes(_ID_BYTES, "little"))).alias("ids"),
        "n_tokens",
        padding.alias("n_padding"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first position to the last, with consecutive cuts at most `length` apart.

    Tokens plus padding total `length` in every sequence, so a position's best predecessor is the lowest-cost position
    in the preceding `length` tokens. A monotonic queue finds this sliding-window minimum in amortised constant time.
    Ties go to the latest position, so earlier sequences are filled first.
    """
    predecessors = [0]
    queue = deque([(0, positions[0], 0)])
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - length:
            queue.popleft()
        cost = queue[0][0] + length + penalties[idx]
        predecessors.append(queue[0][2])
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, idx))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[idx] for idx in reversed(path)]


def _candidate_cuts(
    bounds: np.ndarray,
    sentence_starts: np.ndarray,
    length: int,
    penalties: CutPenalties,
) -> tuple[list, list]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    boundaries = _union_offsets(bounds, sentence_starts)
    stride = min(penalties.stride, length)
    counts = np.append(-(-np.diff(boundaries) // stride), 1)
    steps = concat_ranges(np.zeros_like(counts), counts)
    positions = np.repeat(boundaries, counts) + stride * steps
    costs = np.where(steps > 0, penalties.truncate_sentence, penalties.split_document)
    costs[np.searchsorted(positions, bounds)] = 0
    return positions.tolist(), costs.tolist()


def _build_piece_columns(
    doc_ids: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    cuts: np.ndarray,
    first_seq_id: int,
) -> tuple:
    """Build the `_PIECES_SCHEMA` columns for a block's ids, split into documents by `bounds` and sequences by `cuts`."""
    edges = _union_offsets(bounds, cuts)
    doc_idx, seq_idx = (
        np.searchsorted(positions, edges[:-1], "right") - 1
        for positions in (bounds, cuts)
    )
    start = edges[:-1] - bounds[doc_idx]
    offset = edges[:-1] - cuts[seq_idx]
    id_bytes = slice_by_offsets(ids.astype("<u4"), _ID_BYTES * edges).cast(pa.binary())
    return (
        doc_ids.take(doc_idx),
        start,
        np.diff(edges),
        np.diff(bounds)[doc_idx],
        first_seq_id + seq_idx,
        offset,
        id_bytes,
    )


def _union_offsets(bounds: np.ndarray, inner_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(bounds[-1] + 1, bool)
    is_boundary[bounds] = is_boundary[inner_offsets] = True
    return np.flatnonzero(is_boundary)
