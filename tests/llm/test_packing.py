"""Tests for sequence packing: tokenizer parity, lossless round trips and optimal cut points."""

import os
import random
import zlib
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rookwork.llm import packing, queries, tokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(
    "limits", [{"_MEMO_CHUNKS": 2000}, {"_MEMO_BYTES": 3000, "_BYTES_AT_ONCE": 1000}]
)
def test_caching_encoder_matches_tokenizer(plain_ids, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(tokens, name, limit)
    rng = random.Random(14)
    encoder = tokens.CachingEncoder(tokens.default_tokenizer_path())
    fragments = [
        *"    \n\n\t\r..,'sa1é😀漢<!\x00\x1c\x85\u00a0\u1680\u2003\u3000",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    for n_texts in (0, 1, 300, 300, 300, 300, 300):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 50)))
                for _ in range(n_texts)
            ),
        ]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(plain_ids, texts)
        )


def test_encodes_chunk_larger_than_cache(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 100)
    encoder = tokens.CachingEncoder(tokens.default_tokenizer_path())
    for texts in (["ab" * 500], [], [""], ["short words", "ab" * 500]):
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(plain_ids, texts)
        )


def test_rejects_tokenizer_that_merges_across_chunks():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.CachingEncoder(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("seed", range(5))
def test_monotonic_queue_finds_minimum_cost_cuts(seed):
    rng = np.random.default_rng(seed)
    positions = [0, *np.cumsum(rng.integers(1, 21, 200)).tolist()]
    penalties = rng.integers(0, 40, 201).tolist()
    min_costs = {0: 0}
    for position, penalty in zip(positions[1:], penalties[1:]):
        min_costs[position] = penalty + min(
            cost + 20 - (position - start)
            for start, cost in min_costs.items()
            if position - start <= 20
        )
    cuts = packing.find_optimal_cuts(positions, penalties, 20)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 20
    assert (
        sum(
            20 - (end - start) + penalties[positions.index(end)]
            for start, end in pairwise(cuts)
        )
        == min_costs[positions[-1]]
    )


def test_breaks_cost_ties_by_latest_cut():
    assert packing.find_optimal_cuts(range(11), [0] * 11, 4) == [0, 4, 8, 10]


def test_packing_round_trips_documents_in_order_regardless_of_partitioning(
    spark, plain_ids
):
    rng = random.Random(15)
    rows = (
        EDGE_CASE_ROWS
        + [(3**i, generate_text(rng, rng.randint(1, 200))) for i in range(38)]
        + [(2, "a" * 30_000)]
    )
    pieces_df, multi_partition_df = (
        packing.pack(documents(spark, rows, n), length=96, block_bytes=5000).cache()
        for n in (1, 5)
    )
    assert_same_rows(pieces_df, multi_partition_df)
    ordered_pieces = (
        packing.with_checksums(pieces_df).orderBy("sequence_id", "offset").collect()
    )
    restored_docs = []
    for piece in ordered_pieces:
        if piece.start == 0:
            restored_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, piece.ids_crc32) == (
            len(restored_docs[-1][2]),
            zlib.crc32(piece.ids),
        )
        restored_docs[-1][2].extend(unpack_token_ids(piece.ids))
    assert_same_rows(
        restored_docs,
        [
            (doc_id, len(plain_ids(text)) + 1, [*plain_ids(text), 0])
            for doc_id, text in rows
        ],
    )
    assert [doc[0] for doc in restored_docs] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]

    padded_sequences = {
        row.sequence_id: row
        for row in packing.sequences(pieces_df, length=96, pad_id=7).collect()
    }
    for sequence_id, sequence_pieces in groupby(
        ordered_pieces, lambda piece: piece.sequence_id
    ):
        ids = []
        for piece in sequence_pieces:
            assert (piece.offset, 4 * piece.length) == (len(ids), len(piece.ids))
            ids += unpack_token_ids(piece.ids)
        padding = 0 if len(ids).bit_count() == 1 else 96 - len(ids)
        assert (
            len(ids) <= 96
            and unpack_token_ids(padded_sequences[sequence_id].ids)
            == ids + [7] * padding
        )


def test_prefers_cuts_at_sentence_boundaries(spark):
    pieces_df = packing.pack(
        documents(spark, [(1, "One two three four. " * 3 + "One two three.")]),
        length=12,
    )
    assert_same_rows(pieces_df.select("start", "length"), [(0, 10), (10, 10)])


def test_duplicate_rows_are_spread_across_blocks(spark):
    pieces = packing.pack(
        documents(spark, [(1, "again " * 14)] * 400), block_bytes=4000
    ).collect()
    assert sum(piece.start == 0 for piece in pieces) == 400
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 10


def test_padding_overhead_is_under_two_percent(spark, small_dir):
    totals = (
        queries.sequence_packing(spark, small_dir)
        .selectExpr("sum(length)", "count(DISTINCT sequence_id)")
        .first()
    )
    assert totals[0] / (1024 * totals[1]) > 0.98
