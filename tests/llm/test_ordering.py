"""Tests that document blocks are complete, ordered, size-bounded and independent of input partitioning."""

import random

import pytest

from rookwork.llm.ordering import map_blocks
from tests.llm.corpora import EDGE_CASE_ROWS, documents

BLOCK_BYTES = 1000


def describe_blocks(docs_df, **options):
    def describe(blocks):
        for block_number, block in blocks:
            yield [block_number], [block["doc_id"].to_pylist()], [
                [text.decode() for text in block["text"].to_pylist()]
            ]

    return map_blocks(
        docs_df,
        describe,
        "number bigint, ids array<bigint>, texts array<string>",
        BLOCK_BYTES,
        **options
    )


@pytest.mark.parametrize("max_stretches", [1, 4, 1000])
def test_blocks_contain_all_rows_in_order(spark, configure, max_stretches):
    rng = random.Random(21)
    ids = [
        -(2**63),
        2**63 - 1,
        0,
        256,
        *[None] * 30,
        *[5] * 30,
        *(rng.randint(-(2**62), 2**62) for _ in range(200)),
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, "é" * rng.randint(0, 60)) for doc_id in ids]
        + [(6, "long " * 900)]
    )
    blocks = sorted(
        describe_blocks(
            documents(spark, rows, 1), max_stretches=max_stretches
        ).collect()
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert (
        sorted(
            describe_blocks(
                documents(spark, rows, 5), max_stretches=max_stretches
            ).collect()
        )
        == blocks
    )

    flattened_rows = [pair for block in blocks for pair in zip(block.ids, block.texts)]
    assert sorted(flattened_rows, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )
    assert [doc_id for doc_id, _ in flattened_rows] == [None] * 31 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert len({block.number for block in blocks}) == len(blocks)
    assert all(
        len("".join(block.texts[:-1]).encode()) < BLOCK_BYTES for block in blocks
    )


@pytest.mark.parametrize("max_stretches", [5, 1000])
def test_duplicate_rows_are_split_into_bounded_blocks(spark, max_stretches):
    rows = [(1, "first"), *[(2, "same")] * 2000, (3, "last")]
    blocks = sorted(
        describe_blocks(documents(spark, rows), max_stretches=max_stretches).collect()
    )
    assert [doc_id for block in blocks for doc_id in block.ids] == [
        doc_id for doc_id, _ in rows
    ]
    assert max(len(block.ids) for block in blocks) < 120


def test_plan_has_one_shuffle_and_no_joins(spark):
    blocks_df = describe_blocks(
        spark.range(300).selectExpr("id AS doc_id", "repeat('word ', 20) AS text")
    )
    plan = blocks_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_empty_corpus_produces_no_blocks(spark):
    assert describe_blocks(documents(spark, [])).collect() == []
