"""Tests for joins, per-key aggregations and global row numbering."""

import pytest
from pyspark.sql.functions import avg, desc, expr

from rookwork.operators import joins, relational
from rookwork.operators.ranking import with_global_row_number
from tests.support import assert_same_rows, get_final_plan, frame


@pytest.fixture
def rows(spark):
    return frame(
        spark,
        "key string, n int",
        [("a", 2), ("a", 1), ("a", 1), ("b", None), (None, 9), ("c", 9)],
    )


def test_joins_are_null_safe(spark, rows):
    lookup_df = frame(
        spark,
        "key string, name string",
        [("a", "first"), (None, "none"), ("z", "unused")],
    )
    assert_same_rows(
        joins.lookup_join(rows.distinct(), lookup_df, ["key"]),
        [
            ("a", 1, "first"),
            ("a", 2, "first"),
            ("b", None, None),
            (None, 9, "none"),
            ("c", 9, None),
        ],
    )
    assert_same_rows(joins.anti_join(rows, lookup_df, ["key"]), [("b", None), ("c", 9)])
    assert joins.semi_join(rows, lookup_df, ["key"]).count() == 4


def test_group_stats_use_skew_join_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 5000), -1) AS key", "id"
    )
    assert "skew=true" in get_final_plan(
        joins.with_group_stats(skewed_df, ["key"], avg("id"))
    )


def test_first_and_last_per_key(rows):
    other_rows = [("b", None), (None, 9), ("c", 9)]
    assert_same_rows(
        relational.first_per_key(rows, ["key"], ["n"]), [("a", 1), *other_rows]
    )
    assert_same_rows(
        relational.last_per_key(rows, ["key"], ["n"]), [("a", 2), *other_rows]
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(rows):
    top_df = relational.top_k_per_group(rows, ["key"], [desc("n")], 2).where(
        "key = 'a'"
    )
    assert "Partial" in get_final_plan(top_df)
    assert_same_rows(top_df, [("a", 2, 1), ("a", 1, 2)])


def test_min_max_filter_keeps_ties_and_skips_nulls(rows):
    assert_same_rows(
        relational.filter_min_max_rows(rows, "n"),
        [("a", 1), ("a", 1), (None, 9), ("c", 9)],
    )
    assert_same_rows(
        relational.filter_min_max_rows(rows.where("key = 'c'"), "n"), [("c", 9)]
    )


def test_filter_does_not_recompute_expensive_column(spark):
    hashed_df = relational.with_columns_evaluated_once(
        spark.range(5), digest=expr("sha1(string(id))")
    )
    assert (
        get_final_plan(hashed_df.where("digest > '5' AND digest < 'e'")).count("sha1(")
        == 1
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "200",
        }
    )
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 20, id % 50) AS age")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.age, row.id))
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=2**40)
    ]
    assert_same_rows(
        with_global_row_number(df, [desc("age"), "id"], start=2**40), expected
    )
