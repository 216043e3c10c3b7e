"""Tests for block-wise scans against reference loops, using sort keys that span every block level."""

import random
from statistics import fmean

import pytest

from rookwork.operators import scans
from tests.support import assert_same_rows, frame

BLOCK_SIZE = 2**scans.BLOCK_BITS


def make_sparse_rows():
    rng = random.Random(1)
    rows = [(7, -(2**63), 1, True), (7, 2**63 - 1, None, False)]
    for key in (1, 2, None):
        position = -(2**45)
        for _ in range(150):
            position += rng.choice([1, 1, 3, BLOCK_SIZE // 2, BLOCK_SIZE, 2**39, 2**43])
            rows.append(
                (
                    key,
                    position,
                    rng.choice([None, rng.randint(-20, 60)]),
                    rng.random() < 0.15,
                )
            )
    return rows


def test_scans_match_per_key_reference_loop(spark):
    rows, expected = make_sparse_rows(), []
    for key in (1, 2, 7, None):
        group_rows = [row for row in rows if row[0] == key]
        values, count, rows_since_flag = [row[2] for row in group_rows], 2, 0
        for i, row in enumerate(group_rows):
            prefix = [value for value in values[: i + 1] if value is not None]
            preceding = [value for value in values[:i] if value is not None]
            next_value = values[i + 1] if i + 1 < len(group_rows) else None
            count = max(count + row[3], count if row[2] is None else row[2])
            suffix_sum = sum(value or 0 for value in values[i:])
            last_value = preceding[-1] if preceding else None
            expected.append(
                (
                    *row,
                    sum(prefix),
                    max(prefix, default=None),
                    last_value,
                    next_value,
                    next_value,
                    suffix_sum,
                    count,
                    rows_since_flag,
                )
            )
            rows_since_flag = 0 if row[3] else rows_since_flag + 1

    result_df = scans.with_scans(
        frame(
            spark, "key int, place bigint, value int, flag boolean", rows
        ).repartition(5),
        ["key"],
        "place",
        total=scans.total("value"),
        top=scans.highest("value"),
        last=scans.last_non_null("value").before(),
        after=scans.lead("value"),
        number_after=scans.lead_double("double(value)").then("int({v})"),
        rest=scans.total("value").from_end(),
        count=scans.clamped_counter("int(flag)", "value", start="2"),
        since=scans.rows_since("flag").before(),
    )
    assert_same_rows(result_df, expected)


def test_trailing_mean_spans_block_boundaries(spark):
    positions = range(BLOCK_SIZE - 150, BLOCK_SIZE + 150)
    values = [float(position % 17) for position in positions]
    df = frame(
        spark,
        "key int, place bigint, value double",
        [(1, *pair) for pair in zip(positions, values)],
    )
    result_df = scans.trailing_mean(df, ["key"], "place", "value", 100, "mean").select(
        "place", "mean"
    )
    assert_same_rows(
        result_df,
        [
            (position, fmean(values[max(0, i - 99) : i + 1]))
            for i, position in enumerate(positions)
        ],
    )


@pytest.mark.parametrize("rate", [0, 0.001, 0.5, 0.9025, 0.9999, 1])
def test_discounted_sum_matches_reference_for_large_groups(spark, rate):
    rng, rows, expected = random.Random(2), [], []
    for key, positions in {
        1: range(5, 2 * BLOCK_SIZE + 500),
        2: range(1, 4),
        3: range(BLOCK_SIZE, BLOCK_SIZE + 1),
    }.items():
        discounted_sum = 0.0
        for position in reversed(positions):
            value = rng.choice([0.0, rng.uniform(-5, 5)])
            discounted_sum = value + rate * discounted_sum
            rows.append((key, position, value))
            expected.append((key, position, discounted_sum))
    df = frame(spark, "key int, place bigint, value double", rows)
    assert_same_rows(
        scans.with_discounted_sum(df, ["key"], "place", "value", rate, "sum").drop(
            "value"
        ),
        expected,
    )


@pytest.mark.parametrize("rate", [0, 0.3, 0.999])
def test_discounted_scan_resets_and_links_rows_across_all_block_levels(spark, rate):
    rows = make_sparse_rows() + [
        (3, n, n % 7 or None, n == 40) for n in range(3 * BLOCK_SIZE)
    ]
    expected = []
    for key in (1, 2, 3, 7, None):
        discounted_sum, next_value = 0.0, None
        for _, position, value, flag in reversed(
            [row for row in rows if row[0] == key]
        ):
            link_term = 0 if None in (value, next_value) else value + 2 * next_value
            discounted_sum = 1.0 + (0 if flag else link_term + rate * discounted_sum)
            next_value = value
            expected.append((key, position, discounted_sum))
    df = frame(
        spark, "key int, place bigint, value int, flag boolean", rows
    ).repartition(5)
    scan = scans.discounted("1", rate, until="flag", link=("value", "2 * value"))
    assert_same_rows(
        scans.with_scans(df, ["key"], "place", sum=scan).drop("value", "flag"), expected
    )


def test_discounted_sum_preserves_relative_precision_of_distant_values(spark):
    df = frame(
        spark,
        "key int, place bigint, value double",
        [(1, n, float(n == 600)) for n in range(601)],
    )
    first_row = (
        scans.with_discounted_sum(df, ["key"], "place", "value", 0.5, "sum")
        .where("place = 0")
        .first()
    )
    assert first_row["sum"] == pytest.approx(0.5**600, rel=1e-12, abs=0)


def test_discounted_sum_rejects_out_of_range_rate(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        scans.with_discounted_sum(spark.range(1), ["id"], "id", "id", 1.5, "sum")


def test_skewed_key_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40 * BLOCK_SIZE).selectExpr("1 AS key", "id")
    numbered_df = scans.with_scans(df, ["key"], "id", n=scans.total("1"))
    task_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task", "n = id + 1 AS right")
        .groupBy("task", "right")
        .count()
    )
    task_counts = task_counts_df.collect()
    assert all(row.right for row in task_counts)
    assert max(row["count"] for row in task_counts) <= 12 * BLOCK_SIZE
