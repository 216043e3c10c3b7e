"""Splitting, batching and resampling. Results are deterministic for a given seed, regardless of input partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    row_number,
    when,
)

from rookwork.functions.columns import aliased_columns, quoted
from rookwork.functions.randomness import DEFAULT_SEED, random_bits, uniform
from rookwork.operators import scans
from rookwork.operators.joins import lookup_join
from rookwork.operators.ranking import shuffle_rows
from rookwork.operators.relational import deduplicate_by_key

# Maps a total row count to the size of each subset.
SplitScheme = Callable[[int], dict[str, int]]


def three_way(n_rows: int) -> dict[str, int]:
    """Return split sizes of 20% (rounded up) each for test and dev, and the remainder for train."""
    n_test = -(-n_rows // 5)
    n_dev = min(n_test, n_rows - n_test)
    return {"test": n_test, "dev": n_dev, "train": n_rows - n_test - n_dev}


def hold_out_dev(n_rows: int) -> dict[str, int]:
    """Return split sizes of 20% (rounded down) for dev and the remainder for train."""
    return {"dev": n_rows // 5, "train": n_rows - n_rows // 5}


def hold_out_test(n_rows: int) -> dict[str, int]:
    """Return split sizes of 75% (rounded down) for train and the remainder for test."""
    return {"train": 3 * n_rows // 4, "test": n_rows - 3 * n_rows // 4}


def exact_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    **schemes: SplitScheme,
) -> DataFrame:
    """Randomly assign rows to subsets of exact sizes, adding one subset column per split scheme."""
    shuffled, n_rows = shuffle_rows(df, key_cols, seed)
    subset_exprs = []
    for column, scheme in schemes.items():
        when_clauses, upper_bound = [], 0
        for subset, size in scheme(n_rows).items():
            upper_bound += size
            when_clauses.append(f"WHEN position < {upper_bound} THEN '{subset}'")
        subset_exprs.append(f"CASE {' '.join(when_clauses)} END AS {quoted(column)}")
    return shuffled.selectExpr("*", *subset_exprs).drop("epoch", "position")


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `subset`: 'train' with probability `train_fraction`, otherwise 'test'. Does not require a shuffle."""
    return df.withColumn(
        "subset",
        when(uniform(key_cols, seed, "split") < train_fraction, "train").otherwise(
            "test"
        ),
    )


def assign_minibatches(
    df: DataFrame,
    key_cols: Sequence[str],
    batch_size: int,
    epochs: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate the rows for each `epoch`, assigning a new random `position` and the corresponding `batch_no`."""
    shuffled, _ = shuffle_rows(df, key_cols, seed, epochs)
    return shuffled.selectExpr("*", f"position div {batch_size} AS batch_no")


def oversample_minority(
    df: DataFrame, key_cols: Sequence[str], label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all majority rows (label 0) and as many minority rows (label 1), sampled uniformly with replacement."""
    majority = df.where(f"{quoted(label_col)} = 0")
    minority, n_minority = shuffle_rows(
        df.where(f"{quoted(label_col)} = 1"), key_cols, seed
    )
    if n_minority == 0:
        return majority
    sampled_positions = majority.select(
        pmod(random_bits(key_cols, seed, "oversample"), lit(n_minority)).alias(
            "position"
        )
    )
    return majority.unionByName(
        lookup_join(sampled_positions, minority, ["position"]).select(*df.columns)
    )


def retain_latest(
    df: DataFrame, group_cols: Sequence[str], order_col: str, capacity: Column
) -> DataFrame:
    """Keep the latest `capacity` rows per group, adding a 1-based `slot` and the retained row count as `buffer_size`.

    Rows are deduplicated on `group_cols` and `order_col`. Blocks of `order_col` that fall outside the buffer are
    pruned using only the key columns, so full rows are shuffled only for the remaining blocks.
    """
    block_expr = f"shiftright({quoted(order_col)}, {scans.BLOCK_BITS})"
    block_sizes = df.groupBy(*group_cols, *aliased_columns(_block=block_expr)).agg(
        count_distinct(order_col).alias("_size")
    )
    cumulative_sizes = scans.with_scans(
        block_sizes,
        group_cols,
        "_block",
        _later=scans.total("_size").from_end().before(),
    )
    cutoff_blocks = (
        cumulative_sizes.where(col("_later") < capacity)
        .groupBy(*group_cols)
        .agg(*aliased_columns(_oldest="min(_block)"))
    )
    recent = (
        lookup_join(df, cutoff_blocks, group_cols, "inner")
        .where(f"{block_expr} >= _oldest")
        .drop("_oldest")
    )
    recency_rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(order_col))
    )
    latest = (
        deduplicate_by_key(recent, [*group_cols, order_col])
        .withColumn("_age", recency_rank)
        .where(col("_age") <= capacity)
    )
    buffers = latest.withColumn(
        "buffer_size", count("*").over(Window.partitionBy(*group_cols)).cast("int")
    )
    return buffers.selectExpr("*", "int(buffer_size - _age + 1) AS slot").drop("_age")


def sample_buffers(
    buffers: DataFrame,
    group_cols: Sequence[str],
    sample_size: Column,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `sample_size` rows without replacement from each `retain_latest` buffer, numbered by `draw_no`."""
    sample_window = Window.partitionBy(*group_cols).orderBy(
        random_bits([*group_cols, "slot"], seed, "sample"), "slot"
    )
    return buffers.withColumn("draw_no", row_number().over(sample_window)).where(
        col("draw_no") <= sample_size
    )
