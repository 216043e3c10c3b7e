"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rookwork.functions.columns import ColumnOrName, sql_column_list, quoted
from rookwork.functions.randomness import random_bits
from rookwork.sources.storage import ScratchDir

_BUCKETS_PER_PARTITION = 8


def with_global_row_number(
    df: DataFrame,
    order_cols: Sequence[ColumnOrName],
    output_col: str = "position",
    start: int = 1,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order_cols` must order the rows without ties.

    The sorted data is materialized once because range partition boundaries are sampled and can change on
    recomputation. One row count per shuffle partition is then collected to compute the partition offsets.
    """
    sorted_df = df.orderBy(*order_cols).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    )
    sorted_df = (scratch or ScratchDir(df.sparkSession)).keep(sorted_df)
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_position = start
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_position - min_row_id
        next_position += row_count
    numbered = sorted_df.selectExpr(
        f"_serial + {bigint_array_literal(offsets)}[_slice] AS {quoted(output_col)}",
        "*",
    )
    return numbered.drop("_slice", "_serial")


def shuffle_rows(
    df: DataFrame, key_cols: Sequence[str], seed: int, epochs: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows with a random 0-based `position` for each 1-based `epoch`, along with the input row count.

    Rows are ordered by a hash of their key. The leading hash bits define evenly sized buckets that are numbered
    independently, so the result does not depend on the partitioning or the number of buckets.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(1, n_partitions * _BUCKETS_PER_PARTITION // epochs).bit_length()
    bucket_expr = f"shiftleft(epoch - 1, {bucket_bits}) + shiftright(_draw, {64 - bucket_bits}) + {2 ** (bucket_bits - 1)}"
    bucketed = (
        df.selectExpr(f"explode(sequence(1, {epochs})) AS epoch", "*")
        .withColumn("_draw", random_bits(["epoch", *key_cols], seed, "shuffle"))
        .selectExpr("*", f"int({bucket_expr}) AS _bucket")
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    n_rows = sum(bucket_sizes.values()) // epochs
    offsets = list(
        accumulate(
            (
                bucket_sizes.get(bucket_id, 0)
                for bucket_id in range(epochs << bucket_bits)
            ),
            initial=0,
        )
    )
    index_in_bucket = f"row_number() OVER (PARTITION BY _bucket ORDER BY _draw, {sql_column_list(key_cols)}) - 1"
    position_expr = f"{bigint_array_literal(offsets)}[_bucket] - (epoch - 1) * {n_rows}L + {index_in_bucket} AS position"
    return bucketed.selectExpr("*", position_expr).drop("_draw", "_bucket"), n_rows


def bigint_array_literal(values: Sequence[int]) -> str:
    """Return SQL for a constant bigint array. A single string is much cheaper to plan than thousands of literals."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"
