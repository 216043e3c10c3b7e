"""Many-to-one joins that let adaptive query execution (AQE) split skewed keys on the large side.

No broadcast is forced: Spark broadcasts the lookup side if it is small enough, and otherwise shuffles
both sides and splits skewed partitions at runtime. Skew handling only applies when the join reads directly
from two shuffles, but an aggregate on the join key normally lets the join reuse its partitioning instead.
Null-safe equality hashes differently from a grouping key, which keeps both shuffles in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from rookwork.functions.columns import quoted


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup_df`, which must have one row per key, using a null-safe join."""
    aliases = {name: f"_keyed_{index}" for index, name in enumerate(key_cols)}
    join_condition = expr(
        " AND ".join(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*key_cols), key_cols, "left_semi")


def anti_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*key_cols), key_cols, "left_anti")


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `lookup_df`, which must have one row per key."""
    joined = lookup_join(
        df, lookup_df.select(*key_cols).withColumn(flag_col, lit(True)), key_cols
    )
    return joined.withColumn(flag_col, isnotnull(flag_col))


def with_group_stats(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows. Unlike a window, this does not force a group into one task."""
    return lookup_join(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)
