"""Relational operators that reduce rows map-side, so that a skewed key cannot overload a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    inline,
    lit,
    named_struct,
    row_number,
)

from rookwork.functions.columns import (
    ColumnOrName,
    sql_column_list,
    aliased_columns,
    quoted,
)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. Wrapping it in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    struct_args = [
        arg for name, column in columns.items() for arg in (lit(name), column)
    ]
    return rows.select("*", inline(array(named_struct(*struct_args))))


def deduplicate_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Unlike `distinct`, this does not normalize values such as -0.0. Unlike `dropDuplicates`, it shuffles
    only once even when several branches of the query plan read the result.
    """
    return _select_one_per_key(rows, key_cols, "first({row})")


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`."""
    return _select_one_per_key(
        rows, key_cols, f"min_by({{row}}, struct({sql_column_list(order_cols)}))"
    )


def last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols`. Also supports streaming DataFrames."""
    return _select_one_per_key(
        rows, key_cols, f"max_by({{row}}, struct({sql_column_list(order_cols)}))"
    )


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each map task shuffles only its local top `k`.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return rows.withColumn("rank", rank).where(f"rank <= {k}")


def filter_min_max_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows where `column` equals its global minimum or maximum."""
    min_max = rows.agg(array(F.min(column), F.max(column))).scalar()
    return rows.where(array_contains(min_max, col(column)))


def flatten_record_arrays(
    rows: DataFrame, columns: Sequence[str], tag_col: str
) -> DataFrame:
    """Explode array-of-struct columns to one row per record in one scan, with the source column name in `tag_col`."""
    unpivoted = rows.unpivot(
        [], [quoted(column) for column in columns], tag_col, "_records"
    )
    return unpivoted.select(tag_col, inline("_records"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df)
    return result


def row_counts(dfs: dict[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    return union_all(
        [
            df.agg(lit(name).alias(name_col), count("*").alias(count_col))
            for name, df in dfs.items()
        ]
    )


def _select_one_per_key(
    rows: DataFrame, key_cols: Sequence[str], agg_template: str
) -> DataFrame:
    value_cols = sql_column_list(name for name in rows.columns if name not in key_cols)
    return (
        rows.groupBy(*key_cols)
        .agg(
            *aliased_columns(
                _row=agg_template.replace("{row}", f"struct({value_cols})")
            )
        )
        .select(*key_cols, "_row.*")
    )
