"""Scaling and indexing of features and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, lit

from rookwork.functions.columns import (
    double_literal,
    sql_column_list,
    aliased_columns,
    quoted,
)
from rookwork.operators.joins import lookup_join
from rookwork.operators.profiling import ColumnStats
from rookwork.operators.ranking import with_global_row_number
from rookwork.operators.scans import BLOCK_BITS

# A standard deviation at or below this fraction of the mean is treated as floating-point error on equal values.
_ROUNDING_TOLERANCE = 1e-13


def feature_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, normalizing -0.0 to 0.0."""
    return expr(f"array({', '.join(f'{quoted(name)} + 0D' for name in columns)})")


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the given columns into an MLlib vector column named `features`."""
    return df.withColumn("features", array_to_vector(feature_array(columns)))


def minmax_scale(
    df: DataFrame, stats: dict[str, ColumnStats], if_constant: float | None = None
) -> DataFrame:
    """Min-max scale each column to [0, 1] using `stats`, which may come from other data such as the training set."""
    ranges = {
        name: (s.low, s.high - s.low if s.n_values else None)
        for name, s in stats.items()
    }
    return _rescale(df, ranges, if_constant)


def standardize(
    df: DataFrame, stats: dict[str, ColumnStats], if_constant: float | None = None
) -> DataFrame:
    """Standardize each column using the mean and population standard deviation in `stats`."""
    return _rescale(
        df,
        {name: (s.mean, s.population_deviation) for name, s in stats.items()},
        if_constant,
    )


def standardize_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    input_col: str,
    output_col: str,
    row_id_col: str,
) -> DataFrame:
    """Add the z-score of `input_col` within its group, using the sample standard deviation.

    A single-row group keeps its value; a larger group of equal values yields null. Groups are split into blocks by
    the integer `row_id_col`. The input is computed and shuffled once, then reused for the aggregation and the join.
    """
    value = quoted(input_col)
    group_window = f"OVER (PARTITION BY {sql_column_list(group_cols)})"
    # A struct key is never null, so the join adds no null filter to one side that would prevent shuffle reuse.
    partition_key = f"struct({sql_column_list(group_cols)}, shiftright({quoted(row_id_col)}, {BLOCK_BITS}) AS block) AS _part"
    partitioned = df.selectExpr("*", partition_key).repartition("_part")
    block_aggs = aliased_columns(
        n=f"count({quoted(row_id_col)})",
        mean=f"avg({value})",
        spread=f"var_pop({value})",
    )
    group_aggs = aliased_columns(
        _n=f"sum(n) {group_window}",
        _mean=f"sum(n * mean) {group_window} / sum(n) {group_window}",
    )
    block_stats = (
        partitioned.groupBy("_part", *group_cols)
        .agg(*block_aggs)
        .select("*", *group_aggs)
    )
    sum_of_squares = (
        f"sum(n * (spread + (mean - _mean) * (mean - _mean))) {group_window}"
    )
    stats = block_stats.selectExpr(
        "_part", "_n", "_mean", f"{sum_of_squares} AS _squares"
    )
    z_score = standardized(value, "_n", "_mean", "_squares")
    return (
        partitioned.join(stats, "_part", "left")
        .withColumn(output_col, z_score)
        .select(*df.columns, output_col)
    )


def standardized(value: str, n: str, mean: str, sum_of_squares: str) -> Column:
    """Build the z-score expression used by `standardize_in_group`.

    The arguments are SQL expressions for the value and its group's row count, mean and sum of squared deviations.
    """
    stddev = f"sqrt(try_divide({sum_of_squares}, {n} - 1))"
    return expr(f"""CASE
        WHEN {n} = 1 THEN {value}
        WHEN {stddev} > {_ROUNDING_TOLERANCE!r}D * abs({mean}) THEN ({value} - {mean}) / {stddev}
    END""")


def index_labels(
    df: DataFrame, input_col: str, output_col: str = "label_index"
) -> DataFrame:
    """Encode labels as 0-based indices by descending frequency, breaking ties by value. Nulls stay null.

    The mapping remains a DataFrame, whereas `StringIndexer` must hold every distinct value in one process.
    """
    frequencies = (
        df.where(isnotnull(input_col))
        .groupBy(input_col)
        .agg(*aliased_columns(_n="count(*)"))
    )
    ranked_labels = with_global_row_number(
        frequencies, [desc("_n"), input_col], start=0
    )
    return lookup_join(
        df,
        ranked_labels.select(
            input_col, *aliased_columns(**{output_col: "int(position)"})
        ),
        [input_col],
    )


def index_categoricals(
    df: DataFrame, columns: Sequence[str], max_categories: int = 4
) -> DataFrame:
    """Add a `features` array built from `columns`, and `n_categorical`, the number of categorical features.

    A column with at most `max_categories` distinct values is categorical, and its values are replaced
    by category indices: 0 comes first if present, followed by the remaining values in ascending order.
    """
    if df.isEmpty():
        return df.withColumns(
            {"features": feature_array(columns), "n_categorical": lit(0)}
        )
    assembled = assemble_features(df, columns)
    indexer = VectorIndexer(
        maxCategories=max_categories, inputCol="features", outputCol="_indexed"
    ).fit(assembled)
    output_cols = {
        "features": vector_to_array(col("_indexed")),
        "n_categorical": lit(len(indexer.categoryMaps)),
    }
    return indexer.transform(assembled).withColumns(output_cols).drop("_indexed")


def _rescale(
    df: DataFrame, scaling_params: dict[str, tuple], if_constant: float | None
) -> DataFrame:
    return df.withColumns(
        {
            name: expr(
                f"({quoted(name)} - {double_literal(offset)}) / {double_literal(scale)}"
                if scale
                else double_literal(if_constant)
            )
            for name, (offset, scale) in scaling_params.items()
        }
    )
