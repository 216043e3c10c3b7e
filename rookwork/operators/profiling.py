"""Column profiling. Each profile takes one or two scans regardless of column count and shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import FractionalType

from rookwork.functions.columns import double_literal, aliased_columns, quoted


class ColumnStats(NamedTuple):
    """Summary statistics over a column's finite values. Undefined statistics are None."""

    n_values: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    sample_deviation: float | None = None
    population_deviation: float | None = None


def summarize_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the `ColumnStats` fields per group and column, identifying each column by its `position` in `columns`.

    For a constant column, the mean is exactly its value and the standard deviation is 0, with no floating-point error.
    """
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    return (
        df.selectExpr(
            *map(quoted, group_cols),
            f"posexplode(array({value_exprs})) AS (position, _value)",
        )
        .where("abs(_value) < double('inf')")
        .groupBy(*group_cols, "position")
        .agg(
            *aliased_columns(
                n_values="count(*)",
                low="min(_value)",
                high="max(_value)",
                mean="if(min(_value) = max(_value), min(_value), avg(_value))",
                sample_deviation="if(min(_value) = max(_value) AND count(*) > 1, 0, stddev_samp(_value))",
                population_deviation="if(min(_value) = max(_value), 0, stddev_pop(_value))",
            )
        )
    )


def collect_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute summary statistics for the given columns in a single scan and collect them to the driver."""
    stats_by_position = {
        position: ColumnStats(*values)
        for position, *values in summarize_columns(df, columns).collect()
    }
    return {
        name: stats_by_position.get(position, ColumnStats())
        for position, name in enumerate(columns)
    }


def profile_columns(
    df: DataFrame, columns: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Return one row per column with its missing count, range, mean, sample standard deviation and outlier count.

    An outlier is a finite value strictly more than `z_threshold` standard deviations from the mean.
    """
    profile_exprs = []
    for position, (name, stats) in enumerate(collect_column_stats(df, columns).items()):
        value, mean, stddev = (
            quoted(name),
            double_literal(stats.mean),
            double_literal(stats.sample_deviation),
        )
        lower, upper = (f"{mean} {sign} {z_threshold!r}D * {stddev}" for sign in "-+")
        profile_exprs.append(
            f"""struct(
            {position} AS position, count(*) AS n_rows, count(*) - {stats.n_values} AS n_missing,
            {double_literal(stats.low)} AS min_value, {double_literal(stats.high)} AS max_value,
            {mean} AS mean, {stddev} AS deviation, {lower} AS lower_bound, {upper} AS upper_bound,
            count_if(abs({value}) < double('inf') AND ({value} < {lower} OR {value} > {upper})) AS n_outliers)"""
        )
    return _aggregate_per_column(df, columns, profile_exprs)


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of null or NaN values per column, plus a 'total' row across all columns."""
    null_counts = [
        (
            f"count_if({quoted(name)} IS NULL OR isnan({quoted(name)}))"
            if isinstance(df.schema[name].dataType, FractionalType)
            else f"count_if({quoted(name)} IS NULL)"
        )
        for name in columns
    ]
    count_specs = [(count, 1) for count in null_counts] + [
        (f"({' + '.join(null_counts)})", len(columns))
    ]
    profile_exprs = [
        f"struct({count} AS n_missing, try_divide(100D * {count}, count(*) * {n_cols}) AS percent)"
        for count, n_cols in count_specs
    ]
    return _aggregate_per_column(df, [*columns, "total"], profile_exprs)


def compute_class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return the row count and percentage per label, treating null as a separate label."""
    counts = df.groupBy(label_col).agg(*aliased_columns(n_rows="count(*)"))
    return counts.withColumn(
        "percent", expr("100D * n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def _aggregate_per_column(
    df: DataFrame, names: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    aggregated = df.agg(*aliased_columns(**dict(zip(names, aggregates))))
    return aggregated.unpivot([], None, "column_name", "_profile").select(
        "column_name", "_profile.*"
    )
