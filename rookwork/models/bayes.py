"""Gaussian naive Bayes without the variance smoothing that MLlib always applies."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, get, lit

from rookwork.functions.columns import double_literal, aliased_columns, quoted
from rookwork.operators.profiling import summarize_columns


def fit_gaussian_nb(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return one row per class and feature with the class prior, feature mean and population standard deviation."""
    return summarize_columns(df, features, [label]).select(
        label,
        get(lit(list(features)), "position").alias("feature"),
        *aliased_columns(
            n_rows="n_values",
            prior="n_values / sum(n_values) OVER (PARTITION BY position)",
            mean="mean",
            deviation="population_deviation",
        ),
    )


def score_gaussian_nb(
    df: DataFrame, model: DataFrame, classes: Sequence[int]
) -> DataFrame:
    """Add `log_score_<class>`, the joint log-likelihood, and `predicted`, the first class with the highest score.

    The model is small, so its parameters are inlined as literals in a single projection. A feature with zero
    variance in any class is excluded for all classes. Classes missing from the model get a null score.
    """
    label = model.columns[0]
    params = sorted(model.where(col(label).isin(*classes)).collect())
    constant_features = {row.feature for row in params if row.deviation == 0}
    scores = {
        f"log_score_{c}": _log_score(
            [row for row in params if row[label] == c], constant_features
        )
        for c in classes
    }
    max_score = f"array_max(array({', '.join(map(quoted, scores))}))"
    when_clauses = " ".join(
        f"WHEN {quoted(name)} THEN {c}" for name, c in zip(scores, classes)
    )
    return df.select("*", *aliased_columns(**scores)).selectExpr(
        "*", f"CASE {max_score} {when_clauses} END AS predicted"
    )


def _log_score(class_params: Sequence[Row], excluded_features: set[str]) -> str:
    if not class_params:
        return double_literal(None)
    offset = math.log(class_params[0].prior)
    quadratic_terms = []
    for row in (row for row in class_params if row.feature not in excluded_features):
        offset -= math.log(row.deviation * math.sqrt(2 * math.pi))
        z = f"({quoted(row.feature)} - {double_literal(row.mean)}) / {double_literal(row.deviation)}"
        quadratic_terms.append(f"pow({z}, 2) / 2")
    return " - ".join([double_literal(offset), *quadratic_terms])
