"""Single-parameter optimisation of a loss averaged over a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from rookwork.functions.columns import double_literal
from rookwork.functions.randomness import DEFAULT_SEED


class SearchResult(NamedTuple):
    """The final sampling distribution and the number of times it was refitted."""

    mean: float
    variance: float
    refits: int


def gradient_descent(
    derivative: Callable[[float], float],
    initial_value: float = 0.0,
    learning_rate: float = 0.01,
    tolerance: float = 1e-6,
    max_iterations: int = 10_000,
) -> tuple[list[float], bool]:
    """Return the parameter value after each iteration, and whether the last update was within the tolerance."""
    history, value = [], initial_value
    for _ in range(max_iterations):
        previous = value
        value = value - learning_rate * derivative(value)
        history.append(value)
        if abs(value - previous) <= tolerance:
            return history, True
    return history, False


def make_mean_derivative(
    df: DataFrame, row_derivative: Callable[[Column], Column]
) -> Callable[[float], float]:
    """Return the derivative function of an arbitrary mean loss. Each call costs one full scan of `df`."""
    return lambda value: df.agg(avg(row_derivative(lit(value)))).first()[0]


def make_mse_derivative(points_df: DataFrame) -> Callable[[float], float] | None:
    """Return the derivative function of the mean of (slope * x - y)^2, or None if there are no points.

    The derivative is linear in the slope, so a single aggregation is reused for every iteration.
    """
    mean_xx, mean_xy = points_df.selectExpr("avg(x * x)", "avg(x * y)").first()
    return None if mean_xx is None else lambda slope: 2 * (slope * mean_xx - mean_xy)


def cross_entropy_search(
    df: DataFrame,
    loss: Callable[[Column], Column],
    mean: float = -6.0,
    variance: float = 100.0,
    n_candidates: int = 100,
    n_elite: int = 10,
    final_variance: float = 0.01,
    max_refits: int = 100,
    seed: int = DEFAULT_SEED,
) -> SearchResult:
    """Minimise a mean loss by sampling from a normal distribution and refitting it to the elite (Rubinstein 1999).

    Each iteration scores all candidates in one scan, and shuffles only the partial aggregates for each candidate.
    """
    rng, refits = np.random.default_rng(seed), 0
    mean_loss = avg(loss(col("_candidate")))
    while variance > final_variance and refits < max_refits:
        candidates_sql = ", ".join(
            map(double_literal, rng.normal(mean, math.sqrt(variance), n_candidates))
        )
        scored_df = (
            df.selectExpr("*", f"explode(array({candidates_sql})) AS _candidate")
            .groupBy("_candidate")
            .agg(mean_loss)
        )
        elite = [
            candidate
            for candidate, _ in sorted(scored_df.collect(), key=lambda row: row[::-1])[
                :n_elite
            ]
        ]
        if not elite:
            break
        mean = float(np.mean(elite))
        variance = float(np.var(elite))
        refits = refits + 1
    return SearchResult(mean, variance, refits)
