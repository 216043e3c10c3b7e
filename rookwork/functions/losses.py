"""Per-step reinforcement learning loss terms. Null inputs produce null outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnotnull, least, lit, when

from rookwork.functions.columns import ColumnOrName, as_column, quoted


def smooth_l1(error: ColumnOrName) -> Column:
    """Compute the smooth L1 (Huber) loss: 0.5 * error^2 if |error| < 1, otherwise |error| - 0.5."""
    abs_error = F.abs(error)
    return when(abs_error < 1.0, abs_error * abs_error / 2.0).otherwise(abs_error - 0.5)


def normal_log_density(value: str, mean: str, stddev: str) -> Column:
    """Compute the normal log-density at `value`, or null if the standard deviation is not positive."""
    value, mean, stddev = map(quoted, (value, mean, stddev))
    return expr(f"""CASE WHEN {stddev} > 0
        THEN -pow(({value} - {mean}) / {stddev}, 2) / 2 - ln({stddev}) - ln(2 * pi()) / 2
    END""")


def clipped_policy_loss(
    ratio: ColumnOrName, advantage: ColumnOrName, clip: float
) -> Column:
    """Compute -min(ratio * advantage, clipped_ratio * advantage), with the ratio clipped to 1 +- `clip`.

    This is the clipped surrogate loss from proximal policy optimisation (PPO; Schulman et al. 2017).
    """
    ratio = as_column(ratio)
    advantage = as_column(advantage)
    clipped_ratio = least(greatest(ratio, lit(1 - clip)), lit(1 + clip))
    return when(isnotnull(ratio), -least(ratio * advantage, clipped_ratio * advantage))
