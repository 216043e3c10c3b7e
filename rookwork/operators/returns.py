"""Returns, advantages and training losses computed from logged steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rookwork.functions.columns import finite_or_null, is_finite_vector, aliased_columns
from rookwork.functions.losses import clipped_policy_loss, normal_log_density, smooth_l1
from rookwork.operators import discounting, scans
from rookwork.operators.episodes import (
    EPISODE_KEY,
    EPISODE_FINISHED_SCAN,
    STEP_NUMBER_SCAN,
    STEP_KEY,
    with_episode_number,
    rollout_number,
)
from rookwork.operators.joins import with_group_stats
from rookwork.operators.scans import Scan


def discounted_returns(
    steps: DataFrame, gamma: float = 0.99, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute each step's `discounted_return` to the end of its episode, and its per-episode `standardized` value."""
    return discounting.compute_returns(
        discounting.build_step_blocks(steps, "reward", *carry), gamma
    )


def policy_gradient_loss(steps: DataFrame, gamma: float = 0.99) -> DataFrame:
    """Compute the policy loss (standardized returns, no baseline) and the critic loss for each finished episode."""
    returns = discounted_returns(steps, gamma, carry=["log_prob", "value"])
    return (
        returns.withColumn("_value_term", smooth_l1(expr("standardized - value")))
        .groupBy(*EPISODE_KEY)
        .agg(
            *aliased_columns(
                n_steps="count(*)",
                policy_loss="0 - sum(standardized * log_prob)",
                value_loss="avg(_value_term)",
                _finished="bool_or(done)",
            )
        )
        .where("_finished")
        .drop("_finished")
    )


def compute_td_residuals(
    steps: DataFrame, gamma: float, reward_divisor: float = 1.0, **extra_scans: Scan
) -> DataFrame:
    """Compute the one-step `td_target` and TD residual `delta` for the deduplicated steps of finished episodes."""
    numbered = with_episode_number(
        steps,
        _finished=EPISODE_FINISHED_SCAN,
        _next_value=scans.lead_double("value"),
        **extra_scans,
    )
    return (
        numbered.where("_finished")
        .selectExpr(
            "*",
            f"reward / {reward_divisor!r}D + if(done, 0, {gamma!r}D * _next_value) AS td_target",
        )
        .selectExpr("*", "td_target - value AS delta")
        .drop("_finished", "_next_value")
    )


def with_gae_advantages(
    steps: DataFrame, gamma: float = 0.95, lam: float = 0.95, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute TD residuals as in `compute_td_residuals` and add the GAE `advantage` (Schulman et al. 2016).

    Null residuals are treated as 0.
    """
    return discounting.compute_advantages(
        discounting.build_step_blocks(steps, "reward", "value", *carry), gamma, lam
    )


def compute_ppo_loss(
    steps: DataFrame, gamma: float = 0.95, lam: float = 0.95, clip: float = 0.1
) -> DataFrame:
    """Compute the clipped policy loss on GAE advantages, the value loss and their sum for each finished episode."""
    advantages = with_gae_advantages(
        steps, gamma, lam, carry=["log_prob", "new_log_prob"]
    )
    with_ratios = advantages.selectExpr("*", "exp(new_log_prob - log_prob) AS ratio")
    return _compute_clipped_losses(with_ratios, EPISODE_KEY, "advantage", clip)


def with_gaussian_ratios(steps: DataFrame) -> DataFrame:
    """Add the action's `log_density` under the policy (`mu`, `sigma`) and its probability `ratio` to the logged one."""
    return (
        steps.withColumns(
            {
                name: finite_or_null(name)
                for name in ("action", "mu", "sigma", "log_prob")
            }
        )
        .withColumn("log_density", normal_log_density("action", "mu", "sigma"))
        .selectExpr("*", "exp(log_density - log_prob) AS ratio")
    )


def compute_rollout_loss(
    steps: DataFrame,
    gamma: float = 0.98,
    reward_divisor: float = 1000.0,
    clip: float = 0.2,
) -> DataFrame:
    """Compute a Gaussian policy's clipped loss per rollout of each finished episode, with TD residuals as advantages."""
    with_ratios = with_gaussian_ratios(steps).select(
        *STEP_KEY, "done", "reward", "ratio", finite_or_null("value").alias("value")
    )
    residuals = compute_td_residuals(
        with_ratios.distinct(), gamma, reward_divisor, step=STEP_NUMBER_SCAN
    ).withColumn("rollout", rollout_number())
    losses = _compute_clipped_losses(
        residuals, [*EPISODE_KEY, "rollout"], "delta", clip
    )
    return losses.withColumn("n_steps", expr("int(n_steps)"))


def q_learning_loss(
    steps: DataFrame, gamma: float = 0.99, n_actions: int = 2
) -> DataFrame:
    """Compute each valid step's Q-learning `target` and `step_loss` (half squared error), and the mean `run_loss`."""
    is_valid_action = col("action").isin(*map(float, range(n_actions)))
    valid_steps = steps.where(
        is_valid_action
        & is_finite_vector("q", n_actions)
        & is_finite_vector("next_q", n_actions)
    )
    targets = valid_steps.selectExpr(
        *STEP_KEY,
        f"reward + if(done, 0, {gamma!r}D * double(array_max(next_q))) AS target",
        "double(q[int(action)]) AS q_taken",
    )
    losses = targets.distinct().selectExpr(
        "*", "(q_taken - target) * (q_taken - target) / 2 AS step_loss"
    )
    return with_group_stats(
        losses, ["run_id"], *aliased_columns(run_loss="avg(step_loss)")
    )


def _compute_clipped_losses(
    steps: DataFrame, group_cols: Sequence[str], advantage_col: str, clip: float
) -> DataFrame:
    step_losses = steps.withColumns(
        {
            "_policy": clipped_policy_loss("ratio", advantage_col, clip),
            "_value": smooth_l1("delta"),
        }
    )
    mean_losses = step_losses.groupBy(*group_cols).agg(
        *aliased_columns(
            n_steps="count(*)", policy_loss="avg(_policy)", value_loss="avg(_value)"
        )
    )
    return mean_losses.selectExpr("*", "policy_loss + value_loss AS loss")
