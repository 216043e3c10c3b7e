"""Batch and streaming jobs over the step logs of reinforcement-learning runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rookwork.functions.columns import aliased_columns
from rookwork.functions.vectors import arg_max
from rookwork.models import distributions
from rookwork.operators import episodes, returns, sampling
from rookwork.operators.episodes import STEP_KEY
from rookwork.sources.datasets import KeyedTable
from rookwork.sources.storage import resolve_output_folder
from rookwork.sources.tables import read_steps
from rookwork.streaming import rewards
from rookwork.streaming.backfill import backfill

# Hyperparameters for the two pole-balancing agents: replay buffer capacity, minimum buffer size before
# sampling starts, batch size, and exploration rate (the probability of a random action).
_BUFFER_CAPACITY = {"dqn": 2000, "c51": 10_000}
_WARMED_UP = {"dqn": 65, "c51": 2000}
_BATCH_SIZE = {"dqn": 64, "c51": 32}
_EPSILON = {
    "dqn": "1 / (0.1D * episode + 1)",
    "c51": "greatest(0.01D, 0.75D - frame / 40000)",
}

_BUFFER_KEY = ("run_id", "agent")


def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transition per step, with its episode, step and rollout numbers and the next state."""
    steps = read_steps(spark, data_dir).select(
        *STEP_KEY, "state", "action", "reward", "done"
    )
    columns = [
        "episode",
        "step",
        "rollout",
        "state",
        "action",
        "reward",
        "next_state",
        "continue_mask",
    ]
    return episodes.transitions(steps).select(*STEP_KEY, *columns)


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, total reward, final reward and mean loss of each episode."""
    return episodes.summarize_episodes(read_steps(spark, data_dir))


def write_metric_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the molecule agents' per-episode reward and loss into `metrics`, partitioned by tag; return the table."""
    metrics_df = episodes.metric_log(
        episodes.summarize_episodes(read_steps(spark, data_dir, "mol_ac", "mol_ppo"))
    )
    folder = resolve_output_folder(spark, output, "metric-log") / "metrics"
    table = KeyedTable(
        folder, metrics_df.schema, key=["run_id", "tag", "step"], partition_by=["tag"]
    )
    table.insert_if_absent(metrics_df)
    return table.read()


def block_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score of each block of 20 consecutive episodes in a run."""
    return episodes.compute_block_means(
        episodes.compute_episode_scores(read_steps(spark, data_dir))
    )


def trailing_mean_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per episode, the mean score over the last 100 episodes and the running maximum of that mean."""
    return episodes.compute_reward_progress(
        episodes.compute_episode_scores(read_steps(spark, data_dir))
    )


def solved_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episode in which each pole-balancing run first reached a trailing mean reward of 199.5."""
    scores = episodes.compute_episode_scores(read_steps(spark, data_dir, "dqn", "c51"))
    return episodes.find_first_solved_episode(episodes.compute_reward_progress(scores))


def reward_monitor_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the steps in order and return each run's latest published trailing mean, best mean and solved flag."""
    location = resolve_output_folder(spark, output, "reward-monitor")
    steps = read_steps(spark, data_dir).select(*STEP_KEY, "reward", "done")
    backfill(rewards.monitor_rewards, steps, "agent_steps", "seq", location)
    return rewards.read_run_metrics(location)


def replay_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest steps of each pole-balancing run, up to its replay buffer capacity."""
    value_columns = ("state", "action", "reward", "done")
    return _build_replay_buffers(spark, data_dir, *value_columns).select(
        *_BUFFER_KEY, "seq", "slot", *value_columns
    )


def replay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one training batch, without replacement, from each replay buffer that has reached its warm-up size."""
    value_columns = ("action", "reward", "done")
    ready_df = _build_replay_buffers(spark, data_dir, *value_columns).where(
        col("buffer_size") >= _value_by_agent(_WARMED_UP)
    )
    sampled_df = sampling.sample_buffers(
        ready_df, _BUFFER_KEY, _value_by_agent(_BATCH_SIZE)
    )
    return sampled_df.select(
        *_BUFFER_KEY, "draw_no", "buffer_size", "seq", *value_columns
    )


def epsilon_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose an epsilon-greedy action for each logged pole-balancing state, using a decaying epsilon."""
    return episodes.choose_epsilon_greedy_actions(read_steps(spark, data_dir), _EPSILON)


def discounted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discounted return of each step, both raw and standardised within its episode."""
    returns_df = returns.discounted_returns(read_steps(spark, data_dir))
    return returns_df.select(*STEP_KEY, "episode", "discounted_return", "standardized")


def policy_gradient_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-episode policy and value losses of the molecule actor-critic agent."""
    return returns.policy_gradient_loss(read_steps(spark, data_dir, "mol_ac"))


def gae_advantages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-step TD residual and generalised advantage estimate (GAE) of the molecule PPO agent."""
    advantages = returns.with_gae_advantages(read_steps(spark, data_dir, "mol_ppo"))
    return advantages.select(*STEP_KEY, "episode", "td_target", "delta", "advantage")


def ppo_clipped_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-episode clipped policy loss plus value loss of the molecule PPO agent."""
    return returns.compute_ppo_loss(read_steps(spark, data_dir, "mol_ppo"))


def gaussian_log_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pendulum action's log density under the updated policy, and the new-to-old probability ratio."""
    ratios_df = returns.with_gaussian_ratios(read_steps(spark, data_dir, "pendulum"))
    return ratios_df.select(*STEP_KEY, "log_density", "ratio").distinct()


def actor_critic_rollout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clipped actor-critic loss for each ten-step rollout of the pendulum agent."""
    return returns.compute_rollout_loss(read_steps(spark, data_dir, "pendulum"))


def q_learning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Q-learning target and squared error of each 'dqn' transition, and the mean loss per run."""
    return returns.q_learning_loss(read_steps(spark, data_dir, "dqn"))


def expected_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected Q-values and the greedy action from each logged value distribution."""
    q_values_df = distributions.expected_q(read_steps(spark, data_dir, "c51"))
    return q_values_df.select(
        *STEP_KEY,
        *aliased_columns(q_0="q[0]", q_1="q[1]"),
        arg_max("q").alias("best_action"),
    )


def project_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each transition's shifted and discounted value distribution back onto the 51-atom support."""
    return distributions.project_distribution(read_steps(spark, data_dir, "c51"))


def distribution_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy between the projected targets and the predicted value distributions."""
    return distributions.distribution_loss(read_steps(spark, data_dir, "c51"))


def _build_replay_buffers(spark: SparkSession, data_dir: str, *held: str) -> DataFrame:
    steps = read_steps(spark, data_dir, *_BUFFER_CAPACITY).select(
        *STEP_KEY, "agent", *held
    )
    return sampling.retain_latest(
        steps, _BUFFER_KEY, "seq", _value_by_agent(_BUFFER_CAPACITY)
    )


def _value_by_agent(values: dict[str, int]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{agent}' THEN {value}" for agent, value in values.items()
    )
    return expr(f"CASE agent {when_clauses} END")
