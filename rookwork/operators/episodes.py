"""Episodes, transitions and progress metrics derived from reinforcement-learning step logs.

Within a `run_id`, ordered by `seq`, each `done` step ends an episode. All order-dependent logic uses
`operators.scans`, so no run or episode has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from rookwork.functions.columns import finite_or_null, is_finite_vector, aliased_columns
from rookwork.functions.randomness import DEFAULT_SEED, uniform
from rookwork.functions.vectors import arg_max
from rookwork.operators import scans
from rookwork.operators.joins import semi_join
from rookwork.operators.scans import Scan
from rookwork.sources.storage import materialize

STEP_KEY = ("run_id", "seq")
EPISODE_KEY = ("run_id", "episode")

ROLLOUT_LENGTH = 10
TRAILING_EPISODES = 100
# Trailing mean reward at which the pole-balancing task is considered solved.
SOLVED_REWARD_THRESHOLD = 199.5

# A step's 1-based index within its run, its 1-based index within its episode, and whether that episode finished.
FRAME_NUMBER_SCAN = scans.total("1")
STEP_NUMBER_SCAN = scans.rows_since("done").before().then("{v} + 1")
EPISODE_FINISHED_SCAN = scans.highest("done").from_end()

_EPISODE_NUMBER_SCAN = scans.total("int(done)").before().then("{v} + 1")


def deduplicate_steps(steps: DataFrame, *metric_cols: str) -> DataFrame:
    """Return distinct steps with `done` and the given numeric columns, replacing non-finite values with null."""
    cleaned = steps.select(*STEP_KEY, "done", *metric_cols).withColumns(
        {name: finite_or_null(name) for name in metric_cols}
    )
    return cleaned.distinct()


def with_episode_number(steps: DataFrame, **extra_scans: Scan) -> DataFrame:
    """Add a 1-based `episode` number to deduplicated steps, computing any extra per-run scans in the same pass."""
    return scans.with_scans(
        steps, ["run_id"], "seq", episode=_EPISODE_NUMBER_SCAN, **extra_scans
    )


def rollout_number(rollout_length: int = ROLLOUT_LENGTH) -> Column:
    """Return the 1-based rollout number of `step`, splitting each episode into rollouts of `rollout_length` steps."""
    return expr(f"(step + {rollout_length - 1}) div {rollout_length}")


def transitions(steps: DataFrame) -> DataFrame:
    """Deduplicate steps and add `episode`, `step`, `rollout`, `next_state` and `continue_mask`."""
    step_scans = {
        "episode": _EPISODE_NUMBER_SCAN,
        "step": STEP_NUMBER_SCAN,
        "next_state": scans.lead("state"),
    }
    numbered = scans.with_scans_deduplicated(steps, ["run_id"], "seq", **step_scans)
    return numbered.withColumns(
        {
            "rollout": rollout_number(),
            "next_state": expr("if(done, NULL, next_state)"),
            "continue_mask": expr("int(NOT done)"),
        }
    )


def aggregate_episodes(steps: DataFrame, *mean_cols: str) -> DataFrame:
    """Aggregate steps to one row per episode with `finished`, step count, total and final reward, and `last_seq`.

    Each column in `mean_cols` adds `mean_<column>`, the mean of its finite values.
    """
    return (
        with_episode_number(deduplicate_steps(steps, "reward", *mean_cols))
        .groupBy(*EPISODE_KEY)
        .agg(
            *aliased_columns(
                finished="bool_or(done)",
                n_steps="count(*)",
                total_reward="sum(reward)",
                final_reward="max_by(reward, seq)",
                last_seq="max(seq)",
                **{f"mean_{name}": f"avg({name})" for name in mean_cols},
            )
        )
    )


def summarize_episodes(steps: DataFrame) -> DataFrame:
    """Return each episode's step count, total and final reward, and mean training loss."""
    return aggregate_episodes(steps, "loss").drop("last_seq")


def compute_episode_scores(steps: DataFrame) -> DataFrame:
    """Return finished episodes with their step count and `score` (total reward)."""
    return (
        aggregate_episodes(steps)
        .where("finished")
        .selectExpr(*EPISODE_KEY, "n_steps", "total_reward AS score")
    )


def metric_log(episodes: DataFrame) -> DataFrame:
    """Unpivot final reward and mean loss into (tag, step, value) rows.

    Only finished episodes with a training loss are included, and each run's first episode is skipped.
    """
    metrics = episodes.where(
        "finished AND episode > 1 AND mean_loss IS NOT NULL"
    ).selectExpr(
        "run_id",
        "episode - 1 AS step",
        "final_reward AS episode_reward",
        "mean_loss AS episode_loss",
    )
    return metrics.unpivot(["run_id", "step"], None, "tag", "value").select(
        "run_id", "tag", "step", "value"
    )


def compute_block_means(scores: DataFrame, block_size: int = 20) -> DataFrame:
    """Compute the mean score of each `block` of `block_size` consecutive episodes."""
    blocks = scores.selectExpr(
        "run_id", f"(episode + {block_size - 1}) div {block_size} AS block", "score"
    )
    return blocks.groupBy("run_id", "block").agg(
        *aliased_columns(n_episodes="int(count(*))", mean_score="avg(score)")
    )


def compute_reward_progress(
    scores: DataFrame, window_size: int = TRAILING_EPISODES
) -> DataFrame:
    """Compute each episode's `trailing_mean` score, its running maximum `best_mean`, and cumulative `frame` count."""
    averaged = scans.trailing_mean(
        scores, ["run_id"], "episode", "score", window_size, "trailing_mean"
    )
    cumulative_scans = {
        "frame": scans.total("n_steps"),
        "best_mean": scans.highest("trailing_mean"),
    }
    progress = scans.with_scans(
        materialize(averaged), ["run_id"], "episode", dense=True, **cumulative_scans
    )
    return progress.select(*EPISODE_KEY, "frame", "score", "trailing_mean", "best_mean")


def find_first_solved_episode(
    progress: DataFrame, threshold: float = SOLVED_REWARD_THRESHOLD
) -> DataFrame:
    """Return each run's best trailing mean and the first episode and frame where the mean reached `threshold`."""
    solved_filter = f"FILTER (WHERE trailing_mean >= {threshold!r}D)"
    return progress.groupBy("run_id").agg(
        *aliased_columns(
            n_episodes="count(*)",
            best_mean="max(trailing_mean)",
            solved_episode=f"min(episode) {solved_filter}",
            solved_frame=f"min(frame) {solved_filter}",
        )
    )


def choose_epsilon_greedy_actions(
    steps: DataFrame,
    schedules: Mapping[str, str],
    n_actions: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Choose an action for each step with a valid `q` vector: random with probability `epsilon`, otherwise greedy.

    `schedules` maps each agent to a SQL expression for epsilon over `episode` and `frame`. Other agents are excluded.
    """
    greedy_action = when(is_finite_vector("q", n_actions), arg_max("q")).alias(
        "greedy_action"
    )
    # Keep entire runs: in a multi-agent run, other agents' steps count towards the episode and frame numbers.
    run_ids = steps.where(col("agent").isin(*schedules)).select("run_id").distinct()
    run_steps = semi_join(
        steps.select(*STEP_KEY, "done", "agent", greedy_action), run_ids, ["run_id"]
    )
    numbered = with_episode_number(run_steps.distinct(), frame=FRAME_NUMBER_SCAN)
    epsilon_cases = " ".join(
        f"WHEN '{agent}' THEN double({schedule})"
        for agent, schedule in schedules.items()
    )
    return (
        numbered.selectExpr(
            *STEP_KEY, f"CASE agent {epsilon_cases} END AS epsilon", "greedy_action"
        )
        .dropna()
        .withColumns(
            {
                "_chance": uniform(STEP_KEY, seed, "explore"),
                "_pick": uniform(STEP_KEY, seed, "action"),
            }
        )
        .selectExpr("*", "_chance < epsilon AS explored")
        .selectExpr(
            "*",
            f"if(explored, int(_pick * {n_actions}), greedy_action) AS chosen_action",
        )
        .drop("_chance", "_pick")
    )
