"""Streaming job that tracks each run's trailing mean reward, best mean and solved flag.

A grouped state function would send all steps of a high-volume run to one task. To avoid that skew, each
micro-batch is aggregated into episodes with the batch operators and joined to a small state row per run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookwork.functions.columns import aliased_columns
from rookwork.operators import scans
from rookwork.operators.episodes import (
    SOLVED_REWARD_THRESHOLD,
    STEP_KEY,
    TRAILING_EPISODES,
    aggregate_episodes,
)
from rookwork.operators.joins import lookup_join
from rookwork.session import run_concurrently
from rookwork.sources.changes import STATE_BUCKETS, ChangeLog
from rookwork.sources.datasets import quarantine
from rookwork.sources.storage import Folder, ScratchDir
from rookwork.streaming.sinks import start

# `open_reward` is the unfinished episode's cumulative reward; `recent` holds the latest episode scores, oldest first.
_RUNS_SCHEMA = """run_id bigint, applied_seq bigint, open_reward double, n_episodes bigint, recent array<double>,
    trailing_mean double, best_mean double"""


def monitor_rewards(
    steps: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Publish run metrics after each batch. Each run's steps must arrive in `seq` order across batches."""
    step_rewards = steps.select(*STEP_KEY, "reward", "done")
    return start(
        step_rewards, location, "rewards", partial(apply_steps, location), available_now
    )


def read_run_metrics(location: Folder) -> DataFrame:
    """Read the published metrics for runs with at least one finished episode."""
    runs = _get_run_table(location).read().where("n_episodes > 0")
    solved_expr = f"best_mean >= {SOLVED_REWARD_THRESHOLD!r}D AS solved"
    return runs.selectExpr(
        "run_id", "n_episodes", "trailing_mean", "best_mean", solved_expr
    )


def apply_steps(location: Folder, steps: DataFrame, batch_id: int) -> None:
    """Update the state of the runs in one batch, quarantining late steps (`seq` at or below `applied_seq`)."""
    run_table = _get_run_table(location)
    with ScratchDir(location.spark) as scratch:
        previous_state = scratch.keep(run_table.read(before=batch_id, of=steps))
        steps_with_state = lookup_join(
            steps, previous_state.select("run_id", "applied_seq"), ["run_id"]
        )
        new_steps = steps_with_state.where("(seq <= applied_seq) IS NOT TRUE")
        late_steps = steps_with_state.where("seq <= applied_seq").selectExpr(
            *STEP_KEY, "reward", "done", "'late' AS reason"
        )
        run_concurrently(
            location.spark,
            lambda: run_table.upsert(
                _update_run_state(
                    previous_state, scratch.keep(aggregate_episodes(new_steps))
                ),
                batch_id,
            ),
            lambda: quarantine(late_steps, location, "agent_steps", STEP_KEY),
        )


def _get_run_table(location: Folder) -> ChangeLog:
    return ChangeLog(location / "runs", _RUNS_SCHEMA, ["run_id"], STATE_BUCKETS)


def _update_run_state(previous_state: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute the new state of each run in `episodes`. A run's first episode in the batch continues its open one."""
    batch_stats = episodes.groupBy("run_id").agg(
        *aliased_columns(
            last_seq="max(last_seq)",
            n_new="count_if(finished)",
            left_open="sum(if(finished, 0, total_reward))",
        )
    )
    runs = batch_stats.join(previous_state, "run_id", "left").fillna(
        {"n_episodes": 0, "open_reward": 0.0}
    )
    run_cols = ("run_id", "n_episodes", "n_new")
    previous_scores = runs.selectExpr(
        "*", "posexplode(recent) AS (place, score)"
    ).selectExpr(*run_cols, "n_episodes - size(recent) + place + 1 AS episode", "score")
    new_scores = lookup_join(
        episodes.where("finished"), runs.select(*run_cols, "open_reward"), ["run_id"]
    ).selectExpr(
        *run_cols,
        "n_episodes + episode AS episode",
        "total_reward + if(episode = 1, open_reward, 0) AS score",
    )
    scores = previous_scores.unionByName(new_scores)
    recent_scores_expr = f"collect_list(struct(episode, score)) FILTER (WHERE episode > n_episodes + n_new - {TRAILING_EPISODES})"
    metrics = (
        scans.trailing_mean(
            scores, ["run_id"], "episode", "score", TRAILING_EPISODES, "mean"
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                scores=f"sort_array({recent_scores_expr}).score",
                last_mean="max_by(mean, episode)",
                top_mean="max(mean) FILTER (WHERE episode > n_episodes)",
            )
        )
    )
    return runs.join(metrics, "run_id", "left").select(
        "run_id",
        *aliased_columns(
            applied_seq="last_seq",
            open_reward="left_open + if(n_new = 0, open_reward, 0)",
            n_episodes="n_episodes + n_new",
            recent="scores",
            trailing_mean="last_mean",
            best_mean="greatest(best_mean, top_mean)",
        ),
    )
