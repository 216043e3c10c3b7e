"""Tests for step-log jobs on edge cases: large seq gaps, duplicate rows, missing outputs and incomplete episodes."""

import math
import random

import numpy as np
import pytest

from rookwork.functions.losses import clipped_policy_loss, smooth_l1
from rookwork.operators import episodes, scans
from rookwork.plans import trajectories, trajectories_sql
from tests.support import assert_same_rows, frame, land, run_sql, get_shuffle_metrics


def make_edge_case_steps():
    rng, steps = random.Random(10), []

    def random_scalar():
        return rng.choice(
            [None, math.nan, math.inf, *(rng.uniform(-2, 2) for _ in range(12))]
        )

    def random_vector(length):
        valid = [rng.choice([0.0, 800.0, rng.uniform(-1, 1)]) for _ in range(length)]
        return rng.choice(
            [
                None,
                valid[1:],
                [None, *valid[1:]],
                [math.nan, *valid[1:]],
                valid,
                valid,
                valid,
            ]
        )

    for run_id, agent in enumerate(
        ["dqn", "c51", "pendulum", "mol_ac", "mol_ppo"] * 2, start=2**35
    ):
        seq = -(2**41)
        for _ in range(120):
            seq += rng.choice([1, 1, 1, 9000, 2**40])
            step = {
                "run_id": run_id,
                "seq": seq,
                "agent": agent,
                "done": rng.random() < 0.12,
            }
            step |= {
                "action": rng.choice([0.0, 1.0, 0.5]),
                "reward": rng.choice([0.0, 1.0, rng.uniform(-90, 90)]),
            }
            step |= {
                name: random_scalar()
                for name in ("loss", "value", "log_prob", "new_log_prob", "mu", "sigma")
            }
            step |= {
                "state": random_vector(4),
                "q": random_vector(2),
                "next_q": random_vector(2),
            }
            step |= (
                {"logits": random_vector(102), "next_logits": random_vector(102)}
                if agent == "c51"
                else {}
            )
            steps += [step] * rng.choice([1, 1, 1, 3])
    rng.shuffle(steps)
    return steps


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return land(tmp_path_factory.mktemp("steps"), agent_steps=make_edge_case_steps())


@pytest.mark.parametrize(
    "name",
    [
        "build_transitions",
        "trailing_mean_reward",
        "replay_buffer",
        "discounted_returns",
        "policy_gradient_loss",
        "ppo_clipped_loss",
        "actor_critic_rollout_loss",
        "q_learning_loss",
        "distribution_loss",
    ],
)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    expected = run_sql(getattr(trajectories_sql, name.upper()), odd_dir)
    assert len(expected)
    assert_same_rows(getattr(trajectories, name)(spark, odd_dir), expected)


def test_discounted_returns_for_single_step_and_constant_return_episodes(
    spark, tmp_path
):
    rewards = [
        (5.0, True),
        (0.0, False),
        (0.0, True),
        *[(1.0, False)] * 30,
        (100.0, True),
        (1.0, False),
        (1.0, False),
    ]
    steps = [(1, seq, "dqn", None, 0.0, *step) for seq, step in enumerate(rewards)]
    returns_df = trajectories.discounted_returns(
        spark, land(tmp_path, agent_steps=steps)
    ).drop("run_id", "seq")
    incomplete_episode = [(4, 1.99, math.sqrt(0.5)), (4, 1.0, -math.sqrt(0.5))]
    assert_same_rows(
        returns_df,
        [
            (1, 5.0, 5.0),
            *[(2, 0.0, None)] * 2,
            *[(3, 100.0, None)] * 31,
            *incomplete_episode,
        ],
    )


def test_piecewise_losses_around_their_thresholds(spark):
    inputs_df = frame(
        spark,
        "ratio double, advantage double",
        [(1.5, 1.0), (1.5, -1.0), (0.5, -0.5), (None, 3.0)],
    )
    losses_df = inputs_df.select(
        clipped_policy_loss("ratio", "advantage", clip=0.2), smooth_l1("advantage")
    )
    assert_same_rows(losses_df, [(-1.2, 0.5), (1.5, 0.5), (0.4, 0.125), (None, 2.5)])


def test_run_is_solved_at_exact_threshold_and_stays_solved(spark, tmp_path):
    scores = {1: [199.0, 200.0, 0.0], 2: [199.25]}
    steps = [
        (run, 10 * n, "c51", None, 0.0, score, True)
        for run in scores
        for n, score in enumerate(scores[run])
    ]
    solved = trajectories.solved_at(
        spark,
        land(tmp_path, agent_steps=[*steps, (3, 1, "dqn", None, 0.0, 500.0, False)]),
    )
    assert_same_rows(solved, [(1, 3, 199.5, 2, 2), (2, 1, 199.25, None, None)])


def test_metric_log_is_partitioned_by_tag_and_writes_are_idempotent(
    spark, odd_dir, location
):
    trajectories.write_metric_log(spark, odd_dir, location.path)
    metrics_df = trajectories.write_metric_log(spark, odd_dir, location.path)
    assert_same_rows(metrics_df, run_sql(trajectories_sql.WRITE_METRIC_LOG, odd_dir))
    assert all("/tag=episode_" in path for path in metrics_df.inputFiles())


def test_replay_batches_are_sampled_uniformly_from_warmed_up_buffers(spark, large_dir):
    buffers = run_sql(trajectories_sql.REPLAY_BUFFER, large_dir).to_pandas()
    samples = (
        trajectories.replay_sample(spark, large_dir)
        .toPandas()
        .merge(buffers.drop(columns="state"), how="left")
    )
    batches = dict(list(samples.groupby(["run_id", "agent"])))
    for (run_id, agent), size in buffers.groupby(["run_id", "agent"]).size().items():
        if size > 64 if agent == "dqn" else size >= 2000:
            batch = batches.pop((run_id, agent))
            assert sorted(batch.draw_no) == list(range(1, 65 if agent == "dqn" else 33))
            assert (
                batch.slot.notna().all()
                and batch.seq.is_unique
                and (batch.buffer_size == size).all()
            )
    assert not batches
    assert abs(
        ((samples.slot - 0.5) / samples.buffer_size).mean() - 0.5
    ) <= 1.5 / math.sqrt(len(samples))


def test_exploration_follows_per_agent_epsilon_schedule(spark, small_dir):
    steps = run_sql(
        "SELECT DISTINCT ON (run_id, seq) * FROM agent_steps ORDER BY run_id, seq",
        small_dir,
    ).to_pandas()
    episode = steps.groupby("run_id").done.cumsum() - steps.done + 1
    frame_no = steps.groupby("run_id").cumcount() + 1
    steps["epsilon"] = np.where(
        steps.agent == "dqn",
        1 / (0.1 * episode + 1),
        np.maximum(0.01, 0.75 - frame_no / 40000),
    )
    valid_steps = steps[
        steps.q.map(lambda q: q is not None and len(q) == 2 and np.isfinite(q).all())
    ]

    actions = trajectories.epsilon_greedy(spark, small_dir).toPandas()
    expected = [
        (step.run_id, step.seq, step.epsilon, int(step.q[1] > step.q[0]))
        for step in valid_steps.itertuples()
    ]
    assert_same_rows(actions.iloc[:, :4].itertuples(index=False), expected)
    explored = actions[actions.explored]
    greedy = actions[~actions.explored]
    assert (greedy.chosen_action == greedy.greedy_action).all()
    assert abs(len(explored) - actions.epsilon.sum()) <= 5 * math.sqrt(
        actions.epsilon.sum()
    )
    assert abs(explored.chosen_action.sum() - len(explored) / 2) <= 2.5 * math.sqrt(
        len(explored)
    )


def test_transitions_are_shuffled_once_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(scans, "_ROWS_PER_TASK", 500, raising=False)
    columns = (
        "id div 10 AS run_id",
        "id AS seq",
        "array(float(id)) AS state",
        "id % 4 = 0 AS done",
    )
    transitions_df = episodes.transitions(spark.range(20_000).selectExpr(*columns))
    partition_ids = transitions_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toArrow()["task"]
    assert len(partition_ids) == 20_000 and np.bincount(partition_ids).max() <= 1000
    assert [
        n_rows
        for columns, n_rows, _ in get_shuffle_metrics(transitions_df)
        if "state" in columns
    ] == [20_000]


def test_heavily_duplicated_step_does_not_skew_shuffle(spark, monkeypatch):
    monkeypatch.setattr(scans, "_ROWS_PER_TASK", 500, raising=False)
    steps = spark.range(0, 5000, 1, 4).selectExpr("1L AS run_id", "least(id, 2) AS seq")
    transitions_df = episodes.transitions(
        steps.selectExpr("*", "array(float(seq)) AS state", "seq = 1 AS done")
    )
    assert max(n_rows for _, n_rows, _ in get_shuffle_metrics(transitions_df)) <= 6
    expected = [(0, 1, 1, [1.0]), (1, 1, 2, None), (2, 2, 1, None)]
    assert_same_rows(
        transitions_df.select("seq", "episode", "step", "next_state"), expected
    )
