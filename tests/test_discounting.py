"""Test discounted returns and advantages against Python reference loops, using episodes that span many blocks."""

import random
from itertools import groupby
from statistics import fmean, stdev

import pytest

from rookwork.operators import features, returns, scans
from tests.support import assert_same_rows, frame, get_shuffle_metrics

BLOCK_SIZE = 2**scans.BLOCK_BITS
STEPS_SCHEMA = "run_id bigint, seq bigint, done boolean, reward double, value double"


def make_logged_steps():
    """Generate long episodes, episodes ending on either side of a block boundary, and runs with large `seq` gaps."""
    rng, rows = random.Random(31), []

    def add_step(run_id, seq, done):
        value = rng.uniform(-3, 3) if rng.random() < 0.8 else None
        rows.append((run_id, seq, done, rng.uniform(-5, 9), value))

    for seq in [
        *range(-BLOCK_SIZE, 0, 64),
        *range(BLOCK_SIZE + 2),
        *range(2 * BLOCK_SIZE, 6 * BLOCK_SIZE, 128),
    ]:
        add_step(1, seq, seq in (-BLOCK_SIZE, 4 * BLOCK_SIZE - 128, 5 * BLOCK_SIZE))
    for run_id in (2, 3):
        seq = -(2**62)
        for _ in range(200):
            seq += rng.choice([1, 1, 3, BLOCK_SIZE, 2**39, 2**50])
            add_step(run_id, seq, rng.random() < 0.1)
    return rows


def split_episodes(rows):
    """Yield (episode number, steps) for each episode, numbering from 1 within each run."""
    for _, run in groupby(rows, lambda row: row[0]):
        episodes = [[]]
        for row in run:
            episodes[-1].append(row)
            episodes += [[]] if row[2] else []
        yield from enumerate(filter(None, episodes), start=1)


@pytest.mark.parametrize("gamma", [0, 0.9, 0.9999, 1])
def test_discounted_returns_match_reference_loop(spark, gamma):
    rows, expected = make_logged_steps(), []
    for episode_no, episode in split_episodes(rows):
        returns_to_go = [0.0]
        for row in reversed(episode):
            returns_to_go.append(row[3] + gamma * returns_to_go[-1])
        mean, stddev = (
            (fmean(returns_to_go[1:]), stdev(returns_to_go[1:]))
            if len(episode) > 1
            else (0, 1)
        )
        expected += [
            (*row[:2], episode_no, ret, (ret - mean) / stddev)
            for row, ret in zip(episode, reversed(returns_to_go))
        ]
    actual = returns.discounted_returns(
        frame(spark, STEPS_SCHEMA, rows + rows[::7]).repartition(3), gamma
    )
    assert_same_rows(actual.drop("done", "reward"), expected)


@pytest.mark.parametrize(("gamma", "lam"), [(0.95, 0.95), (1, 0.9999)])
def test_gae_advantages_match_reference_loop_for_completed_episodes(spark, gamma, lam):
    rows, expected = make_logged_steps(), []
    for episode_no, episode in split_episodes(rows):
        advantage, next_value = 0.0, 0.0
        for run_id, seq, _, reward, value in (
            reversed(episode) if episode[-1][2] else ()
        ):
            target = None if next_value is None else reward + gamma * next_value
            delta = None if None in (target, value) else target - value
            advantage = (delta or 0) + gamma * lam * advantage
            next_value = value
            expected.append((run_id, seq, episode_no, target, delta, advantage))
    actual = returns.with_gae_advantages(
        frame(spark, STEPS_SCHEMA, rows + rows[::7]).repartition(3), gamma, lam
    )
    assert_same_rows(actual.drop("done", "reward", "value"), expected)


def test_constant_returns_standardize_to_null_across_blocks(spark):
    rows = [
        (1, 100 * n, n == 999, 100.0 if n == 999 else 1.0, None) for n in range(1000)
    ]
    rows += [(2, 100 * n, False, 0.0, None) for n in range(1000)]
    actual = returns.discounted_returns(frame(spark, STEPS_SCHEMA, rows)).select(
        "discounted_return", "standardized"
    )
    assert_same_rows(actual, [(100.0, None), (0.0, None)] * 1000)


def test_steps_are_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "1L AS run_id", "id % 2 AS seq", "false AS done", "1D AS reward"
    )
    assert (
        max(
            n_bytes
            for *_, n_bytes in get_shuffle_metrics(
                returns.discounted_returns(duplicates_df)
            )
        )
        < 2000
    )


def test_steps_with_null_run_id_or_seq_are_dropped(spark):
    null_keys_df = frame(
        spark, STEPS_SCHEMA, [(None, 1, True, 1.0, 1.0), (1, None, True, 1.0, 1.0)]
    )
    assert (
        returns.discounted_returns(null_keys_df).collect()
        == returns.with_gae_advantages(null_keys_df).collect()
        == []
    )


def test_standardize_in_group_handles_groups_spanning_blocks(spark):
    values = [float(n * n % 11) for n in range(40)]
    rows = [(1, n * BLOCK_SIZE // 3, value) for n, value in enumerate(values)] + [
        (2, 0, 7.0),
        (3, 0, 0.1),
        (3, BLOCK_SIZE, 0.1),
    ]
    z_scores = [(value - fmean(values)) / stdev(values) for value in values] + [
        7.0,
        None,
        None,
    ]
    actual = features.standardize_in_group(
        frame(spark, "key int, id bigint, x double", rows), ["key"], "x", "z", "id"
    )
    assert_same_rows(actual, [(*row, z_score) for row, z_score in zip(rows, z_scores)])
