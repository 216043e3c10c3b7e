"""Tests for the physical plans and shuffle volumes that keep large jobs efficient."""

import re
from pathlib import Path
from zlib import crc32

import pytest

from rookwork.operators import telemetry
from rookwork.plans import chess, trajectories
from tests.support import get_final_plan, get_shuffle_metrics


@pytest.mark.parametrize(
    "job", [trajectories.discounted_returns, trajectories.gae_advantages]
)
def test_return_jobs_shuffle_steps_once_without_checkpointing(spark, small_dir, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    shuffles = get_shuffle_metrics(job(spark, small_dir))
    trajectories.ppo_clipped_loss(spark, small_dir)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    (step_bytes,) = (n_bytes for columns, _, n_bytes in shuffles if "buf" in columns)
    assert sum(n_bytes for *_, n_bytes in shuffles) < 1.1 * step_bytes
    assert max(n_rows for _, n_rows, _ in shuffles) < 1000


def test_epsilon_greedy_filters_runs_by_agent_before_shuffle(spark, small_dir):
    n_steps = (
        spark.read.parquet(f"{small_dir}/agent_steps.parquet")
        .where("agent IN ('dqn', 'c51')")
        .count()
    )
    assert (
        max(
            n_rows
            for _, n_rows, _ in get_shuffle_metrics(
                trajectories.epsilon_greedy(spark, small_dir)
            )
        )
        < 1.01 * n_steps
    )


def test_replay_buffer_shuffles_only_keys_of_old_steps(spark, tmp_path):
    steps_df = spark.range(200_000).selectExpr(
        "1L AS run_id", "id AS seq", "'dqn' AS agent", "array(1F) AS state"
    )
    steps_df.write.parquet(str(tmp_path / "agent_steps.parquet"))
    shuffles = get_shuffle_metrics(trajectories.replay_buffer(spark, str(tmp_path)))
    (large_shuffle_cols,) = (
        columns for columns, n_rows, _ in shuffles if n_rows > 20_000
    )
    assert {name for name in large_shuffle_cols if not name.startswith("_")} == {
        "run_id",
        "agent",
        "seq",
    } and len(large_shuffle_cols) == 4


def test_game_listing_joins_once_per_colour(spark, small_dir):
    listing_df = chess.tournament_game_listing(spark, small_dir)
    assert (
        len(
            re.findall(
                r"(BroadcastHash|SortMerge|ShuffledHash)Join",
                get_final_plan(listing_df),
            )
        )
        == 2
    )


def test_tag_normalisation_does_not_shuffle_movetext(spark, small_dir):
    ((*_, tag_bytes),) = get_shuffle_metrics(chess.normalize_games(spark, small_dir))
    ((*_, game_bytes),) = get_shuffle_metrics(chess.read_pgn_archives(spark, small_dir))
    assert tag_bytes < 0.6 * game_bytes


def test_large_room_roster_is_shuffled_once_per_task(spark):
    # The messages are synthetic.
    body_expr = """format_string('{"local":[{"n":%d}]}', id) AS body"""
    messages_df = spark.range(10_000, 15_000).selectExpr(
        "id AS seq", "1L AS room_id", "'é' || id AS connection", body_expr
    )
    snapshots_df = telemetry.build_peer_snapshots(
        messages_df.selectExpr("*", "'text' AS kind")
    )
    checksums_df = snapshots_df.selectExpr(
        "connection", "n_peers", "crc32(peers)", "crc32(payload)"
    )
    assert [
        n_rows
        for columns, n_rows, _ in get_shuffle_metrics(checksums_df)
        if "share" in columns
    ] == [4]

    names, states = (
        [template % n for n in range(10_000, 15_000)]
        for template in ("é%d".encode(), b'{"n":%d}')
    )
    for i, (connection, *values) in zip(
        range(5000), sorted(checksums_df.collect()), strict=True
    ):
        peers, local = (
            b",".join(members[:i] + members[i + 1 :]) for members in (names, states)
        )
        assert [connection.encode(), *values] == [
            names[i],
            4999,
            crc32(peers),
            crc32(b'{"local":[%s]}' % local),
        ]
