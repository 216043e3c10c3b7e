"""Tests for streaming jobs under restarts, replayed batches and late data. All posts and messages are synthetic."""

import json
from pathlib import Path

import pytest

from rookwork.plans import events, loads
from rookwork.sources.changes import ChangeLog
from rookwork.sources.datasets import read_quarantine
from rookwork.sources.tables import read_stream
from rookwork.streaming import chess, issues, rewards, telemetry
from rookwork.warehouse import leaderboards
from rookwork.warehouse.loading import read_loaded_games
from rookwork.warehouse.players import PlayersTable
from rookwork.warehouse.schema import PLAYERS
from rookwork.warehouse.store import Warehouse
from tests.chess_data import game, responses
from tests.support import assert_same_rows, file_lines, frame, land


@pytest.fixture
def deliver(spark, location, tmp_path):
    """Return a helper that appends rows and runs a job from its checkpoint; `replayed` runs the batch twice."""

    def run(job, table, rows, replayed=False):
        input_dir = str(tmp_path / "inbox")
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(input_dir)
        job(read_stream(spark, input_dir, table), location, True).awaitTermination()
        if replayed:
            # Delete the commit file to simulate a failure just before the batch was committed.
            commit_file = max(Path(location.path).glob("progress/*/commits/[0-9]*"))
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink()
            job(read_stream(spark, input_dir, table), location, True).awaitTermination()

    return run


def read_quarantined_rows(location, name):
    return read_quarantine(location, name).select("seq", "reason")


def test_change_log_reads_from_latest_snapshot_and_skips_incomplete_batches(
    spark, location
):
    log = ChangeLog(location, "key int, value string", ["key"], snapshot_every=2)
    for batch_id, changes in enumerate(
        [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d")], [(1, "e")]]
    ):
        log.upsert(frame(spark, "key int, value string", changes).coalesce(1), batch_id)
    next(Path(location.path).glob("batch-*4/*/_COMPLETE")).unlink()

    assert_same_rows(log.read(), [(1, "d"), (2, "b"), (3, "c")])
    assert {Path(path).parts[-5] for path in log.read().inputFiles()} == {
        "batch-0000000002",
        "batch-0000000003",
    }
    assert_same_rows(log.read(before=2), [(1, "a"), (2, "b")])
    assert_same_rows(log.read(before=0), [])


def test_posts_are_applied_at_most_once(deliver, location):
    def make_post(seq):
        return (seq, 1, f"metadata=new&issue={seq}")

    deliver(
        issues.keep_issues,
        "form_posts",
        [(30, 1, "metadata=existing&key=10&issue=jump"), make_post(20), make_post(20)],
    )
    deliver(
        issues.keep_issues,
        "form_posts",
        [make_post(20), make_post(25), make_post(40), (5, 2, "key=x")],
        replayed=True,
    )

    initial_issues = [(tracker_id, key, "") for tracker_id in (1, 2) for key in (1, 2)]
    issues_df = (
        issues.get_issue_table(location)
        .read()
        .select("tracker_id", "issue_key", "issue")
    )
    assert_same_rows(
        issues_df, [*initial_issues, (1, 3, "20"), (1, 10, "jump"), (1, 11, "40")]
    )
    assert_same_rows(
        read_quarantined_rows(location, "form_posts"),
        [(5, "key"), (20, "late"), (25, "late")],
    )


def test_rerun_ingests_only_new_posts(spark, location, tmp_path):
    def backfill(n_posts):
        posts = [(seq, 1, f"metadata=new&issue={seq}") for seq in range(n_posts)]
        issues_df = events.issue_state_stream(
            spark, land(tmp_path / "landed", form_posts=posts), location.path
        )
        inbox_df = spark.read.parquet(
            f"{location.path}/inbox/form_posts", recursiveFileLookup=True
        )
        return (
            issues_df.where("issue != ''").count(),
            inbox_df.count(),
            read_quarantined_rows(location, "form_posts").count(),
        )

    assert [backfill(n_posts) for n_posts in (0, 2, 2, 3)] == [
        (0, 0, 0),
        (2, 2, 0),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_episodes_and_trailing_means_span_batches(deliver, location):
    def step(run_id, seq, reward, done):
        return (run_id, seq, "dqn", None, 0.0, float(reward), done)

    first_batch = [step(1, seq, seq, True) for seq in range(1, 121)] + [
        step(1, 121, 7, False),
        step(2, 1, 199.5, True),
    ]
    deliver(
        rewards.monitor_rewards,
        "agent_steps",
        first_batch + first_batch[:3] + [step(3, 1, 1, False)],
    )
    deliver(
        rewards.monitor_rewards,
        "agent_steps",
        [step(1, 122, 8, False), step(1, 50, 999, True)],
        replayed=True,
    )
    deliver(
        rewards.monitor_rewards,
        "agent_steps",
        [step(1, 2**40, -1015, True), step(2, 2, 0.5, True)],
    )

    last_mean = (sum(range(22, 121)) - 1000) / 100
    assert_same_rows(
        rewards.read_run_metrics(location),
        [(1, 121, last_mean, 70.5, False), (2, 2, 100.0, 199.5, True)],
    )
    assert_same_rows(read_quarantined_rows(location, "agent_steps"), [(50, "late")])


def text(seq, connection, target=None):
    return (
        seq,
        1,
        "race",
        connection,
        "text",
        json.dumps({"local": [{"r": [seq, 0]}], "global": target}),
    )


def test_stale_message_does_not_overwrite_state_or_reopen_connection(deliver, location):
    close_messages = [
        (9, 1, "race", "gone", "close", None),
        (3, 1, "race", "back", "close", None),
    ]
    deliver(
        telemetry.keep_client_states,
        "relay_messages",
        [text(5, "stays"), *close_messages],
    )
    late_messages = [text(1, "stays"), text(8, "gone"), text(4, "back")]
    deliver(
        telemetry.keep_client_states, "relay_messages", late_messages, replayed=True
    )
    clients_df = (
        telemetry.get_client_table(location).read().select("connection", "x", "open")
    )
    assert_same_rows(
        clients_df, [("stays", 5.0, True), ("gone", None, False), ("back", 4.0, True)]
    )


def test_room_target_is_fully_replaced_by_highest_seq(deliver, location):
    deliver(telemetry.keep_shared_states, "relay_messages", [text(5, "a", {"id": 2})])
    deliver(
        telemetry.keep_shared_states,
        "relay_messages",
        [text(1, "b", {"id": 1, "r": 9}), text(7, "b")],
    )
    assert_same_rows(
        telemetry.get_room_table(location).read(), [(1, 5, "a", 2, None, None, None)]
    )


def test_rating_drop_promotes_next_player_to_leaderboard(spark, deliver, location):
    players = frame(
        spark,
        "players",
        [{"username": f"P{n}", "blitz_rating": n} for n in range(1, 12)],
    )

    def job(lines, *args):
        return chess.keep_leaderboards(players, lines, *args)

    deliver(
        job,
        "file_lines",
        file_lines(
            "ratings", ["p11,blitz,5000", "p11,BLITZ,0", "nobody,blitz,99"], first_id=2
        ),
    )
    deliver(
        job,
        "file_lines",
        file_lines("ratings", ["p11,blitz,3000", "p3,daily,7"], first_id=1),
    )
    expected_blitz = [("blitz", 11 - n, f"P{n}", n) for n in range(1, 11)]
    assert_same_rows(
        chess.read_published_leaderboards(location),
        [*expected_blitz, ("daily", 1, "P3", 7)],
    )
    reranked_df = spark.read.parquet(f"{location.path}/leaders/batch-0000000001/*")
    assert reranked_df.count() == 2


def test_game_ingestion_is_idempotent(spark, deliver, location):
    warehouse = Warehouse(location)
    warehouse.adopt(PLAYERS, frame(spark, "players", [("1", "ann"), ("2", "bob")]))
    deliver(chess.ingest_games, "pgn_files", [(1, "open", game())], replayed=True)
    deliver(
        chess.ingest_games,
        "pgn_files",
        [(2, None, game() + game(Date="1999.01.01", moves="1. d4 *"))],
    )
    loaded_df = read_loaded_games(warehouse).select(
        "game_id", "file_id", "game_no", "url_id", "n_turns"
    )
    assert_same_rows(loaded_df, [(1, 1, 1, "open", 2), (2, 2, 2, None, 1)])


@pytest.mark.parametrize(
    ("apply", "table", "row"),
    [
        (
            rewards.apply_steps,
            "agent_steps",
            lambda key, seq: (key, seq, "dqn", None, 0.0, 1.0, True),
        ),
        (
            issues.apply_posts,
            "form_posts",
            lambda key, seq: (100 * seq + key, key, "metadata=new"),
        ),
    ],
)
def test_single_key_batch_reads_one_state_bucket(
    spark, location, monkeypatch, apply, table, row
):
    def spy_read(*args, original_read=ChangeLog.read, **kwargs):
        states.append(original_read(*args, **kwargs))
        return states[-1]

    states = []
    apply(location, frame(spark, table, [row(key, 1) for key in range(50)]), 0)
    monkeypatch.setattr(ChangeLog, "read", spy_read)
    apply(location, frame(spark, table, [row(7, 2)]), 1)
    assert [(state.count(), len(state.inputFiles())) for state in states] == [(1, 1)]


def read_blitz_leaderboard(location):
    leaderboard_df = (
        chess.read_published_leaderboards(location)
        .where("time_class = 'blitz'")
        .orderBy("rank")
    )
    return [(row.username, row.rating) for row in leaderboard_df.collect()]


def test_loaded_players_appear_immediately_and_get_only_later_updates(
    spark, deliver, location, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    warehouse = Warehouse(location)
    warehouse.adopt(PLAYERS, frame(spark, "players", [("1", "Ann"), ("2", "bob")]))
    deliver(
        chess.keep_ratings,
        "file_lines",
        file_lines("ratings", ["bob,blitz,1", "bob,blitz,100", "bob,chess,1"]),
    )
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patched.setattr(leaderboards, "publish", interrupt)
        deliver(
            chess.keep_ratings,
            "file_lines",
            file_lines("ratings", ["ann,blitz,900"], first_id=2),
        )
    assert read_blitz_leaderboard(location) == [("bob", 100)]

    api_responses = responses(
        ("tournament/open", {"players": [{"username": "ann"}]}),
        ("player/ann", {"player_id": 3, "username": "ANN"}),
        ("player/ann/stats", {"chess_blitz": {"last": {"rating": 500}}}),
    )
    loads.load_players(
        spark,
        land(tmp_path / "landed", api_responses=api_responses, players=[]),
        location.path,
    )
    assert read_blitz_leaderboard(location) == [
        ("Ann", 900),
        ("ANN", 500),
        ("bob", 100),
    ]
    warehouse.players().compact()
    deliver(
        chess.keep_ratings,
        "file_lines",
        file_lines("ratings", ["bob,blitz,0"], first_id=3),
    )
    assert read_blitz_leaderboard(location) == [("Ann", 900), ("ANN", 500)]
    deliver(
        chess.keep_ratings,
        "file_lines",
        file_lines("ratings", ["ann,blitz,7"], first_id=4),
        replayed=True,
    )
    assert read_blitz_leaderboard(location) == [("ANN", 7), ("Ann", 7)]
    assert_same_rows(
        read_quarantine(location, "ratings").select("line", "reason"),
        [("bob,chess,1", "class")],
    )


def test_streamed_ratings_prune_buckets_and_are_visible_to_all_readers(
    spark, location, tmp_path, monkeypatch
):
    def apply_rating(batch_id, line):
        chess.apply_rating_lines(
            warehouse,
            frame(spark, "file_lines", file_lines("ratings", [line])),
            batch_id,
        )

    warehouse = Warehouse(location)
    original_read = PlayersTable.read
    read_calls = []
    players = [
        {"player_id": str(n), "username": f"P{n}", "blitz_rating": n}
        for n in range(1, 12)
    ]
    warehouse.adopt(PLAYERS, frame(spark, "players", players))
    apply_rating(0, "p5,blitz,50")
    monkeypatch.setattr(
        PlayersTable,
        "read",
        lambda table, buckets=None: read_calls.append(buckets)
        or original_read(table, buckets),
    )
    apply_rating(1, "p11,blitz,0")
    assert (
        list(map(len, read_calls)) == [1, 1]
        and warehouse.players().stamp() == "v00000001-1"
    )
    assert read_blitz_leaderboard(location) == [
        ("P5", 50),
        *((f"P{n}", n) for n in range(10, 0, -1) if n != 5),
    ]

    data_dir = land(
        tmp_path / "landed", file_lines=file_lines("ratings", ["p11,blitz,60"])
    )
    loads.update_ratings(spark, data_dir, location.path)
    assert read_blitz_leaderboard(location)[:2] == [("P11", 60), ("P5", 50)]
    apply_rating(2, "p1,blitz,70")
    warehouse.register_database("live")
    assert [
        row.rating for row in spark.table("live.players_blitz_leaderboard").take(3)
    ] == [70, 60, 50]
