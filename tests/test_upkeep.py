"""Tests that compaction and pruning keep reads cheap as writes accumulate. All players and games are synthetic."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rookwork.sources import datasets
from rookwork.sources.changes import ChangeLog
from rookwork.sources.datasets import KeyedTable
from rookwork.sources.storage import Folder
from rookwork.warehouse import loading
from rookwork.warehouse.schema import GAMES, PLAYERS
from rookwork.warehouse.store import Warehouse
from tests.chess_data import game
from tests.support import assert_same_rows, frame, count_scanned_rows

CHANGES_SCHEMA = "key int, value string"


def numbers(location):
    return KeyedTable(location, StructType.fromDDL("id bigint"), ["id"])


def buckets(paths):
    return {re.search(r"key_bucket=(\d+)", str(path))[1] for path in paths}


def test_file_count_stays_bounded_over_many_appends(spark, location):
    table, file_counts = numbers(location), []
    for i in range(100):
        table.append(spark.range(i, i + 1, numPartitions=1))
        file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) <= 16
    assert_same_rows(table.read(), zip(range(100)))


def test_compaction_is_skipped_when_files_reach_target_size(
    spark, location, monkeypatch
):
    monkeypatch.setattr(datasets, "_SPARE_APPENDS", 1)
    monkeypatch.setattr(datasets, "_FULL_FILE_BYTES", 100)
    for i in range(4):
        numbers(location).append(spark.range(i, i + 1))
    assert numbers(location).stamp() == "v00000001-4"


def test_interrupted_compaction_loses_no_data_and_retry_preserves_partitioning(
    spark, location, monkeypatch
):
    def insert_game(game_id):
        table.insert_if_absent(
            frame(
                spark,
                "games",
                [(game_id, "1", "2", datetime(2022, 1 + game_id % 2, 1))],
            )
        )

    def interrupt(*_):
        raise InterruptedError

    table = Warehouse(location).table(GAMES)
    monkeypatch.setattr(datasets, "_SPARE_APPENDS", 2)
    insert_game(1)
    insert_game(2)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "mark", interrupt)
        insert_game(3)
    assert table.read().count() == len(table.read().inputFiles()) == 3
    insert_game(3)
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read([202202]).select("game_id"), [(1,), (3,)])


def test_load_games_prunes_player_scan_and_leaves_no_staged_copy(
    spark, location, monkeypatch
):
    warehouse = Warehouse(location)
    original_resolve = loading.resolve_players
    player_dfs = []
    warehouse.adopt(
        PLAYERS,
        spark.range(600_000).selectExpr(
            "string(id) AS player_id", "'P' || id AS username"
        ),
    )
    monkeypatch.setattr(
        loading,
        "resolve_players",
        lambda *args: player_dfs.append(args[1]) or original_resolve(*args),
    )
    stages = loading.load_games(
        warehouse, frame(spark, "pgn_files", [(1, None, game("p7", "P599999"))])
    )
    assert_same_rows(
        loading.read_loaded_games(warehouse, stages).select("white_id", "black_id"),
        [("7", "599999")],
    )
    assert count_scanned_rows(player_dfs[0]) <= 80_000
    assert not list(Path(location.path, "staged_games").rglob("*.parquet"))


def test_untouched_buckets_are_neither_read_nor_rewritten(spark, location):
    log = ChangeLog(location, CHANGES_SCHEMA, ["key"], n_buckets=8, snapshot_every=2)
    log.upsert(frame(spark, CHANGES_SCHEMA, [(key, "old") for key in range(100)]), 0)
    for batch_id in range(1, 6):
        log.upsert(frame(spark, CHANGES_SCHEMA, [(7, str(batch_id))]), batch_id)

    reopened_log = ChangeLog(location, CHANGES_SCHEMA, ["key"], n_buckets=3)
    matched_df = reopened_log.read(of=frame(spark, "key bigint", [(7,), (7,)]))
    assert_same_rows(matched_df, [(7, "5")])
    assert (
        len(matched_df.inputFiles()) == 2 and len(buckets(matched_df.inputFiles())) == 1
    )
    assert buckets(Path(location.path).glob("batch-*[1-5]/**/*.parquet")) == buckets(
        matched_df.inputFiles()
    )
    assert_same_rows(
        reopened_log.read(), [(key, "5" if key == 7 else "old") for key in range(100)]
    )
    assert_same_rows(reopened_log.read(since=1), [(7, "5")])
