"""Test incremental landing and loading of new, appended and modified raw files. All games and lines are synthetic."""

import json
import os
from pathlib import Path

import pytest

from rookwork import cli
from rookwork.plans import loads
from rookwork.sources import files
from rookwork.sources.datasets import KeyedTable, read_quarantine
from rookwork.sources.landing import ChangedFilesError, LandingZone, land
from rookwork.sources.lines import read_folder
from rookwork.sources.storage import Folder
from rookwork.sources.tables import read_table
from rookwork.warehouse.deliveries import get_landing_zone, load_folder
from rookwork.warehouse.schema import PLAYERS, TOURNAMENT_GAMES
from rookwork.warehouse.store import Warehouse
from tests import support
from tests.chess_data import API_BASE_URL, game
from tests.support import assert_same_rows, frame, read_landed_rows, write


def games(*end_seconds, **kwargs):
    return "".join(
        game(EndTime=f"9:00:{second:02}", **kwargs) for second in end_seconds
    )


@pytest.fixture
def warehouse(spark, location):
    Warehouse(location).adopt(
        PLAYERS, frame(spark, "players", [("1", "ann"), ("2", "bob")])
    )
    return Warehouse(location)


def load(warehouse, source_dir, **options):
    outcomes_df = load_folder(
        warehouse.spark, str(source_dir), warehouse.location.path, **options
    )
    return outcomes_df.selectExpr("split_part(path, '/', -1)", "* EXCEPT (path)")


def test_reads_only_new_and_appended_files_and_continues_line_numbers(
    spark, tmp_path, monkeypatch
):
    def spy_numbered_records(*args, original=files.numbered_records):
        records = original(*args)
        files_read.append({Path(row.path).name for row in records.collect()})
        return records

    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "tables")
    files_read = []
    monkeypatch.setattr(files, "numbered_records", spy_numbered_records)
    for batch in [
        {"b.txt": "1\n2", "c d.txt": "x\n", "e.txt": ""},
        {"b.txt": "1\n2\n3\n", "a.txt": "y"},
        {},
    ]:
        for name, text in batch.items():
            os.utime(write(raw_dir / "ratings" / name, text), (1e9, 1e9))
        land(spark, str(raw_dir), data_dir)
    assert files_read == [{"b.txt", "c%20d.txt"}, {"a.txt", "b.txt"}]
    expected_lines = [(1, 1, "1"), (1, 2, "2"), (1, 3, "3"), (2, 1, "x"), (3, 1, "y")]
    assert_same_rows(read_folder(spark, data_dir, "ratings"), expected_lines)
    ledger_df = (
        LandingZone(Folder(spark, data_dir))
        .ledger("file_lines")
        .select("file_no", "size", "n_records")
    )
    assert_same_rows(ledger_df, [(1, 6, 3), (2, 2, 1), (3, 1, 1)])


def test_modified_lines_raise_and_truncated_response_lands_when_complete(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "tables")
    base_response = {"url": API_BASE_URL, "fetched_at": "2022-01-02T03:04:05"}
    responses = "\n".join(
        json.dumps(base_response | {"response_id": response_id})
        for response_id in (1, 2)
    )
    before = {
        "api/a": responses[:-9],
        "sine/cut": "0.5,0.",
        "sine/swapped": "1\n2\n3",
        "sine/touched": "7",
    }
    after = {
        "api/a": responses,
        "sine/cut": "0.5,0.48",
        "sine/swapped": "2\n1\n3",
        "sine/touched": "7",
        "sine/z": "8",
    }
    for name, text in before.items():
        write(raw_dir / name, text)
    land(spark, str(raw_dir), data_dir)
    for name, text in after.items():
        write(raw_dir / name, text)
    with pytest.raises(ChangedFilesError, match="2 file"):
        land(spark, str(raw_dir), data_dir)
    quarantined_df = read_quarantine(Folder(spark, data_dir), "files").selectExpr(
        "split_part(path, '/', -1)", "reason"
    )
    assert_same_rows(quarantined_df, [("cut", "continued"), ("swapped", "rewritten")])
    assert sorted(
        row.line for row in read_folder(spark, data_dir, "sine").collect()
    ) == ["0.5,0.", *"12378"]
    assert_same_rows(
        read_table(spark, data_dir, "api_responses").select("response_id"), [(1,), (2,)]
    )


def test_appended_and_rewritten_archives_load_new_games_idempotently(
    warehouse, tmp_path
):
    updated_files = {
        "a": games(1, 2, 3),
        "b": games(4) + games(1, 5) + game("nobody"),
        "c": games(7, 6) + "[Event ",
    }
    initial_files = {"a": games(1, 2)[:-8], "b": games(4) + "[Eve", "c": games(6, 8)}
    for batch in (initial_files, updated_files):
        for name, content in batch.items():
            write(tmp_path / "pgn" / name, content)
        outcomes = load(warehouse, tmp_path / "pgn").toArrow()
    added = [("a", 1, 1, 1), ("c", 2, 1, 3)]
    added += [
        ("a", 2, 2, 4),
        ("a", 3, 2, 5),
        ("b", 1, 2, 6),
        ("b", 3, 2, 7),
        ("c", 1, 2, 8),
    ]
    skipped = [("b", 2, "duplicate"), ("b", 4, "player"), ("c", 3, "tag")]
    expected = [(*row[:2], "added", *row[2:], 2) for row in added] + [
        (*row, None, None, None) for row in skipped
    ]
    assert_same_rows(outcomes, expected)
    reasons_df = read_quarantine(warehouse.location, "games").select("reason")
    assert_same_rows(reasons_df, [("moves",), ("moves",), ("player",), ("tag",)])

    paths_before = set(Path(warehouse.location.path).rglob("*"))
    assert_same_rows(load(warehouse, tmp_path / "pgn"), expected)
    assert set(Path(warehouse.location.path).rglob("*")) == paths_before


def test_recheck_detects_change_with_same_size_and_mtime_without_reingesting(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "tables")
    write(raw_dir / "sine" / "same", "5\n6\n")
    for text in ("1\n2\n", "3\n2\n"):
        os.utime(write(raw_dir / "sine" / "edited", text), (1e9, 1e9))
        land(spark, str(raw_dir), data_dir)
    with pytest.raises(ChangedFilesError, match="1 file"):
        cli.main(["land", "--source", str(raw_dir), "--data", data_dir, "--recheck"])
    assert LandingZone(Folder(spark, data_dir)).n_deliveries("file_lines") == 1


def test_retry_loads_only_games_with_late_arriving_players_and_is_idempotent(
    warehouse, tmp_path
):
    write(
        tmp_path / "pgn" / "a",
        games(1) + game("nobody") + game("CID") + game("cid") + "[Event ",
    )
    load(warehouse, tmp_path / "pgn")
    warehouse.table(PLAYERS).append(frame(warehouse.spark, "players", [("3", "Cid")]))
    skipped = [(2, "player"), (4, "duplicate"), (5, "tag")]
    expected = [
        (1, "added", 1, 1, 2),
        (3, "added", 2, 2, 2),
        *((*row, None, None, None) for row in skipped),
    ]
    assert_same_rows(
        load(warehouse, tmp_path / "pgn", retry=True), [("a", *row) for row in expected]
    )

    paths_before = set(Path(warehouse.location.path).rglob("*"))
    load(warehouse, tmp_path / "pgn", retry=True, recheck=True)
    assert set(Path(warehouse.location.path).rglob("*")) == paths_before


@pytest.mark.parametrize(
    ("owner", "step"), [(Folder, "move_to"), (KeyedTable, "append")]
)
def test_folder_load_recovers_from_interruption(
    warehouse, tmp_path, monkeypatch, owner, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    write(tmp_path / "pgn" / "b", games(1))
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(owner, step, raise_interrupted)
        load(warehouse, tmp_path / "pgn")
    write(tmp_path / "pgn" / "a", games(2, moves="*"))
    assert_same_rows(
        load(warehouse, tmp_path / "pgn"),
        [("b", 1, "added", 1, 1, 2), ("a", 1, "added", 2, 2, 0)],
    )


def test_cli_loads_folder_and_compacts_warehouse(warehouse, tmp_path):
    write(tmp_path / "pgn" / "open.pgn", games(1, 2))
    manifest = write(
        tmp_path / "manifest.csv",
        "file_name,tournament_url\nopen.pgn,open\nopen.pgn,open\n",
    )
    warehouse_args = ["--warehouse", warehouse.location.path]
    cli.main(
        [
            "load_folder",
            "--source",
            str(tmp_path / "pgn"),
            "--manifest",
            manifest,
            *warehouse_args,
        ]
    )
    cli.main(["compact", *warehouse_args])
    assert_same_rows(warehouse.read(TOURNAMENT_GAMES), [(1, "open"), (2, "open")])
    with pytest.raises(ValueError, match="takes its deliveries through"):
        get_landing_zone(warehouse, str(tmp_path / "elsewhere"))


def test_redelivery_with_new_and_appended_files_loads_all_games(
    spark, small_dir, tmp_path, location
):
    archives = sorted(
        read_landed_rows(small_dir, "pgn_files"), key=lambda row: row["file_id"]
    )
    tables = {name: read_landed_rows(small_dir, name) for name in ("players", "games")}
    partial_delivery = [
        *archives[:19],
        archives[19] | {"content": archives[19]["content"][:900]},
    ]
    for delivery in (partial_delivery, archives, archives):
        data_dir = support.land(tmp_path / "delivery", pgn_files=delivery, **tables)
        outcomes = loads.load_delivery(spark, data_dir, output=location.path)
    assert_same_rows(
        outcomes.drop("landed_id"),
        loads.load_delivery(spark, small_dir).drop("landed_id").toArrow(),
    )
    assert (
        get_landing_zone(Warehouse(location)).read("pgn_files").count()
        == len(archives) + 1
    )
