"""Tests for incremental warehouse loads and reports. All responses and games are synthetic."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from rookwork import cli
from rookwork.plans import browsing, chess, loads
from rookwork.sources.datasets import KeyedTable, read_quarantine
from rookwork.warehouse import loading
from rookwork.warehouse.schema import GAME_TURNS, GAMES
from rookwork.warehouse.store import Warehouse
from tests.chess_data import game, responses
from tests.support import assert_same_rows, file_lines, get_final_plan, frame, land

STORED_ROWS = {
    "players": [("1", "ann"), ("2", "bob")],
    "games": [(5, "2", "1", datetime(2021, 1, 1), "rapid", "600", "B", "old")],
}


def read_quarantined_rows(location, name, *columns):
    return read_quarantine(location, name).select(*columns, "reason")


def test_loads_accumulate_quarantined_rows_and_rerun_adds_nothing(
    spark, tmp_path, location
):
    first_dir = land(
        tmp_path / "first",
        pgn_files=[(1, None, game("nobody") + game())],
        **STORED_ROWS,
    )
    second_dir = land(
        tmp_path / "second",
        pgn_files=[(1, None, game("stranger") + game(Date="2022.06.01"))],
    )
    for data_dir, expected_ids in [
        (first_dir, [(6,)]),
        (second_dir, [(7,)]),
        (first_dir, []),
    ]:
        assert_same_rows(
            loads.load_games(spark, data_dir, location.path).select("game_id"),
            expected_ids,
        )
    assert_same_rows(
        read_quarantined_rows(location, "games", "white"),
        [("nobody", "player"), ("stranger", "player")],
    )


def test_load_prunes_month_partitions_and_detects_external_writes(
    spark, tmp_path, location, monkeypatch
):
    loads.load_games(
        spark,
        land(tmp_path / "landed", pgn_files=[(1, None, game())], **STORED_ROWS),
        location.path,
    )
    warehouse = Warehouse(location)
    new_games = loading.new_games
    captured_dfs = []
    warehouse.table(GAMES).append(
        frame(spark, "games", [(40, "1", "2", datetime(2020, 1, 1))])
    )
    monkeypatch.setattr(
        loading,
        "new_games",
        lambda games, stored: captured_dfs.append(stored) or new_games(games, stored),
    )
    stages = loading.load_games(
        warehouse,
        frame(spark, "pgn_files", [(2, None, game() + game(Date="2022.05.31"))]),
    )
    assert_same_rows(
        loading.read_loaded_games(warehouse, stages).select("game_id", "game_no"),
        [(41, 2)],
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 202205", get_final_plan(captured_dfs[0])
    )
    assert_same_rows(captured_dfs[0].select("game_id"), [(6,)])


def test_delivery_reports_every_game_outcome_after_interruption_and_retry(
    spark, tmp_path, location, monkeypatch
):
    def load_delivery(data_dir):
        return loads.load_delivery(
            spark, data_dir, str(tmp_path / "landing"), location.path
        )

    def fail_on_outcome_append(table, df, original_append=KeyedTable.append):
        if "outcome" in table.schema.names:
            raise InterruptedError
        original_append(table, df)

    first_dir = land(
        tmp_path / "first",
        pgn_files=[(9, "open", game() + game("nobody")), (4, None, "")],
        **STORED_ROWS,
    )
    second_dir = land(
        tmp_path / "second",
        pgn_files=[(1, None, game() + game(moves="1. e4") + game("bob", "ann"))],
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "append", fail_on_outcome_append)
        load_delivery(first_dir)
    expected_second = [
        (1, 1, 3, "duplicate", None),
        (1, 2, 3, "moves", None),
        (1, 3, 3, "added", 7),
    ]
    assert_same_rows(load_delivery(second_dir), expected_second)
    assert_same_rows(
        load_delivery(first_dir), [(9, 1, 2, "added", 6), (9, 2, 2, "player", None)]
    )
    assert chess.read_pgn_archives(spark, str(tmp_path / "landing")).count() == 5
    assert_same_rows(
        read_quarantined_rows(location, "games", "file_id"),
        [(2, "player"), (3, "moves")],
    )


def test_loads_match_urls_by_suffix_and_triage_by_first_api_root(spark, tmp_path):
    club_list_responses = responses(
        ("player/ann/clubs", {"clubs": [{"@id": f"web/c{n}"} for n in (2, 3, 4)]})
    )
    urls = {
        2: "https://h/PUB/club/c2",
        3: "https://h/pub/mirror/pub/club/c3",
        4: "https://h/pub/club/c4/members",
    }
    club_responses = [
        (n, url, 200, f'{{"club_id": {n}, "name": "Club"}}') for n, url in urls.items()
    ]
    data_dir = land(tmp_path, api_responses=club_list_responses + club_responses)
    assert_same_rows(
        loads.load_clubs(spark, data_dir).select("club_id"), [("2",), ("3",)]
    )
    triaged_df = chess.triage_api_responses(spark, data_dir).select(
        "response_id", "reject"
    )
    assert_same_rows(triaged_df, [(1, None), (2, "url"), (3, "url"), (4, "url")])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return the path of a warehouse with a newly loaded game 6 and an updated rating.

    The first turn of game 6 has the same key as a previously orphaned turn.
    """
    data_dir = land(
        tmp_path_factory.mktemp("landed"),
        api_responses=responses(("tournament/open", {"url": "open", "name": "Open"})),
        pgn_files=[(1, "open", game())],
        game_turns=[(6, 1, "a3", "a6"), (404, 1, "d4", None)],
        file_lines=file_lines("ratings", ["bob,blitz,2345"]),
        **STORED_ROWS,
    )
    warehouse_path = str(tmp_path_factory.mktemp("warehouse"))
    for job in ("ingest_tournaments", "update_ratings"):
        cli.main([job, "--data", data_dir, "--output", warehouse_path])
    return warehouse_path


def test_turn_key_conflict_quarantines_new_row_and_keeps_existing_row(spark, loaded):
    warehouse = Warehouse.existing(spark, loaded)
    assert_same_rows(
        warehouse.read(GAME_TURNS).where("game_id = 6"),
        [(6, 1, "a3", "a6"), (6, 2, "Nf3", None)],
    )
    assert_same_rows(
        read_quarantined_rows(warehouse.location, "game_turns", *GAME_TURNS.columns),
        [(6, 1, "e4", "e5", "key")],
    )


def test_cli_reports_include_loaded_rows(spark, loaded, tmp_path):
    def run_report(job, *options):
        cli.main(
            [job, "--warehouse", loaded, "--result", str(tmp_path / job), *options]
        )
        return spark.read.parquet(str(tmp_path / job))

    files_before = set(Path(loaded).rglob("*"))
    labels = [("old", "Game 1: bob vs ann 0-1"), ("open", "Game 1: ann vs bob 1-0")]
    assert_same_rows(
        run_report("tournament_game_listing").select("url_id", "label"), labels
    )
    assert_same_rows(run_report("ranked_leaderboards"), [("blitz", 1, "bob", 2345)])
    orphans = [("game_turns.game_id", "404", 1), ("tournament_games.url_id", "old", 1)]
    assert_same_rows(run_report("check_foreign_keys"), orphans)
    cells = {row.cells for row in run_report("export_warehouse_xml").collect()}
    assert {
        "6|1|2|2022-05-03 09:05:07|rapid|600|W",
        "2|bob|NULL|NULL|NULL|NULL|NULL|NULL|2345|NULL",
    } <= cells
    assert_same_rows(
        run_report("warehouse_lookups", "--url-id", "old", "--game-id", "6"),
        [
            ("tournaments", None, "open"),
            ("games", 5, labels[0][1]),
            ("movetext", 6, "1. a3 a6 2. Nf3 1-0"),
        ],
    )
    assert set(Path(loaded).rglob("*")) == files_before


def test_reports_skip_row_counts_and_include_unlinked_games_and_orphaned_turns(
    spark, tmp_path, monkeypatch
):
    data_dir = land(
        tmp_path,
        api_responses=responses(("tournament/open", {"url": "open", "name": "Open"}))
        * 2,
        pgn_files=[
            (1, "open", game() * 2),
            (2, None, game("bob", "ann", moves="*")),
            (3, None, ""),
        ],
        game_turns=[(404, 1, "d4", None)],
        file_lines=file_lines("ratings", ["bob,blitz,2345", "", None]),
        **STORED_ROWS,
    )
    monkeypatch.setattr(
        loads,
        "row_counts",
        lambda *_: pytest.fail("No report shows the sizes of the tables."),
    )
    report_df = browsing.report_loaded_warehouse(spark, data_dir)
    expected = [
        ("listing", "old", 1, "Game 1: bob vs ann 0-1"),
        ("listing", "open", 1, "Game 1: ann vs bob 1-0"),
        ("movetext", "5", 0, " 0-1"),
        ("movetext", "6", 2, "1. e4 e5 2. Nf3 1-0"),
        ("movetext", "7", 0, " 1-0"),
        ("leaderboard", "blitz", 1, "bob|2345"),
        ("audit", "game_turns.game_id", 1, "404"),
        ("audit", "tournament_games.url_id", 1, "old"),
    ]
    assert_same_rows(report_df.where("report != 'export'"), expected)
    export_counts = [
        ("Players", 2),
        ("Tournaments", 1),
        ("Games", 3),
        ("GameTurns", 3),
        ("TournamentGames", 2),
    ]
    assert_same_rows(
        report_df.where("report = 'export'").groupBy("subject").count(), export_counts
    )


def test_lookup_filters_are_pushed_down_and_unknown_keys_match_no_rows(
    spark, loaded, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        get_final_plan(chess.rebuild_movetext(spark, None, loaded, game_id=6)).count(
            "EqualTo(game_id,6)"
        )
        == 2
    )
    assert "EqualTo(url_id,open)" in get_final_plan(
        chess.tournament_game_listing(spark, None, loaded, url_id="open")
    )
    assert_same_rows(
        browsing.warehouse_lookups(spark, None, loaded, "OPEN", 404),
        [("tournaments", None, "open")],
    )
    with pytest.raises(FileNotFoundError):
        browsing.list_tournaments(spark, None, f"{loaded}-mistyped")
