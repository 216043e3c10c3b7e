"""Tests for loading, updating and exporting the warehouse. All API responses and games are synthetic."""

from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from rookwork.plans import chess, chess_sql, loads
from rookwork.sources.datasets import (
    KeyedTable,
    VersionedDataset,
    read_quarantine,
    read_report,
)
from rookwork.sources.storage import Folder
from rookwork.warehouse import export, loading, ratings, reports
from rookwork.warehouse.schema import (
    CLUBS,
    GAME_TURNS,
    GAMES,
    PLAYERS,
    PLAYERS_CLUBS,
    TABLES,
    TOURNAMENT_GAMES,
    TOURNAMENTS,
)
from rookwork.warehouse.store import Warehouse
from tests.chess_data import API_BASE_URL, game, responses
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    file_lines,
    frame,
    land,
    run_sql,
)

PLAYED_AT = datetime(2022, 5, 3, 9, 5, 7)
MAX_GAME_ID = 2**33

STORED_PLAYERS = [
    ("10", "Ann", None, None, None, None, 1500),
    ("9", "ANN"),
    ("2", "bob"),
]
STORED_GAMES = [
    (MAX_GAME_ID, "10", "2", PLAYED_AT, "rapid", "600", "W", "old"),
    (5, "gone", "2", PLAYED_AT),
]
ROSTER = [{"username": "CY"}, {"username": "ann"}, {"username": "dee"}, {}]
RESPONSES = responses(
    ("tournament/open", {"url": "open", "name": "x" * 51, "players": ROSTER}),
    (
        "tournament/open",
        {
            "url": "open",
            "name": "Open",
            "settings": {"is_rated": False, "type": "NULL"},
        },
    ),
    ("tournament/open", {"url": "open", "name": "Renamed"}),
    ("tournament/broken", '{"url": "broken", "na'),
    (
        "player/Cy",
        {
            "player_id": 3,
            "username": "cy",
            "name": "",
            "country": f"{API_BASE_URL}/COUNTRY/xa",
            "fide": 0,
        },
    ),
    ("player/cy", {"player_id": 3, "username": "cy", "name": "Later"}),
    ("player/cy/stats", {"chess_daily": {"last": {"rating": 1}}}, 500),
    (
        "player/CY/stats",
        {
            "chess_daily": {"last": {"rating": 0}},
            "chess_blitz": {"last": {"rating": 2100}},
        },
    ),
    ("player/ann", {"player_id": "10", "username": "refreshed"}),
    ("player/dee", {"player_id": 4, "username": "dee", "title": "TOOLONG"}),
    ("player/eve", {"player_id": 6, "username": "eve"}),
    ("country/XA", {"name": "Aland"}),
    (
        "player/cy/clubs",
        {
            "clubs": [
                {"@id": "web/Rooks"},
                {"@id": "web/rooks/"},
                {"@id": "web/nameless"},
                {},
            ]
        },
    ),
    ("player/dee/clubs", {"clubs": [{"@id": "other/rooks"}]}),
    (
        "club/rooks",
        {
            "club_id": 77,
            "name": "Rooks & <Co>",
            "country": f"{API_BASE_URL}/country/XB",
        },
    ),
    ("club/nameless", {"club_id": 78}),
    ("player/cy/archives", {}),
)
ARCHIVES = [
    (2, "broken", game("bob", "cy") + game("cy", "ann", moves="1. d4 *")),
    (
        1,
        "open",
        game()
        + game("bob", "ann", "*")
        + game("nobody")
        + game("CY", "ann")
        + game("cy", moves="1. e4"),
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return land(
        tmp_path_factory.mktemp("landed"),
        api_responses=RESPONSES + RESPONSES[:6],
        pgn_files=ARCHIVES,
        players=STORED_PLAYERS,
        games=STORED_GAMES,
        game_turns=[(5, 1, "e4", None), (404, 1, "d4", "d5")],
        file_lines=file_lines(
            "ratings",
            ["ann,daily,1500", " BOB , Blitz ,+7\r", "bob,chess,1"],
            ["bob,blitz,0", "x"],
        ),
    )


@pytest.fixture(scope="module")
def ingested(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    loads.ingest_tournaments(spark, data_dir, output_dir)
    return Warehouse(Folder(spark, output_dir))


def refused(warehouse, name, *columns):
    return read_quarantine(warehouse.location, name).select(*columns, "reason")


def test_ingest_keeps_first_valid_record_per_key(ingested):
    assert_same_rows(
        ingested.read(TOURNAMENTS), [("open", "Open", None, None, None, False, False)]
    )
    assert_same_rows(ingested.read(CLUBS), [("77", "Rooks & <Co>", None, "web/Rooks")])
    assert_same_rows(ingested.read(PLAYERS_CLUBS), [("3", "77")])
    new_player = ("3", "cy", None, None, "Aland", None, None, None, 2100)
    assert_same_rows(
        ingested.read(PLAYERS),
        make_arrow_table("players", [*STORED_PLAYERS, new_player]),
    )


def test_new_games_are_numbered_in_file_order_and_linked_to_loaded_tournaments(
    ingested,
):
    assert_same_rows(
        loading.read_loaded_games(ingested).select(
            "game_id", "white_id", "black_id", "url_id", "file_id", "n_turns"
        ),
        [
            (MAX_GAME_ID + 1, "2", "10", "open", 1, 0),
            (MAX_GAME_ID + 2, "3", "10", "open", 1, 2),
            (MAX_GAME_ID + 3, "2", "3", None, 2, 2),
        ],
    )


def test_ingest_is_idempotent_for_tables_and_quarantine(spark, data_dir, ingested):
    rerun_summary_df = loads.ingest_tournaments(spark, data_dir, ingested.location.path)
    assert [row.rows_added for row in rerun_summary_df.collect()] == [0] * 7
    assert_same_rows(
        refused(ingested, "api_responses", "response_id"),
        [(4, "body"), (7, "status"), (17, "url")],
    )
    assert_same_rows(refused(ingested, "tournaments", "response_id"), [(1, "name")])
    assert_same_rows(refused(ingested, "players", "player_id"), [("4", "title")])
    assert_same_rows(refused(ingested, "clubs", "club_id"), [("78", "name")])
    assert_same_rows(
        refused(ingested, "players_clubs", "player_id"),
        [("3", "club_id"), ("4", "player_id")],
    )
    assert_same_rows(
        refused(ingested, "games", "game_no"), [(3, "player"), (5, "moves")]
    )


def test_ingest_preserves_existing_orphan_rows_and_adds_none(ingested):
    orphans_df = reports.find_orphan_rows(
        {spec.name: ingested.read(spec) for spec in TABLES}
    ).drop("child_row")
    expected = [
        ("games.white_id", "gone"),
        ("game_turns.game_id", "404"),
        ("tournament_games.url_id", "old"),
    ]
    assert_same_rows(orphans_df, expected)


def test_tables_can_be_queried_with_sql(spark, ingested):
    assert len(ingested.register_views("chess_")) == 7
    joined_df = spark.sql(
        "SELECT * FROM chess_games JOIN chess_tournament_games USING (game_id)"
    )
    listing_df = reports.list_tournament_games(
        joined_df, spark.table("chess_players"), url_id="open"
    )
    assert_same_rows(
        listing_df.select("label"),
        [("Game 1: bob vs Ann 1-0",), ("Game 2: cy vs Ann 1-0",)],
    )


@pytest.mark.parametrize("stopped_in", [GAMES, GAME_TURNS], ids=lambda spec: spec.name)
def test_rerun_completes_load_interrupted_during_append(
    spark, location, monkeypatch, stopped_in
):
    warehouse = Warehouse(location)
    original_append = KeyedTable.append
    warehouse.adopt(PLAYERS, frame(spark, "players", STORED_PLAYERS))
    pgn_df = frame(
        spark,
        "pgn_files",
        [(1, "open", "".join(game(EndTime=f"9:00:0{n}") for n in (1, 2, 3)))],
    )

    def fail_after_partial_append(table, df):
        if table.schema != stopped_in.schema:
            return original_append(table, df)
        original_append(table, df.where("game_id = 2").limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "append", fail_after_partial_append)
        loading.load_games(warehouse, pgn_df)
    loading.load_games(warehouse, pgn_df)

    loaded_df = loading.read_loaded_games(warehouse).selectExpr(
        "game_id", "second(played_at)", "url_id", "n_turns"
    )
    assert_same_rows(loaded_df, [(n, n, "open", 2) for n in (1, 2, 3)])


def test_read_ignores_uncommitted_task_files(spark, location):
    table = Warehouse(location).table(PLAYERS)
    uncommitted_dir = Path(
        table.version().path, "load=killed", "_temporary", "0", "task_1_m_0"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("players", STORED_PLAYERS), uncommitted_dir / "part-0.parquet"
    )
    table.insert_if_absent(frame(spark, "players", STORED_PLAYERS))
    assert table.read().count() == len(STORED_PLAYERS)


def test_rating_update_publishes_new_version_and_failed_write_is_ignored(
    spark, data_dir, location
):
    updated_df = loads.update_ratings(spark, data_dir, location.path)
    expected = [
        ("10", 1500, None, False),
        ("9", 1500, None, True),
        ("2", None, 0, True),
    ]
    assert_same_rows(
        updated_df.select("player_id", "daily_rating", "blitz_rating", "changed"),
        expected,
    )

    warehouse = Warehouse(location)
    assert_same_rows(
        refused(warehouse, "ratings", "line"),
        [("bob,chess,1", "class"), ("x", "fields")],
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(PLAYERS, updated_df.where("raise_error('disk full') IS NULL"))
    assert_same_rows(warehouse.read(PLAYERS), updated_df.drop("changed").toArrow())


def test_responses_are_written_by_kind(spark, data_dir, location):
    triaged_df = chess.triage_api_responses(spark, data_dir, location.path)
    assert_same_rows(triaged_df, run_sql(chess_sql.TRIAGE_API_RESPONSES, data_dir))
    players_df = read_report(location / "accepted", "player").select(
        "response_id", "player_id"
    )
    assert_same_rows(players_df, [(5, "3"), (6, "3"), (9, "10"), (10, "4"), (11, "6")])


def test_leaderboard_views_reflect_replaced_source_table(spark):
    def register_and_rank(*player_ratings):
        rows = [
            {"username": name, "daily_rating": rating}
            for name, rating in player_ratings
        ]
        frame(spark, "players", rows).createOrReplaceTempView("followed")
        return ratings.rank_top_ratings(
            ratings.create_leaderboard_views(spark, "followed")
        )

    register_and_rank(("early", 1))
    ranked_df = register_and_rank(
        ("b", 5), ("B", 5), ("zero", 0), ("none", None), ("low", -1)
    )
    assert_same_rows(
        ranked_df, [("daily", 1, "B", 5), ("daily", 2, "b", 5), ("daily", 3, "low", -1)]
    )


def test_catalog_tables_reflect_appends_and_new_versions(spark, location):
    def read_daily_leaderboard():
        warehouse.register_database("chess")
        return spark.table("chess.players_daily_leaderboard")

    warehouse = Warehouse(location)
    assert_same_rows(read_daily_leaderboard(), [])
    warehouse.adopt(PLAYERS, frame(spark, "players", STORED_PLAYERS))
    assert_same_rows(read_daily_leaderboard(), [("Ann", 1500)])
    warehouse.replace(
        PLAYERS,
        warehouse.read(PLAYERS).withColumn("daily_rating", expr("daily_rating + 1")),
    )
    assert_same_rows(read_daily_leaderboard(), [("Ann", 1501)])


def test_xml_export_handles_special_characters_and_replaces_previous_export(
    spark, location
):
    names = [
        ' "Q" & <b>\'s ',
        "  ",
        "",
        "line\r\nbreak\t",
        "♞😀]]>",
        "</Club>",
        None,
        "bell\x07\ufffe",
    ]
    clubs = frame(
        spark,
        "club_id string, name string, country string, url string",
        [("1", name) for name in names],
    )
    export.export_tables({CLUBS: clubs.limit(1)}, location)
    export.export_tables({CLUBS: clubs}, location)
    with pytest.raises(Exception, match="disk full"):
        export.export_tables(
            {CLUBS: clubs.withColumn("url", expr("string(raise_error('disk full'))"))},
            location,
        )
    published_dir = VersionedDataset(location).published()

    expected = [(name,) for name in [*names[:-2], "NULL", "bell"]]
    roots = [
        ElementTree.parse(path).getroot()
        for path in Path(published_dir.path, "Clubs").glob("part-*")
    ]
    assert {root.tag for root in roots} == {"Clubs"}
    assert_same_rows(
        [(club.findtext("Name"),) for root in roots for club in root.findall("Club")],
        expected,
    )
    assert_same_rows(export.read_xml(CLUBS, published_dir).select("Name"), expected)


def test_xml_files_are_well_formed_with_empty_partitions(spark, location):
    links_df = (
        spark.range(0, 160, 1, 16)
        .where("id >= 150")
        .selectExpr("id AS game_id", "'open' AS url_id")
    )
    export.write_xml(links_df, TOURNAMENT_GAMES, location, rows_per_file=4)
    paths = Path(location.path, "TournamentGames").glob("part-*")
    assert sorted(len(ElementTree.parse(path).getroot()) for path in paths) == [
        0,
        2,
        4,
        4,
    ]


def test_empty_table_exports_as_empty_document(location):
    export.write_xml(
        Warehouse(location / "warehouse").read(GAME_TURNS), GAME_TURNS, location
    )
    (path,) = Path(location.path, "GameTurns").glob("part-*")
    assert ElementTree.parse(path).getroot().tag == "GameTurns"
    assert export.read_xml(GAME_TURNS, location).collect() == []
