"""Test PGN archive splitting and tag and move parsing. The malformed records are synthetic."""

from datetime import datetime

from rookwork.warehouse import archives, reports
from tests.chess_data import game
from tests.support import assert_same_rows, frame


def split_game_records(spark, *records):
    return archives.split_archives(
        frame(spark, "pgn_files", [(1, None, "".join(records))])
    )


def column(games, name):
    return [row[name] for row in games.orderBy("game_no").collect()]


def test_games_start_only_at_event_lines(spark):
    first_game = '[Event "A"]\r\n[WhiteElo "9"]\r\n[White "x"]\r\n[White "y "z""]\r\n'
    first_game += '1. e4 {[Event "no"]} *\r\n[Black "late"]'
    files = [
        (1, "t", f'notes [Event "inline"]\n{first_game}\n[Event "B"]'),
        (2, None, ""),
        (3, None, '[Event "cut'),
    ]
    games = archives.split_archives(frame(spark, "pgn_files", files))
    assert_same_rows(
        games.select(
            "file_id", "game_no", "tournament_url", "white", "black", "movetext"
        ),
        [
            (1, 1, "t", 'y "z"', None, '1. e4 {[Event "no"]} *\n[Black "late"]'),
            (1, 2, "t", None, None, ""),
            (3, 1, None, None, None, '[Event "cut'),
        ],
    )


def test_time_class_boundaries(spark):
    time_classes = {
        "179+1": "bullet",
        "180": "blitz",
        "599": "blitz",
        "600": "rapid",
        "3600": "rapid",
        "3601": "standard",
    }
    time_classes |= {
        "9999999999": "standard",
        "1/86400": "daily",
        "-": None,
        "+5": None,
        "60+1/2": "bullet",
        "1" * 11: None,
    }
    games = archives.normalize_tags(
        split_game_records(
            spark, *(game(TimeControl=time_control) for time_control in time_classes)
        )
    )
    assert column(games, "time_class") == list(time_classes.values())


def test_reject_reason_is_first_failed_tag_validation(spark):
    records = [
        game("ANN", Result="*"),
        game(black="", TimeControl="-"),
        game(Result=None),
        game(TimeControl="?", Date="????.??.??"),
        game(Date="2023.02.29"),
        game(Date="2022.5.3"),
        game(EndTime="24:00:00"),
        game(EndTime="9:05"),
    ]
    games = archives.normalize_tags(split_game_records(spark, *records)).select(
        "reject", "white", "played_at", "result"
    )
    reject_reasons = ["tag", "tag", "time_control", "time", "time", "time", "time"]
    valid_row = (None, "ann", datetime(2022, 5, 3, 9, 5, 7), "D")
    assert_same_rows(
        games, [valid_row, *((reason, None, None, None) for reason in reject_reasons)]
    )


MAIN_LINE_CASES = {
    "1. e4 {a (b} 1... e5 (1... c5 (1... e6)) 2. Nf3 $1 1-0": ["e4", "e5", "Nf3"],
    "1.e4!? e5?? ; a { comment\n2.O-O{; x\n}0-0 ! 0-1": ["e4", "e5", "O-O", "0-0"],
    "1. e4$1 e5!?$2$14 2.d4 *": ["e4", "e5", "d4"],
    "1. e4 ) e5 )) (a (b) c)d4 1/2-1/2": ["e4", "e5", "d4"],
    "1. e4 " + "(x " * 3000 + ")" * 3000 + " e5 *": ["e4", "e5"],
    "1. e4 * (never closed 1-0": ["e4"],
    "1. e4 * {never closed 1-0": ["e4"],
    "1. exd8=Q+ep# *": ["exd8=Q+ep#"],
    "*": [],
    "": None,
    "1. e4 e5": None,
    "1. e4 (e5 1-0": None,
    "{start} 1... e5 2. d4 0-1": None,
    "1. elevenchars *": None,
}


def test_parse_moves_extracts_main_line(spark):
    games = archives.parse_moves(
        split_game_records(spark, *(game(moves=text) for text in MAIN_LINE_CASES))
    )
    assert column(games, "moves") == list(MAIN_LINE_CASES.values())


def test_movetext_round_trips_through_parse_and_rebuild(spark):
    texts = [
        "1. e4 e5 2. Nf3 1-0",
        " ".join(f"{n}. a{n} b{n}" for n in range(1, 20_001)) + " 1-0",
        " 1-0",
    ]
    parsed = archives.parse_moves(
        archives.normalize_tags(
            split_game_records(spark, *(game(moves=text) for text in texts))
        )
    )
    games = parsed.withColumnRenamed("game_no", "game_id")
    rebuilt = reports.rebuild_movetext(
        games, archives.explode_turns(games, ["game_id"]).repartition(3)
    )
    assert_same_rows(
        rebuilt, [(1, 2, texts[0]), (2, 20_000, texts[1]), (3, 0, texts[2])]
    )
