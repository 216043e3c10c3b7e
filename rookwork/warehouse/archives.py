"""Parse PGN archives into games and turns. Moves are kept as written; their legality is not validated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lower, when

from rookwork.functions import chess
from rookwork.functions.columns import aliased_columns
from rookwork.functions.text import trimmed
from rookwork.operators.relational import with_columns_evaluated_once
from rookwork.warehouse.schema import MAX_MOVE_LENGTH, MAX_TIME_CONTROL_LENGTH

GAME_SOURCE_KEY = ("file_id", "game_no")

# Required PGN tags, keyed by column name.
TAGS = {
    "white": "White",
    "black": "Black",
    "time_control": "TimeControl",
    "game_date": "Date",
    "end_time": "EndTime",
    "result": "Result",
}


def explode_game_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per game, with its `game_no` and its text as `record`."""
    split_sql = r"split(concat('\n', replace(content, '\r', '')), r'\n(?=\[Event )')"
    return files_df.selectExpr(
        "* EXCEPT (content)", f"posexplode({split_sql}) AS (game_no, record)"
    ).where("game_no > 0")


def split_archives(files_df: DataFrame, moves: bool = True) -> DataFrame:
    """Split each file's `content` into one row per game, with its `game_no`, raw tag values and `movetext`.

    A game starts at each line that begins with an Event tag. Games are repartitioned to avoid skew: one
    file may contain a large share of them, and the shuffle costs far less than parsing. If `moves` is
    false, only the tags are shuffled and `movetext` is empty.
    """
    records_df = (
        explode_game_records(files_df.select("file_id", "tournament_url", "content"))
        .withColumn(
            "record", col("record") if moves else chess.extract_tag_section("record")
        )
        .repartition(*GAME_SOURCE_KEY)
    )
    tags_df = with_columns_evaluated_once(
        records_df, tags=chess.extract_tag_section("record")
    )
    tag_values_df = with_columns_evaluated_once(
        tags_df,
        **{
            column: chess.extract_tag_value("tags", tag) for column, tag in TAGS.items()
        },
    )
    movetext = trimmed(expr("substr(record, length(tags) + 1)"))
    return tag_values_df.withColumn("movetext", movetext).select(
        *GAME_SOURCE_KEY, "tournament_url", *TAGS, "movetext"
    )


def normalize_tags(games_df: DataFrame) -> DataFrame:
    """Normalize tags to warehouse values. Invalid games get nulls and a `reject` of 'tag', 'time_control' or 'time'."""
    parsed_df = games_df.withColumns(
        {
            "played_at": chess.parse_game_timestamp("game_date", "end_time"),
            "time_class": chess.time_class("time_control"),
        }
    )
    reject_reason = expr(f"""CASE
        WHEN {" OR ".join(f"coalesce({column}, '') = ''" for column in TAGS)} THEN 'tag'
        WHEN length(time_control) > {MAX_TIME_CONTROL_LENGTH} OR time_class IS NULL THEN 'time_control'
        WHEN played_at IS NULL THEN 'time'
    END""")
    normalized_cols = {name: lower(name) for name in ("white", "black", "time_control")}
    normalized_cols |= {
        "played_at": parsed_df["played_at"],
        "time_class": parsed_df["time_class"],
        "result": chess.result_code("result"),
    }
    is_valid = isnull("reject")
    return (
        parsed_df.withColumn("reject", reject_reason)
        .withColumns(
            {name: when(is_valid, value) for name, value in normalized_cols.items()}
        )
        .drop("game_date", "end_time")
    )


def parse_moves(games_df: DataFrame) -> DataFrame:
    """Parse `movetext` into `moves`, an array of main-line moves that is null unless the game is `readable`.

    A game is unreadable if its text has no closing result, starts with Black, or contains an overlong move.
    """
    uncommented_df = games_df.withColumn("_text", chess.strip_comments("movetext"))
    main_line_df = with_columns_evaluated_once(
        uncommented_df, _line=chess.strip_variations("_text")
    )
    tokens_df = with_columns_evaluated_once(
        main_line_df, _tokens=chess.tokenize_moves("_line")
    )
    is_readable = ~chess.black_moves_first("_line") & expr(f"""
        coalesce(try_element_at(_tokens, -1), '') IN {chess.RESULT_TOKENS}
        AND forall(_tokens, token -> length(token) <= {MAX_MOVE_LENGTH})""")
    moves = expr("if(readable, slice(_tokens, 1, size(_tokens) - 1), NULL)")
    validated_df = with_columns_evaluated_once(
        tokens_df, readable=is_readable
    ).withColumn("moves", moves)
    return validated_df.drop("movetext", "_text", "_line", "_tokens")


def explode_turns(games_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per game and 1-based `turn`, with `white_move` and `black_move` (null if Black did not reply)."""
    turns_df = games_df.where("size(moves) > 0").selectExpr(
        *key_cols, "moves", "explode(sequence(1, int((size(moves) + 1) div 2))) AS turn"
    )
    return turns_df.select(
        *key_cols,
        "turn",
        *aliased_columns(
            white_move="moves[2 * turn - 2]", black_move="get(moves, 2 * turn - 1)"
        ),
    )
