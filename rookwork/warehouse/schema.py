"""Warehouse table definitions (columns, keys, constraints and XML tags) and constraint checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rookwork.operators.joins import with_match_flag
from rookwork.sources.datasets import PartitionLayout

# Time classes for which a player has a rating.
TIME_CLASSES = ("daily", "rapid", "blitz", "bullet")

MAX_MOVE_LENGTH = 10
MAX_TIME_CONTROL_LENGTH = 10

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` is the referenced table."""

    name: str
    xml_tag: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    parent: TableSpec | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, XML table and row tags, primary key, columns and optional partition layout."""

    name: str
    xml_tags: tuple[str, str]
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    layout: PartitionLayout | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# Each table lists its XML tags and primary key; each column lists its XML tag, type and maximum length.
PLAYERS = TableSpec(
    "players",
    ("Players", "Player"),
    ("player_id",),
    (
        Field("player_id", "PlayerId", TEXT, 50, required=True),
        Field("username", "Username", TEXT, 50, required=True),
        Field("name", "Name", TEXT, 100),
        Field("title", "Title", TEXT, 5),
        Field("country", "Country", TEXT, 30),
        Field("fide", "FIDE", INT),
        *(
            Field(f"{time_class}_rating", f"{time_class.title()}Rating", INT)
            for time_class in TIME_CLASSES
        ),
    ),
    PartitionLayout(
        "name_bucket",
        "username",
        "int(pmod(xxhash64(lower({0})), 4096))",
        in_folders=False,
    ),
)
CLUBS = TableSpec(
    "clubs",
    ("Clubs", "Club"),
    ("club_id",),
    (
        Field("club_id", "ClubId", TEXT, 100, required=True),
        Field("name", "Name", TEXT, 100, required=True),
        Field("country", "Country", TEXT, 30),
        Field("url", "URL", TEXT, 150),
    ),
)
TOURNAMENTS = TableSpec(
    "tournaments",
    ("Tournaments", "Tournament"),
    ("url_id",),
    (
        Field("url_id", "URLId", TEXT, 150, required=True),
        Field("name", "Name", TEXT, 50, required=True),
        Field("time_control", "TimeControl", TEXT, MAX_TIME_CONTROL_LENGTH),
        Field("time_class", "TimeClass", TEXT, 8),
        Field("type", "Type", TEXT, 20),
        Field("is_rated", "IsRated", BOOLEAN),
        Field("is_official", "IsOfficial", BOOLEAN),
    ),
)
GAMES = TableSpec(
    "games",
    ("Games", "Game"),
    ("game_id",),
    (
        Field("game_id", "GameId", BIGINT, required=True),
        Field("white_id", "WhitePlayerId", TEXT, 50, required=True, parent=PLAYERS),
        Field("black_id", "BlackPlayerId", TEXT, 50, required=True, parent=PLAYERS),
        Field("played_at", "Date", TIMESTAMP, required=True),
        Field("time_class", "TimeClass", TEXT, 8),
        Field("time_control", "TimeControl", TEXT, MAX_TIME_CONTROL_LENGTH),
        Field("result", "Result", TEXT, 1),
    ),
    PartitionLayout(
        "month", "played_at", "year({0}) * 100 + month({0})", in_folders=True
    ),
)
GAME_TURNS = TableSpec(
    "game_turns",
    ("GameTurns", "Turn"),
    ("game_id", "turn"),
    (
        Field("game_id", "GameId", BIGINT, required=True, parent=GAMES),
        Field("turn", "Turn", INT, required=True),
        Field("white_move", "WhiteMove", TEXT, MAX_MOVE_LENGTH, required=True),
        Field("black_move", "BlackMove", TEXT, MAX_MOVE_LENGTH),
    ),
)
PLAYERS_CLUBS = TableSpec(
    "players_clubs",
    ("PlayersClubs", "PlayerClub"),
    ("player_id", "club_id"),
    (
        Field("player_id", "PlayerId", TEXT, 50, required=True, parent=PLAYERS),
        Field("club_id", "ClubId", TEXT, 100, required=True, parent=CLUBS),
    ),
)
TOURNAMENT_GAMES = TableSpec(
    "tournament_games",
    ("TournamentGames", "TournamentGame"),
    ("game_id", "url_id"),
    (
        Field("game_id", "GameId", BIGINT, required=True, parent=GAMES),
        Field("url_id", "URLId", TEXT, 150, required=True, parent=TOURNAMENTS),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = (
    PLAYERS,
    CLUBS,
    TOURNAMENTS,
    GAMES,
    GAME_TURNS,
    PLAYERS_CLUBS,
    TOURNAMENT_GAMES,
)


def broken_rules(spec: TableSpec) -> Column:
    """Return the comma-separated columns that violate a not-null or length constraint, or null for a valid row."""
    checks = []
    for field in spec.fields:
        conditions = [f"{field.name} IS NULL"] if field.required else []
        conditions += (
            [f"length({field.name}) > {field.max_length}"] if field.max_length else []
        )
        if conditions:
            checks.append(f"if({' OR '.join(conditions)}, '{field.name}', NULL)")
    return _concat_or_null(checks)


def flag_foreign_key_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `reason`: the comma-separated foreign key columns with no match in their parent table, or null if all match."""
    foreign_keys = [field for field in spec.fields if field.parent]
    for field in foreign_keys:
        parent_keys = (
            parents[field.parent.name].select(*field.parent.key).toDF(field.name)
        )
        df = with_match_flag(df, parent_keys, [field.name], f"_has_{field.name}")
    reason = _concat_or_null(
        [f"if(_has_{field.name}, NULL, '{field.name}')" for field in foreign_keys]
    )
    return df.withColumn("reason", reason).drop(
        *(f"_has_{field.name}" for field in foreign_keys)
    )


def _concat_or_null(expressions: list[str]) -> Column:
    return expr(f"nullif(concat_ws(',', {', '.join(expressions)}), '')")
