"""Reports and audits over stored games."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull

from rookwork.functions.chess import result_text
from rookwork.functions.columns import aliased_columns
from rookwork.operators import scans
from rookwork.operators.joins import anti_join, with_match_flag, lookup_join
from rookwork.operators.relational import deduplicate_by_key, union_all
from rookwork.warehouse.schema import TABLES


def list_tournament_games(
    games: DataFrame, players_df: DataFrame, url_id: str | None = None
) -> DataFrame:
    """List the games of one or all tournaments, numbered in id order and labelled with both usernames and the result.

    `games` must have a `url_id` column. Games with an unknown player are dropped before numbering.
    """
    listing_df = games.where(
        isnotnull("url_id") if url_id is None else col("url_id") == url_id
    )
    for colour in ("white", "black"):
        usernames_df = players_df.select("player_id", "username").toDF(
            f"{colour}_id", colour
        )
        listing_df = lookup_join(listing_df, usernames_df, [f"{colour}_id"], "inner")
    listing_df = listing_df.select(
        "url_id",
        "game_id",
        "white",
        "black",
        result_text("result").alias("result_text"),
    )
    # Numbering reads its input twice. Both reads reuse this shuffle, and so the joins, if both use its non-key columns.
    listing_df = deduplicate_by_key(listing_df, ["url_id", "game_id"])
    running_count = scans.total("int(isnotnull(result_text))")
    return scans.with_scans(
        listing_df, ["url_id"], "game_id", game_no=running_count
    ).selectExpr(
        "url_id",
        "game_no",
        "game_id",
        "white",
        "black",
        "result_text",
        "concat('Game ', game_no, ': ', white, ' vs ', black, ' ', result_text) AS label",
    )


def rebuild_movetext(
    games: DataFrame, turns_df: DataFrame, game_id: int | None = None
) -> DataFrame:
    """Rebuild the PGN movetext of one or all games from their turns and result.

    Turns are first concatenated per block, so even a very long game reaches the final aggregation as a few strings.
    """
    if game_id is not None:
        games, turns_df = (
            df.where(col("game_id") == game_id) for df in (games, turns_df)
        )
    turn_struct_sql = "struct(turn, concat_ws(' ', concat(turn, '.'), white_move, black_move) AS text)"
    moves_df = (
        turns_df.groupBy(
            "game_id", *aliased_columns(stretch=f"shiftright(turn, {scans.BLOCK_BITS})")
        )
        .agg(
            *aliased_columns(
                n_turns="count(*)", text=_concat_ordered_sql(turn_struct_sql)
            )
        )
        .groupBy("game_id")
        .agg(
            *aliased_columns(
                n_turns="int(sum(n_turns))",
                moves=_concat_ordered_sql("struct(stretch, text)"),
            )
        )
    )
    joined_df = (
        games.select("game_id", "result")
        .join(moves_df, "game_id", "left")
        .fillna({"n_turns": 0, "moves": ""})
    )
    return joined_df.select(
        "game_id",
        "n_turns",
        concat_ws(" ", "moves", result_text("result")).alias("movetext"),
    )


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check every foreign key between the given tables; return one row per violated `reference` and child row."""
    orphan_dfs = []
    for spec in (spec for spec in TABLES if spec.name in tables):
        for field in (
            field
            for field in spec.fields
            if field.parent and field.parent.name in tables
        ):
            parent_keys_df = (
                tables[field.parent.name].select(*field.parent.key).toDF(field.name)
            )
            violation_cols = aliased_columns(
                reference=f"'{spec.name}.{field.name}'",
                missing_key=f"string({field.name})",
                child_row=f"to_json(struct({', '.join(spec.columns)}))",
            )
            orphan_dfs.append(
                anti_join(tables[spec.name], parent_keys_df, [field.name]).select(
                    *violation_cols
                )
            )
    return union_all(orphan_dfs)


def get_tournament_load_status(
    pgn_files_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each tournament referenced by an archive, with its file count and whether any game is linked to it."""
    file_counts_df = (
        pgn_files_df.where("tournament_url IS NOT NULL")
        .groupBy("tournament_url")
        .agg(*aliased_columns(n_files="count(*)"))
    )
    linked_urls_df = links_df.selectExpr("url_id AS tournament_url").distinct()
    return with_match_flag(file_counts_df, linked_urls_df, ["tournament_url"], "loaded")


def _concat_ordered_sql(struct_sql: str) -> str:
    return f"array_join(sort_array(collect_list({struct_sql})).text, ' ')"
