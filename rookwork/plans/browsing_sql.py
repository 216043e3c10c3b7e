"""DuckDB SQL equivalents of the `plans.browsing` jobs when run without an existing warehouse."""

from __future__ import annotations

from rookwork.plans.chess_sql import (
    game_listing_query,
    leaderboards,
    missing_keys_query,
    movetext_query,
    with_updated_ratings,
)
from rookwork.plans.loads_sql import (
    LOAD_TOURNAMENTS,
    LOADED_TABLE_CTES,
    exported_cells_query,
)

_FOREIGN_KEYS = {
    "games.white_id": ("all_games", "SELECT player_id FROM all_players"),
    "games.black_id": ("all_games", "SELECT player_id FROM all_players"),
    "game_turns.game_id": ("all_turns", "SELECT game_id FROM all_games"),
    "tournament_games.url_id": ("all_games", "SELECT url_id FROM tournaments"),
}

REPORT_LOADED_WAREHOUSE = f"""
    WITH {LOADED_TABLE_CTES},
    rated AS MATERIALIZED ({with_updated_ratings("(SELECT * EXCLUDE (added) FROM all_players)")})
    SELECT 'listing' AS report, url_id AS subject, game_no AS number, label AS detail
    FROM ({game_listing_query("all_games", "all_players")})
    UNION ALL SELECT 'movetext', game_id::VARCHAR, n_turns, movetext FROM ({movetext_query("all_games", "all_turns")})
    UNION ALL SELECT 'leaderboard', time_class, rank, username || '|' || rating FROM ({leaderboards("FROM rated")})
    UNION ALL SELECT 'audit', reference, n_rows, missing_key FROM ({missing_keys_query(_FOREIGN_KEYS)})
    UNION ALL SELECT 'export', table_tag, NULL, cells FROM ({exported_cells_query("rated", "all_games", "all_turns")})"""

LIST_TOURNAMENTS = f"SELECT url_id, name FROM ({LOAD_TOURNAMENTS})"

WAREHOUSE_LOOKUPS = f"""
    WITH {LOADED_TABLE_CTES}
    SELECT 'tournaments' AS lookup, NULL::BIGINT AS game_id, url_id AS answer FROM tournaments
    UNION ALL SELECT 'games', game_id, label FROM ({game_listing_query("all_games", "all_players")})
    WHERE url_id = (SELECT arg_min(tournament_url, file_id) FROM pgn_files WHERE tournament_url IS NOT NULL)
    UNION ALL SELECT 'movetext', game_id, movetext FROM ({movetext_query("all_games", "all_turns")})
    WHERE game_id = (SELECT max(game_id) FROM all_games)"""
