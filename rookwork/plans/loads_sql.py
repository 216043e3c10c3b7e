"""DuckDB SQL equivalents of `plans.loads`, assuming no previous load has run against the warehouse."""

from __future__ import annotations

from rookwork.plans.chess_sql import (
    FIRST_RESPONSE_PER_URL,
    LEADERBOARDS_STREAM,
    NORMALIZE_GAMES,
    NORMALIZE_PLAYERS,
    PARSE_GAME_TURNS,
    PLAYERS_AFTER_UPDATES,
    PARSED_MOVES,
    VALID_RESPONSES,
    json_text,
)


def _first_id_query(resource_type: str) -> str:
    return f"""
        SELECT resource, {json_text("doc", f"$.{resource_type}_id")} AS id, doc
        FROM (SELECT *, regexp_extract(url, '/pub/{resource_type}/([^/]+)$', 1) AS resource FROM ({VALID_RESPONSES}))
        WHERE resource <> '' QUALIFY row_number() OVER (PARTITION BY resource ORDER BY response_id) = 1"""


def _table_cells_query(table_tag: str, source_query: str) -> str:
    stringified_query = (
        f"SELECT coalesce(COLUMNS(*)::VARCHAR, 'NULL') FROM ({source_query})"
    )
    cells_expr = r"regexp_replace(concat_ws('|', *COLUMNS(*)), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g')"
    return f"SELECT '{table_tag}' AS table_tag, {cells_expr} AS cells FROM ({stringified_query})"


_TOURNAMENT_RESPONSES = (
    f"FROM ({VALID_RESPONSES}) WHERE regexp_matches(url, '/pub/tournament/[^/]+$')"
)

_ROSTER_USERNAMES = f"""
    SELECT lower(unnest(json_extract_string(doc, '$.players[*].username'))) FROM ({_TOURNAMENT_RESPONSES})"""

_CLUB_MENTIONS = f"""
    SELECT response_id, member, unnest(urls) AS url, generate_subscripts(urls, 1) AS place FROM (
        SELECT response_id, regexp_extract(url, '/pub/player/([^/]+)/clubs$', 1) AS member,
            json_extract_string(doc, '$.clubs[*]."@id"') AS urls
        FROM ({VALID_RESPONSES}) WHERE member <> '')"""

LOAD_TOURNAMENTS = f"""
    SELECT {json_text("doc", "$.url")} AS url_id, {json_text("doc", "$.name")} AS name,
        {json_text("doc", "$.settings.time_control")} AS time_control,
        {json_text("doc", "$.settings.time_class")} AS time_class, {json_text("doc", "$.settings.type")} AS type,
        CASE json_extract(doc, '$.settings.is_rated')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false
        END AS is_rated,
        json_extract(doc, '$.settings.is_official')::VARCHAR IS NOT DISTINCT FROM 'true' AS is_official
    FROM ({_TOURNAMENT_RESPONSES})
    WHERE length(url_id) <= 150 AND length(name) <= 50 AND coalesce(length(time_control), 0) <= 10
        AND coalesce(length(time_class), 0) <= 8 AND coalesce(length(type), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY response_id) = 1"""

LOAD_PLAYERS = f"""
    SELECT *, false AS added FROM players
    UNION ALL
    SELECT n.* EXCLUDE (response_id, reasons), true
    FROM ({NORMALIZE_PLAYERS}) n JOIN ({VALID_RESPONSES}) r ON r.response_id = n.response_id
    WHERE reasons IS NULL AND split_part(url, '/', -1) IN ({_ROSTER_USERNAMES})
        AND player_id NOT IN (SELECT player_id FROM players)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY n.response_id) = 1"""

LOAD_CLUBS = f"""
    SELECT club.id AS club_id, {json_text("club.doc", "$.name")} AS name, {json_text("c.doc", "$.name")} AS country, m.url
    FROM ({_CLUB_MENTIONS}) m JOIN ({_first_id_query("club")}) club ON club.resource = lower(split_part(m.url, '/', -1))
    LEFT JOIN ({FIRST_RESPONSE_PER_URL}) c ON c.url = lower(json_extract_string(club.doc, '$.country'))
    WHERE length(club_id) <= 100 AND length(name) <= 100 AND coalesce(length(country), 0) <= 30 AND length(m.url) <= 150
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY m.response_id, m.place) = 1"""

LOAD_MEMBERSHIPS = f"""
    SELECT DISTINCT player.id AS player_id, club.id AS club_id
    FROM ({_CLUB_MENTIONS}) m JOIN ({_first_id_query("player")}) player ON player.resource = m.member
    JOIN ({_first_id_query("club")}) club ON club.resource = lower(split_part(m.url, '/', -1))
    SEMI JOIN ({LOAD_PLAYERS}) p ON p.player_id = player.id SEMI JOIN ({LOAD_CLUBS}) c ON c.club_id = club.id
    WHERE m.member IN ({_ROSTER_USERNAMES})"""


def _added_games_query(players_query: str) -> str:
    return f"""
        WITH ids AS (SELECT lower(username) AS username, min(player_id) AS id FROM ({players_query}) GROUP BY ALL),
        candidates AS (
            SELECT w.id AS white_id, b.id AS black_id, played_at, time_class, time_control, result,
                tournament_url AS url_id, file_id, game_no, ((len(moves) + 1) // 2)::INTEGER AS n_turns
            FROM ({NORMALIZE_GAMES}) JOIN ({PARSED_MOVES}) USING (file_id, game_no) JOIN pgn_files USING (file_id)
            JOIN ids w ON w.username = white JOIN ids b ON b.username = black
            QUALIFY row_number() OVER (PARTITION BY white_id, black_id, played_at ORDER BY file_id, game_no) = 1
        )
        SELECT row_number() OVER (ORDER BY file_id, game_no) + (SELECT coalesce(max(game_id), 0) FROM games) AS game_id,
            candidates.*
        FROM candidates ANTI JOIN games USING (white_id, black_id, played_at)"""


LOAD_GAMES = _added_games_query("FROM players")

INGEST_GAMES_STREAM = LOAD_GAMES

LOAD_DELIVERY = f"""
    SELECT file_id, game_no, landed_id,
        CASE WHEN reject IS NOT NULL THEN reject WHEN moves IS NULL THEN 'moves'
            WHEN white NOT IN (SELECT lower(username) FROM players)
                OR black NOT IN (SELECT lower(username) FROM players) THEN 'player'
            WHEN game_id IS NULL THEN 'duplicate' ELSE 'added' END AS outcome,
        game_id
    FROM ({NORMALIZE_GAMES}) LEFT JOIN ({PARSED_MOVES}) USING (file_id, game_no)
    LEFT JOIN (SELECT file_id, game_no, game_id FROM ({LOAD_GAMES})) USING (file_id, game_no)
    JOIN (SELECT file_id, row_number() OVER (ORDER BY file_id) AS landed_id FROM pgn_files) USING (file_id)"""

# CTEs for the warehouse tables after an end-to-end load.
LOADED_TABLE_CTES = f"""
    all_players AS MATERIALIZED ({LOAD_PLAYERS}), tournaments AS MATERIALIZED ({LOAD_TOURNAMENTS}),
    added AS MATERIALIZED ({_added_games_query("FROM all_players")}),
    added_turns AS (
        SELECT game_id, turn, white_move, black_move FROM added JOIN ({PARSE_GAME_TURNS}) USING (file_id, game_no)
    ), all_games AS MATERIALIZED (
        FROM games UNION ALL BY NAME
        SELECT added.* EXCLUDE (url_id, file_id, game_no, n_turns), tournaments.url_id
        FROM added LEFT JOIN tournaments ON tournaments.url_id = added.url_id
    ), all_turns AS MATERIALIZED (
        FROM game_turns UNION ALL FROM added_turns ANTI JOIN game_turns USING (game_id, turn)
    )"""

INGEST_TOURNAMENTS = f"""
    WITH {LOADED_TABLE_CTES}
    SELECT *, rows_before + rows_added AS rows_after FROM (VALUES
        ('players', (SELECT count(*) FROM players), (SELECT count(*) FROM all_players p WHERE p.added)),
        ('clubs', 0, (SELECT count(*) FROM ({LOAD_CLUBS}))),
        ('tournaments', 0, (SELECT count(*) FROM tournaments)),
        ('games', (SELECT count(*) FROM games), (SELECT count(*) FROM added)),
        ('game_turns', (SELECT count(*) FROM game_turns),
            (SELECT count(*) FROM added_turns ANTI JOIN game_turns USING (game_id, turn))),
        ('players_clubs', 0, (SELECT count(*) FROM ({LOAD_MEMBERSHIPS}))),
        ('tournament_games', (SELECT count(url_id) FROM games),
            (SELECT count(*) FROM added SEMI JOIN tournaments USING (url_id)))
    ) AS counts(table_name, rows_before, rows_added)"""

UPDATE_RATINGS = f"""
    SELECT updated.*, updated IS DISTINCT FROM earlier AS changed
    FROM ({PLAYERS_AFTER_UPDATES}) updated JOIN players earlier ON earlier.player_id = updated.player_id"""

UPDATE_RATINGS_STREAM = LEADERBOARDS_STREAM


def exported_cells_query(players_table: str, games_table: str, turns_table: str) -> str:
    """Build a query for the exported rows of the three given tables and the tables loaded from API responses."""
    played_at_expr = "strftime(played_at, '%Y-%m-%d %H:%M:%S') AS played_at"
    export_queries = {
        "Players": f"FROM {players_table}",
        "Games": f"SELECT * EXCLUDE (url_id) REPLACE ({played_at_expr}) FROM {games_table}",
        "GameTurns": f"FROM {turns_table}",
        "TournamentGames": f"SELECT game_id, url_id FROM {games_table} WHERE url_id IS NOT NULL",
        "Tournaments": f"""
            SELECT * REPLACE (is_rated::INTEGER AS is_rated, is_official::INTEGER AS is_official)
            FROM ({LOAD_TOURNAMENTS})""",
        "Clubs": LOAD_CLUBS,
        "PlayersClubs": LOAD_MEMBERSHIPS,
    }
    return " UNION ALL ".join(
        _table_cells_query(table_tag, query)
        for table_tag, query in export_queries.items()
    )


EXPORT_WAREHOUSE_XML = exported_cells_query("players", "games", "game_turns")
