"""DuckDB SQL equivalents of the jobs in `plans.chess`."""

from __future__ import annotations

from rookwork.plans.shared_sql import (
    parse_integer,
    json_number,
    json_object,
    split_lines,
    trim_whitespace,
)
from rookwork.warehouse.schema import TIME_CLASSES


def json_text(document: str, path: str) -> str:
    """Return an expression that extracts the text at a JSON path, treating '', 'NULL' and the number 0 as null."""
    is_placeholder = f"""json_extract({document}, '{path}')::VARCHAR IN ('""', '"NULL"', '0', '0.0')"""
    return f"CASE WHEN NOT {is_placeholder} THEN json_extract_string({document}, '{path}') END"


def leaderboards(players_query: str) -> str:
    """Return a query for the ten highest-rated players per time class in `players_query`."""
    rating_queries = [
        f"SELECT '{c}' AS time_class, username, {c}_rating AS rating FROM p"
        for c in TIME_CLASSES
    ]
    return f"""
        WITH p AS ({players_query})
        SELECT time_class, row_number() OVER (PARTITION BY time_class ORDER BY rating DESC, username)::INTEGER AS rank,
            username, rating
        FROM ({" UNION ALL ".join(rating_queries)}) WHERE rating <> 0 QUALIFY rank <= 10"""


_RESULT_TEXT_EXPR = (
    "CASE result WHEN 'W' THEN '1-0' WHEN 'B' THEN '0-1' ELSE '1/2-1/2' END"
)

VALID_RESPONSES = f"""
    SELECT DISTINCT response_id, lower(url) AS url, {json_object("body")} AS doc
    FROM api_responses WHERE status = 200 AND doc IS NOT NULL"""

FIRST_RESPONSE_PER_URL = f"SELECT url, arg_min(doc, response_id) AS doc FROM ({VALID_RESPONSES}) GROUP BY url"

TRIAGE_API_RESPONSES = f"""
    WITH addressed AS (
        SELECT DISTINCT response_id, status, body,
            CASE WHEN contains(url, '/pub/') THEN lower(substr(url, strpos(url, '/pub/') + 5)) END AS path
        FROM api_responses
    ), sorted AS (
        SELECT response_id,
            CASE WHEN regexp_full_match(path, '(tournament|player|club|country)/[^/]+') THEN split_part(path, '/', 1)
                WHEN regexp_full_match(path, 'player/[^/]+/stats') THEN 'stats'
                WHEN regexp_full_match(path, 'player/[^/]+/clubs') THEN 'club_list' END AS kind,
            CASE WHEN kind IS NOT NULL THEN split_part(path, '/', 2) END AS resource,
            CASE WHEN kind IS NULL THEN 'url' WHEN status IS DISTINCT FROM 200 THEN 'status'
                WHEN {json_object("body")} IS NULL THEN 'body' END AS reject
        FROM addressed
    )
    SELECT *, reject IS NULL AND response_id = min(response_id) OVER (PARTITION BY kind, resource, reject) AS earliest
    FROM sorted"""

_RATING_COLUMNS = ", ".join(
    f"nullif({json_number('s.doc', f'$.chess_{c}.last.rating', 'INTEGER')}, 0) AS {c}_rating"
    for c in TIME_CLASSES
)

NORMALIZE_PLAYERS = f"""
    WITH firsts AS ({FIRST_RESPONSE_PER_URL}), flat AS (
        SELECT p.response_id, {json_text("p.doc", "$.player_id")} AS player_id,
            {json_text("p.doc", "$.username")} AS username, {json_text("p.doc", "$.name")} AS name,
            {json_text("p.doc", "$.title")} AS title, {json_text("c.doc", "$.name")} AS country,
            nullif({json_number("p.doc", "$.fide", "INTEGER")}, 0) AS fide, {_RATING_COLUMNS}
        FROM ({VALID_RESPONSES}) p
        LEFT JOIN firsts c ON c.url = lower(json_extract_string(p.doc, '$.country'))
        LEFT JOIN firsts s ON s.url = p.url || '/stats'
        WHERE regexp_matches(p.url, '/pub/player/[^/]+$')
    )
    SELECT *, nullif(concat_ws(',',
        CASE WHEN coalesce(length(player_id), 99) > 50 THEN 'player_id' END,
        CASE WHEN coalesce(length(username), 99) > 50 THEN 'username' END,
        CASE WHEN length(name) > 100 THEN 'name' END,
        CASE WHEN length(title) > 5 THEN 'title' END,
        CASE WHEN length(country) > 30 THEN 'country' END), '') AS reasons
    FROM flat"""

READ_PGN_ARCHIVES = rf"""
    WITH pgn_lines AS (
        SELECT file_id, tournament_url, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS n
        FROM (SELECT *, string_split(replace(content, chr(13), ''), chr(10)) AS pieces FROM pgn_files)
    ), in_games AS (
        SELECT *, sum(starts_with(line, '[Event ')::INTEGER) OVER (PARTITION BY file_id ORDER BY n)::INTEGER AS game_no
        FROM pgn_lines
    ), sections AS (
        SELECT *, bool_and(regexp_full_match(line, '\[\w+ ".*"\]')) OVER game AS is_tag,
            CASE WHEN is_tag THEN regexp_extract(line, '\w+') END AS tag, regexp_extract(line, '"(.*)"', 1) AS value
        FROM in_games WHERE game_no > 0 WINDOW game AS (PARTITION BY file_id, game_no ORDER BY n)
    )
    SELECT file_id, game_no, tournament_url,
        arg_max(value, n) FILTER (tag = 'White') AS white, arg_max(value, n) FILTER (tag = 'Black') AS black,
        arg_max(value, n) FILTER (tag = 'TimeControl') AS time_control,
        arg_max(value, n) FILTER (tag = 'Date') AS game_date, arg_max(value, n) FILTER (tag = 'EndTime') AS end_time,
        arg_max(value, n) FILTER (tag = 'Result') AS result,
        coalesce({trim_whitespace("string_agg(line, chr(10) ORDER BY n) FILTER (NOT is_tag)")}, '') AS movetext
    FROM sections GROUP BY ALL"""

NORMALIZE_GAMES = rf"""
    WITH judged AS (
        SELECT *, split_part(time_control, '+', 1) AS base, game_date || ' ' || split_part(end_time, ' ', 1) AS stamp,
            try_strptime(stamp, '%Y.%m.%d %H:%M:%S') AS played_at,
            CASE WHEN len([t FOR t IN [white, black, time_control, game_date, end_time, result] IF t <> '']) < 6
                    THEN 'tag'
                WHEN length(time_control) > 10 OR NOT regexp_matches(base, '/|^\d+$') THEN 'time_control'
                WHEN played_at IS NULL OR NOT regexp_full_match(stamp, '\d{{4}}\.\d\d\.\d\d \d?\d:\d\d:\d\d')
                    THEN 'time'
            END AS reject
        FROM ({READ_PGN_ARCHIVES})
    )
    SELECT file_id, game_no, reject, lower(white) AS white, lower(black) AS black, lower(time_control) AS time_control,
        played_at,
        CASE WHEN contains(base, '/') THEN 'daily' WHEN base::BIGINT > 3600 THEN 'standard'
            WHEN base::BIGINT >= 600 THEN 'rapid' WHEN base::BIGINT >= 180 THEN 'blitz' ELSE 'bullet' END AS time_class,
        CASE result WHEN '1-0' THEN 'W' WHEN '0-1' THEN 'B' ELSE 'D' END AS result
    FROM judged WHERE reject IS NULL
    UNION ALL BY NAME SELECT file_id, game_no, reject FROM judged WHERE reject IS NOT NULL"""

PARSED_MOVES = rf"""
    WITH spaced AS (
        SELECT file_id, game_no,
            regexp_extract_all(regexp_replace(movetext, '\{{[^}}]*\}}?|;[^\n]*', ' ', 'g'), '[()]|[^\s()]+') AS words
        FROM ({READ_PGN_ARCHIVES})
    ), nested AS (
        SELECT *, sum((word = '(')::INTEGER - (word = ')')::INTEGER) OVER game AS balance
        FROM (SELECT file_id, game_no, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM spaced)
        WINDOW game AS (PARTITION BY file_id, game_no ORDER BY n)
    ), main_line AS (
        SELECT *, rtrim(regexp_replace(word, '^\d+\.+|(\$\d+)+$', '', 'g'), '!?') AS token FROM nested
        QUALIFY balance = least(0, min(balance) OVER (PARTITION BY file_id, game_no ORDER BY n))
    ), listed AS (
        SELECT file_id, game_no, arg_min(word, n) AS opening, list(token ORDER BY n) FILTER (token <> '') AS tokens
        FROM main_line WHERE NOT regexp_full_match(word, '\)|\$\d+') GROUP BY ALL
    )
    SELECT file_id, game_no, array_pop_back(tokens) AS moves FROM listed
    WHERE tokens[-1] IN ('1-0', '0-1', '1/2-1/2', '*') AND NOT regexp_matches(opening, '^\d+\.\.\.')
        AND list_max([length(token) FOR token IN tokens]) <= 10"""

PARSE_GAME_TURNS = f"""
    SELECT file_id, game_no, turn::INTEGER AS turn, moves[2 * turn - 1] AS white_move, moves[2 * turn] AS black_move
    FROM (SELECT *, unnest(generate_series(1, (len(moves) + 1) // 2)) AS turn FROM ({PARSED_MOVES}))"""


def game_listing_query(games_table: str, players_table: str) -> str:
    """Return a query that numbers and labels the games in each tournament."""
    return f"""
        SELECT url_id, row_number() OVER (PARTITION BY url_id ORDER BY game_id) AS game_no, game_id,
            w.username AS white, b.username AS black, {_RESULT_TEXT_EXPR} AS result_text,
            printf('Game %d: %s vs %s %s', game_no, white, black, result_text) AS label
        FROM {games_table} JOIN {players_table} w ON w.player_id = white_id JOIN {players_table} b ON b.player_id = black_id
        WHERE url_id IS NOT NULL"""


def movetext_query(games_table: str, turns_table: str) -> str:
    """Return a query that rebuilds each game's movetext from its turns and result."""
    return f"""
        SELECT game_id, count(turn)::INTEGER AS n_turns,
            concat(string_agg(turn || '. ' || white_move || coalesce(' ' || black_move, ''), ' ' ORDER BY turn),
                ' ', {_RESULT_TEXT_EXPR}) AS movetext
        FROM {games_table} LEFT JOIN {turns_table} USING (game_id) GROUP BY game_id, result"""


def with_updated_ratings(players_table: str) -> str:
    """Return a query that applies the latest rating update per player and time class to `players_table`."""
    latest_rating_columns = ", ".join(
        f"""coalesce((SELECT rating FROM updates u WHERE u.username = lower(stored.username) AND u.time_class = '{c}'),
            {c}_rating) AS {c}_rating"""
        for c in TIME_CLASSES
    )
    return f"""
        WITH updates AS (
            SELECT lower(f[1]) AS username, lower(f[2]) AS time_class, {parse_integer("f[3]")} AS rating
            FROM ({split_lines("ratings")}) WHERE len(f) = 3 AND username <> '' AND rating IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY username, time_class ORDER BY file_id DESC, line_no DESC) = 1
        )
        SELECT * REPLACE ({latest_rating_columns}) FROM {players_table} AS stored"""


def missing_keys_query(foreign_keys: dict[str, tuple[str, str]]) -> str:
    """Return a query that counts orphaned rows per missing key, given each child table and its parent keys query."""
    return " UNION ALL ".join(
        f"""
        SELECT '{foreign_key}' AS reference, child::VARCHAR AS missing_key, count(*) AS n_rows
        FROM (SELECT {foreign_key.partition(".")[2]} AS child FROM {child_table})
        WHERE child IS NOT NULL AND child NOT IN ({parent_keys_query}) GROUP BY child"""
        for foreign_key, (child_table, parent_keys_query) in foreign_keys.items()
    )


TOURNAMENT_GAME_LISTING = game_listing_query("games", "players")

REBUILD_MOVETEXT = movetext_query("games", "game_turns")

RANKED_LEADERBOARDS = leaderboards("FROM players")

PLAYERS_AFTER_UPDATES = with_updated_ratings("players")

LEADERBOARDS_STREAM = leaderboards(PLAYERS_AFTER_UPDATES)

CHECK_FOREIGN_KEYS = missing_keys_query(
    {
        "games.white_id": ("games", "SELECT player_id FROM players"),
        "games.black_id": ("games", "SELECT player_id FROM players"),
        "game_turns.game_id": ("game_turns", "SELECT game_id FROM games"),
    }
)

TOURNAMENTS_ALREADY_LOADED = """
    SELECT tournament_url, count(*) AS n_files, EXISTS (FROM games WHERE url_id = tournament_url) AS loaded
    FROM pgn_files WHERE tournament_url IS NOT NULL GROUP BY tournament_url"""
