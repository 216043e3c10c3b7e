"""DuckDB SQL equivalents of the relay jobs in `plans.events`. DuckDB cannot decode invalid UTF-8 in form posts."""

from __future__ import annotations

from rookwork.plans.shared_sql import json_number, json_object

_MESSAGES = f"""
    SELECT seq, room_id, game, connection, kind, doc IS NOT NULL AS valid,
        {json_number("doc", "$.local[0].r[0]")} AS x, {json_number("doc", "$.local[0].r[1]")} AS y,
        {json_number("doc", "$.local[0].v[0]")} AS vx, {json_number("doc", "$.local[0].v[1]")} AS vy,
        {json_number("doc", "$.local[0].rt")} AS heading,
        {json_number("doc", "$.local[0].thrustOn", "INTEGER")} AS thrust_on, sqrt(vx * vx + vy * vy) AS speed,
        CASE WHEN valid THEN json_type(doc, '$.global') IS NOT DISTINCT FROM 'OBJECT' END AS has_target,
        {json_number("doc", "$.global.id", "BIGINT")} AS target_id, {json_number("doc", "$.global.p[0]")} AS target_x,
        {json_number("doc", "$.global.p[1]")} AS target_y, {json_number("doc", "$.global.r")} AS target_radius
    FROM (
        SELECT *, CASE WHEN kind = 'text' AND json_type(parsed, '$.local[0]') = 'OBJECT' THEN parsed END AS doc
        FROM (SELECT DISTINCT *, {json_object("body")} AS parsed FROM relay_messages))"""

PARSE_TELEMETRY = (
    f"SELECT * EXCLUDE (game, kind) FROM ({_MESSAGES}) WHERE kind = 'text'"
)

LATEST_CLIENT_STATE = f"""
    SELECT room_id, connection, seq, x, y, vx, vy, heading, thrust_on FROM ({_MESSAGES}) WHERE valid OR kind = 'close'
    QUALIFY seq = max(seq) OVER (PARTITION BY room_id, connection) AND valid"""

LATEST_CLIENT_STATE_STREAM = LATEST_CLIENT_STATE

LATEST_SHARED_STATE = f"""
    SELECT room_id, seq, connection, target_id, target_x, target_y, target_radius FROM ({_MESSAGES}) WHERE has_target
    QUALIFY seq = max(seq) OVER (PARTITION BY room_id)"""

LATEST_SHARED_STATE_STREAM = LATEST_SHARED_STATE

TARGET_HITS = f"""
    WITH messages AS MATERIALIZED (FROM ({_MESSAGES}) WHERE valid)
    SELECT m.seq, m.room_id, m.connection, if(t.seq IS NULL, 0, t.target_id) AS target_id,
        round(sqrt((m.x - if(t.seq IS NULL, 400, t.target_x)) ^ 2 + (m.y - if(t.seq IS NULL, 400, t.target_y)) ^ 2), 6)
            AS distance,
        m.speed
    FROM messages m ASOF LEFT JOIN (FROM messages WHERE has_target) t ON m.room_id = t.room_id AND m.seq > t.seq
    WHERE distance < if(t.seq IS NULL, 40, t.target_radius) AND (m.game <> 'rocket' OR m.speed < 800 / 130)"""
