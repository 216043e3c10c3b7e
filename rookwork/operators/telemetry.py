"""Derive client and room state from the messages that game clients send to a relay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace, when

from rookwork.functions.columns import sql_column_list, aliased_columns
from rookwork.functions.documents import parse_json_object
from rookwork.operators import scans
from rookwork.operators.relational import with_columns_evaluated_once, last_per_key

CLIENT_KEY = ("room_id", "connection")
STATE_COLUMNS = ("x", "y", "vx", "vy", "heading", "thrust_on")
TARGET_COLUMNS = ("target_id", "target_x", "target_y", "target_radius")

MESSAGE_SCHEMA = """local array<struct<v array<double>, r array<double>, rt double, thrustOn int>>,
    global struct<id bigint, p array<double>, r double>"""

# Default (id, x, y, radius) of a room's target until a client places one.
INITIAL_TARGET = (0, 400, 400, 40)
# A rocket has to be slower than this to land on a target.
ROCKET_LANDING_SPEED = 800 / 130

# Fast path: most messages are simple position updates in a fixed layout, which a regex parses much faster
# than the JSON parser. All other messages fall back to the JSON parser.
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?)"
_SIMPLE_STATE_MESSAGE_PATTERN = (
    r'\A\{"local":\[\{"v":\[#,#\],"r":\[#,#\],"rt":#,"thrustOn":([01])\}\]\}\z'.replace(
        "#", _NUMBER_PATTERN
    )
)

_SEATS = 64
_SNAPSHOT_BYTES_PER_TASK = 1 << 27


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `valid`, the sender's state and `speed`, `has_target` and the target columns. Supports streaming input.

    A valid message is a text message containing a JSON object whose `local` array starts with an object.
    For invalid messages, all added columns except `valid` are null.
    """
    fields = aliased_columns(
        valid="_own IS NOT NULL",
        x="get(_own.r, 0)",
        y="get(_own.r, 1)",
        vx="get(_own.v, 0)",
        vy="get(_own.v, 1)",
        heading="_own.rt",
        thrust_on="_own.thrustOn",
        speed="hypot(get(_own.v, 0), get(_own.v, 1))",
        has_target="if(_own IS NULL, NULL, _target IS NOT NULL)",
        target_id="_target.id",
        target_x="get(_target.p, 0)",
        target_y="get(_target.p, 1)",
        target_radius="_target.r",
    )
    return _with_message_parts(messages).select("*", *fields).drop("_own", "_target")


def client_states(messages: DataFrame) -> DataFrame:
    """Return the latest valid message or close event per connection. Supports streaming input.

    Closed connections are kept as tombstones with `open` false, so a late-arriving message cannot reopen them.
    """
    changes = parse_messages(messages).where("valid OR kind = 'close'")
    return last_per_key(
        changes.selectExpr(*CLIENT_KEY, "seq", *STATE_COLUMNS, "valid AS open"),
        CLIENT_KEY,
        ["seq"],
    )


def shared_states(messages: DataFrame) -> DataFrame:
    """Return the latest target per room, which is what a new client receives. Supports streaming input."""
    # Prefilter before parsing: target updates are rare, and must contain the literal key or an escape sequence.
    candidates = messages.where(r"contains(body, 'global') OR contains(body, '\\')")
    target_updates = parse_messages(candidates).where("has_target")
    return last_per_key(
        target_updates.select("room_id", "seq", "connection", *TARGET_COLUMNS),
        ["room_id"],
        ["seq"],
    )


def build_room_rosters(messages: DataFrame) -> DataFrame:
    """Build each room's JSON payload for new clients: the latest target and the state of every open connection.

    Each state appears once, so unlike `build_peer_snapshots` the output size is linear in a room's connections.
    """
    output_columns = aliased_columns(
        n_open="size(roster)",
        connections="array_join(roster.connection, ',')",
        has_global="target IS NOT NULL",
        payload=_payload_sql("array_join(roster.state, ',')"),
    )
    return _aggregate_rosters(messages, decisive="has_target").select(
        "room_id", *output_columns
    )


def build_peer_snapshots(messages: DataFrame) -> DataFrame:
    """Build a JSON payload for each open connection with the latest state of every other client in its room.

    Avoids a self-join on connections. Each room's roster, about the size of one output row, is built once
    and replicated once per task, with the task count scaled to the room's output size. A task processes
    its connections in segments and concatenates the prefix and suffix of each segment only once, so
    building a snapshot costs little more than copying its bytes.
    """
    n_tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    output_bytes = "bigint(size(roster)) * octet_length(concat_ws(',', roster.connection, roster.state))"
    desired_tasks = f"least({output_bytes} div {_SNAPSHOT_BYTES_PER_TASK}, (size(roster) - 1) div {_SEATS}) + 1"
    segments = (
        _aggregate_rosters(messages, decisive="valid")
        .where("size(roster) > 0")
        .selectExpr(
            "*",
            f"int(least({desired_tasks}, {n_tasks})) AS n_shares",
            "size(roster) - 1 AS n_peers",
        )
        .selectExpr("*", "explode(sequence(0, n_shares - 1)) AS share")
        .repartitionById(
            n_tasks, expr(f"(pmod(hash(room_id), {n_tasks}) + share) % {n_tasks}")
        )
        .selectExpr(
            "*",
            f"explode(sequence(share * {_SEATS}, n_peers, n_shares * {_SEATS})) AS first_seat",
        )
    )
    segment_parts = with_columns_evaluated_once(
        segments,
        before=_concat_members("slice(roster, 1, first_seat)", "first_seat > 0"),
        segment=expr(f"slice(roster, first_seat + 1, {_SEATS})"),
        after=_concat_members(
            f"slice(roster, first_seat + {_SEATS + 1}, n_peers)",
            f"first_seat + {_SEATS} <= n_peers",
        ),
    )
    peers_template = f"concat_ws(',', before.#, slice(segment.#, 1, seat), slice(segment.#, seat + 2, {_SEATS}), after.#)"
    snapshot_columns = aliased_columns(
        peers=peers_template.replace("#", "connection"),
        has_global="target IS NOT NULL",
        payload=_payload_sql(peers_template.replace("#", "state")),
    )
    recipients = segment_parts.selectExpr(
        "*", "posexplode(segment.connection) AS (seat, connection)"
    )
    return recipients.select(*CLIENT_KEY, "n_peers", *snapshot_columns)


def target_hits(messages: DataFrame) -> DataFrame:
    """Return messages positioned inside the room's latest preceding target. Rockets must be below landing speed."""
    positions = (
        parse_messages(messages)
        .where("valid")
        .selectExpr(
            "seq",
            *CLIENT_KEY,
            "x",
            "y",
            "speed",
            "game = 'rocket' AS rocket",
            "has_target",
            *TARGET_COLUMNS,
        )
    )
    previous_target = scans.last_non_null(
        f"if(has_target, struct({sql_column_list(TARGET_COLUMNS)}), NULL)"
    ).before()
    defaults = dict(zip(TARGET_COLUMNS, INITIAL_TARGET))
    return (
        scans.with_scans(positions.distinct(), ["room_id"], "seq", _aim=previous_target)
        .withColumns(
            {
                name: expr(f"if(_aim IS NULL, {defaults[name]}, _aim.{name})")
                for name in TARGET_COLUMNS
            }
        )
        .selectExpr("*", "round(hypot(x - target_x, y - target_y), 6) AS distance")
        .where(
            f"distance < target_radius AND (NOT rocket OR speed < {ROCKET_LANDING_SPEED!r}D)"
        )
        .select("seq", *CLIENT_KEY, "target_id", "distance", "speed")
    )


def _with_message_parts(messages: DataFrame) -> DataFrame:
    """Add the first `local` element of a valid message as `_own`, and its `global` as `_target`."""
    numbers = when(
        expr("kind = 'text'"),
        regexp_replace("body", _SIMPLE_STATE_MESSAGE_PATTERN, "$1,$2,$3,$4,$5,$6"),
    )
    # The replacement is shorter than the body only if the regex matched.
    is_fast_path = expr("octet_length(_numbers) < octet_length(body)")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(messages, _numbers=numbers),
        _plain=when(is_fast_path, expr("cast(split(_numbers, ',') AS array<double>)")),
        _body=when(~is_fast_path, parse_json_object("body", MESSAGE_SCHEMA)),
    )
    fast_path_state = "struct(slice(_plain, 1, 2) AS v, slice(_plain, 3, 2) AS r, _plain[4] AS rt, int(_plain[5]) AS thrustOn)"
    return parsed.select(
        *messages.columns,
        *aliased_columns(
            _own=f"if(_plain IS NULL, get(_body.local, 0), {fast_path_state})",
            _target="if(get(_body.local, 0) IS NULL, NULL, _body.global)",
        ),
    )


def _aggregate_rosters(messages: DataFrame, decisive: str) -> DataFrame:
    """Collect each room's open connections, their JSON states, and any target in the last message matching `decisive`."""
    client_aggs = aliased_columns(
        open="max_by(valid, if(valid OR kind = 'close', seq, NULL))",
        report="max_by(body, if(valid, seq, NULL))",
        deciding=f"max(if({decisive}, struct(seq, if(has_target, body, NULL) AS placing), NULL))",
    )
    member_sql = "struct(connection, get_json_object(report, '$.local[0]') AS state)"
    room_aggs = aliased_columns(
        roster=f"sort_array(collect_list({member_sql}) FILTER (WHERE open))",
        target="get_json_object(max(deciding).placing, '$.global')",
    )
    return (
        parse_messages(messages)
        .groupBy(*CLIENT_KEY)
        .agg(*client_aggs)
        .groupBy("room_id")
        .agg(*room_aggs)
    )


def _concat_members(members: str, is_non_empty: str) -> Column:
    """Return a struct of a roster slice's connections and states as comma-separated strings, or null if it is empty."""
    fields_sql = ", ".join(
        f"array_join({members}.{field}, ',') AS {field}"
        for field in ("connection", "state")
    )
    return expr(f"if({is_non_empty}, struct({fields_sql}), NULL)")


def _payload_sql(states: str) -> str:
    global_field = """coalesce(concat('"global":', target, ','), '')"""
    return f"""concat('{{', {global_field}, '"local":[', {states}, ']}}')"""
