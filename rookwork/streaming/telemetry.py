"""Streaming jobs that track connection and room state from relay messages, which may arrive out of order.

Both use streaming aggregations, so a high-volume room is partially aggregated map-side before its state is updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookwork.operators import telemetry
from rookwork.sources.changes import ChangeLog
from rookwork.sources.storage import Folder
from rookwork.streaming.sinks import start

_CLIENTS_SCHEMA = """room_id bigint, connection string, seq bigint, x double, y double, vx double, vy double,
    heading double, thrust_on int, open boolean"""
_ROOMS_SCHEMA = """room_id bigint, seq bigint, connection string, target_id bigint, target_x double,
    target_y double, target_radius double"""


def get_client_table(location: Folder) -> ChangeLog:
    """Return the table of published connection states. A row with `open` set to false is a tombstone."""
    return ChangeLog(location / "clients", _CLIENTS_SCHEMA, telemetry.CLIENT_KEY)


def get_room_table(location: Folder) -> ChangeLog:
    """Return the table of published room targets."""
    return ChangeLog(location / "rooms", _ROOMS_SCHEMA, ["room_id"])


def keep_client_states(
    messages: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Upsert state changes and tombstones into the client table after each batch."""
    states = telemetry.client_states(messages)
    return start(
        states, location, "clients", get_client_table(location).upsert, available_now
    )


def keep_shared_states(
    messages: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Upsert each room's latest target into the room table after each batch."""
    states = telemetry.shared_states(messages)
    return start(
        states, location, "rooms", get_room_table(location).upsert, available_now
    )
