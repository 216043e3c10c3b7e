"""Jobs that derive current state from event logs of form posts and relay messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookwork.operators import issues, telemetry
from rookwork.session import run_concurrently
from rookwork.sources.datasets import quarantine, write_report
from rookwork.sources.storage import ScratchDir, resolve_output_folder
from rookwork.sources.tables import read_table, spread
from rookwork.streaming.backfill import backfill
from rookwork.streaming.issues import get_issue_table, keep_issues
from rookwork.streaming.telemetry import (
    get_client_table,
    keep_client_states,
    keep_shared_states,
    get_room_table,
)


def decode_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged form post into issue fields."""
    return issues.decode_posts(spread(read_table(spark, data_dir, "form_posts")))


def issue_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each tracker's posts into its issue table, write the result as `current_issues`, and return it."""
    location = resolve_output_folder(spark, output, "issues")
    with ScratchDir(spark) as scratch:
        posts_df = scratch.keep(decode_form_posts(spark, data_dir))
        current_df = issues.current_issues(
            issues.build_initial_issues(posts_df), issues.build_issue_upserts(posts_df)
        )
        rejected_df = posts_df.where("rejected").selectExpr(
            "* EXCEPT (rejected)", "'key' AS reason"
        )
        report_df, _ = run_concurrently(
            spark,
            lambda: write_report(current_df, location, "current_issues"),
            lambda: quarantine(rejected_df, location, "form_posts", ["seq"]),
        )
    return report_df


def issue_state_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the posts in arrival order and return the resulting issue table."""
    location = resolve_output_folder(spark, output, "issues")
    backfill(
        keep_issues,
        read_table(spark, data_dir, "form_posts"),
        "form_posts",
        "seq",
        location,
    )
    return get_issue_table(location).read()


def parse_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the position, velocity, speed and optional target from each text message."""
    parsed_df = telemetry.parse_messages(
        _read_messages(spark, data_dir).where("kind = 'text'")
    )
    return parsed_df.drop("game", "kind", "body").distinct()


def latest_client_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported state of each open connection."""
    return (
        telemetry.client_states(_read_messages(spark, data_dir))
        .where("open")
        .drop("open")
    )


def latest_client_state_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the messages and return the published state of each open connection."""
    location = resolve_output_folder(spark, output, "client-states")
    backfill(
        keep_client_states,
        read_table(spark, data_dir, "relay_messages"),
        "relay_messages",
        "seq",
        location,
    )
    return get_client_table(location).read().where("open").drop("open")


def latest_shared_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest target in each room, which is the state that a newly connected client receives."""
    return telemetry.shared_states(read_table(spark, data_dir, "relay_messages"))


def latest_shared_state_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the messages and return the published target of each room."""
    location = resolve_output_folder(spark, output, "shared-states")
    backfill(
        keep_shared_states,
        read_table(spark, data_dir, "relay_messages"),
        "relay_messages",
        "seq",
        location,
    )
    return get_room_table(location).read()


def peer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON message for each open connection with the latest state of the other clients in its room."""
    return telemetry.build_peer_snapshots(_read_messages(spark, data_dir))


def room_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each room's JSON message for new clients, with the shared target and every open connection's state."""
    return telemetry.build_room_rosters(_read_messages(spark, data_dir))


def target_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported positions that hit the most recent preceding target in their room."""
    return telemetry.target_hits(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "relay_messages"))
