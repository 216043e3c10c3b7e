"""Streaming job that updates the issue tables from incoming form posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rookwork.functions.columns import aliased_columns
from rookwork.operators import issues
from rookwork.operators.joins import lookup_join
from rookwork.session import run_concurrently
from rookwork.sources.changes import STATE_BUCKETS, ChangeLog
from rookwork.sources.datasets import quarantine
from rookwork.sources.storage import Folder, ScratchDir
from rookwork.streaming.sinks import start

_ISSUES_SCHEMA = "tracker_id bigint, issue_key bigint, issue string, status string, assignee string, last_seq bigint"
_TRACKERS_SCHEMA = "tracker_id bigint, applied_seq bigint, highest_key bigint"


def get_issue_table(location: Folder) -> ChangeLog:
    """Return the table of current issues for all trackers, bucketed by tracker."""
    return ChangeLog(
        location / "issues", _ISSUES_SCHEMA, issues.ISSUE_KEY, STATE_BUCKETS
    )


def keep_issues(
    posts: DataFrame, location: Folder, available_now: bool = False
) -> StreamingQuery:
    """Apply posts to the issue table. Each tracker's posts must arrive in `seq` order across batches."""
    return start(
        posts, location, "issues", partial(apply_posts, location), available_now
    )


def apply_posts(location: Folder, posts: DataFrame, batch_id: int) -> None:
    """Apply one batch, quarantining rejected posts and late posts (`seq` at or below the tracker's `applied_seq`).

    The only state required is `applied_seq` and `highest_key` for each tracker in the batch, as of the previous batch.
    """
    tracker_table = ChangeLog(
        location / "trackers", _TRACKERS_SCHEMA, ["tracker_id"], STATE_BUCKETS
    )
    posts_with_state = lookup_join(
        issues.decode_posts(posts),
        tracker_table.read(before=batch_id, of=posts),
        ["tracker_id"],
    )
    posts_with_state = posts_with_state.fillna(
        {"highest_key": issues.INITIAL_ISSUE_COUNT}
    ).selectExpr(
        "*",
        "CASE WHEN rejected THEN 'key' WHEN seq <= applied_seq THEN 'late' END AS reason",
    )
    with ScratchDir(location.spark) as scratch:
        posts_with_state = scratch.keep(posts_with_state)
        initial_issues = issues.build_initial_issues(
            posts_with_state.where("applied_seq IS NULL")
        )
        upserts = issues.build_issue_upserts(
            posts_with_state.where("reason IS NULL"), "highest_key"
        )
        changed_issues = scratch.keep(issues.current_issues(initial_issues, upserts))
        tracker_state = (
            posts_with_state.selectExpr(
                "tracker_id",
                "greatest(seq, applied_seq) AS last_seq",
                "highest_key AS issue_key",
            )
            .unionByName(changed_issues.select("tracker_id", "last_seq", "issue_key"))
            .groupBy("tracker_id")
            .agg(
                *aliased_columns(
                    applied_seq="max(last_seq)", highest_key="max(issue_key)"
                )
            )
        )
        invalid_posts = posts_with_state.where("reason IS NOT NULL").drop(
            "rejected", "applied_seq", "highest_key"
        )
        run_concurrently(
            location.spark,
            lambda: get_issue_table(location).upsert(changed_issues, batch_id),
            lambda: tracker_table.upsert(tracker_state, batch_id),
            lambda: quarantine(invalid_posts, location, "form_posts", ["seq"]),
        )
