"""Build the current state of each issue tracker from a log of form posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from rookwork.functions.columns import aliased_columns
from rookwork.functions.forms import parse_form_fields, get_form_value
from rookwork.functions.text import to_integer
from rookwork.operators import scans
from rookwork.operators.relational import with_columns_evaluated_once, last_per_key

ISSUE_KEY = ("tracker_id", "issue_key")
ISSUE_FIELDS = ("issue", "status", "assignee")

# Every tracker is seeded with blank issues keyed 1 to INITIAL_ISSUE_COUNT, all assigned to DEFAULT_ASSIGNEE.
INITIAL_ISSUE_COUNT = 2
DEFAULT_ASSIGNEE = "Default"


def decode_posts(posts: DataFrame) -> DataFrame:
    """Decode form fields and deduplicate posts. Non-integer keys are flagged `rejected`; missing keys default to -1."""
    parsed = with_columns_evaluated_once(posts, _fields=parse_form_fields("body"))
    field_exprs = {
        name: coalesce(get_form_value("_fields", name), lit(""))
        for name in (*ISSUE_FIELDS, "metadata")
    }
    extracted = with_columns_evaluated_once(
        parsed,
        _key=coalesce(get_form_value("_fields", "key"), lit("-1")),
        **field_exprs,
    )
    decoded = extracted.withColumn("issue_key", to_integer("_key")).select(
        "seq", "tracker_id", "issue_key", *field_exprs
    )
    return decoded.distinct().selectExpr("*", "issue_key IS NULL AS rejected")


def build_initial_issues(posts: DataFrame) -> DataFrame:
    """Build the initial issue rows for each tracker in `posts`."""
    return (
        posts.select("tracker_id")
        .distinct()
        .select(
            "tracker_id",
            *aliased_columns(
                issue_key=f"explode(sequence(1L, {INITIAL_ISSUE_COUNT}L))",
                issue="''",
                status="''",
                assignee=f"'{DEFAULT_ASSIGNEE}'",
                last_seq="bigint(NULL)",
            ),
        )
    )


def build_issue_upserts(
    decoded_posts: DataFrame, initial_max_key: str = str(INITIAL_ISSUE_COUNT)
) -> DataFrame:
    """Build one upsert per valid post. `initial_max_key` is a SQL expression for the tracker's prior maximum key.

    A 'new' post is assigned the current maximum key plus 1, and an 'existing' post can raise the maximum
    by referencing an unknown key. This is a counter with a lower bound, so a scan replaces a loop over the posts.
    """
    valid_posts = decoded_posts.where(
        "NOT rejected AND metadata IN ('new', 'existing')"
    )
    max_key_scan = scans.clamped_counter(
        "int(metadata = 'new')",
        "if(metadata = 'existing', issue_key, NULL)",
        start=initial_max_key,
    )
    return scans.with_scans(
        valid_posts, ["tracker_id"], "seq", _highest=max_key_scan
    ).selectExpr(
        "tracker_id",
        "if(metadata = 'new', _highest, issue_key) AS issue_key",
        *ISSUE_FIELDS,
        "seq AS last_seq",
    )


def current_issues(initial_issues: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the latest upsert for each issue, falling back to its initial row."""
    return last_per_key(initial_issues.unionByName(upserts), ISSUE_KEY, ["last_seq"])
