"""Parse and apply manually entered rating updates, and compute leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit, lower

from rookwork.functions.columns import aliased_columns
from rookwork.functions.text import to_integer
from rookwork.operators.joins import lookup_join
from rookwork.operators.relational import top_k_per_group, union_all
from rookwork.sources.datasets import quarantine
from rookwork.sources.lines import LINE_KEY, parse_text_fields
from rookwork.sources.storage import Folder
from rookwork.warehouse.schema import PLAYERS, TIME_CLASSES

LEADERBOARD_SIZE = 10


def parse_updates(lines_df: DataFrame) -> DataFrame:
    """Parse 'username, class, rating' lines. Usernames and classes are lowercased; invalid lines get a reject `reason`."""
    fields_df = parse_text_fields(lines_df, ["username", "time_class", "rating"])
    normalized_df = fields_df.withColumns(
        {
            "username": lower("username"),
            "time_class": lower("time_class"),
            "rating": to_integer("rating"),
        }
    )
    reason_sql = f"""CASE
        WHEN NOT complete THEN 'fields'
        WHEN username = '' THEN 'username'
        WHEN time_class NOT IN {TIME_CLASSES} THEN 'class'
        WHEN rating IS NULL THEN 'rating'
    END"""
    return normalized_df.select(
        *LINE_KEY,
        "line",
        "username",
        "time_class",
        "rating",
        *aliased_columns(reason=reason_sql),
    )


def quarantine_updates(location: Folder, parsed_df: DataFrame) -> None:
    """Quarantine the lines rejected by `parse_updates`."""
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        *LINE_KEY, "line", "reason"
    )
    quarantine(rejected_df, location, "ratings", [*LINE_KEY, "line"])


def apply_updates(players_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply the latest accepted update per username and time class, flagging players whose ratings `changed`."""
    latest_rating_sql = "max_by(rating, struct(file_id, line_no))"
    rating_aggs = aliased_columns(
        **{
            f"_{c}": f"{latest_rating_sql} FILTER (WHERE time_class = '{c}')"
            for c in TIME_CLASSES
        }
    )
    latest_ratings_df = updates_df.groupBy(*aliased_columns(_user="username")).agg(
        *rating_aggs
    )
    changed_sql = " OR ".join(
        f"coalesce(_{c}, {c}_rating) IS DISTINCT FROM {c}_rating" for c in TIME_CLASSES
    )
    return (
        lookup_join(
            players_df.selectExpr("*", "lower(username) AS _user"),
            latest_ratings_df,
            ["_user"],
        )
        .selectExpr("*", f"{changed_sql} AS changed")
        .withColumns(
            {f"{c}_rating": coalesce(f"_{c}", f"{c}_rating") for c in TIME_CLASSES}
        )
        .select(*PLAYERS.columns, "changed")
    )


def create_leaderboard_views(
    spark: SparkSession, players_table: str, persistent: bool = False
) -> DataFrame:
    """Create a view `<players_table>_<class>_leaderboard` per time class, unless it exists; return their union.

    The views reference the table by name, so they stay current when it is replaced.
    """
    leaderboard_dfs = []
    for time_class in TIME_CLASSES:
        view_name = f"{players_table}_{time_class}_leaderboard"
        if not spark.catalog.tableExists(view_name):
            spark.sql(f"""
                CREATE {"" if persistent else "TEMPORARY"} VIEW {view_name} AS
                SELECT username, {time_class}_rating AS rating FROM {players_table} WHERE {time_class}_rating != 0
                ORDER BY rating DESC, username LIMIT {LEADERBOARD_SIZE}""")
        leaderboard_dfs.append(
            spark.table(view_name).withColumn("time_class", lit(time_class))
        )
    return union_all(leaderboard_dfs)


def unpivot_ratings(players_df: DataFrame) -> DataFrame:
    """Unpivot ratings to one row per player and time class. Ratings of 0 or null mean unrated and are dropped."""
    wide_df = players_df.select(
        "username", *aliased_columns(**{c: f"{c}_rating" for c in TIME_CLASSES})
    )
    return wide_df.unpivot("username", None, "time_class", "rating").where(
        "rating != 0"
    )


def rank_top_ratings(
    ratings_df: DataFrame, k: int = LEADERBOARD_SIZE, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` ratings per time class and `within` group. Ties are broken by username, so `rank` is unique."""
    ranked_df = top_k_per_group(
        ratings_df, [*within, "time_class"], [desc("rating"), "username"], k
    )
    return ranked_df.select(*within, "time_class", "rank", "username", "rating")
