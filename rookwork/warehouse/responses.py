"""Transform raw API responses into candidate rows for the tournaments, players, clubs and memberships tables.

Links between responses, which an API client would follow one request at a time, are resolved with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, struct, when

from rookwork.functions.columns import aliased_columns
from rookwork.functions.documents import blank_to_null, parse_json_object
from rookwork.operators.joins import lookup_join, semi_join
from rookwork.operators.relational import with_columns_evaluated_once, first_per_key
from rookwork.warehouse.schema import PLAYERS, TIME_CLASSES


class BodySpec(NamedTuple):
    """The schema of one kind of response body and the fields to extract from it.

    `texts` maps text columns to JSON paths; blank values become null. `others` maps columns to SQL over `{body}`.
    """

    schema: str
    texts: dict[str, str]
    others: dict[str, str]


BODY_SPECS = {
    "tournament": BodySpec(
        """url string, name string, players array<struct<username string>>, settings struct<
            time_control string, time_class string, type string, is_rated boolean, is_official boolean>""",
        {"url_id": "url", "name": "name"}
        | {key: f"settings.{key}" for key in ("time_control", "time_class", "type")},
        {
            "is_rated": "{body}.settings.is_rated",
            "is_official": "{body}.settings.is_official IS TRUE",
            "roster": "{body}.players.username",
        },
    ),
    "player": BodySpec(
        "player_id string, username string, name string, title string, country string, fide int",
        {key: key for key in ("player_id", "username", "name", "title")},
        {"country_url": "lower({body}.country)", "fide": "nullif({body}.fide, 0)"},
    ),
    "stats": BodySpec(
        ", ".join(f"chess_{c} struct<last struct<rating int>>" for c in TIME_CLASSES),
        {},
        {
            f"{c}_rating": f"nullif({{body}}.chess_{c}.last.rating, 0)"
            for c in TIME_CLASSES
        },
    ),
    "club_list": BodySpec(
        "clubs array<struct<`@id` string>>", {}, {"club_urls": "{body}.clubs.`@id`"}
    ),
    "club": BodySpec(
        "club_id string, name string, country string",
        {"club_id": "club_id", "name": "name"},
        {"country_url": "lower({body}.country)"},
    ),
    "country": BodySpec("name string", {"country": "name"}, {}),
}
RESPONSE_KINDS = tuple(BODY_SPECS)

# Extract a URL's resource path by case-insensitive suffix (used by the loads), or as everything after the first '/pub/'.
PATH_SUFFIX_SQL = r"""regexp_extract(
    lower(url), r'/pub/((?:tournament|player|club|country)/[^/]++|player/[^/]++/(?:stats|clubs))\z')"""
PATH_AFTER_ROOT_SQL = "lower(regexp_extract(url, '(?s)/pub/(.*)'))"

_KIND_SQL = """CASE
    WHEN size(_path) NOT IN (2, 3) OR get(_path, 1) = '' THEN NULL
    WHEN size(_path) = 2 AND _path[0] IN ('tournament', 'player', 'club', 'country') THEN _path[0]
    WHEN _path[0] = 'player' AND get(_path, 2) = 'stats' THEN 'stats'
    WHEN _path[0] = 'player' AND get(_path, 2) = 'clubs' THEN 'club_list'
END"""


def parse_responses(
    responses: DataFrame,
    kinds: Sequence[str] | None = None,
    path: str = PATH_SUFFIX_SQL,
) -> DataFrame:
    """Derive `kind`, `resource` and `reject` for each response, and parse its body into a column named after the kind.

    `reject` is 'url', 'status', 'body' or null. If `kinds` is given, only responses of those kinds are returned.
    Duplicate responses are retained because downstream steps deduplicate by key.
    """
    with_path = with_columns_evaluated_once(
        responses, _path=expr(f"split({path}, '/')")
    )
    classified = with_columns_evaluated_once(
        with_path, kind=expr(_KIND_SQL)
    ).selectExpr("*", "if(kind IS NULL, NULL, _path[1]) AS resource")
    if kinds is not None:
        classified = classified.where(col("kind").isin(*kinds))
    kinds = kinds or RESPONSE_KINDS
    body_columns = {
        kind: when(
            expr(f"kind = '{kind}' AND status = 200"),
            parse_json_object("body", BODY_SPECS[kind].schema),
        )
        for kind in kinds
    }
    reject_sql = f"""CASE
        WHEN kind IS NULL THEN 'url'
        WHEN status IS DISTINCT FROM 200 THEN 'status'
        WHEN {" AND ".join(f"{kind} IS NULL" for kind in kinds)} THEN 'body'
    END"""
    return (
        with_columns_evaluated_once(classified, **body_columns)
        .withColumns(
            {"url": lower("url"), "reject": expr(reject_sql)}
            | {kind: _extract_body_fields(kind) for kind in kinds}
        )
        .select("response_id", "url", "kind", "resource", "reject", *kinds)
    )


def flag_earliest_responses(parsed: DataFrame) -> DataFrame:
    """Return one row per response, with `earliest` flagging the first accepted response per kind and resource."""
    deduplicated = parsed.select("response_id", "kind", "resource", "reject").distinct()
    earliest_ids = (
        deduplicated.where("reject IS NULL")
        .groupBy("kind", "resource")
        .agg(*aliased_columns(response_id="min(response_id)"))
    )
    flagged = deduplicated.join(
        earliest_ids.selectExpr("response_id", "true AS earliest"),
        "response_id",
        "left",
    )
    return flagged.fillna({"earliest": False})


def accepted(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the valid responses of one kind, with their body fields flattened into columns."""
    return parsed.where(f"kind = '{kind}' AND reject IS NULL").select(
        "response_id", "url", "resource", f"{kind}.*"
    )


def build_tournament_rows(parsed: DataFrame) -> DataFrame:
    """Build a tournaments row from each tournament response."""
    return accepted(parsed, "tournament").drop("url", "resource", "roster")


def build_player_rows(parsed: DataFrame) -> DataFrame:
    """Build a players row from each player response, enriched with the country name and the four ratings."""
    players = (
        accepted(parsed, "player")
        .distinct()
        .withColumn("url", expr("concat(url, '/stats')"))
    )
    ratings = _deduplicate_responses(accepted(parsed, "stats").drop("resource"), "url")
    return _join_country(lookup_join(players, ratings, ["url"]), parsed).select(
        "response_id", "resource", *PLAYERS.columns
    )


def filter_rostered_players(df: DataFrame, parsed: DataFrame) -> DataFrame:
    """Keep the rows whose `resource` matches a username on any tournament roster."""
    usernames = accepted(parsed, "tournament").selectExpr("explode(roster) AS username")
    return semi_join(
        df, usernames.selectExpr("lower(username) AS resource").distinct(), ["resource"]
    )


def build_club_rows(parsed: DataFrame) -> DataFrame:
    """Build a clubs row from the first occurrence of each club URL in the players' club lists."""
    club_refs = first_per_key(
        _explode_player_clubs(parsed).drop("resource"),
        ["url"],
        ["response_id", "position"],
    )
    clubs = _deduplicate_responses(
        accepted(parsed, "club").drop("url"), "resource"
    ).withColumnRenamed("resource", "slug")
    return _join_country(lookup_join(club_refs, clubs, ["slug"], "inner"), parsed).drop(
        "slug"
    )


def build_membership_rows(parsed: DataFrame) -> DataFrame:
    """Return the distinct (player_id, club_id) pairs for players on tournament rosters."""
    players = filter_rostered_players(
        accepted(parsed, "player").select("response_id", "resource", "player_id"),
        parsed,
    )
    clubs = accepted(parsed, "club").selectExpr(
        "response_id", "resource AS slug", "club_id"
    )
    club_refs = _explode_player_clubs(parsed).select("resource", "slug").distinct()
    members = lookup_join(
        club_refs, _deduplicate_responses(players, "resource"), ["resource"], "inner"
    )
    return (
        lookup_join(members, _deduplicate_responses(clubs, "slug"), ["slug"], "inner")
        .select("player_id", "club_id")
        .distinct()
    )


def _extract_body_fields(kind: str) -> Column:
    _, text_paths, sql_templates = BODY_SPECS[kind]
    return struct(
        *(
            blank_to_null(f"{kind}.{path}", "body", f"$.{path}").alias(name)
            for name, path in text_paths.items()
        ),
        *aliased_columns(
            **{name: sql.format(body=kind) for name, sql in sql_templates.items()}
        ),
    )


def _explode_player_clubs(parsed: DataFrame) -> DataFrame:
    club_lists = accepted(parsed, "club_list")
    exploded = club_lists.selectExpr(
        "response_id", "resource", "posexplode(club_urls) AS (position, url)"
    )
    return exploded.selectExpr(
        "*", "lower(substring_index(url, '/', -1)) AS slug"
    ).where("slug != ''")


def _join_country(df: DataFrame, parsed: DataFrame) -> DataFrame:
    countries = accepted(parsed, "country").selectExpr(
        "response_id", "url AS country_url", "country"
    )
    return lookup_join(
        df, _deduplicate_responses(countries, "country_url"), ["country_url"]
    ).drop("country_url")


def _deduplicate_responses(responses: DataFrame, key: str) -> DataFrame:
    return first_per_key(responses, [key], ["response_id"]).drop("response_id")
