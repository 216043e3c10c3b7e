"""Reporting jobs for a loaded warehouse, located at the `warehouse` path."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from rookwork.functions.columns import aliased_columns
from rookwork.operators.relational import union_all
from rookwork.plans import chess, loads
from rookwork.session import run_concurrently
from rookwork.sources.datasets import write_report
from rookwork.sources.storage import resolve_output_folder
from rookwork.sources.tables import read_table
from rookwork.warehouse.schema import GAMES, TOURNAMENTS
from rookwork.warehouse.store import Warehouse

# SQL expressions that map each report to the common (subject, number, detail) schema.
_REPORT_COLUMNS = {
    "listing": ("url_id", "game_no", "label"),
    "movetext": ("string(game_id)", "n_turns", "movetext"),
    "leaderboard": ("time_class", "rank", "concat(username, '|', rating)"),
    "audit": ("reference", "n_rows", "missing_key"),
    "export": ("table_tag", "NULL", "cells"),
}


def report_loaded_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the warehouse, update its ratings, write all reports, and return the union of the rows read back.

    The reports are `listing`, `movetext`, `leaderboard`, the `quarantine/orphans` audit and the `xml` export.
    """
    warehouse = resolve_output_folder(spark, warehouse, "warehouse").path
    location = resolve_output_folder(spark, output, "reports")
    loads.ingest_tournaments(spark, data_dir, warehouse, count_rows=False)
    loads.update_ratings(spark, data_dir, warehouse)
    job_kwargs = {"spark": spark, "data_dir": data_dir, "warehouse": warehouse}
    report_dfs = run_concurrently(
        spark,
        partial(
            write_report,
            chess.tournament_game_listing(**job_kwargs),
            location,
            "listing",
        ),
        partial(
            write_report, chess.rebuild_movetext(**job_kwargs), location, "movetext"
        ),
        partial(
            write_report,
            chess.ranked_leaderboards(**job_kwargs),
            location,
            "leaderboard",
        ),
        partial(chess.check_foreign_keys, output=location.path, **job_kwargs),
        partial(loads.export_warehouse_xml, output=location.path, **job_kwargs),
    )
    return union_all(
        [
            df.select(
                *aliased_columns(
                    report=f"'{name}'",
                    subject=subject,
                    number=f"bigint({number})",
                    detail=detail,
                )
            )
            for df, (name, (subject, number, detail)) in zip(
                report_dfs, _REPORT_COLUMNS.items(), strict=True
            )
        ]
    )


def list_tournaments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each tournament's URL ID and name from `warehouse`, or from the landed responses if it is omitted."""
    if warehouse is None:
        return loads.load_tournaments(spark, data_dir).select("url_id", "name")
    return (
        Warehouse.existing(spark, warehouse).read(TOURNAMENTS).select("url_id", "name")
    )


def warehouse_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    url_id: str | None = None,
    game_id: int | None = None,
) -> DataFrame:
    """List a loaded warehouse's tournaments, the games of tournament `url_id`, and the moves of `game_id`.

    A lookup with a missing or unknown key returns no rows. If `warehouse` is omitted, a new one is loaded first, and
    the keys default to the earliest archive's tournament and the latest game.
    """
    if warehouse is None:
        warehouse = resolve_output_folder(spark, None, "warehouse").path
        loads.ingest_tournaments(spark, data_dir, warehouse)
        if url_id is None:
            tournament_files = read_table(spark, data_dir, "pgn_files").where(
                "tournament_url IS NOT NULL"
            )
            url_id = tournament_files.agg(min_by("tournament_url", "file_id")).first()[
                0
            ]
        if game_id is None:
            game_id = (
                Warehouse.existing(spark, warehouse)
                .read(GAMES)
                .agg(F.max("game_id"))
                .first()[0]
            )
    results = {
        "tournaments": list_tournaments(spark, data_dir, warehouse).selectExpr(
            "bigint(NULL)", "url_id"
        )
    }
    if url_id is not None:
        results["games"] = chess.tournament_game_listing(
            spark, data_dir, warehouse, url_id
        ).select("game_id", "label")
    if game_id is not None:
        results["movetext"] = chess.rebuild_movetext(
            spark, data_dir, warehouse, game_id
        ).select("game_id", "movetext")
    return union_all(
        [
            df.toDF("game_id", "answer").selectExpr(f"'{name}' AS lookup", "*")
            for name, df in results.items()
        ]
    )
