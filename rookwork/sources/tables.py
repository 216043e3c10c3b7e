"""Schemas and readers for the landing tables, each stored as a `<table>.parquet` dataset in the data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Feature columns of a credit card account, in schema order.
CREDIT_FEATURES = (
    "credit_limit",
    "education",
    "marital",
    "housing",
    "age",
    "delay_1",
    "delay_2",
    "delay_3",
    "bill_1",
    "bill_2",
    "paid_1",
    "paid_2",
)
ACCOUNT_KEY = ("account_id",)
# Audio feature columns that follow the release year in a song file.
SONG_FEATURES = tuple(f"sound_{position}" for position in range(1, 13))

# Partition column of incrementally ingested tables, with one partition per delivery.
DELIVERY_COLUMN = "delivery"

SCHEMAS = {
    "api_responses": "response_id bigint, url string, status int, body string, fetched_at timestamp_ntz",
    "pgn_files": "file_id bigint, tournament_url string, content string",
    "players": """player_id string, username string, name string, title string, country string, fide int,
        daily_rating int, rapid_rating int, blitz_rating int, bullet_rating int""",
    "games": """game_id bigint, white_id string, black_id string, played_at timestamp_ntz, time_class string,
        time_control string, result string, url_id string""",
    "game_turns": "game_id bigint, turn int, white_move string, black_move string",
    "file_lines": "file_id bigint, line_no int, folder string, line string",
    "credit_accounts": f"account_id bigint, sex int, {' double, '.join(CREDIT_FEATURES)} double, defaulted int",
    "images": "image_id bigint, subset string, label int, pixels array<smallint>",
    "agent_steps": """run_id bigint, seq bigint, agent string, state array<float>, action double, reward double,
        done boolean, loss double, value double, log_prob double, new_log_prob double, mu double, sigma double,
        q array<float>, next_q array<float>, logits array<float>, next_logits array<float>""",
    "molecule_candidates": """decision_id bigint, candidate_no int, step int, quality double, logp double,
        sa double, logit double, value double, atoms array<string>,
        bonds array<struct<a int, b int, bond_order int>>, ring_sizes array<int>""",
    "form_posts": "seq bigint, tracker_id bigint, body string",
    "relay_messages": "seq bigint, room_id bigint, game string, connection string, kind string, body string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return (
        spark.read.schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
        .drop(DELIVERY_COLUMN)
    )


def read_steps(spark: SparkSession, data_dir: str, *agents: str) -> DataFrame:
    """Read the logged steps for the given agents, or for all agents if none are given."""
    steps = read_table(spark, data_dir, "agent_steps")
    return steps.where(steps["agent"].isin(*agents)) if agents else steps


def read_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from `input_dir` using a landing table's schema."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        input_dir, recursiveFileLookup=True
    )


def spread(df: DataFrame) -> DataFrame:
    """Rebalance `df` before expensive per-row work if its partitions would leave at least half of the cores idle.

    Large inputs already have enough partitions and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.hint("rebalance")


def create_summary_df(
    spark: SparkSession, records: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side results, such as coefficients or row counts."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(struct_type.names, record))
        for record in records
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1) if row_dicts else df
