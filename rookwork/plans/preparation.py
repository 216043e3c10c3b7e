"""Preprocessing jobs that profile, scale, split and encode data for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookwork.functions.columns import all_finite
from rookwork.functions.vectors import is_image, scaled_pixels
from rookwork.operators import features, profiling, sampling
from rookwork.session import run_concurrently
from rookwork.sources.datasets import quarantine, write_csv
from rookwork.sources.lines import (
    LINE_KEY,
    parse_json_lines,
    parse_numeric_fields,
    read_folder,
    parse_sheet_rows,
)
from rookwork.sources.storage import ScratchDir, materialize, resolve_output_folder
from rookwork.sources.tables import (
    ACCOUNT_KEY,
    CREDIT_FEATURES,
    SONG_FEATURES,
    read_table,
    spread,
)

_CREDIT_COLUMNS = (*CREDIT_FEATURES, "defaulted")


def prepare_credit_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the credit sheets as CSV with IDs dropped and features min-max scaled; return the rows as read back."""
    location = resolve_output_folder(spark, output, "credit-sheets")
    lines = parse_sheet_rows(
        read_folder(spark, data_dir, "sheets"), ["id", "sex", *_CREDIT_COLUMNS]
    )
    label_expr = (
        "if(defaulted IN (0D, 1D), try_cast(defaulted AS int), NULL) AS defaulted"
    )
    with ScratchDir(spark) as scratch:
        parsed_df = scratch.keep(
            lines.selectExpr(
                *LINE_KEY,
                "if(complete, NULL, line) AS line",
                *CREDIT_FEATURES,
                label_expr,
            )
        )
        rejected_df = parsed_df.where("line IS NOT NULL").selectExpr(
            *LINE_KEY, "line", "'fields' AS reason"
        )
        valid_df = parsed_df.where("line IS NULL").select(*_CREDIT_COLUMNS)
        scaled_df = features.minmax_scale(
            valid_df, profiling.collect_column_stats(valid_df, CREDIT_FEATURES)
        )
        prepared_df, _ = run_concurrently(
            spark,
            lambda: write_csv(scaled_df, location, "prepared"),
            lambda: quarantine(rejected_df, location, "sheets", [*LINE_KEY, "line"]),
        )
    return prepared_df


def profile_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, range and outliers per column of the headerless song files; position 0 is the year."""
    columns = ["year", *SONG_FEATURES]
    songs = (
        parse_numeric_fields(read_folder(spark, data_dir, "songs"), columns)
        .where("complete")
        .select(*columns)
    )
    return profiling.profile_columns(materialize(songs), columns).drop(
        "column_name", "lower_bound", "upper_bound"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the credit accounts, per column and overall."""
    return profiling.profile_nulls(_read_accounts(spark, data_dir), _CREDIT_COLUMNS)


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per column, the fraction of all accounts more than three standard deviations from the mean."""
    return profiling.profile_columns(
        _read_accounts(spark, data_dir), _CREDIT_COLUMNS
    ).selectExpr(
        "column_name",
        "lower_bound",
        "upper_bound",
        "n_outliers",
        "round(try_divide(n_outliers, n_rows), 3) AS share",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of accounts for each `defaulted` label."""
    return profiling.compute_class_balance(_read_accounts(spark, data_dir), "defaulted")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-defaulted accounts plus an equal number of defaulted accounts sampled with replacement."""
    return sampling.oversample_minority(
        _read_accounts(spark, data_dir), ACCOUNT_KEY, "defaulted"
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each account to a subset under each of three exact-size split schemes."""
    return sampling.exact_split(
        _read_accounts(spark, data_dir).select(*ACCOUNT_KEY),
        ACCOUNT_KEY,
        three_way=sampling.three_way,
        dev_split=sampling.hold_out_dev,
        test_split=sampling.hold_out_test,
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a subset using a reproducible, approximately 70/30 split."""
    return sampling.random_split(
        _read_accounts(spark, data_dir).select(*ACCOUNT_KEY, "defaulted"), ACCOUNT_KEY
    )


def assign_minibatches(
    spark: SparkSession, data_dir: str, epochs: int = 3
) -> DataFrame:
    """Shuffle the accounts for each epoch and return each account's position and minibatch (batch size 128)."""
    return sampling.assign_minibatches(
        _read_accounts(spark, data_dir).select(*ACCOUNT_KEY), ACCOUNT_KEY, 128, epochs
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each student's major as a label index, with 0 for the most frequent."""
    records = parse_json_lines(
        read_folder(spark, data_dir, "students"), "Major string"
    ).where("record IS NOT NULL")
    return features.index_labels(
        materialize(records.selectExpr(*LINE_KEY, "record.Major AS major")), "major"
    )


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for complete accounts, indexing features with up to four distinct values as categorical."""
    complete_df = _read_accounts(spark, data_dir).where(all_finite(CREDIT_FEATURES))
    return features.index_categoricals(complete_df, CREDIT_FEATURES).select(
        *ACCOUNT_KEY, "features", "n_categorical"
    )


def normalize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid images with pixel values scaled to [-1, 1]."""
    images = spread(read_table(spark, data_dir, "images").where(is_image("pixels")))
    return images.select("image_id", "label", scaled_pixels("pixels").alias("pixels"))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_accounts").drop("sex")
