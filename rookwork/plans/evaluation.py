"""Jobs that evaluate logged model outputs, training batches and search trials; each file is one model or search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookwork.functions.text import to_integer, to_number
from rookwork.operators import metrics
from rookwork.operators.relational import with_columns_evaluated_once
from rookwork.sources.lines import (
    LINE_KEY,
    parse_labelled_logits,
    parse_numeric_rows,
    read_folder,
    parse_text_fields,
)


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, its probability and the log-probabilities for each row of logits."""
    predictions_df = metrics.with_predicted_class(
        parse_labelled_logits(read_folder(spark, data_dir, "logits"))
    )
    return predictions_df.select(*LINE_KEY, "predicted", "probability", "log_probs")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and mean negative log-likelihood from its logits."""
    return metrics.compute_classification_metrics(
        parse_labelled_logits(read_folder(spark, data_dir, "logits")), ["file_id"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE, RMSE, R-squared and exact-match rate of each model's forecasts."""
    forecasts_df = parse_numeric_rows(
        read_folder(spark, data_dir, "forecasts"), ["label", "prediction"]
    )
    return metrics.compute_regression_metrics(forecasts_df, ["file_id"])


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-batch logs into loss and accuracy per training run, epoch and subset."""
    fields_df = parse_text_fields(
        read_folder(spark, data_dir, "batches"),
        ["_epoch", "subset", "_size", "_loss", "_accuracy"],
    )
    batches_df = with_columns_evaluated_once(
        fields_df.where("complete AND subset IN ('train', 'dev')"),
        epoch=to_integer("_epoch"),
        size=to_integer("_size"),
        loss=to_number("_loss"),
        accuracy=to_number("_accuracy"),
    )
    valid_df = batches_df.where("epoch > 0 AND size > 0").dropna(
        subset=["loss", "accuracy"]
    )
    return metrics.compute_learning_curve(valid_df, ["file_id"])


def elite_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parameter's mean and variance over the ten highest-scoring trials of each search."""
    trials_df = parse_numeric_rows(
        read_folder(spark, data_dir, "trials"), ["parameter", "score"]
    )
    return metrics.compute_elite_stats(trials_df, ["file_id"], tie_break="line_no")
