"""Model evaluation metrics over logged predictions, each computed as a grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rookwork.functions.columns import aliased_columns
from rookwork.functions.vectors import arg_max, log_softmax
from rookwork.operators.relational import top_k_per_group


def with_predicted_class(df: DataFrame) -> DataFrame:
    """Add `log_probs`, the `predicted` class and its `probability`, all derived from `logits`."""
    scored = df.withColumns(
        {"predicted": arg_max("logits"), "log_probs": log_softmax("logits")}
    )
    return scored.selectExpr("*", "exp(log_probs[predicted]) AS probability")


def compute_classification_metrics(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy and mean negative log-likelihood from `logits`, over rows with a valid class `label`."""
    return (
        with_predicted_class(df.where("label >= 0 AND label < size(logits)"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                accuracy="avg(int(predicted = label))",
                mean_nll="avg(0 - log_probs[label])",
            )
        )
    )


def compute_regression_metrics(
    df: DataFrame, group_cols: Sequence[str], tolerance: float = 1e-5
) -> DataFrame:
    """Compute MSE, RMSE, R-squared and the fraction of rows where `prediction` is within `tolerance` of `label`."""
    aggregated = (
        df.selectExpr("*", "label - prediction AS _error")
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                mse="avg(_error * _error)",
                _variance="if(min(label) < max(label), var_pop(label), NULL)",
                hit_share=f"avg(int(abs(_error) < {tolerance!r}D))",
            )
        )
    )
    derived_metrics = aliased_columns(
        rmse="sqrt(mse)", r2="1 - try_divide(mse, _variance)"
    )
    return aggregated.select(
        *group_cols, "n_rows", "mse", *derived_metrics, "hit_share"
    )


def compute_learning_curve(
    batches: DataFrame, group_cols: Sequence[str], plot_every: int = 5
) -> DataFrame:
    """Average `loss` and `accuracy` per `epoch` and `subset`, weighted by batch `size` to handle partial batches."""
    return (
        batches.groupBy(*group_cols, "epoch", "subset")
        .agg(
            *aliased_columns(
                n_batches="count(*)",
                n_rows="sum(size)",
                loss="sum(loss * size) / sum(size)",
                accuracy="sum(accuracy * size) / sum(size)",
            )
        )
        .selectExpr("*", f"epoch = 1 OR epoch % {plot_every} = 0 AS plotted")
    )


def compute_elite_stats(
    trials: DataFrame, group_cols: Sequence[str], tie_break: str, k: int = 10
) -> DataFrame:
    """Compute the mean and population variance of `parameter` over each group's top `k` trials by `score`."""
    aggregates = aliased_columns(
        n_elite="int(count(*))",
        min_score="min(score)",
        mean="avg(parameter)",
        variance="var_pop(parameter)",
    )
    elite_stats = (
        top_k_per_group(trials, group_cols, [desc("score"), tie_break], k)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )
    return (
        trials.groupBy(*group_cols)
        .agg(*aliased_columns(n_trials="count(*)"))
        .join(elite_stats, list(group_cols))
    )
