"""Supervised neural models. Each model is fitted on the 'train' `subset` only, then used to score all rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rookwork.functions.randomness import DEFAULT_SEED
from rookwork.models.fingerprints import N_BITS, pack_observation, unpack_observations
from rookwork.models.networks import (
    ConvPool,
    Dense,
    Network,
    log_softmax,
    build_mlp,
    sigmoid,
)
from rookwork.models.scoring import weights_table, with_outputs
from rookwork.models.shards import Batch, CachedShards
from rookwork.models.training import (
    Fit,
    Objective,
    Schedule,
    fit_full_batch,
    fit_minibatches,
)
from rookwork.operators.features import feature_array, minmax_scale, standardize
from rookwork.operators.metrics import with_predicted_class
from rookwork.operators.profiling import ColumnStats, collect_column_stats
from rookwork.sources.tables import create_summary_df

# Three convolution stages and two dense layers. Pixel bytes are scaled to [-1, 1].
IMAGE_NETWORK = Network(
    (
        ConvPool(3, 10),
        ConvPool(10, 20),
        ConvPool(20, 40),
        Dense(640, 100, True, 0.2),
        Dense(100, 10, False, 0.2),
    ),
    decode=lambda pixels: pixels / 127.5 - 1,
)
CANDIDATE_CRITIC = Network(
    build_mlp([N_BITS + 1, 64, 32, 1]).layers, decode=unpack_observations
)

CLASSIFIER_SCHEDULE = Schedule(epochs=50, updates_per_epoch=3, min_batch=128)
IMAGE_SCHEDULE = Schedule(epochs=50, updates_per_epoch=4, min_batch=100)
CRITIC_SCHEDULE = Schedule(epochs=10, updates_per_epoch=12, min_batch=64)

_EPOCH_HISTORY_SCHEMA = (
    "epoch int, subset string, n_rows bigint, loss double, accuracy double"
)
_STEP_HISTORY_SCHEMA = "step int, loss double"


class TrainingResult(NamedTuple):
    """The output of a training run: the result DataFrame, the metric history, and the network's weights."""

    result: DataFrame
    history: DataFrame
    weights: DataFrame


def train_classifier(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    network: Network,
    schedule: Schedule = CLASSIFIER_SCHEDULE,
) -> TrainingResult:
    """Train a classifier on `label` and add the `with_predicted_class` columns. The weights take unscaled features."""
    feature_stats = collect_column_stats(df.where("subset = 'train'"), features)
    examples_df = _build_scaled_examples(
        df.where("subset != 'test'"), key, feature_stats
    )
    with CachedShards(examples_df, key) as shards:
        fit = fit_minibatches(
            shards, Objective(network, negative_log_likelihood), schedule
        )
    fit = fit._replace(params=_fold_input_scaling(network, fit.params, feature_stats))
    scored_df = with_predicted_class(
        with_outputs(df, network, fit.params, feature_array(features), "logits")
    )
    return _build_training_result(scored_df, network, fit, _EPOCH_HISTORY_SCHEMA)


def train_image_classifier(
    images_df: DataFrame, key: Sequence[str], schedule: Schedule = IMAGE_SCHEDULE
) -> TrainingResult:
    """Train a classifier to predict `label` from `pixels`, and add the `with_predicted_class` columns.

    Metrics are recorded for epoch 1 and every fifth epoch.
    """
    examples_df = images_df.where("subset != 'test'").select(
        *key, "subset", "label", col("pixels").alias("inputs")
    )
    objective = Objective(IMAGE_NETWORK, negative_log_likelihood)
    eval_epochs = {1, *range(5, schedule.epochs + 1, 5)}
    with CachedShards(examples_df, key) as shards:
        fit = fit_minibatches(shards, objective, schedule, eval_epochs)
    scored_df = with_predicted_class(
        with_outputs(images_df, IMAGE_NETWORK, fit.params, "pixels", "logits")
    )
    return _build_training_result(scored_df, IMAGE_NETWORK, fit, _EPOCH_HISTORY_SCHEMA)


def train_regressor(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    network: Network,
    steps: int = 100,
    learning_rate: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> TrainingResult:
    """Train a regressor on `label` with squared error loss, and add a `prediction` column.

    The loss in the history is computed on the standardised label. The weights map unscaled inputs to unscaled outputs.
    """
    train_df = df.where("subset = 'train'")
    column_stats = collect_column_stats(train_df, [*features, "label"])
    label_stats = column_stats.pop("label")
    examples_df = standardize(
        _build_scaled_examples(train_df, key, column_stats),
        {"label": label_stats},
        if_constant=0.0,
    )
    with CachedShards(examples_df, key) as shards:
        fit = fit_full_batch(
            shards,
            Objective(network, squared_error),
            network.random_parameters(seed),
            steps,
            learning_rate,
        )
    fit = fit._replace(
        params=_fold_output_scaling(
            network, _fold_input_scaling(network, fit.params, column_stats), label_stats
        )
    )
    scored_df = with_outputs(
        df, network, fit.params, feature_array(features), "_outputs"
    )
    return _build_training_result(
        scored_df.selectExpr("*", "_outputs[0] AS prediction").drop("_outputs"),
        network,
        fit,
        _STEP_HISTORY_SCHEMA,
    )


def train_candidate_critic(
    candidates_df: DataFrame, key: Sequence[str], schedule: Schedule = CRITIC_SCHEDULE
) -> TrainingResult:
    """Train a critic to predict `reward` from fingerprint `bits` and `steps_left` (squared error), and add `value`."""
    observations_df = candidates_df.withColumn(
        "inputs", pack_observation("bits", "steps_left")
    )
    examples_df = observations_df.select(
        *key, "subset", "inputs", col("reward").alias("label")
    )
    with CachedShards(examples_df, key) as shards:
        fit = fit_minibatches(
            shards, Objective(CANDIDATE_CRITIC, squared_error), schedule
        )
    scored_df = with_outputs(
        observations_df, CANDIDATE_CRITIC, fit.params, "inputs", "_outputs"
    )
    result_df = scored_df.selectExpr("*", "_outputs[0] AS value").drop(
        "inputs", "_outputs"
    )
    return _build_training_result(
        result_df,
        CANDIDATE_CRITIC,
        fit,
        "epoch int, subset string, n_rows bigint, loss double",
    )


def fit_sigmoid_unit(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    steps: int = 100,
    learning_rate: float = 0.01,
) -> TrainingResult:
    """Fit a zero-initialised sigmoid unit to `label` on standardised features. The result has one row per `term`."""
    network = build_mlp([len(features), 1])
    examples_df = standardize(
        df, collect_column_stats(df, features), if_constant=0.0
    ).select(
        *key,
        "label",
        lit("train").alias("subset"),
        feature_array(features).alias("inputs"),
    )
    objective = Objective(network, squared_error_of_sigmoid)
    with CachedShards(examples_df, key) as shards:
        fit = fit_full_batch(
            shards, objective, np.zeros(network.n_parameters), steps, learning_rate
        )
    terms = [
        (*term, last_step["loss"])
        for last_step in fit.history[-1:]
        for term in zip([*features, "bias"], fit.params)
    ]
    result_df = create_summary_df(
        df.sparkSession, terms, "term string, weight double, loss double"
    )
    return _build_training_result(result_df, network, fit, _STEP_HISTORY_SCHEMA)


def squared_error(outputs: np.ndarray, batch: Batch) -> tuple[Batch, np.ndarray]:
    """Return the per-row squared error against `label`, and its gradient."""
    error = outputs - batch["label"][:, None]
    return {"loss": error[:, 0] ** 2}, 2 * error


def squared_error_of_sigmoid(
    outputs: np.ndarray, batch: Batch
) -> tuple[Batch, np.ndarray]:
    """Return the per-row squared error of a sigmoid unit, and its gradient. This is not logistic regression."""
    activation = sigmoid(outputs)
    metrics, grad = squared_error(activation, batch)
    return metrics, grad * activation * (1 - activation)


def negative_log_likelihood(
    outputs: np.ndarray, batch: Batch
) -> tuple[Batch, np.ndarray]:
    """Return the per-row loss and accuracy, and the loss gradient. `label` is a zero-based class index."""
    log_probs = log_softmax(outputs)
    one_hot = batch["label"][:, None] == np.arange(outputs.shape[1])
    return {
        "loss": -log_probs[one_hot],
        "accuracy": outputs.argmax(axis=1) == batch["label"],
    }, np.exp(log_probs) - one_hot


def _build_scaled_examples(
    df: DataFrame, key: Sequence[str], feature_stats: dict[str, ColumnStats]
) -> DataFrame:
    """Min-max scale the features into `inputs`. The networks compute in float32, so the cast halves the input size."""
    scaled_df = minmax_scale(df, feature_stats, if_constant=0.0)
    return scaled_df.select(
        *key,
        "subset",
        "label",
        feature_array(list(feature_stats)).cast("array<float>").alias("inputs"),
    )


def _fold_input_scaling(
    network: Network, params: np.ndarray, feature_stats: dict[str, ColumnStats]
) -> np.ndarray:
    """Fold min-max scaling into the first layer, so that the weights can be used without preprocessing."""
    params = params.astype(np.float64)
    weight, bias = next(network.unpack(params))
    weight *= [
        0.0 if stats.low == stats.high else 1 / (stats.high - stats.low)
        for stats in feature_stats.values()
    ]
    bias -= weight @ [stats.low or 0.0 for stats in feature_stats.values()]
    return params


def _fold_output_scaling(
    network: Network, params: np.ndarray, label_stats: ColumnStats
) -> np.ndarray:
    """Fold the label's mean and standard deviation into the last layer."""
    params = params.astype(np.float64)
    *_, (weight, bias) = network.unpack(params)
    if label_stats.n_values:
        weight *= label_stats.population_deviation
        bias[:] = bias * label_stats.population_deviation + label_stats.mean
    return params


def _build_training_result(
    result_df: DataFrame, network: Network, fit: Fit, history_schema: str
) -> TrainingResult:
    spark = result_df.sparkSession
    return TrainingResult(
        result_df,
        create_summary_df(spark, fit.history, history_schema),
        weights_table(spark, network, fit.params),
    )
