"""Neural network training and batch inference jobs.

Training jobs write `history` and `weights` reports, with any feature and label scaling folded into the weights.
Options such as `epochs` override the model's default `Schedule`. Scoring jobs take the path to saved `weights`. If it
is omitted, the state and image jobs use `probe_weights`, whose outputs are only useful for smoke-testing a deployment.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rookwork.functions.columns import all_finite, is_finite_vector, aliased_columns
from rookwork.functions.vectors import arg_max, is_image
from rookwork.models import agents, distributions, scoring, supervised
from rookwork.models.fingerprints import compute_graph_fingerprints
from rookwork.models.networks import Network, build_mlp
from rookwork.models.supervised import IMAGE_NETWORK
from rookwork.models.training import Schedule
from rookwork.operators import metrics
from rookwork.operators.episodes import STEP_KEY
from rookwork.operators.molecules import CANDIDATE_KEY, compute_horizon_reward
from rookwork.operators.relational import union_all
from rookwork.operators.sampling import (
    exact_split,
    hold_out_dev,
    random_split,
    three_way,
)
from rookwork.session import run_concurrently
from rookwork.sources.datasets import quarantine, write_report
from rookwork.sources.lines import (
    LINE_KEY,
    parse_numeric_fields,
    parse_numeric_rows,
    read_folder,
    parse_sheet_rows,
)
from rookwork.sources.storage import Folder, materialize, resolve_output_folder
from rookwork.sources.tables import (
    ACCOUNT_KEY,
    CREDIT_FEATURES,
    SONG_FEATURES,
    read_steps,
    read_table,
    spread,
    create_summary_df,
)

_CREDIT_NETWORK = build_mlp([len(CREDIT_FEATURES), 100, 100, 50, 2], dropout=0.1)
_SONG_NETWORK = build_mlp([len(SONG_FEATURES), 100, 50, 25, 1])
_PREDICTED_DEFAULT = "int(p_default > 0.5D) AS predicted"

_VALUE_FIGURES = "mean_value double, return_error double, target_copies bigint"
# Maps each agent to its learner and the schema of the metrics its history records in addition to the loss.
_LEARNERS = {
    "dqn": (agents.PLAIN_Q, _VALUE_FIGURES),
    "c51": (agents.DISTRIBUTIONAL_Q, _VALUE_FIGURES),
    "pendulum": (
        agents.ACTOR_CRITIC,
        "policy_loss double, value_loss double, refused_share double",
    ),
}


def credit_default_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int | None = None,
    updates_per_epoch: int | None = None,
) -> DataFrame:
    """Split the complete, labelled accounts 60/20/20, train a classifier, and predict each probability of default."""
    accounts = materialize(
        exact_split(
            _read_labelled_accounts(spark, data_dir), ACCOUNT_KEY, subset=three_way
        )
    )
    schedule = _override_schedule(
        supervised.CLASSIFIER_SCHEDULE,
        epochs=epochs,
        updates_per_epoch=updates_per_epoch,
    )
    model = supervised.train_classifier(
        accounts, ACCOUNT_KEY, CREDIT_FEATURES, _CREDIT_NETWORK, schedule
    )
    _write_reports(
        resolve_output_folder(spark, output, "credit-model"),
        history=model.history,
        weights=model.weights,
    )
    scored_df = model.result.selectExpr(
        *ACCOUNT_KEY, "subset", "label AS defaulted", "exp(log_probs[1]) AS p_default"
    )
    return scored_df.selectExpr("*", _PREDICTED_DEFAULT)


def score_credit_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Predict the probability of default for every account in the sheet exports using saved weights.

    If `weights` is omitted, the model is trained and saved first. Rows with a missing feature get a null score, and
    lines with the wrong number of fields are quarantined in `quarantine/sheets`.
    """
    location = resolve_output_folder(spark, output, "credit-scores")
    if weights is None:
        credit_default_classifier(spark, data_dir, location.path)
    params = scoring.read_weights(
        spark, _CREDIT_NETWORK, weights or (location / "weights").path
    )
    lines = parse_sheet_rows(
        read_folder(spark, data_dir, "sheets"),
        ["id", "sex", *CREDIT_FEATURES, "defaulted"],
    )
    rejected_df = lines.where("NOT complete").selectExpr(
        *LINE_KEY, "line", "'fields' AS reason"
    )
    quarantine(rejected_df, location, "sheets", [*LINE_KEY, "line"])
    scored_df = scoring.with_outputs_if_finite(
        lines.where("complete"), _CREDIT_NETWORK, params, CREDIT_FEATURES, "logits"
    )
    label_expr = (
        "if(defaulted IN (0D, 1D), try_cast(defaulted AS int), NULL) AS defaulted"
    )
    probabilities_df = scored_df.selectExpr(
        *LINE_KEY, label_expr, "1 / (1 + exp(logits[0] - logits[1])) AS p_default"
    )
    return probabilities_df.selectExpr("*", _PREDICTED_DEFAULT)


def song_year_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 100
) -> DataFrame:
    """Split the complete songs 60/20/20, train a regressor, and predict each song's release year."""
    songs = parse_numeric_rows(
        read_folder(spark, data_dir, "songs"), ["label", *SONG_FEATURES]
    )
    songs = materialize(exact_split(songs, LINE_KEY, subset=three_way))
    model = supervised.train_regressor(
        songs, LINE_KEY, SONG_FEATURES, _SONG_NETWORK, steps
    )
    _write_reports(
        resolve_output_folder(spark, output, "song-model"),
        history=model.history,
        weights=model.weights,
    )
    return model.result.selectExpr(*LINE_KEY, "subset", "label AS year", "prediction")


def score_song_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Predict the release year of every song in the input files, labelled or not, using saved weights.

    If `weights` is omitted, the model is trained and saved first. Rows with a missing feature get a null prediction.
    """
    location = resolve_output_folder(spark, output, "song-scores")
    if weights is None:
        song_year_regressor(spark, data_dir, location.path)
    params = scoring.read_weights(
        spark, _SONG_NETWORK, weights or (location / "weights").path
    )
    songs = parse_numeric_fields(
        read_folder(spark, data_dir, "songs"), ["year", *SONG_FEATURES]
    ).where("complete")
    scored_df = scoring.with_outputs_if_finite(
        songs, _SONG_NETWORK, params, SONG_FEATURES, "outputs"
    )
    return scored_df.selectExpr(*LINE_KEY, "year", "outputs[0] AS prediction")


def train_image_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int | None = None,
    updates_per_epoch: int | None = None,
) -> DataFrame:
    """Train the convolutional network on 80% of the training images, and classify all labelled images.

    Also writes the `predictions` and `test_metrics` reports; the latter contains the test set accuracy.
    """
    location = resolve_output_folder(spark, output, "image-model")
    images = _read_valid_images(spark, data_dir).where("label BETWEEN 0 AND 9")
    train_dev_df = exact_split(
        images.where("subset = 'train'"), ["image_id"], role=hold_out_dev
    )
    all_splits_df = train_dev_df.unionByName(
        images.where("subset = 'test'").selectExpr("*", "subset AS role")
    )
    examples = materialize(
        all_splits_df.selectExpr("image_id", "role AS subset", "label", "pixels")
    )
    schedule = _override_schedule(
        supervised.IMAGE_SCHEDULE, epochs=epochs, updates_per_epoch=updates_per_epoch
    )
    model = supervised.train_image_classifier(examples, ["image_id"], schedule)
    scored_df = write_report(
        model.result.drop("pixels", "log_probs"), location, "predictions"
    )
    test_df = scored_df.where("subset = 'test'").select("subset", "label", "logits")
    test_metrics = metrics.compute_classification_metrics(test_df, ["subset"])
    _write_reports(
        location,
        history=model.history,
        weights=model.weights,
        test_metrics=test_metrics,
    )
    return scored_df.selectExpr(
        "image_id", "subset AS role", "label", "predicted", "probability"
    )


def fit_sigmoid_unit(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 100
) -> DataFrame:
    """Train a single sigmoid unit with squared error loss to predict credit default, and return its weights."""
    model = supervised.fit_sigmoid_unit(
        _read_labelled_accounts(spark, data_dir), ACCOUNT_KEY, CREDIT_FEATURES, steps
    )
    _write_reports(
        resolve_output_folder(spark, output, "sigmoid-unit"),
        history=model.history,
        weights=model.weights,
    )
    return model.result


def train_q_networks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int | None = None,
    updates_per_epoch: int | None = None,
    copy_every: int | None = None,
) -> DataFrame:
    """Train the standard (DQN) and distributional (C51) Q-networks on all logged transitions of their agents.

    Returns metrics per agent, epoch and subset; epoch 0 is the untrained network. The loss may increase because
    the targets shift as values propagate back through the episodes. Track progress with `return_error`, the mean
    absolute error between the Q-value of the action taken and the logged discounted return that followed it.
    """
    overrides = {
        "epochs": epochs,
        "updates_per_epoch": updates_per_epoch,
        "copy_every": copy_every,
    }
    train = partial(
        _train_agent,
        resolve_output_folder(spark, output, "q-networks"),
        data_dir,
        **overrides,
    )
    return union_all(
        run_concurrently(spark, partial(train, "dqn"), partial(train, "c51"))
    )


def train_actor_critic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Train the pendulum agent's policy and value network on all logged ten-step rollouts with the clipped loss.

    Returns the losses per epoch and subset. Epoch 0 is the untrained network.
    """
    return _train_agent(
        resolve_output_folder(spark, output, "actor-critic"),
        data_dir,
        "pendulum",
        epochs=epochs,
    )


def train_candidate_critic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int | None = None,
) -> DataFrame:
    """Train a critic on each candidate molecule's fingerprint and remaining steps, and score every candidate.

    The training target is the horizon reward. About 20% of the candidates are held out as 'test'.
    """
    candidates = read_table(spark, data_dir, "molecule_candidates")
    # Force a sort-merge join: both sides have one row per candidate, but the small input files would otherwise
    # lead Spark to broadcast one side through the driver.
    fingerprints_df = compute_graph_fingerprints(
        spread(candidates), CANDIDATE_KEY
    ).hint("merge")
    examples = random_split(
        compute_horizon_reward(candidates).join(fingerprints_df, list(CANDIDATE_KEY)),
        CANDIDATE_KEY,
        0.8,
    )
    schedule = _override_schedule(supervised.CRITIC_SCHEDULE, epochs=epochs)
    model = supervised.train_candidate_critic(
        materialize(examples), CANDIDATE_KEY, schedule
    )
    _write_reports(
        resolve_output_folder(spark, output, "candidate-critic"),
        history=model.history,
        weights=model.weights,
    )
    return model.result.select(
        *CANDIDATE_KEY, "subset", "steps_left", "reward", "value"
    )


def score_q_network(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Return both Q-values and the greedy action for every logged state of the 'dqn' agent."""
    return _select_action_values(
        _score_states(spark, data_dir, "dqn", agents.Q_NETWORK, weights)
    )


def score_distribution_network(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Return both expected Q-values and the greedy action for every logged state of the 'c51' agent."""
    scored_df = _score_states(
        spark, data_dir, "c51", agents.DISTRIBUTIONAL_Q_NETWORK, weights
    )
    return _select_action_values(
        scored_df.withColumn("outputs", distributions.expected_values("outputs"))
    )


def score_policy_network(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Return the policy mean, policy standard deviation and critic value for every logged 'pendulum' state."""
    scored_df = _score_states(
        spark, data_dir, "pendulum", agents.POLICY_NETWORK, weights
    )
    output_columns = aliased_columns(
        policy_mean=f"{agents.MAX_TORQUE!r}D * tanh(outputs[0])",
        policy_deviation="greatest(outputs[1], 0) + log1p(exp(-abs(outputs[1])))",
        state_value="outputs[2]",
    )
    return scored_df.select(*STEP_KEY, *output_columns).dropDuplicates(list(STEP_KEY))


def score_images(
    spark: SparkSession, data_dir: str, weights: str | None = None
) -> DataFrame:
    """Return the predicted class and its probability for every valid image."""
    params = _load_parameters(spark, IMAGE_NETWORK, weights, bias_scale=0.0)
    scored_df = scoring.with_outputs(
        spread(_read_valid_images(spark, data_dir)),
        IMAGE_NETWORK,
        params,
        "pixels",
        "logits",
    )
    return metrics.with_predicted_class(scored_df).select(
        "image_id", "predicted", "probability"
    )


def _read_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_table(spark, data_dir, "credit_accounts").where(
        all_finite(CREDIT_FEATURES)
    )
    return accounts.where("defaulted IN (0, 1)").selectExpr(
        *ACCOUNT_KEY, *CREDIT_FEATURES, "defaulted AS label"
    )


def _read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images").where(is_image("pixels"))


def _override_schedule(schedule: Schedule, **changes: int | None) -> Schedule:
    return schedule._replace(
        **{name: value for name, value in changes.items() if value is not None}
    )


def _train_agent(
    location: Folder, data_dir: str, agent: str, **changes: int | None
) -> DataFrame:
    spark, (learner, metrics_schema) = location.spark, _LEARNERS[agent]
    learner = learner._replace(schedule=_override_schedule(learner.schedule, **changes))
    fit_result = agents.fit_agent(read_steps(spark, data_dir, agent), learner)
    schema = f"agent string, epoch int, subset string, updates bigint, n_rows bigint, loss double, {metrics_schema}"
    history = create_summary_df(
        spark, [record | {"agent": agent} for record in fit_result.history], schema
    )
    weights = scoring.weights_table(spark, learner.objective.network, fit_result.params)
    _write_reports(location / agent, history=history, weights=weights)
    return history


def _score_states(
    spark: SparkSession,
    data_dir: str,
    agent: str,
    network: Network,
    weights: str | None,
) -> DataFrame:
    states = read_steps(spark, data_dir, agent).where(
        is_finite_vector("state", network.layers[0].fan_in)
    )
    return scoring.with_outputs(
        states, network, _load_parameters(spark, network, weights), "state", "outputs"
    )


def _select_action_values(scored_df: DataFrame) -> DataFrame:
    output_columns = [
        *aliased_columns(q_0="outputs[0]", q_1="outputs[1]"),
        arg_max("outputs").alias("best_action"),
    ]
    return scored_df.select(*STEP_KEY, *output_columns).dropDuplicates(list(STEP_KEY))


def _load_parameters(
    spark: SparkSession, network: Network, weights: str | None, bias_scale: float = 0.1
) -> np.ndarray:
    return (
        scoring.read_weights(spark, network, weights)
        if weights
        else scoring.probe_weights(network, bias_scale)
    )


def _write_reports(location: Folder, **reports: DataFrame) -> None:
    run_concurrently(
        location.spark,
        *(partial(write_report, df, location, name) for name, df in reports.items()),
    )
