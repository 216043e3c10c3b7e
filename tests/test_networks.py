"""Tests for network forward passes against loop-based reference implementations."""

import math
import subprocess
import sys

import numpy as np
import pytest
from rookwork.models.networks import ConvPool, Dense, Network
from rookwork.plans import neural
from tests.support import assert_same_rows, land

RNG = np.random.default_rng(3)
BATCH = {
    "label": np.array([0, 1, 1, 0, 1, 0]),
    "action": np.array([0.0, 1.0, 1.0, 0.0, 0.0, 1.0]),
    "reward": RNG.normal(size=6) * 3000,
    "done": np.array([False, True, False, False, True, False]),
    "logged_return": np.zeros(6),
    "log_prob": RNG.normal(size=6) - 1,
}
SMALL_IMAGE_NETWORK = Network(
    (ConvPool(2, 3), ConvPool(3, 4), Dense(16, 5, True, 0.2), Dense(5, 2, False, 0.2))
)


def make_deterministic_weights(layer, n_units, fan_in):
    values = [
        2 * math.sin(k * k + layer) / math.sqrt(fan_in) for k in range(n_units * fan_in)
    ]
    return np.reshape(values, (n_units, fan_in))


def compute_dense_outputs(state, layer_sizes):
    for layer, n_units in enumerate(layer_sizes, start=1):
        state = make_deterministic_weights(
            layer, n_units, len(state)
        ) @ state + 0.1 * np.cos(np.arange(n_units) + layer)
        state = state if layer == len(layer_sizes) else np.maximum(state, 0)
    return state


def test_scoring_deduplicates_steps_and_skips_invalid_states(spark, tmp_path):
    cart_state = [0.5, -1.25, 2.0, 0.125]
    pendulum_state = [1.0, 0.25, -8.0]
    states = [
        cart_state,
        cart_state,
        None,
        cart_state[:3],
        [*cart_state[:3], None],
        [*cart_state[:3], math.nan],
        [-math.inf, *cart_state[:3]],
    ]
    steps = [(1, seq, "dqn", state) for seq, state in enumerate(states)]
    steps += [(2, 1, "pendulum", pendulum_state), (3, 1, "c51", cart_state)]
    data_dir = land(tmp_path, agent_steps=steps * 2)

    q = compute_dense_outputs(cart_state, [64, 64, 2])
    assert_same_rows(
        neural.score_q_network(spark, data_dir),
        [(1, seq, *q, int(q[1] > q[0])) for seq in (0, 1)],
    )
    raw_mean, raw_std, value = compute_dense_outputs(pendulum_state, [128, 3])
    policy = (2 * math.tanh(raw_mean), math.log1p(math.exp(raw_std)), value)
    assert_same_rows(neural.score_policy_network(spark, data_dir), [(2, 1, *policy)])
    exp_logits = np.exp(compute_dense_outputs(cart_state, [512, 512, 102])).reshape(
        2, 51
    )
    q = exp_logits @ (0.4 * np.arange(51) - 10) / exp_logits.sum(axis=1)
    assert_same_rows(
        neural.score_distribution_network(spark, data_dir),
        [(3, 1, *q, int(q[1] > q[0]))],
    )


def test_image_scores_match_direct_convolution(spark, tmp_path):
    pixels = np.random.default_rng(7).integers(0, 256, 3072)
    feature_maps = ((pixels / 255 - 0.5) / 0.5).reshape(3, 32, 32)
    for layer, n_channels in enumerate([10, 20, 40], start=1):
        kernels = make_deterministic_weights(layer, n_channels, 9 * len(feature_maps))
        size = feature_maps.shape[1]
        padded = np.pad(feature_maps, [(0, 0), (1, 1), (1, 1)])
        convolved = np.empty((n_channels, size, size))
        for row, column in np.ndindex(size, size):
            convolved[:, row, column] = (
                kernels @ padded[:, row : row + 3, column : column + 3].ravel()
            )
        feature_maps = (
            np.maximum(convolved, 0)
            .reshape(n_channels, size // 2, 2, size // 2, 2)
            .max(axis=(2, 4))
        )
    logits = make_deterministic_weights(5, 10, 100) @ np.maximum(
        make_deterministic_weights(4, 100, 640) @ feature_maps.ravel(), 0
    )

    images = [(n, "test", None, pixels.tolist()) for n in range(70)] + [
        (99, "test", 1, [1, 2])
    ]
    scored_df = (
        neural.score_images(spark, land(tmp_path, images=images))
        .groupBy("predicted", "probability")
        .count()
    )
    assert_same_rows(
        scored_df, [(int(logits.argmax()), 1 / np.exp(logits - logits.max()).sum(), 70)]
    )
