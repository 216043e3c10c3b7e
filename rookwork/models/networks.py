"""Forward and backward passes of small neural networks, run by a task on a single batch.

A network's parameters are stored as one flat vector, which makes them easy to broadcast, sum and average. Between
layers the batch is the last axis, so that convolutions copy long contiguous slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

_KERNEL_OFFSETS = tuple(product(range(3), repeat=2))


class Dense(NamedTuple):
    """A fully connected layer. During training, `dropout` is applied to its input."""

    fan_in: int
    n_units: int
    relu: bool = True
    dropout: float = 0.0

    def forward(
        self,
        x: np.ndarray,
        weight: np.ndarray,
        bias: np.ndarray,
        seeds: np.ndarray | None,
    ) -> tuple:
        """Return the layer's output and the cached values needed by `backward`."""
        dropout_mask = 1.0
        if self.dropout and seeds is not None:
            random_bits = hashed(seeds, np.arange(len(x))[:, None])
            dropout_mask = (random_bits >= int(self.dropout * 2**64)) / x.dtype.type(
                1 - self.dropout
            )
            x = x * dropout_mask
        y = weight @ x + bias[:, None]
        y = np.maximum(y, 0) if self.relu else y
        return y, (x, y, dropout_mask)

    def backward(
        self, grad: np.ndarray, weight: np.ndarray, cache: tuple, is_first_layer: bool
    ) -> tuple:
        """Return the input, weight and bias gradients. The input gradient is None for the first layer."""
        x, y, dropout_mask = cache
        grad = grad * (y > 0) if self.relu else grad
        return (
            None if is_first_layer else weight.T @ grad * dropout_mask,
            grad @ x.T,
            grad.sum(axis=1),
        )


class ConvPool(NamedTuple):
    """A zero-padded 3x3 convolution over square images, followed by ReLU and 2x2 max pooling."""

    n_channels: int
    n_units: int

    @property
    def fan_in(self) -> int:
        return 9 * self.n_channels

    def forward(
        self,
        x: np.ndarray,
        weight: np.ndarray,
        bias: np.ndarray,
        seeds: np.ndarray | None,
    ) -> tuple:
        """See `Dense.forward`. The convolution is a single matrix product of the weights and patches (im2col)."""
        side = math.isqrt(len(x) // self.n_channels)
        n = x.shape[1]
        padded = np.pad(
            x.reshape(self.n_channels, side, side, n), [(0, 0), (1, 1), (1, 1), (0, 0)]
        )
        patches = np.stack(
            [padded[:, r : r + side, c : c + side] for r, c in _KERNEL_OFFSETS], axis=1
        )
        patches = patches.reshape(self.fan_in, -1)
        y, pool_masks = weight @ patches, []
        # Pool adjacent rows, then adjacent columns. Bias and ReLU can be applied afterwards, to a quarter of the values.
        for stride in (side * n, n):
            even, odd = y.reshape(-1, 2, stride).swapaxes(0, 1)
            pool_masks.append(even >= odd)
            y = np.maximum(even, odd)
        y = np.maximum(y.reshape(self.n_units, -1) + bias[:, None], 0).reshape(-1, n)
        return y, (patches, pool_masks, y, padded.shape)

    def backward(
        self, grad: np.ndarray, weight: np.ndarray, cache: tuple, is_first_layer: bool
    ) -> tuple:
        """See `Dense.backward`. The gradient flows only to the maximum of each pooling window."""
        patches, pool_masks, y, padded_shape = cache
        grad = grad * (y > 0)
        bias_grad = grad.reshape(self.n_units, -1).sum(axis=1)
        for mask in reversed(pool_masks):
            grad = grad.reshape(mask.shape)
            grad = np.stack([grad * mask, grad * ~mask], axis=1)
        grad = grad.reshape(self.n_units, -1)
        if is_first_layer:
            return None, grad @ patches.T, bias_grad
        side, n = padded_shape[1] - 2, padded_shape[3]
        patch_grad = (weight.T @ grad).reshape(self.n_channels, 9, side, side, n)
        padded_grad = np.zeros(padded_shape, grad.dtype)
        for offset, (r, c) in enumerate(_KERNEL_OFFSETS):
            padded_grad[:, r : r + side, c : c + side] += patch_grad[:, offset]
        return padded_grad[:, 1:-1, 1:-1].reshape(-1, n), grad @ patches.T, bias_grad


class Network(NamedTuple):
    """A sequential network. `decode` first expands inputs stored in a compact form, such as bytes or bits."""

    layers: tuple[Dense | ConvPool, ...]
    decode: Callable[[np.ndarray], np.ndarray] = np.asarray

    @property
    def n_parameters(self) -> int:
        return sum((layer.fan_in + 1) * layer.n_units for layer in self.layers)

    def unpack(self, params: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield views of each layer's weights (one row per unit) and biases."""
        start = 0
        for layer in self.layers:
            bias_start = start + layer.fan_in * layer.n_units
            yield params[start:bias_start].reshape(layer.n_units, -1), params[
                bias_start : bias_start + layer.n_units
            ]
            start = bias_start + layer.n_units

    def random_parameters(self, seed: int) -> np.ndarray:
        """Return initial float32 parameters, sampled uniformly from +/- 1 / sqrt(fan-in)."""
        rng = np.random.default_rng(seed)
        samples = [
            rng.uniform(-1, 1, (layer.fan_in + 1) * layer.n_units) / layer.fan_in**0.5
            for layer in self.layers
        ]
        return np.concatenate(samples).astype(np.float32)

    def forward(
        self, params: np.ndarray, inputs: np.ndarray, seeds: np.ndarray | None = None
    ):
        """Return one output row per input row, and the caches for `backward`. Dropout requires one seed per row."""
        x = np.ascontiguousarray(self.decode(inputs).T, params.dtype)
        caches = []
        for depth, (layer, (weight, bias)) in enumerate(
            zip(self.layers, self.unpack(params))
        ):
            x, cache = layer.forward(
                x, weight, bias, None if seeds is None else hashed(seeds, depth)
            )
            caches.append((layer, weight, cache))
        return x.T, caches

    def backward(self, caches: list, output_grad: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to all parameters, summed over the batch."""
        grad, param_grads = output_grad.T, []
        for depth, (layer, weight, cache) in reversed(list(enumerate(caches))):
            grad, weight_grad, bias_grad = layer.backward(
                np.asarray(grad, weight.dtype), weight, cache, depth == 0
            )
            param_grads[:0] = [weight_grad.ravel(), bias_grad]
        return np.concatenate(param_grads)


def build_mlp(sizes: Sequence[int], dropout: float = 0.0) -> Network:
    """Build a ReLU MLP with a linear output layer. `sizes[0]` is the input size; dropout follows each hidden layer."""
    output_depth = len(sizes) - 2
    shapes = enumerate(pairwise(sizes))
    return Network(
        tuple(
            Dense(*shape, depth < output_depth, dropout if depth else 0.0)
            for depth, shape in shapes
        )
    )


def hashed(values: np.ndarray, *salts: np.ndarray | int) -> np.ndarray:
    """Hash each non-negative integer with the salts into 64 pseudorandom bits, using the SplitMix64 constants."""
    bits = values.astype(np.uint64)
    for salt in salts:
        bits = bits + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
        bits ^= bits >> 31
    return bits


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis. Numerically stable for very large logits."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
