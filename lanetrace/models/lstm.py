"""Executor-side forward and backward passes for a stacked LSTM with a linear head.

Follows Hochreiter and Schmidhuber (1997), with the forget gate of Gers et al. (2000). Each layer
is one weight matrix, with columns for the input, previous hidden state and bias, and rows for the
input, forget, cell and output gates. Activations have shape (units, samples).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise, zip_longest

import numpy as np

# A single tanh call computes all four gates, since sigmoid(a) = (tanh(a / 2) + 1) / 2.
_GATE_FACTORS = (0.5, 0.5, 1, 0.5)

# Target size in bytes of a (units, samples) array per inference batch, chosen to fit in CPU cache.
_BYTES_AT_ONCE = 1 << 16
_CACHE_LINE_BYTES = 64

# Matmuls with this many terms repack the weights on every call, which is slow on a transposed view.
_LARGE_PRODUCT = 1 << 21


def _halve_sigmoid_gates(layer: np.ndarray) -> np.ndarray:
    return (
        layer * np.repeat(_GATE_FACTORS, len(layer) // 4).astype(layer.dtype)[:, None]
    )


def _aligned_zeros(rows: int, n_samples: int, kind: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros, since SIMD access across two cache lines is slow."""
    n_bytes = rows * n_samples * kind.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(kind)
        .reshape(rows, n_samples)
    )


class _InferenceLayer:
    """An inference-only layer that updates in place, using fewer operations than a ``_Step``.

    Its sigmoid activations and output are scaled by two, which downstream weights compensate for.
    """

    def __init__(self, layer: np.ndarray, operands: np.ndarray, input_scale: float):
        units = len(layer) // 4
        input_gate, forget_gate, cell_gate, output_gate = np.split(
            _halve_sigmoid_gates(layer), 4
        )
        reordered = np.vstack([output_gate, input_gate, forget_gate, cell_gate])
        w_input, w_hidden, bias = np.hsplit(reordered, [-units - 1, -1])
        self._weights = np.hstack([w_input * input_scale, bias, w_hidden / 2])
        self._operands = operands
        buffer = _aligned_zeros(5 * units, operands.shape[1], layer.dtype)
        self._gates = buffer[: 4 * units]
        self._sigmoids = buffer[: 3 * units]
        self._release, self._shares, self._parts = np.split(buffer, [units, 3 * units])
        self._proposal, self._cell = np.split(self._parts, 2)
        self.output = operands[-units:]

    def clear(self) -> None:
        """Reset the cell and hidden states to zero."""
        self._cell[:] = self.output[:] = 0

    def forward(self) -> None:
        """Advance one time step using the operands: inputs, bias term and previous ``output``."""
        np.tanh(
            np.matmul(self._weights, self._operands, out=self._gates), out=self._gates
        )
        self._sigmoids += 1
        self._parts *= self._shares
        self._cell += self._proposal
        self._cell *= 0.5
        np.tanh(self._cell, out=self.output)
        self.output *= self._release


def predict(
    layers: Sequence[np.ndarray], head: np.ndarray, histories: np.ndarray
) -> np.ndarray:
    """Predict labels for histories of shape (samples, steps, features), without dropout."""
    n_samples, _, n_features = histories.shape
    predictions = np.empty((n_samples, len(head)), head.dtype)
    items_per_line = _CACHE_LINE_BYTES // head.itemsize
    if not n_samples:
        return predictions
    n_batches = math.ceil(
        n_samples * (head.shape[1] - 1) * head.itemsize / _BYTES_AT_ONCE
    )
    batch_size = math.ceil(n_samples / n_batches / items_per_line) * items_per_line
    # Layers share a buffer: each output follows a bias row of ones and is the next layer's input.
    activations = _aligned_zeros(
        n_features + sum(len(w) // 4 + 1 for w in layers), batch_size, head.dtype
    )
    activations[:], stack, offset = 1, [], 0
    for layer in layers:
        stack.append(
            _InferenceLayer(
                layer, activations[offset:][: layer.shape[1]], 0.5 if stack else 1
            )
        )
        offset += layer.shape[1] - len(layer) // 4
    for start in range(0, n_samples, batch_size):
        batch = histories[start : start + batch_size]
        for layer in stack:
            layer.clear()
        for inputs in np.ascontiguousarray(batch.transpose(1, 2, 0)):
            activations[:n_features, : len(batch)] = inputs
            for layer in stack:
                layer.forward()
        last_hidden = stack[-1].output[:, : len(batch)] / 2
        predictions[start : start + batch_size] = (
            head[:, :-1] @ last_hidden + head[:, -1:]
        ).T
    return predictions


class _Step:
    """A layer's buffers for one time step, reused because allocation adds a third to the cost.

    ``sigmoids`` holds the input, forget and output gates. ``let_by`` holds the values they
    multiply, in the same order: the candidate cell state, the previous cell state and the tanh of
    the current cell state. The backward pass overwrites both, storing the gate gradients in
    ``to_gates``, which shares their memory.
    """

    def __init__(self, operands: np.ndarray, buffer: np.ndarray):
        units = len(buffer) // 6
        self.operands = operands
        self.last_output = operands[-units - 1 : -1]
        self.gates = buffer[: 4 * units]
        self.sigmoids, self.let_by = buffer.reshape(2, 3, units, -1)
        _, self.forget, self.release = self.sigmoids
        self.proposal, self.last_cell, self.squashed = self.let_by
        self.shares, self.parts = self.sigmoids[:2], self.let_by[:2]
        self.to_gates, self.to_shares = buffer[units:-units], self.sigmoids[1:]


class _UnrolledLayer:
    """One layer unrolled over a batch's time steps for backpropagation through time.

    Each step writes its cell state and output directly into the next step's buffers. The gated
    products are recomputed rather than stored, since that takes only one multiplication.
    """

    def __init__(self, layer: np.ndarray, n_samples: int, n_steps: int, is_first: bool):
        def zeros(*shape: int) -> np.ndarray:
            return _aligned_zeros(math.prod(shape), n_samples, layer.dtype).reshape(
                *shape, n_samples
            )

        self._layer, units = layer, len(layer) // 4
        operands = zeros(n_steps + 1, layer.shape[1])
        operands[:, -1] = 1
        self._steps = list(map(_Step, operands, zeros(n_steps + 1, 6 * units)))
        self.inputs = operands[:-1, : -units - 1]
        self._outputs = operands[1:, -units - 1 : -1]
        # Skip the first layer's input gradient, since there are no weights upstream of it.
        self._transposed = layer[:, -units - 1 if is_first else 0 : -1].T
        self._is_large = self._transposed.size * n_samples >= _LARGE_PRODUCT
        grads = zeros(len(self._transposed) + units)
        self._to_inputs, self._to_output, self._to_cell = np.split(
            grads, [-2 * units, -units]
        )
        self._to_operands = grads[:-units]
        self._to_earlier = grads[-2 * units :]
        self._share = np.empty_like(layer)
        # Create these views once, since slicing costs as much as a small layer's arithmetic.
        products = zeros(3, units)
        self._products = products, products[:2], *products

    def forward(self) -> np.ndarray:
        """Compute the outputs of all time steps from ``inputs`` and reset the gradients."""
        self._to_earlier[:] = self._steps[0].last_cell[:] = 0
        self._passed_back = (
            self._transposed.copy() if self._is_large else self._transposed
        )
        input_gate, forget_gate, cell_gate, output_gate = np.split(
            _halve_sigmoid_gates(self._layer), 4
        )
        weights = np.vstack([input_gate, forget_gate, output_gate, cell_gate])
        one = np.array(1, weights.dtype)
        half = np.array(0.5, weights.dtype)
        _, cell_terms, input_term, forget_term, _ = self._products
        for step, next_step in pairwise(self._steps):
            np.tanh(np.matmul(weights, step.operands, step.gates), step.gates)
            np.multiply(np.add(step.sigmoids, one, step.sigmoids), half, step.sigmoids)
            np.multiply(step.shares, step.parts, cell_terms)
            np.tanh(np.add(input_term, forget_term, next_step.last_cell), step.squashed)
            np.multiply(step.release, step.squashed, next_step.last_output)
        return self._outputs

    def backward(self, at: int, upstream_grad: np.ndarray | None) -> np.ndarray:
        """Compute the gate gradients of step ``at`` in place and return its input gradient."""
        step = self._steps[at]
        grad_output = self._to_output
        products, cell_terms, _, _, output = self._products
        grad_cell_gate = step.proposal
        grad_output_gate = step.last_cell
        grad_cell = step.squashed
        if upstream_grad is not None:
            grad_output += upstream_grad
        # For p = s * t with s = sigmoid(a) and t = tanh(b), dp/da = p - p * s and dp/db = s - p * t.
        np.multiply(step.sigmoids, step.let_by, products)
        np.subtract(
            step.sigmoids, np.multiply(products, step.let_by, step.let_by), step.let_by
        )
        grad_cell *= grad_output
        grad_cell += self._to_cell
        np.multiply(grad_cell, step.forget, self._to_cell)
        products -= np.multiply(products, step.sigmoids, step.sigmoids)
        np.multiply(cell_terms, grad_cell, step.to_shares)
        grad_cell_gate *= grad_cell
        np.multiply(output, grad_output, grad_output_gate)
        np.matmul(self._passed_back, step.to_gates, self._to_operands)
        return self._to_inputs

    def gradient(self, first: int) -> np.ndarray:
        """Return the weight gradient. Call this after ``backward`` has reached step ``first``.

        Accumulating it during the backward pass would evict the weights from cache at every step.
        """
        grad_weights = np.zeros_like(self._layer)
        for step in reversed(self._steps[first:-1]):
            grad_weights += np.matmul(step.to_gates, step.operands.T, self._share)
        return grad_weights

    def carried(self) -> float:
        """Return the maximum absolute gradient propagating to earlier time steps."""
        return np.abs(self._to_earlier).max()


class Backpropagation:
    """Computes gradients for one model. ``matrices`` holds its layer weights, then its head."""

    def __init__(self, matrices: Sequence[np.ndarray], dropout: float):
        *self._layers, self._head = matrices
        self._dropout = dropout
        self._shape = None
        self._unrolled: list[_UnrolledLayer] = []

    def __call__(
        self, histories: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, list[np.ndarray]]:
        """Return the batch's mean squared error and its gradient for each weight matrix."""
        last_hidden, masks = self._forward(histories, rng)
        weights = self._head[:, :-1]
        bias = self._head[:, -1:]
        residuals = weights @ last_hidden + bias - labels.T
        grad_output = residuals * (2 / labels.size)
        first_step = self._backward(weights.T @ grad_output, masks)
        grad_layers = [layer.gradient(first_step) for layer in self._unrolled]
        grad_head = np.column_stack(
            [grad_output @ last_hidden.T, grad_output.sum(axis=1)]
        )
        return float(np.square(residuals).mean()), [*grad_layers, grad_head]

    def _forward(self, histories: np.ndarray, rng: np.random.Generator) -> tuple:
        """Return the head's input and each layer's dropout masks for steps whose output is used."""
        if histories.shape != self._shape:
            self._shape, self._unrolled = histories.shape, []
            for i, weights in enumerate(self._layers):
                self._unrolled.append(
                    _UnrolledLayer(weights, *histories.shape[:2], is_first=i == 0)
                )
        self._unrolled[0].inputs[:], masks = histories.transpose(1, 2, 0), []
        scale = self._head.dtype.type(1 / (1 - self._dropout))
        for layer, next_layer in zip_longest(self._unrolled, self._unrolled[1:]):
            outputs = layer.forward()[0 if next_layer else -1 :]
            draws = rng.bit_generator.random_raw(outputs.size // 4 + 1).view(np.uint16)[
                : outputs.size
            ]
            masks.append(
                (draws >= round(self._dropout * 65536)).reshape(outputs.shape) * scale
            )
            activations = np.multiply(
                outputs, masks[-1], out=next_layer.inputs if next_layer else None
            )
        return activations[0], masks

    def _backward(
        self, grad_last_hidden: np.ndarray, masks: Sequence[np.ndarray]
    ) -> int:
        """Backpropagate through time and return the earliest step reached.

        Stops once the gradient falls to machine epsilon relative to its peak. Continuing would only
        produce subnormal floats, which are very slow on CPUs.
        """
        max_grad = 0.0
        eps = np.finfo(grad_last_hidden.dtype).eps
        for steps_back in range(1, self._shape[1] + 1):
            grad = grad_last_hidden
            for layer, mask in zip(reversed(self._unrolled), reversed(masks)):
                upstream_grad = (
                    grad * mask[-steps_back] if steps_back <= len(mask) else None
                )
                grad = layer.backward(self._shape[1] - steps_back, upstream_grad)
            if steps_back % 3 == 1:
                grad_magnitude = max(layer.carried() for layer in self._unrolled)
                if grad_magnitude <= eps * (max_grad := max(max_grad, grad_magnitude)):
                    break
        return self._shape[1] - steps_back
