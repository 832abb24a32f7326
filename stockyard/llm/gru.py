"""A bidirectional GRU for byte-level sequence labelling.

Inputs are byte arrays of shape (time, sequence). Both directions run in a single loop along an extra array axis.
Gates and candidates use the softsign activation, x / (1 + |x|), which costs a sixth of tanh and trains as well here.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Padding byte. It never occurs in UTF-8, and its update gate is saturated, so it leaves the hidden state unchanged.
PAD = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_NUM_BYTE_VALUES = 256


class Weights(NamedTuple):
    inputs: np.ndarray  # (gate, direction * byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)


def init_weights(n_units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    inputs = sample_normal(0.3, 3, 2 * _NUM_BYTE_VALUES, n_units)
    # Bias the update gates so that the units' initial memory timescales range from 2 to about 30 bytes.
    inputs[_UPDATE] += np.geomspace(1, 15, n_units, dtype=np.float32) - 1
    inputs[_UPDATE, [PAD, _NUM_BYTE_VALUES + PAD]] = 1e12
    recurrent = sample_normal(0.5 / n_units**0.5, 3, 2, n_units, n_units)
    outputs = sample_normal(0.1, 2, n_labels, n_units)
    return Weights(inputs, recurrent, outputs, np.zeros((n_labels, 1), np.float32))


def probabilities(weights: Weights, sequences: np.ndarray) -> np.ndarray:
    """Return label probabilities of shape (label, time, sequence), with zeros at padded positions."""
    return _softmax(
        weights, _compute_hidden_states(weights, _bidirectional_indices(sequences))
    ) * (sequences != PAD)


def compute_gradients(
    weights: Weights, sequences: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute mean cross-entropy gradients by backpropagation through time. `labels` has one label per position."""
    indices = _bidirectional_indices(sequences)
    tape = []
    mask = sequences != PAD
    states = _compute_hidden_states(weights, indices, tape)
    n_labels, n_units = weights.outputs.shape[1:]

    d_logits = _softmax(weights, states) - (
        np.arange(n_labels)[:, None, None] == labels
    )
    d_logits *= mask / max(mask.sum(), 1)
    d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, n_labels, -1)
    d_state_from_outputs = (d_logits.mT @ weights.outputs).reshape(states.shape)

    d_gates = np.empty((3, *indices.shape, n_units), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = 0
    for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
        [*enumerate(tape)]
    ):
        d_state = d_state + d_state_from_outputs[:, step]
        d_gates[_UPDATE, step] = (
            d_state * (prev_state - candidate) * _gate_derivative(update)
        )
        d_gates[_CANDIDATE, step] = d_candidate = (
            d_state * (1 - update) * (1 - np.abs(candidate)) ** 2
        )
        d_gates[_RESET, step] = d_candidate * candidate_proj * _gate_derivative(reset)
        d_hidden_proj = d_gates[:, step].copy()
        d_hidden_proj[_CANDIDATE] *= reset
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ weights.recurrent.mT).sum(axis=0)

    flat_indices = (indices[..., None] * n_units + np.arange(n_units)).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), 2 * _NUM_BYTE_VALUES * n_units)
            for d_gate in d_gates
        ]
    )
    d_outputs = d_logits @ states.reshape(2, -1, n_units)
    return Weights(
        d_inputs.reshape(weights.inputs.shape),
        d_recurrent,
        d_outputs,
        d_logits[0].sum(axis=1)[:, None],
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, consuming one (sequences, labels) batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(
        zip(learning_rates, batches, strict=False), start=1
    ):
        for param, grad, m, v in zip(
            weights,
            compute_gradients(weights, *batch),
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _bidirectional_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, sequence)."""
    forward = sequences.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _NUM_BYTE_VALUES], axis=1)


def _compute_hidden_states(
    weights: Weights, indices: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return hidden states of shape (direction, step, sequence, unit), saving activations to `tape` for backprop."""
    state = np.zeros(
        (*indices.shape[1:], weights.inputs.shape[-1]), weights.inputs.dtype
    )
    states = np.empty((2, len(indices), *state.shape[1:]), state.dtype)
    for step, step_indices in enumerate(indices):
        input_proj = weights.inputs.take(step_indices, axis=1)
        hidden_proj = state @ weights.recurrent
        update, reset = 0.5 + 0.5 * _softsign(
            input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE]
        )
        candidate = _softsign(input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE])
        if tape is not None:
            tape.append((state, update, reset, hidden_proj[_CANDIDATE], candidate))
        states[:, step] = state = candidate + update * (state - candidate)
    return states


def _softsign(values: np.ndarray) -> np.ndarray:
    return values / (1 + np.abs(values))


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, n_steps, batch_size, n_units = states.shape
    forward, backward = (weights.outputs @ states.reshape(2, -1, n_units).mT).reshape(
        2, -1, n_steps, batch_size
    )
    logits = forward + backward[:, ::-1] + weights.bias[..., None]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
