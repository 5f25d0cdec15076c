"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014) and the pooling follows Raffel and Ellis (2015). Arrays have
shape (step, direction, feature, window), so both directions are computed in one call and each gate
is a contiguous block.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": 0.5 * sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window of `inputs`, which has shape (step, window, feature).

    Steps where `mask` is false receive zero attention weight.
    """
    states = _gru_forward(weights, _stack_directions(inputs), lambda activations: None)
    return _attention_pool(weights, states, mask)[0]


def compute_logits_with_backward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return the same logits as `compute_logits`, along with a backward function.

    The backward function maps logit gradients to weight and input gradients.
    """
    stacked, cache = _stack_directions(inputs), []
    states = _gru_forward(weights, stacked, cache.append)
    logits, attention, values = _attention_pool(weights, states, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - (logits - weights["output_bias"]))
        d_states = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        gradients, d_stacked = _gru_backward(weights, stacked, cache, d_states)
        gradients["output"] = np.einsum("sfw,sw->f", states, d_values)
        gradients["attention"] = np.einsum("sfw,sw->f", states, d_scores)
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        return gradients, (d_stacked[:, 0] + d_stacked[::-1, 1]).mT

    return logits, backward


class Adam:
    """Adam optimizer (Kingma and Ba) with the default decay rates. Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.999**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _stack_directions(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1).mT


def _gru_forward(
    weights: Weights, inputs: np.ndarray, cache_step: Callable[[tuple], None]
) -> np.ndarray:
    """Return both directions' hidden states in input order, with shape (step, feature, window)."""
    seq_len, _, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, num_windows), inputs.dtype)
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        cache_step((state, reset, update, candidate, hidden_proj[:, -hidden_size:]))
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _gru_backward(
    weights: Weights, inputs: np.ndarray, cache: list[tuple], d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    d_forward, d_reverse = np.split(d_states, 2, axis=1)
    d_outputs = np.stack([d_forward, d_reverse[::-1]], axis=1)
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    d_inputs, d_state = np.empty_like(inputs), 0
    for step in reversed(range(len(cache))):
        prev_state, reset, update, candidate, hidden_proj = cache[step]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ inputs[step].mT
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_inputs[step] = weights["input"].mT @ d_input_proj
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, per-step attention weights and per-step projected states."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    return (attention * values).sum(axis=0) + weights["output_bias"], attention, values
