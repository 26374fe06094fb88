"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Inputs have shape (steps, features, sequences). The two directions are computed together, stacked
along a leading axis of size two.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_GRADIENT_CLIP = 5  # In multiples of the parameter array's running RMS gradient.


class Weights(NamedTuple):
    """The network's parameters. Gates are stacked in the order update, reset, candidate."""

    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_weights(n_features: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights to small random values and the biases to zero."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return Weights(
        input=sample_normal(2, 3 * n_hidden, n_features),
        recurrent=sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        gate_bias=np.zeros((2, 3 * n_hidden, 1), np.float32),
        attention=sample_normal(2 * n_hidden),
        output=sample_normal(2 * n_hidden),
        output_bias=np.zeros(1, np.float32),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each sequence's logit, attending only to steps where ``mask`` is true.

    Every sequence must have at least one such step.
    """
    states = _compute_hidden_states(
        weights, _stack_bidirectional(inputs), lambda *step: None
    )
    return _attention_pool(weights, states, mask)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    cache = []
    bi_inputs = _stack_bidirectional(inputs)
    states = _compute_hidden_states(
        weights, bi_inputs, lambda *step: cache.append(step)
    )
    logit, attention, values = _attention_pool(weights, states, mask)

    d_logit = (sigmoid(logit) - labels) / len(labels)
    d_values = d_logit * attention
    d_scores = d_values * (values - logit)
    d_states = weights.output[:, None] * d_values[:, None]
    d_states += weights.attention[:, None] * d_scores[:, None]
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

    d_input_proj, d_hidden_proj, d_state = [], [], 0
    for (state, update, reset, candidate, hidden_proj), d_output in zip(
        cache[::-1], d_states[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * (1 - update) + weights.recurrent.mT @ d_hidden_proj[-1]
    d_input_proj = np.stack(d_input_proj[::-1])
    d_hidden_proj = np.stack(d_hidden_proj[::-1])

    d_bi_inputs = weights.input.mT @ d_input_proj
    d_weights = Weights(
        input=(d_input_proj @ bi_inputs.mT).sum(axis=0),
        recurrent=(d_hidden_proj @ np.stack([step[0] for step in cache]).mT).sum(
            axis=0
        ),
        gate_bias=d_input_proj.sum(axis=(0, 3))[..., None],
        attention=np.einsum("tfs,ts->f", states, d_scores),
        output=np.einsum("tfs,ts->f", states, d_values),
        output_bias=d_logit.sum(keepdims=True),
    )
    return d_weights, d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1]


class AdamOptimizer:
    """Adam with one step size per parameter array and gradient clipping.

    Both limit updates to a feature seen in only one hard example, to avoid overfitting to it.
    """

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._momenta = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = np.zeros(len(parameters))
        self._n_steps = 0

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step, updating the parameters in place."""
        self._n_steps += 1
        self._squares += 0.01 * ([np.mean(grad**2) for grad in grads] - self._squares)
        scales = np.sqrt(self._squares / (1 - 0.99**self._n_steps)) + 1e-12
        for parameter, momentum, grad, scale in zip(
            self._parameters, self._momenta, grads, scales
        ):
            momentum += 0.1 * (
                np.clip(grad / scale, -_GRADIENT_CLIP, _GRADIENT_CLIP) - momentum
            )
            parameter -= learning_rate * momentum


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _compute_hidden_states(
    weights: Weights, bi_inputs: np.ndarray, on_step: Callable[..., None]
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states at each step."""
    n_hidden = weights.recurrent.shape[-1]
    state = np.zeros((2, n_hidden, bi_inputs.shape[-1]), bi_inputs.dtype)
    states = np.empty(
        (len(bi_inputs), 2 * n_hidden, bi_inputs.shape[-1]), bi_inputs.dtype
    )
    for step, inputs in enumerate(bi_inputs):
        input_proj = weights.input @ inputs + weights.gate_bias
        hidden_proj = weights.recurrent @ state
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
        )
        on_step(state, update, reset, candidate, hidden_proj[:, -n_hidden:])
        state = state + update * (candidate - state)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, along with the per-step attention weights and values."""
    scores = np.where(mask, weights.attention @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights.output @ states + weights.output_bias
    return (attention * values).sum(axis=0), attention, values
