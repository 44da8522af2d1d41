"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Inputs have shape (seq_len, batch_size), and each time step is vectorised over the batch. Each direction has its
own weights, and their logits are summed before the softmax.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token ID for positions outside the bounds of a text.
PADDING = 256


class DirectionWeights(NamedTuple):
    """Weights for one direction. Axis 0 of `embedding` and `recurrent` is (reset gate, update gate, candidate)."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray


class _StepCache(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru:
    """A randomly initialised bidirectional GRU with `hidden_size` units per direction."""

    def __init__(
        self,
        classes: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        shapes = (
            (3, PADDING + 1, hidden_size),
            (3, hidden_size, hidden_size),
            (classes, hidden_size),
        )
        self.forward, self.backward = (
            DirectionWeights(
                *(rng.normal(0, 0.1, shape).astype(dtype) for shape in shapes)
            )
            for _ in range(2)
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward]

    def probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return per-position class probabilities with shape (seq_len, classes, batch_size)."""
        fwd_logits = _compute_logits(
            self.forward, _forward_pass(self.forward, token_ids)
        )
        bwd_logits = _compute_logits(
            self.backward, _forward_pass(self.backward, token_ids[::-1])
        )
        return _softmax(fwd_logits + bwd_logits[::-1])

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over non-padding positions, given one label per sequence."""
        fwd_steps = list(_forward_pass(self.forward, token_ids))
        bwd_steps = list(_forward_pass(self.backward, token_ids[::-1]))
        d_logits = _softmax(
            _compute_logits(self.forward, fwd_steps)
            + _compute_logits(self.backward, bwd_steps)[::-1]
        )
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = token_ids != PADDING
        d_logits *= valid_mask[:, None, :] / valid_mask.sum()
        return [
            *_backpropagate_through_time(self.forward, token_ids, fwd_steps, d_logits),
            *_backpropagate_through_time(
                self.backward, token_ids[::-1], bwd_steps, d_logits[::-1]
            ),
        ]


def _forward_pass(
    weights: DirectionWeights, token_ids: np.ndarray
) -> Iterator[_StepCache]:
    state = np.zeros(
        (token_ids.shape[1], weights.recurrent.shape[1]), weights.recurrent.dtype
    )
    for step_tokens in token_ids:
        inputs = weights.embedding.take(step_tokens, axis=1)
        hidden_proj = state @ weights.recurrent
        # The gates use (1 + tanh(x)) / 2, which equals sigmoid(2x) and is faster to compute.
        gates, candidate = inputs[:2], inputs[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = candidate + gates[1] * (state - candidate)
        yield _StepCache(prev_state, gates, hidden_proj[2], candidate, state)


def _compute_logits(
    weights: DirectionWeights, steps: Iterator[_StepCache] | list[_StepCache]
) -> np.ndarray:
    return np.stack([weights.readout @ step.state.T for step in steps])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _backpropagate_through_time(
    weights: DirectionWeights,
    token_ids: np.ndarray,
    steps: list[_StepCache],
    d_logits: np.ndarray,
) -> DirectionWeights:
    """Backpropagate the logit gradients from the last step to the first and return the weight gradients."""
    d_recurrent = np.zeros_like(weights.recurrent)
    d_readout = np.zeros_like(weights.readout)
    d_inputs = np.empty((3, *token_ids.shape, d_recurrent.shape[1]), d_recurrent.dtype)
    d_state = np.zeros_like(steps[0].state)
    for position, step in reversed(list(enumerate(steps))):
        d_readout += d_logits[position] @ step.state
        d_state += d_logits[position].T @ weights.readout
        reset, update = step.gates
        d_candidate = d_state * (1 - update) * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * 2 * reset * (1 - reset)
        d_update = (
            d_state * (step.previous - step.candidate) * 2 * update * (1 - update)
        )
        d_inputs[:, position] = d_reset, d_update, d_candidate
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
        d_recurrent += step.previous.T @ d_hidden_proj
        d_state = d_state * update + (
            d_hidden_proj @ weights.recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    one_hot = (np.arange(PADDING + 1)[:, None] == token_ids.ravel()).astype(
        d_recurrent.dtype
    )
    return DirectionWeights(
        one_hot @ d_inputs.reshape(3, token_ids.size, -1), d_recurrent, d_readout
    )
