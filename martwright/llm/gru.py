"""A gated recurrent unit (GRU) network (Cho et al., 2014) for next-token prediction.

Token ids are assigned by descending frequency and split into equal-sized classes. The output is
factored as P(class) * P(token | class), so a prediction costs two small softmaxes instead of one
large one. Sequences are concatenated into one array, each terminated by `END_TOKEN_ID`, which also
resets the hidden state. If given, `input_ids` replace the token ids for embedding lookup.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import prod

import numpy as np

from martwright.llm.adam import Adam
from martwright.llm.arrays import lengths_to_offsets

END_TOKEN_ID = 0

_SCORING_WINDOW_UNITS = 4096


@dataclass(frozen=True)
class ModelShape:
    """The embedding and hidden size (`width`) and a vocabulary of `classes * class_size` tokens."""

    width: int = 16
    classes: int = 40
    class_size: int = 32

    @property
    def units(self) -> int:
        return self.classes * self.class_size

    @property
    def extra_inputs(self) -> int:
        """The number of input-only embeddings stored after the vocabulary embeddings."""
        return 4 * self.units


class Weights:
    """The network's parameters, or a gradient, as named views of one `flat` array."""

    def __init__(self, shape: ModelShape, flat: np.ndarray | None = None):
        width = shape.width
        class_dims = (shape.classes, shape.class_size)
        num_embeddings = shape.units + shape.extra_inputs
        sizes = [
            (num_embeddings, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
        ]
        sizes += [
            (shape.classes, width),
            (shape.classes, 1),
            (*class_dims, width),
            (*class_dims, 1),
        ]
        *offsets, num_params = accumulate(map(prod, sizes))
        self.shape = shape
        self.flat = (
            np.zeros(num_params, np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        views = [
            part.reshape(size)
            for part, size in zip(np.split(self.flat, offsets), sizes)
        ]
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.to_class, self.class_bias, self.to_unit, self.unit_bias = views[4:]

    def __reduce__(self):
        return type(self), (self.shape, self.flat)


def initial_weights(shape: ModelShape, frequencies: np.ndarray, seed: int) -> Weights:
    """Initialise the network to predict the unigram distribution given by `frequencies`.

    Token ids beyond the end of `frequencies` get negligible probability.
    """
    weights = Weights(shape)
    rng = np.random.default_rng(seed)
    for matrix in (
        weights.embedding[: shape.units],
        weights.from_input,
        weights.from_state,
    ):
        matrix[:] = rng.normal(0, shape.width**-0.5, matrix.shape)
    # Vary the update gate biases so the hidden state covers a range of timescales.
    weights.gate_bias[shape.width : 2 * shape.width, 0] = np.linspace(
        -1, 3, shape.width
    )
    mass = np.pad(
        frequencies, (0, shape.units - len(frequencies)), constant_values=1e-9
    )
    mass = mass.reshape(weights.unit_bias.shape)
    weights.class_bias[:] = np.log(mass.sum(axis=1) / mass.sum())
    weights.unit_bias[:] = np.log(mass / mass.sum(axis=1, keepdims=True))
    return weights


def log_likelihoods(
    weights: Weights, token_ids: np.ndarray, input_ids: np.ndarray | None = None
) -> np.ndarray:
    """Compute the natural log probability of each complete sequence.

    Sequences are batched into windows of bounded size. Hidden state carries over between windows,
    so the result does not depend on window boundaries.
    """
    offsets = np.append(0, np.flatnonzero(token_ids == END_TOKEN_ID) + 1)
    token_log_probs = np.zeros(len(token_ids), np.float32)
    state = np.zeros((weights.shape.width, len(offsets) - 1), np.float32)
    for positions, mask in _iter_windows(offsets, _SCORING_WINDOW_UNITS):
        forward = _ForwardPass(weights, token_ids, input_ids, positions, mask, state)
        token_log_probs[forward.places], state = (
            forward.log_probabilities,
            forward.last_state,
        )
    return np.add.reduceat(token_log_probs, offsets[:-1], dtype=np.float64)


def train(
    weights: Weights,
    optimiser: Adam,
    token_ids: np.ndarray,
    rate: float,
    lanes: int,
    steps: int,
    input_ids: np.ndarray | None = None,
) -> None:
    """Train for one epoch using truncated backpropagation through time.

    Tokens are split into `lanes` parallel streams that form the batch. Hidden state carries over
    between windows of `steps` tokens, while gradients are truncated at the start of each window.
    """
    offsets = np.unique(np.linspace(0, len(token_ids), lanes + 1).astype(np.int64))
    state = np.zeros((weights.shape.width, len(offsets) - 1), np.float32)
    for positions, mask in _iter_windows(offsets, lanes * steps):
        forward = _ForwardPass(weights, token_ids, input_ids, positions, mask, state)
        optimiser.step(forward.gradient().flat / (lanes * steps), rate)
        state = forward.last_state


def _iter_windows(
    offsets: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (step, lane) position matrices of about `window_size` entries, with validity masks.

    Lanes are sorted longest first, so finished ones can be dropped from the end of the batch.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    next_step = 0
    while lanes := np.count_nonzero(lengths > next_step):
        steps = np.arange(
            next_step, min(next_step + max(window_size // lanes, 1), lengths[0])
        )[:, None]
        mask = steps < lengths[:lanes]
        yield np.where(mask, starts[:lanes] + steps, 0), mask
        next_step += len(steps)


class _ForwardPass:
    """The forward pass over one window, cached for backpropagation. The batch axis is last."""

    def __init__(
        self,
        weights: Weights,
        token_ids: np.ndarray,
        input_ids: np.ndarray | None,
        positions: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ):
        self._weights = weights
        # Position -1 holds the final END_TOKEN_ID, so the first sequence starts like every other.
        self._inputs = (token_ids if input_ids is None else input_ids)[positions - 1]
        self._carried = (self._inputs != END_TOKEN_ID).astype(np.float32)
        self._embedded = weights.embedding.take(self._inputs, axis=0)
        self._trace: list[tuple[np.ndarray, ...]] = []
        states = self._recur(state[:, : positions.shape[1]])
        self.last_state = states[-1].T

        valid_indices = np.flatnonzero(mask)
        self._cells = valid_indices[
            np.argsort(token_ids[positions.ravel()[valid_indices]], kind="stable")
        ]
        self.places = positions.ravel()[self._cells]
        self._states = states.reshape(positions.size, -1).take(self._cells, axis=0)
        self.log_probabilities = self._predict(token_ids[self.places].astype(np.int64))

    def _recur(self, state: np.ndarray) -> np.ndarray:
        weights = self._weights
        width = self._weights.shape.width
        input_projs = (
            weights.from_input @ self._embedded.transpose(0, 2, 1) + weights.gate_bias
        )
        states = np.empty_like(self._embedded)
        for input_proj, carry_mask, state_out in zip(
            input_projs, self._carried, states
        ):
            prev_state = state * carry_mask
            hidden_proj = weights.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:-width] + hidden_proj[:-width])
            )
            reset, update = gates[:width], gates[width:]
            candidate = np.tanh(input_proj[-width:] + reset * hidden_proj[-width:])
            state = candidate + update * (prev_state - candidate)
            state_out[:] = state.T
            self._trace.append(
                (prev_state, hidden_proj[-width:], reset, update, candidate)
            )
        return states

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        """Compute target log probabilities. Targets must be sorted so each class is contiguous."""
        weights = self._weights
        shape = self._weights.shape
        class_ids, within_class_ids = np.divmod(targets, shape.class_size)
        blocks = pairwise(lengths_to_offsets(np.bincount(class_ids)).tolist())
        self._blocks = {
            class_id: slice(*block)
            for class_id, block in enumerate(blocks)
            if block[0] < block[1]
        }
        logits = np.empty((shape.class_size, len(targets)), np.float32)
        for class_id, block in self._blocks.items():
            logits[:, block] = (
                weights.to_unit[class_id] @ self._states[block].T
                + weights.unit_bias[class_id]
            )
        self._unit_softmax = _Softmax(logits, within_class_ids)
        self._class_softmax = _Softmax(
            weights.to_class @ self._states.T + weights.class_bias, class_ids
        )
        return (
            self._class_softmax.log_probabilities + self._unit_softmax.log_probabilities
        )

    def gradient(self) -> Weights:
        """Compute the gradient of the window's negative log likelihood."""
        gradient = Weights(self._weights.shape)
        self._back_through_time(self._back_through_output(gradient), gradient)
        return gradient

    def _back_through_output(self, gradient: Weights) -> np.ndarray:
        weights = self._weights
        class_grads = self._class_softmax.errors()
        token_grads = self._unit_softmax.errors()
        gradient.to_class[:] = class_grads @ self._states
        gradient.class_bias[:, 0] = class_grads.sum(axis=1)
        state_grads = class_grads.T @ weights.to_class
        for class_id, block in self._blocks.items():
            gradient.to_unit[class_id] = token_grads[:, block] @ self._states[block]
            gradient.unit_bias[class_id, :, 0] = token_grads[:, block].sum(axis=1)
            state_grads[block] += token_grads[:, block].T @ weights.to_unit[class_id]
        grads_by_step = np.zeros_like(self._embedded)
        grads_by_step.reshape(self._inputs.size, -1)[self._cells] = state_grads
        return grads_by_step

    def _back_through_time(self, state_grads: np.ndarray, gradient: Weights) -> None:
        weights = self._weights
        width = self._weights.shape.width
        steps, lanes = self._inputs.shape
        input_proj_grads = np.empty((steps, 3 * width, lanes), np.float32)
        hidden_grad = np.zeros((width, lanes), np.float32)
        for step in reversed(range(steps)):
            prev_state, hidden_proj, reset, update, candidate = self._trace[step]
            hidden_grad += state_grads[step].T
            candidate_grad = hidden_grad * (1 - update)
            preactivation_grad = candidate_grad * (1 - candidate * candidate)
            gate_grads = input_proj_grads[step]
            gate_grads[-width:] = preactivation_grad * reset
            gate_grads[:width] = gate_grads[-width:] * hidden_proj * (1 - reset)
            gate_grads[width:-width] = (
                candidate_grad * update * (prev_state - candidate)
            )
            gradient.from_state += gate_grads @ prev_state.T
            hidden_grad = (
                hidden_grad - candidate_grad + weights.from_state.T @ gate_grads
            ) * self._carried[step]
            # The reset gate scales the candidate's hidden projection, but not its input projection.
            gate_grads[-width:] = preactivation_grad
        gradient.from_input[:] = (input_proj_grads @ self._embedded).sum(axis=0)
        gradient.gate_bias[:, 0] = input_proj_grads.sum(axis=(0, 2))
        input_grads = weights.from_input.T @ input_proj_grads
        flat_indices = (
            self._inputs.astype(np.int64)[:, None] * width + np.arange(width)[:, None]
        )
        embedding_grads = np.bincount(
            flat_indices.ravel(), input_grads.ravel(), gradient.embedding.size
        )
        gradient.embedding[:] = embedding_grads.reshape(-1, width)


class _Softmax:
    """A column-wise softmax with one target per column. Overwrites `logits` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._targets = targets * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._targets)
        self._powers = np.exp(logits, out=logits)
        self._totals = self._powers.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        logit_grads = self._powers * (1 / self._totals)
        logit_grads.ravel()[self._targets] -= 1
        return logit_grads
