"""NumPy forward and backward passes that a task runs on one batch of rows.

A batch of sequences is stored flattened: one matrix row per token, plus the length of every sequence.
There is no padding, so no masking is needed. Every layer returns its output and a backward function
that maps the loss gradient of that output to the gradient of its input. The backward function may be
called only once, and only in training.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], np.ndarray | None]

# (activation, derivative) pairs. Each derivative is expressed in terms of the activation's output.
ACTIVATIONS = {
    "linear": (lambda x: x, lambda y: 1),
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "angle": (lambda x: np.pi * np.tanh(x), lambda y: np.pi - y * y / np.pi),
}


@dataclass
class BatchContext:
    """State shared by the layers during one pass. `rng` is set only in training; without it dropout is disabled."""

    lengths: np.ndarray
    rng: np.random.Generator | None = None
    gradients: Weights = field(default_factory=dict)
    touched_ids: np.ndarray | None = None


def _sigmoid(x: np.ndarray, scale: int = 1) -> np.ndarray:
    """Compute scale * sigmoid(scale * x) in place."""
    x *= -scale
    # Overflow is safe to ignore: an infinite exponential still gives the correct result, 0.
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1
    return np.divide(scale, x, out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    """Compute tanh(x) in place using a single exponential, which takes about half the time of `np.tanh`."""
    return np.subtract(_sigmoid(x, 2), 1, out=x)


def _glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    limit = np.sqrt(6 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, (fan_in, fan_out))


@dataclass(frozen=True)
class Embedding:
    """Maps token ids to vectors. The gradient is sparse, with one row for each of the batch's `touched_ids`.

    The sizes are needed only for weight initialisation.
    """

    n_tokens: int = 0
    n_units: int = 0

    def initial(self, rng: np.random.Generator) -> Weights:
        return {"embedding": rng.uniform(-0.05, 0.05, (self.n_tokens, self.n_units))}

    def __call__(
        self, weights: Weights, ids: np.ndarray, batch: BatchContext
    ) -> tuple[np.ndarray, BackwardFn]:
        def backward(gradient):
            batch.touched_ids, counts = np.unique(ids, return_counts=True)
            sorted_gradient = gradient[np.argsort(ids, kind="stable")]
            batch.gradients["embedding"] = np.add.reduceat(
                sorted_gradient, np.cumsum(counts) - counts
            )

        return weights["embedding"][ids], backward


def _unique_with_inverse(
    ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the inverse indices. Cheaper than `np.unique` for a mini-batch."""
    index_by_id = np.empty(vocab_size, np.intp)
    positions = np.arange(len(ids))
    ids = ids.astype(np.intp)
    index_by_id[ids] = positions
    unique_ids = ids[index_by_id[ids] == positions]
    unique_ids.sort()
    index_by_id[unique_ids] = positions[: len(unique_ids)]
    return unique_ids, index_by_id[ids]


def _mean_pool(
    embeddings: np.ndarray, ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Average each sequence's embeddings with one addition per token, batching adjacent sequences of equal length."""
    means = np.zeros((len(lengths), embeddings.shape[1]), embeddings.dtype)
    row_offset = 0
    token_offset = 0
    for length, group in groupby(lengths.tolist()):
        n_rows = len(list(group))
        if length:
            group_ids = ids[token_offset : token_offset + n_rows * length].reshape(
                n_rows, length
            )
            means[row_offset : row_offset + n_rows] = (
                embeddings.take(group_ids.T, axis=0).sum(axis=0) / length
            )
        row_offset = row_offset + n_rows
        token_offset = token_offset + n_rows * length
    return means


@dataclass(frozen=True)
class MeanEmbedding(Embedding):
    """Maps each sequence of token ids to its mean embedding, or to zeros if the sequence is empty."""

    def __call__(
        self, weights: Weights, ids: np.ndarray, batch: BatchContext
    ) -> tuple[np.ndarray, BackwardFn | None]:
        embeddings = weights["embedding"]
        lengths = batch.lengths
        if batch.rng is None:
            return _mean_pool(embeddings, ids, lengths), None
        batch.touched_ids, indices = _unique_with_inverse(ids, len(embeddings))
        vectors = embeddings.take(batch.touched_ids, axis=0)
        indices += (np.arange(len(lengths)) * len(vectors)).repeat(lengths)
        pooling_matrix = np.zeros((len(lengths), len(vectors)), embeddings.dtype)
        np.add.at(
            pooling_matrix.ravel(),
            indices,
            np.reciprocal(lengths.astype(embeddings.dtype).repeat(lengths)),
        )

        def backward(gradient):
            batch.gradients["embedding"] = pooling_matrix.T @ gradient

        return pooling_matrix @ vectors, backward


@dataclass(frozen=True)
class Dropout:
    """Zeroes a random fraction of the values during training and rescales the rest."""

    rate: float

    def initial(self, rng: np.random.Generator) -> Weights:
        return {}

    def __call__(
        self, weights: Weights, x: np.ndarray, batch: BatchContext
    ) -> tuple[np.ndarray, BackwardFn]:
        if batch.rng is None:
            return x, lambda gradient: gradient
        mask = (batch.rng.random(x.shape, np.float32) >= self.rate).astype(x.dtype) / (
            1 - self.rate
        )
        return x * mask, lambda gradient: gradient * mask


@dataclass(frozen=True)
class Dense:
    """Computes activation(x @ kernel + bias). All three arrays may have a leading axis to batch several models."""

    name: str
    n_inputs: int
    n_units: int
    activation: str = "linear"

    def initial(self, rng: np.random.Generator) -> Weights:
        return {
            f"{self.name}/kernel": _glorot_uniform(rng, self.n_inputs, self.n_units),
            f"{self.name}/bias": np.zeros(self.n_units),
        }

    def __call__(
        self, weights: Weights, x: np.ndarray, batch: BatchContext
    ) -> tuple[np.ndarray, BackwardFn]:
        activate, derivative = ACTIVATIONS[self.activation]
        kernel = weights[f"{self.name}/kernel"]
        x = x.reshape(*kernel.shape[:-2], -1, self.n_inputs)
        y = activate(
            x @ kernel + weights[f"{self.name}/bias"].reshape(*kernel.shape[:-2], 1, -1)
        )

        def backward(gradient):
            gradient = gradient * derivative(y)
            batch.gradients[f"{self.name}/kernel"] = x.mT @ gradient
            batch.gradients[f"{self.name}/bias"] = gradient.sum(axis=-2)
            return gradient @ kernel.mT

        return y, backward


def _packed_sequence_order(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return each token's index in the forward and backward packed orders, and the slice for each time step.

    Sequences are ordered by descending length, so those still active at a step are a prefix of
    those active at the previous step.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(step))])
    steps_by_direction = np.stack([step, np.repeat(lengths, lengths) - 1 - step])
    return offsets[steps_by_direction] + np.repeat(length_rank, lengths), list(
        map(slice, offsets[:-1], offsets[1:])
    )


@dataclass(frozen=True)
class BidirectionalGru:
    """A bidirectional gated recurrent unit (GRU) layer.

    Returns both directions' hidden states for each token, or with `final_only` the final states of
    each sequence. The weights concatenate the update, reset and candidate blocks.
    """

    name: str
    n_inputs: int
    n_units: int
    final_only: bool = False

    activation = "tanh"
    PARTS = ("kernel", "bias", "state_kernel", "state_bias")

    @property
    def directions(self) -> tuple[str, str]:
        return f"{self.name}_forward", f"{self.name}_backward"

    def initial(self, rng: np.random.Generator) -> Weights:
        width, weights = 3 * self.n_units, {}
        for direction in self.directions:
            weights[f"{direction}/kernel"] = _glorot_uniform(rng, self.n_inputs, width)
            weights[f"{direction}/bias"] = np.zeros(width)
            weights[f"{direction}/state_kernel"] = np.linalg.qr(
                rng.normal(size=(width, self.n_units))
            ).Q.T
            weights[f"{direction}/state_bias"] = np.zeros(width)
        return weights

    def __call__(
        self, weights: Weights, x: np.ndarray, batch: BatchContext
    ) -> tuple[np.ndarray, BackwardFn]:
        packed_indices, steps = _packed_sequence_order(batch.lengths)
        if self.final_only:
            rows, ends = batch.lengths > 0, np.cumsum(batch.lengths)
            output_indices = (
                packed_indices[0, ends[rows] - 1],
                packed_indices[1, (ends - batch.lengths)[rows]],
            )
        else:
            rows, output_indices = slice(None), packed_indices
        column_slices = slice(self.n_units), slice(self.n_units, None)
        output = np.zeros(
            (len(batch.lengths if self.final_only else x), 2 * self.n_units), x.dtype
        )
        states, backward_through_time = self._read(
            weights, x.take(np.argsort(packed_indices), axis=0), steps, batch
        )
        for direction_states, indices, columns in zip(
            states, output_indices, column_slices
        ):
            output[rows, columns] = direction_states.take(indices, axis=0)

        def backward(gradient):
            d_states = np.zeros_like(states)
            for d_direction_states, indices, columns in zip(
                d_states, output_indices, column_slices
            ):
                d_direction_states[indices] = gradient[rows, columns]
            d_forward, d_backward = backward_through_time(d_states)
            return d_forward.take(packed_indices[0], axis=0) + d_backward.take(
                packed_indices[1], axis=0
            )

        return output, backward

    def _by_gate(self, blocks: np.ndarray) -> np.ndarray:
        """Return a view of both directions' rows with the update, reset and candidate blocks on the first axis."""
        return blocks.reshape(2, -1, 3, self.n_units).transpose(2, 0, 1, 3)

    def _read(
        self, weights: Weights, x: np.ndarray, steps: list[slice], batch: BatchContext
    ) -> tuple[np.ndarray, BackwardFn]:
        """Run the recurrence in both directions at once. Each direction's inputs must already be in packed order."""
        weight_names = [
            [f"{direction}/{part}" for direction in self.directions]
            for part in self.PARTS
        ]
        n_units, by_gate = self.n_units, self._by_gate
        kernel, bias, state_kernel, state_bias = (
            np.concatenate([weights[name] for name in pair]).reshape(2, -1, 3 * n_units)
            for pair in weight_names
        )
        input_proj = x @ kernel
        input_proj += bias
        input_proj = by_gate(input_proj)
        states = np.empty((*x.shape[:2], n_units), x.dtype)
        state = np.zeros((2, len(batch.lengths), n_units), x.dtype)
        cache = []
        for step in steps:
            prev_state = state[:, : step.stop - step.start]
            state_proj = prev_state @ state_kernel
            state_proj += state_bias
            # Copy to make each gate contiguous; the speedup on the many small operations below outweighs the cost.
            state_proj = by_gate(state_proj).copy()
            gates, candidate_proj = state_proj[:2], state_proj[2]
            gates += input_proj[:2, :, step]
            update, reset = _sigmoid(gates)
            candidate = reset * candidate_proj
            candidate += input_proj[2, :, step]
            state_diff = prev_state - _tanh(candidate)
            state = states[:, step] = candidate + update * state_diff
            if batch.rng is not None:
                cache.append(
                    (
                        step,
                        prev_state,
                        state_diff,
                        update,
                        reset,
                        candidate_proj,
                        candidate,
                    )
                )

        def backward_through_time(d_states):
            d_blocks = np.empty((*x.shape[:2], 3 * n_units), x.dtype)
            d_update, d_reset, d_candidate_block = by_gate(d_blocks)
            prev_states = np.empty_like(states)
            d_candidates = np.empty_like(states)
            d_carry = d_states[:, :0]
            while cache:
                (
                    step,
                    prev_state,
                    state_diff,
                    update,
                    reset,
                    candidate_proj,
                    candidate,
                ) = cache.pop()
                d_state = d_states[:, step].copy()
                d_state[:, : d_carry.shape[1]] += d_carry
                d_prev_direct = d_state * update
                d_candidate = d_candidates[:, step] = (d_state - d_prev_direct) * (
                    1 - candidate * candidate
                )
                d_candidate_proj = d_candidate_block[:, step] = d_candidate * reset
                d_update[:, step] = d_prev_direct * state_diff * (1 - update)
                d_reset[:, step] = d_candidate_proj * candidate_proj * (1 - reset)
                prev_states[:, step] = prev_state
                if cache:
                    d_carry = d_prev_direct + d_blocks[:, step] @ state_kernel.mT
            recurrent_gradients = prev_states.mT @ d_blocks, d_blocks.sum(axis=1)
            # The input projection's gradient differs from the state projection's only in the candidate block.
            d_candidate_block[:] = d_candidates
            for pair, gradients in zip(
                weight_names,
                (x.mT @ d_blocks, d_blocks.sum(axis=1), *recurrent_gradients),
            ):
                batch.gradients.update(zip(pair, gradients))
            return d_blocks @ kernel.mT

        return states, backward_through_time


Layer = Embedding | Dropout | Dense | BidirectionalGru
