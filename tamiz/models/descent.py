"""Task-local training on shards of the training data, using mini-batch Adam (Kingma and Ba, 2015)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import compress, zip_longest
from typing import NamedTuple

import numpy as np

from tamiz.functions.arrow_lists import split_lists, take_lists
from tamiz.models.layers import BackwardFn, BatchContext, MeanEmbedding, Weights
from tamiz.models.network import LayerStack, is_recurrent

# Standard Adam decay rates for the first and second moments, and the epsilon that prevents division by zero.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7
# Apply Adam updates in chunks of this many values so that intermediate results stay in the CPU cache.
VALUES_PER_UPDATE = 1 << 14


class MiniBatch(NamedTuple):
    """The flattened inputs, targets and per-row loss weights for one training step."""

    x: np.ndarray
    batch: BatchContext
    targets: np.ndarray
    row_weights: np.ndarray


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def loss_and_gradients(
    layers: LayerStack,
    weights: Weights,
    x: np.ndarray,
    batch: BatchContext,
    targets: np.ndarray,
    row_weights: np.ndarray,
) -> np.ndarray:
    """Return the mean weighted cross-entropy of a mini-batch, or of each in a stack, storing the gradients in `batch`."""
    backward_fns = []
    for layer in layers:
        x, backward = layer(weights, x, batch)
        backward_fns.append(backward)
    log_probabilities = log_softmax(x.reshape(targets.size, -1))
    target_indices = (np.arange(targets.size), targets.ravel())
    n_rows = targets.shape[-1]
    gradient = np.exp(log_probabilities)
    gradient[target_indices] -= 1
    gradient *= row_weights.reshape(-1, 1) / n_rows
    gradient = gradient.reshape(x.shape)
    for backward in reversed(backward_fns):
        gradient = backward(gradient)
    return (log_probabilities[target_indices].reshape(targets.shape) * row_weights).sum(
        axis=-1
    ) / -n_rows


def unflatten(flat: np.ndarray, template: Weights) -> Weights:
    """Split the last axis of `flat` into consecutive views with the names and shapes of `template`."""
    parts = np.split(
        flat, np.cumsum([values.size for values in template.values()]), axis=-1
    )
    return {
        name: part.reshape(flat.shape[:-1] + template[name].shape)
        for name, part in zip(template, parts)
    }


class LocalOptimizer:
    """Adam optimizer that trains a local copy of the weights on successive buffers of rows.

    All weights except the embeddings are views of one flat vector, so a step updates all layers together.
    """

    def __init__(
        self,
        layers: LayerStack,
        weights: Weights,
        learning_rate: float,
        batch_size: int,
        rng: np.random.Generator,
    ):
        self.weights = dict(weights)
        self._no_gradients = {
            name: np.zeros_like(values)
            for name, values in weights.items()
            if name != "embedding"
        }
        self._keep_in(
            _init_adam_state(
                np.concatenate(
                    [weights[name] for name in self._no_gradients], axis=None
                )
            )
        )
        if "embedding" in weights:
            self._vectors = _init_adam_state(weights["embedding"])
            self.weights["embedding"] = self._vectors[0]
        self.n_rows = 0
        self.weight_sum = 0.0
        self.loss_sum = 0.0
        self._layers = layers
        self._rate = learning_rate
        self._batch_size = batch_size
        self._rng = rng
        self._steps = 0

    def learn(
        self,
        values: np.ndarray,
        lengths: np.ndarray,
        targets: np.ndarray,
        row_weights: np.ndarray,
    ) -> None:
        """Shuffle a buffer of sequences and take one optimizer step per mini-batch.

        For recurrent networks, sequences are bucketed by length so that every time step has many rows.
        """
        for mini_batch in self._full_batches(values, lengths, targets, row_weights):
            self._step(mini_batch)

    @staticmethod
    def learn_together(buffers: Mapping[LocalOptimizer, Sequence[np.ndarray]]) -> None:
        """Train models that have the same layers, each on its own buffer, with the same result as separate `learn` calls.

        Array operation overhead dominates a small network's step time. Stacking the models amortises it.
        """
        stacked_optimizers, step_fn = [], None
        for mini_batches in zip_longest(
            *(optimizer._full_batches(*buffer) for optimizer, buffer in buffers.items())
        ):
            active_optimizers = list(compress(buffers, mini_batches))
            if active_optimizers != stacked_optimizers:
                stacked_optimizers = active_optimizers
                step_fn = LocalOptimizer._joint_step(active_optimizers)
            step_fn(list(filter(None, mini_batches)))

    @staticmethod
    def _joint_step(
        optimizers: list[LocalOptimizer],
    ) -> Callable[[list[MiniBatch]], None]:
        """Return a function that takes one step per optimizer, given mini-batches of equal size."""
        layers = optimizers[0]._layers

        def step_sequentially(mini_batches: list[MiniBatch]) -> None:
            for optimizer, mini_batch in zip(optimizers, mini_batches):
                optimizer._step(mini_batch)

        if len(optimizers) == 1 or is_recurrent(layers):
            return step_sequentially
        dense_state = np.stack([optimizer._dense for optimizer in optimizers], axis=1)
        for index, optimizer in enumerate(optimizers):
            optimizer._keep_in(dense_state[:, index])
        weights = unflatten(dense_state[0], optimizers[0]._no_gradients)
        first_layer = layers[0]

        def apply_first_layer(
            weights: Weights, mini_batches: list[MiniBatch], batch: BatchContext
        ) -> tuple[np.ndarray, BackwardFn]:
            if not isinstance(first_layer, MeanEmbedding):
                return first_layer(
                    weights, np.array([mb.x for mb in mini_batches]), batch
                )
            means, backward_fns = zip(
                *(
                    first_layer(opt.weights, mb.x, mb.batch)
                    for opt, mb in zip(optimizers, mini_batches)
                )
            )
            return np.array(means), lambda gradient: [
                backward(grad) for backward, grad in zip(backward_fns, gradient)
            ]

        def step_stacked(mini_batches: list[MiniBatch]) -> None:
            batch, (_, _, targets, row_weights) = BatchContext(
                mini_batches[0].batch.lengths, mini_batches[0].batch.rng
            ), zip(*mini_batches)
            layer_stack = apply_first_layer, *layers[1:]
            losses = loss_and_gradients(
                layer_stack,
                weights,
                mini_batches,
                batch,
                np.array(targets),
                np.array(row_weights),
            )
            step_sizes = [
                opt._advance(mb, loss)
                for opt, mb, loss in zip(optimizers, mini_batches, losses.tolist())
            ]
            gradient = np.concatenate(
                [
                    batch.gradients[name].reshape(len(optimizers), -1)
                    for name in weights
                ],
                axis=1,
            )
            _adam_step(
                dense_state, gradient, np.array(step_sizes, gradient.dtype)[:, None]
            )

        return step_stacked

    def _keep_in(self, dense_state: np.ndarray) -> None:
        self._dense = dense_state
        self.weights |= unflatten(dense_state[0], self._no_gradients)

    def _full_batches(
        self,
        values: np.ndarray,
        lengths: np.ndarray,
        targets: np.ndarray,
        row_weights: np.ndarray,
    ) -> Iterator[MiniBatch]:
        """Shuffle the buffer and yield its full-size mini-batches.

        Partial mini-batches cannot be stacked, so they are trained on here, in order, instead of being yielded.
        """
        self.n_rows += len(lengths)
        self.weight_sum += float(row_weights.sum())
        order = self._rng.permutation(len(lengths))
        if is_recurrent(self._layers):
            order = order[np.argsort(lengths[order], kind="stable")]
        batches = split_lists(*take_lists(values, lengths, order), self._batch_size)
        self._rng.shuffle(batches)
        targets = targets[order]
        row_weights = row_weights[order]
        for row_slice, x, batch_lengths in batches:
            mini_batch = MiniBatch(
                x,
                BatchContext(batch_lengths, self._rng),
                targets[row_slice],
                row_weights[row_slice],
            )
            if len(batch_lengths) == self._batch_size:
                yield mini_batch
            else:
                self._step(mini_batch)

    def _step(self, mini_batch: MiniBatch) -> None:
        step_size = self._advance(
            mini_batch,
            float(loss_and_gradients(self._layers, self.weights, *mini_batch)),
        )
        gradient = np.concatenate(
            [
                values.ravel()
                for values in (self._no_gradients | mini_batch.batch.gradients).values()
            ]
        )
        for start in range(0, len(gradient), VALUES_PER_UPDATE):
            chunk = slice(start, start + VALUES_PER_UPDATE)
            _adam_step(self._dense[:, chunk], gradient[chunk], step_size)

    def _advance(self, mini_batch: MiniBatch, loss: float) -> float:
        """Record the step and its loss, update the embeddings, and return the step size for the dense weights."""
        self.loss_sum += loss * len(mini_batch.targets)
        self._steps += 1
        step_size = (
            self._rate
            * math.sqrt(1 - SECOND_DECAY**self._steps)
            / (1 - FIRST_DECAY**self._steps)
        )
        if "embedding" in mini_batch.batch.gradients:
            # Update only the embeddings of tokens in this batch, so the cost is independent of the vocabulary size.
            embedding_state = self._vectors.take(mini_batch.batch.touched_ids, axis=1)
            _adam_step(
                embedding_state, mini_batch.batch.gradients.pop("embedding"), step_size
            )
            self._vectors[:, mini_batch.batch.touched_ids] = embedding_state
        return step_size


def _init_adam_state(values: np.ndarray) -> np.ndarray:
    """Return a copy of the values stacked with their zero-initialised first and second moments."""
    state = np.zeros((3, *values.shape), values.dtype)
    state[0] = values
    return state


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step_size: float | np.ndarray
) -> None:
    """Apply one in-place Adam update to a state from `_init_adam_state`. Overwrites `gradient`."""
    values = state[0]
    first_moment = state[1]
    second_moment = state[2]
    first_moment *= FIRST_DECAY
    second_moment *= SECOND_DECAY
    scratch = gradient * (1 - SECOND_DECAY)
    scratch *= gradient
    scratch += second_moment
    second_moment[:] = scratch
    gradient *= 1 - FIRST_DECAY
    gradient += first_moment
    first_moment[:] = gradient
    np.sqrt(scratch, out=scratch)
    scratch += EPSILON
    gradient *= step_size
    gradient /= scratch
    values -= gradient
