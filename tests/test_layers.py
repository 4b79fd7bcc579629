"""Tests for layer forward and backward passes, learning rate scheduling and early stopping."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tamiz.models.descent import loss_and_gradients
from tamiz.models.layers import (
    BatchContext,
    Dense,
    Dropout,
    Embedding,
    MeanEmbedding,
    BidirectionalGru,
)
from tamiz.models.network import Network, to_float64, compute_outputs
from tamiz.models.training import TrainingState
from tamiz.settings import Settings

POOLED_LAYERS = (
    MeanEmbedding(6, 4),
    Dense("hidden", 4, 5, "relu"),
    Dense("logits", 5, 3),
)
RECURRENT_LAYERS = (
    Embedding(6, 4),
    BidirectionalGru("first", 4, 3),
    Dropout(0.3),
    BidirectionalGru("second", 6, 2, final_only=True),
    Dense("hidden", 4, 5, "tanh"),
    Dense("logits", 5, 3),
)


def random_weights(layers):
    rng = np.random.default_rng(0)
    weights = to_float64(Network.random(layers, 0).weights)
    return {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in weights.items()
    }


def flat(sequences):
    return np.array([token for tokens in sequences for token in tokens], int), np.array(
        list(map(len, sequences)), int
    )


@pytest.mark.parametrize("layers", [POOLED_LAYERS, RECURRENT_LAYERS])
@pytest.mark.parametrize(
    "sequences", [[[1, 2, 1], [], [5], [3, 4, 4, 2, 1]], [[], [], [], []]]
)
def test_gradients_match_finite_differences(layers, sequences):
    weights, (ids, lengths) = random_weights(layers), flat(sequences)

    def compute_loss():
        batch = BatchContext(lengths, np.random.default_rng(1))
        return (
            loss_and_gradients(
                layers,
                weights,
                ids,
                batch,
                np.array([0, 2, 1, 1]),
                np.array([1, 2, 0.5, 1]),
            ),
            batch,
        )

    _, batch = compute_loss()
    embedding_gradient = np.zeros_like(weights["embedding"])
    embedding_gradient[batch.touched_ids] = batch.gradients["embedding"]
    gradients = {**batch.gradients, "embedding": embedding_gradient}
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            loss_plus = compute_loss()[0]
            values[index] -= 2e-6
            loss_minus = compute_loss()[0]
            values[index] += 1e-6
            assert gradients[name][index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            ), name


@pytest.mark.parametrize("layers", [POOLED_LAYERS, RECURRENT_LAYERS])
@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.lists(st.integers(1, 5), max_size=6), min_size=1, max_size=8))
def test_batched_outputs_match_single_row_outputs(layers, sequences):
    weights = random_weights(layers)
    (batched,) = compute_outputs([layers], weights, *flat(sequences))
    unbatched = [
        compute_outputs([layers], weights, *flat([tokens]))[0][0]
        for tokens in sequences
    ]
    np.testing.assert_allclose(batched, unbatched, atol=1e-12)


def test_learning_rate_halves_on_plateau_and_best_weights_are_kept():
    state = TrainingState(Network((), {}), learning_rate=8.0)
    for epoch, loss in enumerate(
        [1.0, 0.99995, 0.99992, 0.9, 0.9, 0.95, 0.91, 0.92, 0.93], 1
    ):
        state.record({"epoch": epoch}, 0.0, loss, None)
    assert [entry.learning_rate for entry in state.history] == [
        8,
        8,
        8,
        4,
        4,
        4,
        2,
        2,
        1,
    ]
    assert state.best_epoch == state.network.weights["epoch"] == 4


@pytest.mark.parametrize(
    ("options", "last_epoch"),
    [({}, 8), ({"patience": 1}, 3), ({"min_gain": 0.01}, 4), ({"epochs": 6}, 6)],
)
def test_training_respects_stopping_criteria(options, last_epoch):
    state = TrainingState(Network((), {}), learning_rate=1.0)
    losses = iter([1.0, 0.999, 1.1, 1.0, 0.998, 0.998, 1.2, 1.3, 0.1])
    while not state.is_over(Settings(**options)):
        state.record({}, 0.0, next(losses), None)
    assert len(state.history) == last_epoch
