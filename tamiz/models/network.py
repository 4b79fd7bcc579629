"""Layer stacks with their weights, and builders for the standard architectures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tamiz.functions.arrow_lists import split_lists, take_lists
from tamiz.models.circuit import Circuit
from tamiz.models.layers import (
    BatchContext,
    Dense,
    Dropout,
    Embedding,
    Layer,
    MeanEmbedding,
    BidirectionalGru,
    Weights,
)
from tamiz.settings import Settings

LayerStack = tuple[Layer, ...]

# Sizes of the two recurrent layers, the backbone's output features, and the head's hidden layers.
RECURRENT_UNITS, DROPOUT_RATE = (128, 64), 0.3
N_FEATURES = 64
HEAD_UNITS = (5, 10, 32)
CIRCUIT_LAYERS = 3

# Score rows in chunks of this size to bound task memory and keep the working set in the CPU cache.
ROWS_PER_CHUNK = 128


def build_backbone_layers(settings: Settings, num_classes: int) -> LayerStack:
    """Build the layers that map token ids to logits. The last layer's inputs are the backbone's features."""
    vocab_size = settings.vocab_size
    embedding_dim = settings.embedding_dim
    gru1_units, gru2_units = RECURRENT_UNITS
    if settings.backbone == "linear":
        return MeanEmbedding(vocab_size, embedding_dim), Dense(
            "linear_logits", embedding_dim, num_classes
        )
    if settings.backbone == "pooled":
        hidden = Dense("pooled_hidden", embedding_dim, N_FEATURES, "relu")
        return (
            MeanEmbedding(vocab_size, embedding_dim),
            hidden,
            Dense("pooled_logits", N_FEATURES, num_classes),
        )
    return (
        Embedding(vocab_size, embedding_dim),
        BidirectionalGru("gru1", embedding_dim, gru1_units),
        Dropout(DROPOUT_RATE),
        BidirectionalGru("gru2", 2 * gru1_units, gru2_units, final_only=True),
        Dropout(DROPOUT_RATE),
        Dense("gru_hidden", 2 * gru2_units, N_FEATURES, "relu"),
        Dense("gru_logits", N_FEATURES, num_classes),
    )


def build_head_layers(backbone: LayerStack, hybrid: bool = False) -> LayerStack:
    """Build a head to replace the backbone's last layer: a tanh bottleneck, then a dense block or a circuit."""
    projection_units, block_units, hidden_units = HEAD_UNITS
    return (
        Dense(
            "head_projection",
            backbone[-1].n_inputs,
            projection_units,
            "angle" if hybrid else "tanh",
        ),
        (
            Circuit(projection_units, CIRCUIT_LAYERS)
            if hybrid
            else Dense("head_block", projection_units, block_units, "tanh")
        ),
        Dense(
            "head_hidden",
            projection_units if hybrid else block_units,
            hidden_units,
            "relu",
        ),
        Dense("head_logits", hidden_units, backbone[-1].n_units),
    )


@dataclass(frozen=True)
class Network:
    """A layer stack and its weights."""

    layers: LayerStack
    weights: Weights

    @classmethod
    def random(cls, layers: LayerStack, seed: int) -> Network:
        """Create a network with randomly initialised float32 weights."""
        rng = np.random.default_rng(seed)
        weights = {
            name: values
            for layer in layers
            for name, values in layer.initial(rng).items()
        }
        return cls(
            layers,
            {
                name: np.ascontiguousarray(values, np.float32)
                for name, values in weights.items()
            },
        )

    def features(self) -> Network:
        """Return the feature extractor: this network without its last layer."""
        return Network(self.layers[:-1], self.weights)


def is_recurrent(layers: LayerStack) -> bool:
    """Return whether any layer is recurrent, in which case a batch takes as many steps as its longest sequence."""
    return any(isinstance(layer, BidirectionalGru) for layer in layers)


def compute_outputs(
    stacks: Sequence[LayerStack],
    weights: Weights,
    values: np.ndarray,
    lengths: np.ndarray,
) -> list[np.ndarray]:
    """Return each stack's output matrix for a batch of sequences."""
    original_order = slice(None)
    if (np.diff(lengths) < 0).any():
        length_order = np.argsort(lengths, kind="stable")
        values, lengths = take_lists(values, lengths, length_order)
        original_order = np.argsort(length_order)
    chunks = [
        _forward(stacks, weights, x, BatchContext(chunk_lengths))
        for _, x, chunk_lengths in split_lists(values, lengths, ROWS_PER_CHUNK)
    ]
    return [np.concatenate(parts)[original_order] for parts in zip(*chunks)]


def to_float64(weights: Weights) -> Weights:
    """Return a float64 copy of the weights for scoring."""
    return {name: values.astype(np.float64) for name, values in weights.items()}


def _forward(
    stacks: Sequence[LayerStack], weights: Weights, x: np.ndarray, batch: BatchContext
) -> list[np.ndarray]:
    """Return each stack's output for one chunk. Layer prefixes shared between stacks are computed only once."""
    prefix_outputs = {(): x}
    for stack in stacks:
        for depth, layer in enumerate(stack):
            if stack[: depth + 1] not in prefix_outputs:
                prefix_outputs[stack[: depth + 1]] = layer(
                    weights, prefix_outputs[stack[:depth]], batch
                )[0]
    return [prefix_outputs[stack] for stack in stacks]
