"""Data-parallel network training, with all folds trained concurrently.

Each epoch is one Spark job: every task updates the broadcast weights on its own shard, and the
results are averaged (iterative parameter mixing; McDonald et al., 2010). A second job evaluates the
new weights on the validation rows. Rows never leave their shard and tasks are stateless, so losing
an executor only loses its running tasks. The amount of data broadcast and collected depends on the
model size, which is fixed by the settings, and not on the dataset size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tamiz.models.descent import LocalOptimizer, log_softmax, unflatten
from tamiz.models.examples import ExampleBlocks, ShardGroup, flatten_inputs
from tamiz.models.layers import Weights
from tamiz.models.network import Network, LayerStack, compute_outputs
from tamiz.settings import Settings

log = logging.getLogger(__name__)

# Halve the learning rate after PLATEAU_EPOCHS consecutive epochs that improve validation loss by at most MIN_PROGRESS.
PLATEAU_EPOCHS, MIN_PROGRESS = 2, 1e-4


class _EvalMetrics(NamedTuple):
    loss: float
    confusion: list[list[int]]


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. `val_loss` falls back to the training loss if there are no validation rows.

    `confusion` is the validation confusion matrix, indexed by true class and then by predicted (argmax) class.
    """

    epoch: int
    learning_rate: float
    train_loss: float
    val_loss: float
    confusion: list[list[int]] | None


@dataclass
class TrainingState:
    """Training state of one model. `network` holds the weights from the best epoch so far."""

    network: Network
    learning_rate: float
    history: list[EpochMetrics] = field(default_factory=list)
    _progress_loss: float = math.inf
    _stalled: int = 0

    @property
    def best_epoch(self) -> int:
        """The earliest epoch with the lowest validation loss."""
        return min(self.history, key=lambda metrics: metrics.val_loss).epoch

    def log(self, spark: SparkSession) -> DataFrame:
        """Return the history as a DataFrame, adding `val_accuracy` and an `is_best` flag for the best epoch."""
        schema = "epoch int, learning_rate double, train_loss double, val_loss double, confusion array<array<long>>"
        history_df = spark.createDataFrame(
            pa.Table.from_pylist([metrics._asdict() for metrics in self.history]),
            schema,
        )
        n_correct = "aggregate(transform(confusion, (line, target) -> line[target]), 0L, (total, n) -> total + n)"
        n_rows = "aggregate(flatten(confusion), 0L, (total, n) -> total + n)"
        return history_df.selectExpr(
            "*",
            f"{n_correct} / {n_rows} AS val_accuracy",
            f"epoch = {self.best_epoch} AS is_best",
        )

    def record(
        self,
        weights: Weights,
        train_loss: float,
        val_loss: float,
        confusion: list[list[int]] | None,
    ) -> None:
        """Record an epoch, keep its weights if they are the best so far, and halve the learning rate on a plateau."""
        self.history.append(
            EpochMetrics(
                len(self.history) + 1,
                self.learning_rate,
                train_loss,
                val_loss,
                confusion,
            )
        )
        if self.best_epoch == len(self.history):
            self.network = Network(self.network.layers, weights)
        self._stalled += 1
        if val_loss < self._progress_loss - MIN_PROGRESS:
            self._progress_loss, self._stalled = val_loss, 0
        elif self._stalled == PLATEAU_EPOCHS:
            self.learning_rate = self.learning_rate / 2
            self._stalled = 0

    def is_over(self, settings: Settings) -> bool:
        """Return whether the epoch limit or the early stopping patience has been reached."""
        best_loss, stalled_epochs = math.inf, 0
        for metrics in self.history:
            improved = metrics.val_loss < best_loss * (1 - settings.min_gain)
            best_loss, stalled_epochs = (
                (metrics.val_loss, 0) if improved else (best_loss, stalled_epochs + 1)
            )
        return (
            stalled_epochs >= settings.patience or len(self.history) >= settings.epochs
        )


def train(
    examples: ExampleBlocks,
    layers: LayerStack,
    settings: Settings,
    rescore: bool = False,
) -> dict[int, TrainingState]:
    """Train one randomly initialised network per fold, each until early stopping or the epoch limit.

    The logged training loss is the mean over an epoch's steps or, with `rescore`, the loss of its final weights.
    """
    sc = examples.blocks.sparkSession.sparkContext
    states = {
        fold: TrainingState(
            Network.random(layers, settings.seed + fold), settings.learning_rate
        )
        for fold in examples.folds
    }
    active_broadcasts = {
        fold: sc.broadcast(state.network.weights) for fold, state in states.items()
    }
    while active_broadcasts:
        epoch_results = _run_epoch(
            examples, layers, active_broadcasts, states, settings
        )
        for stale_broadcast in active_broadcasts.values():
            stale_broadcast.destroy()
        active_broadcasts = {
            fold: sc.broadcast(weights) for fold, (weights, _) in epoch_results.items()
        }

        for fold, (train_metrics, val_metrics) in _evaluate(
            examples, layers, active_broadcasts, rescore
        ).items():
            weights, step_loss = epoch_results[fold]
            train_loss = train_metrics.loss if train_metrics else step_loss
            states[fold].record(
                weights, train_loss, *(val_metrics or (train_loss, None))
            )
            log.info(
                "%s, model %d: %s", layers[-1].name, fold, states[fold].history[-1]
            )
            if states[fold].is_over(settings):
                active_broadcasts.pop(fold).destroy()
    return states


def get_best_networks(states: Mapping[int, TrainingState]) -> dict[int, Network]:
    """Return each fold's network with the weights from its best epoch."""
    return {fold: state.network for fold, state in states.items()}


def _run_epoch(
    examples: ExampleBlocks,
    layers: LayerStack,
    broadcasts: Mapping[int, Broadcast],
    states: Mapping[int, TrainingState],
    settings: Settings,
) -> dict[int, tuple[Weights, float]]:
    """Run one epoch per fold in `broadcasts`, returning the shard weights averaged by row count and the mean loss."""
    schedule = {
        fold: (states[fold].learning_rate, len(states[fold].history))
        for fold in broadcasts
    }

    def create_optimizer(fold: int, shard: int) -> LocalOptimizer:
        learning_rate, epochs_done = schedule[fold]
        rng = np.random.default_rng([settings.seed, epochs_done, fold, shard])
        return LocalOptimizer(
            layers, broadcasts[fold].value, learning_rate, settings.batch_size, rng
        )

    def unpack_block(
        is_validation: bool, block: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        return (
            *flatten_inputs(block),
            block["target"].to_numpy(),
            block["weight"].to_numpy(),
        )

    def train_shards(shard_group: ShardGroup) -> Iterator[np.ndarray]:
        optimizers = [create_optimizer(fold, shard) for fold, shard in shard_group]
        for blocks in zip_longest(*shard_group.values()):
            LocalOptimizer.learn_together(
                {
                    optimizer: unpack_block(*entry)
                    for optimizer, entry in zip(optimizers, blocks)
                    if entry
                }
            )
        for optimizer in optimizers:
            scaled_weights = (
                values.ravel() * optimizer.n_rows
                for values in optimizer.weights.values()
            )
            yield np.concatenate(
                [
                    [optimizer.n_rows, optimizer.weight_sum, optimizer.loss_sum],
                    *scaled_weights,
                ],
                dtype=np.float32,
            )

    template = next(iter(states.values())).network.weights
    zero_value = np.zeros(
        3 + sum(values.size for values in template.values()), np.float32
    )
    results = {}
    for fold, total in examples.sum_over_shards(
        list(broadcasts), "NOT validation", train_shards, zero_value
    ).items():
        n_rows, weight_sum, loss_sum = total[:3].tolist()
        results[fold] = unflatten(total[3:] / n_rows, template), loss_sum / weight_sum
    return results


def _evaluate(
    examples: ExampleBlocks,
    layers: LayerStack,
    broadcasts: Mapping[int, Broadcast],
    include_train: bool,
) -> dict[int, list[_EvalMetrics | None]]:
    """Return training and validation metrics per fold in `broadcasts`, with None for a split with no scored rows."""
    n_classes = layers[-1].n_units
    # Layout per split: the summed loss, followed by the flattened confusion matrix.
    zero_value = np.zeros(2 * (1 + n_classes**2))

    def evaluate_shards(shard_group: ShardGroup) -> Iterator[np.ndarray]:
        for (fold, _), blocks in shard_group.items():
            shard_totals = zero_value.reshape(2, -1).copy()
            for is_validation, block in blocks:
                (logits,) = compute_outputs(
                    [layers], broadcasts[fold].value, *flatten_inputs(block)
                )
                targets = block["target"].to_numpy()
                split_totals = shard_totals[int(is_validation)]
                split_totals[0] -= log_softmax(logits)[
                    np.arange(len(targets)), targets
                ].sum()
                split_totals[1:] += np.bincount(
                    targets * n_classes + logits.argmax(axis=1), minlength=n_classes**2
                )
            yield shard_totals.ravel()

    def to_metrics(split_totals: np.ndarray) -> _EvalMetrics | None:
        confusion = split_totals[1:].astype(np.int64).reshape(n_classes, n_classes)
        return (
            _EvalMetrics(float(split_totals[0] / confusion.sum()), confusion.tolist())
            if confusion.any()
            else None
        )

    totals = examples.sum_over_shards(
        list(broadcasts),
        "true" if include_train else "validation",
        evaluate_shards,
        zero_value,
    )
    return {
        fold: list(map(to_metrics, total.reshape(2, -1)))
        for fold, total in totals.items()
    }
