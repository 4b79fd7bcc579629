"""Configuration for a training run."""

from __future__ import annotations

from dataclasses import dataclass, replace

BACKBONES = ("pooled", "recurrent", "linear")
MODES = ("classic", "dense_ablation", "hybrid")


@dataclass(frozen=True)
class Settings:
    """Hyperparameters and options that, together with the input data, determine the result of a run.

    Attributes:
        vocab_size: Vocabulary size, including the two reserved entries.
        seq_len: Maximum number of tokens per text passed to the model.
        backbone: 'pooled' averages the token embeddings before a hidden layer, 'linear' has no hidden layer,
            and 'recurrent' processes the embeddings sequentially, at far higher cost.
        embedding_dim: Dimension of the token embeddings.
        epochs: Maximum number of training epochs for the backbone.
        head_epochs: Maximum number of training epochs for the second-stage head. Defaults to `epochs`.
        min_gain: Minimum relative decrease in validation loss that counts as an improvement.
        patience: Number of consecutive epochs without improvement before early stopping.
        learning_rate: Initial learning rate.
        head_learning_rate: Initial learning rate for the head. Defaults to `learning_rate`.
        batch_size: Rows per mini-batch.
        shards: Number of tasks whose weights are averaged after each epoch. By default, derived from the cluster's core count.
        seed: Random seed for all splits, sampling, shuffling and weight initialisation.
        test_size: Hold-out runs: fraction of rows in the test set.
        balance: Hold-out runs: upsample the training set.
        n_folds: Cross-validation: number of folds.
        shuffle_folds: Cross-validation: assign folds randomly instead of in row key order.
        mode: Cross-validation: 'classic' evaluates the backbone, 'dense_ablation' a head trained on top of it,
            and 'hybrid' the same head with a five-qubit circuit in place of its dense block.
        upsample_folds: Cross-validation: upsample each fold's training rows.
        cw_scale: Cross-validation: multiplier for the class weight of the rarest class.
        tune_threshold: Binary cross-validation: tune each fold's decision threshold for macro-F1.
    """

    vocab_size: int = 1000
    seq_len: int = 120
    backbone: str = "pooled"
    embedding_dim: int = 64
    epochs: int = 10
    head_epochs: int | None = None
    min_gain: float = 0.0
    patience: int = 3
    learning_rate: float = 0.005
    head_learning_rate: float | None = None
    batch_size: int = 32
    shards: int | None = None
    seed: int = 42
    test_size: float = 0.2
    balance: bool = True
    n_folds: int = 5
    shuffle_folds: bool = True
    mode: str = "classic"
    upsample_folds: bool = False
    cw_scale: float = 1.0
    tune_threshold: bool = False

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(
                f"Unknown mode {self.mode!r}: choose from {MODES}. There is no quantum head."
            )
        if self.backbone not in BACKBONES:
            raise ValueError(
                f"Unknown backbone {self.backbone!r}: choose from {BACKBONES}."
            )
        for name in (
            "seq_len",
            "embedding_dim",
            "epochs",
            "patience",
            "learning_rate",
            "batch_size",
            "cw_scale",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}.")
        if self.shards is not None and self.shards <= 0:
            raise ValueError(f"shards must be positive, not {self.shards}.")

    def for_head(self) -> Settings:
        """Return the settings for training the second-stage head."""
        epochs = self.head_epochs or self.epochs
        learning_rate = self.head_learning_rate or self.learning_rate
        return replace(self, epochs=epochs, learning_rate=learning_rate)


DEFAULTS = Settings()
