"""Probabilities, predictions and losses computed from a logits column (array<double>), passed by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _softmax_denominator(logits_col: str) -> str:
    """Build the SQL for the softmax denominator. The largest logit is subtracted first to avoid overflow."""
    return f"aggregate({logits_col}, 0D, (total, logit) -> total + exp(logit - array_max({logits_col})))"


def softmax(logits_col: str = "logits") -> Column:
    """Return the probability of each class, in class order."""
    return F.expr(
        f"""zip_with({logits_col}, array_repeat({_softmax_denominator(logits_col)}, size({logits_col})),
                     (logit, total) -> exp(logit - array_max({logits_col})) / total)"""
    )


def positive_probability(logits_col: str = "logits") -> Column:
    """Return the probability of class 1 in binary classification."""
    return F.expr(f"1 / (1 + exp(get({logits_col}, 0) - get({logits_col}, 1)))")


def argmax_class(logits_col: str = "logits", tolerance: float = 0.0) -> Column:
    """Return the class with the largest logit. Ties within `tolerance` resolve to the lowest class index."""
    if tolerance:
        is_near_max = f"transform({logits_col}, logit -> logit >= array_max({logits_col}) - {tolerance}D)"
        return F.expr(f"int(array_position({is_near_max}, true) - 1)")
    return F.expr(f"int(array_position({logits_col}, array_max({logits_col})) - 1)")


def predict_class(logits_col: str = "logits") -> Column:
    """Predict the class as in cross-validation: 1 at probability >= 0.5 if binary, argmax if multiclass."""
    is_binary = F.expr(f"size({logits_col}) = 2")
    return F.when(
        is_binary, (positive_probability(logits_col) >= 0.5).cast("int")
    ).otherwise(argmax_class(logits_col))


def cross_entropy(logits_col: str = "logits", target_col: str = "target") -> Column:
    """Return the negative natural log of the true class probability, which is finite for any finite logits."""
    return F.expr(
        f"array_max({logits_col}) - get({logits_col}, {target_col}) + ln({_softmax_denominator(logits_col)})"
    )
