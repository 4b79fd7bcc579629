"""Unigram language model with add-one (Laplace) smoothing, used as a baseline for other scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.additive import AdditiveModel
from tamiz.llm.texts import list_offsets, hash_words

END_EVENT = 0


def build_unigram_model() -> AdditiveModel:
    """Build a unigram model whose events are the words (with A-Z lower-cased) and one end-of-text marker per text.

    All out-of-vocabulary words share a single pseudocount.
    """
    return AdditiveModel(_tokens, _estimate_log_probs)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = hash_words(texts)
    return (
        np.insert(hashes.view(np.int64), list_offsets(lengths)[1:], END_EVENT),
        lengths + 1,
    )


def _estimate_log_probs(counts: DataFrame) -> DataFrame:
    smoothed_total = counts.selectExpr(
        "coalesce(sum(n), 0) + count_if(n > 0) + 1"
    ).first()[0]
    return counts.withColumn("value", F.log10((F.col("n") + 1) / smoothed_total))
