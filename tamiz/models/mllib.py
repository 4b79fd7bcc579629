"""Adapters that convert token ids to MLlib feature vectors, and MLlib classifier output to logits."""

from __future__ import annotations

import sys

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.vocabulary import UNKNOWN_ID


class TokenCounter:
    """Builds bag-of-words features by counting each vocabulary id, except padding, in a row's `token_ids`."""

    def __init__(self, vocab_size: int):
        counted_ids = [str(token_id) for token_id in range(UNKNOWN_ID, vocab_size)]
        self._model = CountVectorizerModel.from_vocabulary(
            counted_ids, "_ids", "features"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the token counts as the sparse vector column `features`."""
        return self._model.transform(
            df.withColumn("_ids", F.col("token_ids").cast("array<string>"))
        ).drop("_ids")


def log_probabilities() -> Column:
    """Return finite `logits` whose softmax is MLlib's `probability`. MLlib's raw predictions use a different scale."""
    min_probability = F.lit(sys.float_info.min)
    logits = F.transform(
        vector_to_array("probability"), lambda p: F.log(F.greatest(p, min_probability))
    )
    # Cast to float to drop the low-order bits, which depend on summation order and would otherwise break ties.
    return logits.cast("array<float>").alias("logits")
