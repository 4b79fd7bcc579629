"""Class-weighted logistic regression on token counts, fitted by MLlib."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tamiz.models.mllib import TokenCounter
from tamiz.operators.labels import class_sizes, row_weight
from tamiz.session import checkpoint_dataframe

log = logging.getLogger(__name__)

MAX_ITERATIONS = 500
TOLERANCE = 1e-10
# Each iteration does little work per row, so scheduling overhead would dominate smaller tasks.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model on the counts of each row's unpadded `token_ids`, with convergence statistics."""

    counter: TokenCounter
    model: LogisticRegressionModel
    iterations: int
    objective: float
    converged: bool

    @classmethod
    def fit(cls, df: DataFrame, vocab_size: int, l2_penalty: float = 0.005) -> Logistic:
        """Minimise the mean class-weighted cross-entropy plus `l2_penalty` times the sum of squared coefficients."""
        df = checkpoint_dataframe(df.select("target", "token_ids"))
        sizes = class_sizes(df)
        if set(sizes) != {0, 1}:
            raise ValueError(
                f"Logistic regression needs training rows of the classes 0 and 1, but has {sizes}."
            )
        estimator = LogisticRegression(
            labelCol="target",
            weightCol="weight",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        weighted_df = df.coalesce(1 + sum(sizes.values()) // ROWS_PER_TASK).withColumn(
            "weight", row_weight(sizes)
        )
        counter = TokenCounter(vocab_size)
        model = estimator.fit(counter.transform(weighted_df))
        iterations = model.summary.totalIterations
        objective = model.summary.objectiveHistory[-1]
        fitted = cls(counter, model, iterations, objective, iterations < MAX_ITERATIONS)
        log.info(
            "%d iterations, final objective %.8f, converged: %s",
            iterations,
            objective,
            fitted.converged,
        )
        return fitted

    def score(self, df: DataFrame) -> DataFrame:
        """Add `p1`, the probability of class 1."""
        scored_df = self.model.transform(self.counter.transform(df))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("p1")
        )
